"""Quality classifier: votes of the nearest labelled documents in a latent space.

A text's terms describe how it is written, not what it says: three-character sequences of
character kinds, words that repeat the word before, runs of words that occurred before in
the text, and its length class. Their TF-IDF vectors are reduced by a singular value
decomposition. The reduced vectors of a bounded sample of labelled documents (``max_labels``,
both classes alike where they have enough) are sent to every task; each document is
compared with all of them, block by block, and its nearest ``neighbours`` vote with weights
that fall with distance. Null text counts as empty; an empty text has a length class, so
it is scored like any other.
Repeated rows are each scored.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelake.llm.textscan import map_texts, utf8, windows, words

# Character kinds: 0 other symbol, 1 lower case, 2 upper case, 3 digit, 4 space, 5 line end, 6 sentence mark, 7 beyond ASCII
_KIND = np.zeros(256, dtype=np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 1, 2, 3, 7
_KIND[[32, 9, 11, 12, 13]], _KIND[10], _KIND[[33, 39, 44, 45, 46, 58, 59, 63]] = 4, 5, 6
_SHAPES = 512
TERMS = _SHAPES + 2 + 24
RUN = 6


class VoteModel(NamedTuple):
    idf: np.ndarray
    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int


def term_counts(texts: pa.Array) -> np.ndarray:
    """Share of each term among a text's terms, one row per text."""
    data, bounds = utf8(texts, lower=False)
    total = len(texts)
    out = np.zeros((total, TERMS), dtype=np.float32)
    if len(data) >= 3:
        kind, owner = _KIND[data], np.repeat(np.arange(total), np.diff(bounds))
        inside = owner[:-2] == owner[2:]
        shape = (kind[:-2] * 64 + kind[1:-1] * 8 + kind[2:])[inside]
        out[:, :_SHAPES] = np.bincount(owner[:-2][inside] * _SHAPES + shape, minlength=total * _SHAPES).reshape(total, _SHAPES)
        out[:, :_SHAPES] /= np.maximum(np.diff(bounds)[:, None], 1)
    found = words(data, bounds)
    count = np.diff(found.first)
    if len(found.hashes):
        owner = found.owner()
        same = (found.hashes[1:] == found.hashes[:-1]) & (owner[1:] == owner[:-1])
        runs, owns = windows(found, RUN)
        keys = np.sort((owns.astype(np.uint64) << np.uint64(40)) | (runs >> np.uint64(24)))
        again = (keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64)
        out[:, _SHAPES] = np.bincount(owner[1:][same], minlength=total) / np.maximum(count, 1)
        out[:, _SHAPES + 1] = np.bincount(again, minlength=total) / np.maximum(count, 1)
    length_class = np.minimum(np.log2(count + 1).astype(np.int64), 23)
    out[np.arange(total), _SHAPES + 2 + length_class] = 0.002
    return np.sqrt(out)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _term_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = term_counts(batch.column("text"))
    return pa.record_batch({"label": batch.column("label"), "terms": pa.array([r.tobytes() for r in rows], pa.binary())})


def fit(docs: DataFrame, labels: DataFrame, max_labels: int = 3000, dimensions: int = 32, neighbours: int = 15) -> VoteModel:
    """Learn from ``labels`` (doc_id, label 0 or 1) and the texts of ``docs``.

    About ``max_labels`` labelled documents are used, half of each class if there are enough.
    """
    known = labels.select(F.col("doc_id").alias("known_id"), F.col("label").cast("int").alias("label")).where("label IN (0, 1) AND known_id IS NOT NULL")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    million = 1_000_000
    share = F.lit(0)
    for label, n in sizes.items():
        share = F.when(F.col("label") == label, min(million, million * (max_labels // 2) // n + 1)).otherwise(share)
    sample = known.where(F.pmod(F.xxhash64("known_id"), F.lit(million)) < share).limit(2 * max_labels)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("known_id")).select("label", "text")
    rows = map_texts(texts, _term_rows, "label int, terms binary").collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["terms"])))
    terms = np.array([np.frombuffer(r["terms"], dtype=np.float32) for r in rows], dtype=np.float32).reshape(-1, TERMS)
    idf = (np.log((1 + len(rows)) / (1 + (terms > 0).sum(axis=0))) + 0.3).astype(np.float32)
    weighted = _unit(terms * idf)
    space = np.linalg.svd(weighted, full_matrices=False)[2][:dimensions].T if len(rows) else np.zeros((TERMS, 1), np.float32)
    return VoteModel(idf, space, _unit(weighted @ space), np.array([r["label"] for r in rows], dtype=np.float32), neighbours)


def _score_rows(model: VoteModel, batch: pa.RecordBatch) -> pa.RecordBatch:
    total = batch.num_rows
    score = np.full(total, 0.5)
    if len(model.labels):
        vectors = _unit(_unit(term_counts(batch.column("text")) * model.idf) @ model.space)
        k = min(model.neighbours, len(model.labels))
        for start in range(0, total, 512):
            cosines = vectors[start : start + 512] @ model.vectors.T
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weight = 1.0 / (1.001 - np.minimum(np.take_along_axis(cosines, near, axis=1), 1.0).astype(np.float64))
            score[start : start + 512] = (weight * model.labels[near]).sum(axis=1) / weight.sum(axis=1)
    return pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(np.clip(score, 0.0, 1.0))})


def score(docs: DataFrame, model: VoteModel) -> DataFrame:
    """Per row of ``docs``: doc_id and score, the weighted share of votes for label 1 (0.5 without any labels)."""
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), partial(_score_rows, model), "doc_id long, score double")
