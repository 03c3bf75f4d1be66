"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of hashed three-byte letter sequences. Each
language has several centroids, found by clustering its training vectors; the centroid
with the highest cosine decides. A text farther from it than nearly all training texts of
that centroid is marked as rejected: its language is probably none of the learned ones.

The model is fitted on a bounded sample of distinct labelled texts (``per_language``).
Null text and text without letters get language ``und`` and score 0.
Repeated rows are each judged.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelake.llm.textscan import map_texts, utf8

DIMENSIONS = 4096
UNKNOWN = "und"
_LETTER = np.zeros(256, dtype=np.uint32)
_LETTER[97:123] = np.arange(1, 27)
_LETTER[128:] = 32 + (np.arange(128, 256) & 31)


class LanguageModel(NamedTuple):
    languages: list[str]  # language of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    nearest: np.ndarray  # cosine under which a text of the centroid is rejected


def sequence_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed three-byte letter sequences, one row per text."""
    data, bounds = utf8(texts)
    code = _LETTER[data]
    total = len(texts)
    if len(code) < 3:
        return np.zeros((total, DIMENSIONS), dtype=np.float32)
    owner = np.repeat(np.arange(total), np.diff(bounds))
    triple = (code[:-2] << np.uint32(12)) | (code[1:-1] << np.uint32(6)) | code[2:]
    inside = (owner[:-2] == owner[2:]) & (triple > 0)
    slot = (triple[inside] * np.uint32(2654435761)) >> np.uint32(20)
    return np.bincount(owner[:-2][inside] * DIMENSIONS + slot, minlength=total * DIMENSIONS).reshape(total, DIMENSIONS).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _count_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    counts = np.minimum(sequence_counts(batch.column("text")), 65535).astype(np.uint16)
    return pa.record_batch({"lang": batch.column("lang"), "counts": pa.array([row.tobytes() for row in counts], pa.binary())})


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means; starts from the vectors farthest from those chosen before."""
    chosen = [_unit(vectors.mean(axis=0, keepdims=True))[0]]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(vectors[np.argmin(np.max(vectors @ np.array(chosen).T, axis=1))])
    centres = np.array(chosen)
    for _ in range(rounds):
        own = np.argmax(vectors @ centres.T, axis=1)
        centres = np.array([_unit(vectors[own == i].mean(axis=0, keepdims=True))[0] if np.any(own == i) else c for i, c in enumerate(centres)])
    return centres, np.argmax(vectors @ centres.T, axis=1)


def fit(labelled: DataFrame, per_language: int = 300, clusters: int = 4) -> LanguageModel:
    """Learn centroids from columns ``text`` and ``lang``; about ``per_language`` different texts of each language are used."""
    usable = labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in usable.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), np.zeros(0))
    million = 1_000_000
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(million, million * per_language // n + 1))])
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(million)) < share[F.col("lang")]).dropDuplicates(["text", "lang"])
    rows = map_texts(sample, _count_rows, "lang string, counts binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["counts"])))
    counts = np.array([np.frombuffer(r["counts"], dtype=np.uint16) for r in rows], dtype=np.float32).reshape(-1, DIMENSIONS)
    idf = (np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 0.1).astype(np.float32)
    vectors = _unit(np.log1p(counts) * idf)
    names = np.array([r["lang"] for r in rows])
    languages, centroids, nearest = [], [], []
    for lang in sorted(set(names)):
        own = vectors[(names == lang) & (np.linalg.norm(vectors, axis=1) > 0)]
        if not len(own):
            continue
        centres, member = _cluster(own, clusters)
        for i, centre in enumerate(centres):
            cosines = own[member == i] @ centre
            languages.append(lang)
            centroids.append(centre)
            nearest.append(0.5 * np.quantile(cosines, 0.02) if len(cosines) else 0.0)
    return LanguageModel(languages, np.array(centroids, dtype=np.float32).reshape(-1, DIMENSIONS), idf, np.array(nearest))


def _predict_rows(model: LanguageModel, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.column("text")
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if model.languages:
        cosines = _unit(np.log1p(sequence_counts(texts)) * model.idf) @ model.centroids.T
        best = np.argmax(cosines, axis=1)
        score = np.clip(cosines[np.arange(len(best)), best], 0.0, 1.0).astype(np.float64)
        rejected = ~lettered | (score < model.nearest[best])
        names = np.array(model.languages, dtype=object)[best]
    else:
        score, rejected = np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
        names, lettered = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts), dtype=bool)
    names[~lettered] = UNKNOWN
    score[~lettered] = 0.0
    return pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(score), "rejected": pa.array(rejected)})


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred, score (cosine, 0 to 1) and rejected."""
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_texts(rows, partial(_predict_rows, model), "doc_id long, lang_pred string, score double, rejected boolean")
