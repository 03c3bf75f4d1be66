"""Hard negatives of anchors by vertical scans of whole-number vectors.

Tasks hold their rows as blocks of columns, one for each dimension. For an anchor, the columns
are read by falling magnitude of the anchor's own entries. The least and the greatest value of
each unread column bound what a row's score can still become, and rows that can't reach a place
in any result leave the scan. What is left after the last column has its exact score.

The anchors are compared with all rows, up to ``ANCHORS`` anchors in one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firelake.llm.vectors import matrix, of_common_length
from firelake.settings import materialize

ANCHORS = 16384
BLOCK_ROWS = 8192
COLUMNS_A_STEP = 16
_NONE = -np.iinfo(np.int64).max  # below every score
FOUND = "anchor_id long, place long, other_id long, score long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Anchors(NamedTuple):
    """Anchors of one pass, and the score windows that each looks for rows in (low > high: none)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Block:
    """Rows as one column for each dimension."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches).combine_chunks()
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.columns = np.ascontiguousarray(np.concatenate([matrix(x) for x in rows["x"].chunks]).T)
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)
        self.same = {label: np.flatnonzero(self.labels == label) for label in np.unique(self.labels)}
        self.other = {label: np.flatnonzero(self.labels != label) for label in self.same}

    def rows(self, label: int, alike: bool) -> np.ndarray:
        nothing, everything = np.empty(0, dtype=np.int64), np.arange(len(self.ids))
        return self.same.get(label, nothing) if alike else self.other.get(label, everything)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held += [batch] if batch.num_rows else []
        if sum(b.num_rows for b in held) >= BLOCK_ROWS:
            yield Block(held)
            held = []
    if held:
        yield Block(held)


def reachable(block: Block, vector: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that can be among the k highest scores from low to high, for any of the windows, with their exact scores."""
    order = np.argsort(-np.abs(vector), kind="stable")
    ends = np.sort([vector[order] * block.least[order], vector[order] * block.most[order]], axis=0)
    unread = np.zeros((2, len(vector) + 1), dtype=np.int64)
    unread[:, :-1] = np.cumsum(ends[:, ::-1], axis=1)[:, ::-1]
    scores = np.zeros(len(rows), dtype=np.int64)
    for start in range(0, len(vector), COLUMNS_A_STEP):
        read = order[start : start + COLUMNS_A_STEP]
        scores += vector[read] @ block.columns[read[:, None], rows]
        least, most = scores + unread[0, start + len(read)], scores + unread[1, start + len(read)]
        wanted = np.zeros(len(rows), dtype=bool)
        for bottom, top in zip(low, high):
            sure = least[(least >= bottom) & (most <= top)]
            if len(sure) >= k:
                bottom = np.partition(sure, len(sure) - k)[len(sure) - k]
            wanted |= (most >= bottom) & (least <= top)
        rows, scores = rows[wanted], scores[wanted]
        if not len(rows):
            break
    return rows, scores


def _scan(anchors: Anchors, alike: bool, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The k best rows of a partition for each anchor and window."""
    shape = (*anchors.low.shape, k)
    best, best_ids = np.full(shape, _NONE), np.full(shape, _NONE)
    for block in _blocks(batches):
        for i, own in enumerate(anchors.ids):
            rows = block.rows(anchors.labels[i], alike)
            low = np.maximum(anchors.low[i], best[i, :, -1])
            open_windows = np.flatnonzero(low <= anchors.high[i])
            rows, scores = reachable(block, anchors.vectors[i], rows[block.ids[rows] != own], low[open_windows], anchors.high[i][open_windows], k)
            for w in open_windows:
                fits = (scores >= low[w]) & (scores <= anchors.high[i, w])
                all_scores, all_ids = np.append(best[i, w], scores[fits]), np.append(best_ids[i, w], block.ids[rows[fits]])
                first = np.lexsort((all_ids, -all_scores))[:k]
                best[i, w], best_ids[i, w] = all_scores[first], all_ids[first]
    at, place, n = np.nonzero(best > _NONE)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchors.ids[at], place, best_ids[at, place, n], best[at, place, n])], names=["anchor_id", "place", "other_id", "score"])


def _best(rows: DataFrame, anchors: Anchors, alike: bool, k: int) -> DataFrame:
    """The k best rows of the table for each anchor and window, ranked from 1."""
    found = rows.mapInArrow(partial(_scan, anchors, alike, k), FOUND)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _anchor_blocks(anchors: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the anchors, at most ``ANCHORS`` at a time."""
    numbered = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("a")).select("vec_id", "a.*")
    blocks = numbered.count() // (ANCHORS // 2) + 1
    for block in range(blocks):
        part = numbered.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if part.num_rows:
            yield part["vec_id"].to_numpy(), part["label"].to_numpy(), np.concatenate([matrix(x) for x in part["x"].chunks])


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100)) -> DataFrame:
    """Negatives of each anchor that score nearly as high as one of its positives.

    ``rows`` and ``anchors`` have the columns vec_id, label and x (array of bigint); others are
    not read. A score is the inner product with the anchor; higher ones come first, then
    smaller ids. An anchor's positives are its first other rows of the same label. Returns for
    each positive the first rows of other labels whose score is within ``window`` per cent of
    the positive's: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null in one of the three columns, and vectors of another length than most, take
    no part. Rows that share an id are compared one by one, never with an anchor of that id; an
    anchor's repeated row is used once. Scores must fit a long.
    """
    columns = ["vec_id", "label", "x"]
    rows = materialize(of_common_length(rows.select(*columns).dropna(), "x"), "mined_vectors")
    anchors = rows.join(anchors.select(*columns).dropna(), columns, "left_semi")
    parts = []
    for ids, labels, vectors in _anchor_blocks(anchors):
        whole = np.full((len(ids), 1), _NONE + 1)
        near = materialize(_best(rows, Anchors(ids, labels, vectors, whole, -whole), True, positives), "positives")
        places = near.select("anchor_id", "rank", "score").toArrow()
        low, high = np.ones((len(ids), positives), dtype=np.int64), np.zeros((len(ids), positives), dtype=np.int64)
        order = np.argsort(ids)
        at = order[np.searchsorted(ids, places["anchor_id"].to_numpy(), sorter=order)], places["rank"].to_numpy() - 1
        scores = places["score"].to_numpy()
        low[at], high[at] = -(-window[0] * scores // 100), window[1] * scores // 100
        far = _best(rows, Anchors(ids, labels, vectors, low, high), False, negatives)
        positive = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("place"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
        parts.append(materialize(far.join(positive, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    if not parts:
        return rows.sparkSession.createDataFrame([], MINED)
    return reduce(DataFrame.unionAll, parts)
