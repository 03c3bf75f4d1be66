"""Similarity join of texts on runs of five words, with Bayesian pruning of candidates.

Two texts are linked if the Jaccard similarity of their sets of word runs reaches the
threshold. Texts with equal sets are one class and are compared once. Each class has a
MinHash signature; classes that agree on all values of a band of it become candidates.
Candidates are compared value by value, and a pair is dropped as soon as the posterior
probability that it reaches the threshold falls below ``tolerance``. What remains is
gathered into groups, and inside a group the exact similarity is computed.

Groups and band members are compared in tiles: a group is dealt into blocks of bounded
size, and each pair of blocks is one tile. No pair is written out as a row; a tile returns,
for each member, its number of links and one link that ties it to its group.

Case is ignored. A text of one to four words has one run, the whole text. Texts without
words have no runs and no links. Rows without an id are left out of the join. If an id
repeats, its rows count as copies of one document, and one of them is compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelake.llm.components import connected
from firelake.llm.textscan import binaries, distinct, map_texts, mix, utf8, windows, words
from firelake.settings import materialize

RUN = 5
THRESHOLD = 0.8
HASHES = 48
BAND = 3
STEP = 8
TOLERANCE = 1e-5
BLOCK = 256
_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(101, HASHES + 101, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> np.ndarray:
    """Of the first STEP, 2 * STEP, ... values, how many must agree for a pair to stay.

    With a uniform prior, the similarity after m of n agreements follows Beta(m + 1, n - m + 1).
    """
    least = []
    for n in range(STEP, HASHES + 1, STEP):
        above = [sum(math.comb(n + 1, j) * threshold**j * (1 - threshold) ** (n + 1 - j) for j in range(m + 1)) for m in range(n + 1)]
        least.append(next(m for m, p in enumerate(above) if p >= tolerance))
    return np.array(least)


def _signature_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Per text with words: hash of its set of runs, signature and band keys."""
    runs, owner = windows(words(*utf8(batch.column("text"))), RUN)
    runs, owner = distinct(runs, owner)
    rows, first, count = np.unique(owner, return_index=True, return_counts=True)
    values = (runs >> np.uint64(32)).astype(np.uint32)
    signature = np.empty((len(rows), HASHES), dtype=np.uint32)
    for k in range(HASHES if len(rows) else 0):
        scrambled = (values ^ _SHIFTS[k]) * _FACTORS[k]
        signature[:, k] = np.minimum.reduceat(scrambled ^ (scrambled >> np.uint32(15)), first)
    sets = mix(np.add.reduceat(runs, first) + count.astype(np.uint64)) if len(rows) else np.empty(0, dtype=np.uint64)
    bands = np.zeros((len(rows), HASHES // BAND), dtype=np.uint64)
    for k in range(BAND):
        bands = mix(bands + signature[:, k::BAND])
    bands = mix(bands + np.arange(HASHES // BAND, dtype=np.uint64))
    return pa.record_batch({
        "doc": batch.column("doc").take(pa.array(rows)), "set": pa.array(sets.view(np.int64)),
        "signature": binaries(signature.reshape(-1), np.arange(len(rows) + 1) * HASHES),
        "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * (HASHES // BAND)), pa.array(bands.reshape(-1).view(np.int64)))})


def _run_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Per text its distinct runs, ascending."""
    runs, owner = distinct(*windows(words(*utf8(batch.column("text"))), RUN))
    return pa.record_batch({"member": batch.column("member"), "group": batch.column("group"), "blocks": batch.column("blocks"), "runs": binaries(runs, np.searchsorted(owner, np.arange(batch.num_rows + 1)))})


def _placed(members: DataFrame) -> DataFrame:
    """Those rows of ``members`` (group, ...) that share their group, and in how many blocks it is dealt."""
    sizes = members.groupBy("group").count().where("count > 1").select("group", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    return members.join(sizes, "group")


def _in_tiles(df: DataFrame, work: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to the tiles of ``df`` (group, blocks, member, ...); a member meets each other member of its group in one tile.

    ``work`` gets whole tiles, many at a time, sorted by tile; column ``side`` is 0 or 1 for
    the block a row comes from, or 2 if the tile compares a block with itself.
    """
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(F.col("own"), other).alias("low"), F.greatest(F.col("own"), other).alias("high"), F.when(other == F.col("own"), 2).when(F.col("own") < other, 0).otherwise(1).alias("side")))
    dealt = df.withColumn("own", own).withColumn("tile", F.explode(tiles)).select(
        *[c for c in df.columns if c not in ("group", "blocks")], F.xxhash64("group", "tile.low", "tile.high").alias("key"), F.col("tile.side").alias("side"))
    return dealt.repartition("key").sortWithinPartitions("key", "member").mapInArrow(partial(_whole_tiles, work), schema)


def _whole_tiles(work: Callable, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("key").to_numpy()
        if not len(keys):
            continue
        cuts = np.flatnonzero(np.diff(keys)) + 1
        if rest and rest[-1].column("key")[-1].as_py() != keys[0]:
            yield work(pa.Table.from_batches(rest))
            rest = []
        if len(cuts):
            yield work(pa.Table.from_batches([*rest, batch.slice(0, int(cuts[-1]))]))
            rest = []
        rest.append(batch.slice(int(cuts[-1]) if len(cuts) else 0))
    if rest:
        yield work(pa.Table.from_batches(rest))


def _tile_pairs(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each tile its first row, and the row pairs to compare, counted from there."""
    keys, side = table["key"].to_numpy(), table["side"].to_numpy()
    edges = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
    for start, stop in zip(edges[:-1], edges[1:]):
        own = side[start:stop]
        if own[0] == 2:
            left, right = np.triu_indices(stop - start, 1)
        else:
            left, right = (x.reshape(-1) for x in np.meshgrid(np.flatnonzero(own == 0), np.flatnonzero(own == 1), indexing="ij"))
        if len(left):
            yield start, left, right


def _roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest row that each row is tied to by the pairs."""
    root = np.arange(size)
    while True:
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _candidate_rows(least: np.ndarray, table: pa.Table) -> pa.RecordBatch:
    """Ties between members whose signatures may come from similar texts."""
    member = table["member"].to_numpy()
    signature = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint32).reshape(-1, HASHES)
    ties = []
    for start, left, right in _tile_pairs(table):
        agreed = np.zeros(len(left), dtype=np.int64)
        for k, needed in enumerate(least):
            part = slice(k * STEP, (k + 1) * STEP)
            agreed += (signature[start + left, part] == signature[start + right, part]).sum(axis=1)
            stay = agreed >= needed
            left, right, agreed = left[stay], right[stay], agreed[stay]
        if len(left):
            root = _roots(max(int(left.max()), int(right.max())) + 1, left, right)
            tied = np.flatnonzero(root != np.arange(len(root)))
            ties.append(np.stack([member[start + root[tied]], member[start + tied]]))
    both = np.concatenate(ties, axis=1) if ties else np.empty((2, 0), dtype=np.int64)
    return pa.record_batch({"a": pa.array(both[0]), "b": pa.array(both[1])})


def _shared_runs(sets: list[np.ndarray]) -> np.ndarray:
    """How many runs each two sets share."""
    runs = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, count = np.unique(runs, return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    keep = count[place] > 1
    owner, column = owner[keep], column[place[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[owner[low:high], column[low:high] - start] = 1.0
        shared += has @ has.T
    return shared


def _link_rows(threshold: float, table: pa.Table) -> pa.RecordBatch:
    """Per member of a tile: its number of links there, and the member it is tied to."""
    member = table["member"].to_numpy()
    raw = table["runs"].to_pylist()
    members, links, ties = [], [], []
    for start, left, right in _tile_pairs(table):
        size = max(int(left.max()), int(right.max())) + 1
        sets = [np.frombuffer(r, dtype=np.uint64) for r in raw[start : start + size]]
        length = np.array([len(s) for s in sets])
        shared = _shared_runs(sets)[left, right]
        linked = shared >= threshold * (length[left] + length[right] - shared) - 1e-6
        left, right = left[linked], right[linked]
        members.append(member[start : start + size])
        links.append(np.bincount(left, minlength=size) + np.bincount(right, minlength=size))
        ties.append(member[start + _roots(size, left, right)])
    join = lambda parts: pa.array(np.concatenate(parts) if parts else np.empty(0, dtype=np.int64))
    return pa.record_batch({"member": join(members), "links": join(links), "tie": join(ties)})


def similar_texts(docs: DataFrame, threshold: float = THRESHOLD, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, class_id (lowest id among the documents it is tied to by links) and n_links.

    ``n_links`` counts the different texts it is linked to; other documents with the same set
    of runs are in its class and count once, as one link, if there are any.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text).alias("text")).where("doc IS NOT NULL")
    signed = materialize(map_texts(texts, _signature_rows, "doc long, set long, signature binary, bands array<long>"), "signatures")
    firsts = materialize(signed.groupBy("set").agg(
        F.min("doc").alias("member"), F.count("*").alias("copies"), F.min_by("signature", "doc").alias("signature"), F.min_by("bands", "doc").alias("bands")), "sets")
    sets = firsts.select("set", "member", "copies")
    # Groups are found on hashes alone; signatures and texts are fetched for their members only.
    candidates = _placed(firsts.select("set", F.explode("bands").alias("group"))).join(firsts.select("set", "member", "signature"), "set").drop("set")
    ties = connected(_in_tiles(candidates, partial(_candidate_rows, least_matches(threshold)), "a long, b long"))
    members = _placed(ties.select(F.col("node").alias("member"), F.col("root").alias("group")))
    # The members grow with the texts, so both sides are shuffled at every size.
    grouped = texts.withColumnRenamed("doc", "member").join(members.hint("merge"), "member").dropDuplicates(["member"])
    runs = map_texts(grouped.select("member", "group", "blocks", "text"), _run_rows, "member long, group long, blocks int, runs binary")
    links = materialize(_in_tiles(runs, partial(_link_rows, threshold), "member long, links long, tie long"), "links")
    counts = links.groupBy("member").agg(F.sum("links").alias("links"))
    roots = connected(links.where("member <> tie").select(F.col("tie").alias("a"), F.col("member").alias("b")))
    classes = sets.join(counts, "member", "left").join(roots, F.col("member") == F.col("node"), "left").select(
        F.col("set").alias("in_set"), F.coalesce("root", "member").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.when(F.col("copies") > 1, 1).otherwise(0)).alias("n_links"))
    known = signed.select("doc", "set").join(classes, F.col("set") == F.col("in_set")).select("doc", "class_id", "n_links")
    empty = texts.join(signed, "doc", "left_anti").select("doc", F.col("doc").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return known.union(empty).withColumnRenamed("doc", "doc_id")
