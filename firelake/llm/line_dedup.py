"""Line dedup that tolerates one edited word, by a join of deletion neighbourhoods.

Two lines are copies if they have the same words, up to case and white space, or if one
word replaced, added or removed makes them so. The earliest copy stays: the one with the
lowest document id, then the highest line. A line goes if any earlier line is its copy.
If both lines have less than ``min_words`` words, only the same words make a copy: one edited word
makes another statement of a short line. Lines without a word always stay.

Exact copies are found by grouping line hashes. All that follows works with one row per
different line. For edited copies, each line would emit all of its variants with one word deleted. Only a line that shares an exact half with
another line can have an edited copy, so the halves are counted first and only such lines
emit variants. The key of a variant holds the place of the deleted word: lines with equal
keys differ in that word alone, and a variant that equals a whole line differs from it by
the deleted word alone, so equal keys prove the edit distance. Groups are reduced to their
earliest line and never expanded into pairs.

Null text stays null. Rows without an id keep all lines, and count as earliest. Rows that
share an id and a text are treated alike. Extra columns are kept, whatever their names.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firelake.llm.textscan import Words, map_texts, mix, powers, run_hashes, run_sums, utf8, words
from firelake.settings import materialize

MIN_WORDS = 8


class _Lines(NamedTuple):
    found: Words
    owner: np.ndarray  # text of each line
    number: np.ndarray  # line within the text
    first: np.ndarray  # first word of each line
    size: np.ndarray


def _lines(texts: pa.Array, min_words: int) -> _Lines:
    data, bounds = utf8(texts)
    found = words(data, bounds)
    ends = np.flatnonzero(data == 10)
    before = np.searchsorted(ends, found.starts)
    owner = found.owner()
    place = before + owner
    first = np.flatnonzero(np.diff(place, prepend=-1))
    size = np.diff(first, append=len(place))
    long = size >= min_words
    first, size = first[long], size[long]
    return _Lines(found, owner[first], before[first] - np.searchsorted(ends, bounds[owner[first]]), first, size)


def _line_rows(min_words: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Every line with a word: its place, its hash and, if it is long enough for edited copies, the hashes of its halves."""
    lines = _lines(batch.column("text"), 1)
    sums, stop = run_sums(lines.found.hashes), lines.first + lines.size
    long = lines.size >= min_words - 1
    first, end, size = lines.first[long], stop[long], lines.size[long]
    halves = []
    for length in (size, size - 1):  # a line one word shorter is cut at its own half
        half = length // 2
        tag = length.astype(np.uint64) * np.uint64(2)
        halves += [mix(run_hashes(sums, first, first + half) + tag), mix(run_hashes(sums, end - (length - half), end) + tag + np.uint64(1))]
    keys = np.stack(halves, axis=1).reshape(-1).view(np.int64) if len(first) else np.empty(0, dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(long * 4)]).astype(np.int32)
    return pa.record_batch({
        "doc": batch.column("doc").take(pa.array(lines.owner)), "body": batch.column("body").take(pa.array(lines.owner)), "line": pa.array(lines.number.astype(np.int32)),
        "hash": pa.array(mix(run_hashes(sums, lines.first, stop)).view(np.int64)),
        "halves": pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys))})


def _joined(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One hash for a text's number and a line's hash."""
    return mix(owner.astype(np.uint64) ^ mix(hashes.view(np.uint64)))


def _variant_rows(min_words: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Per wanted line its own hash (gap -1) and, from ``min_words`` words on, its hash without each word (gap: the word's place)."""
    lines = _lines(batch.column("text"), max(1, min_words - 1))
    sums = run_sums(lines.found.hashes)
    whole = mix(run_hashes(sums, lines.first, lines.first + lines.size)).view(np.int64)
    wanted = batch.column("wanted")
    asked = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()))
    own = _joined(lines.owner, whole)
    _, earliest = np.unique(own, return_index=True)
    keep = np.zeros(len(whole), dtype=bool)
    keep[earliest] = np.isin(own[earliest], _joined(asked, wanted.flatten().to_numpy()))
    first, size, whole = lines.first[keep], lines.size[keep], whole[keep]
    gaps = np.where(size >= min_words, size, 0)
    line = np.repeat(np.arange(len(first)), gaps)
    gap = np.arange(len(line)) - np.repeat(np.cumsum(gaps) - gaps, gaps)
    word = first[line] + gap
    scale = powers(int(size.max(initial=0)) + 1)
    cut = run_hashes(sums, first[line], word) + run_hashes(sums, word + 1, first[line] + size[line]) * scale[gap]
    every = np.concatenate([np.arange(len(first)), line])
    return pa.record_batch({
        "variant": pa.array(np.concatenate([whole, mix(cut).view(np.int64)])), "gap": pa.array(np.concatenate([np.full(len(first), -1), gap]).astype(np.int32)),
        "hash": pa.array(whole[every])})


def _place() -> Column:
    """Where a line stands; the earliest place is the smallest."""
    return F.struct("doc", "line", "body")


def _edited_copies(docs: DataFrame, kinds: DataFrame, min_words: int) -> DataFrame:
    """Hashes of the lines that differ by one word from an earlier line; ``kinds`` has one row per different line."""
    halves = kinds.select("hash", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high").select("half")
    near = halves.join(shared, "half", "left_semi").select("hash").distinct()
    first = materialize(kinds.join(near, "hash", "left_semi").select("hash", F.col("least").alias("place")), "near_lines")
    wanted = first.groupBy(F.col("place.doc").alias("at_doc"), F.col("place.body").alias("at_body")).agg(F.collect_list("hash").alias("wanted"))
    texts = docs.join(wanted, (F.col("doc") == F.col("at_doc")) & (F.col("body") == F.col("at_body"))).select("text", "wanted")
    every = materialize(map_texts(texts, partial(_variant_rows, min_words), "variant long, gap int, hash long"), "line_variants")
    met = every.groupBy("variant").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high").select("variant")
    variants = materialize(every.join(met, "variant", "left_semi").join(first, "hash"), "met_variants")
    groups = variants.groupBy("variant", "gap").agg(F.min("place").alias("least"), F.max("place").alias("most"))
    replaced = groups.where("gap >= 0 AND least <> most").select("variant", "gap", F.col("least").alias("rival"))
    whole = F.min(F.when(F.col("gap") < 0, F.col("least")))
    longer = F.min(F.when(F.col("gap") >= 0, F.col("least")))
    resized = groups.groupBy("variant").agg(whole.alias("whole"), longer.alias("longer")).where("whole IS NOT NULL AND longer IS NOT NULL")
    later = F.col("rival") < F.col("place")
    by_size = variants.join(resized, "variant").withColumn("rival", F.when(F.col("gap") < 0, F.col("longer")).otherwise(F.col("whole")))
    return variants.join(replaced, ["variant", "gap"]).where(later).select("hash").union(by_size.where(later).select("hash")).distinct()


def copied_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to remove from ``docs`` (doc, body, text): doc, body and an array of line numbers from 0."""
    lines = materialize(map_texts(docs, partial(_line_rows, min_words), "doc long, body long, line int, hash long, halves array<long>"), "lines")
    kinds = materialize(lines.groupBy("hash").agg(F.min(_place()).alias("least"), F.max(_place()).alias("most"), F.first("halves").alias("halves")), "different_lines")
    edited = _edited_copies(docs, kinds, min_words).select("hash", F.lit(None).cast("struct<doc:bigint,line:int,body:bigint>").alias("least"))
    # Written before the join, so that Spark can split the copies of a frequent line between tasks
    groups = materialize(kinds.where("least <> most").select("hash", "least").union(edited), "copied_lines")
    copies = lines.select("hash", _place().alias("place")).join(groups, "hash").where("least IS NULL OR least < place")
    return copies.groupBy("place.doc", "place.body").agg(F.collect_set("place.line").alias("lines"))


def remove_copies(docs: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``row`` (the input row), ``text`` without later copies of lines, and ``n_removed``."""
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("doc"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))
    found = copied_lines(keyed.select("doc", "body", "text"), min_words).select(F.col("doc").alias("in_doc"), F.col("body").alias("in_body"), "lines")
    joined = keyed.join(found, (F.col("doc") == F.col("in_doc")) & (F.col("body") == F.col("in_body")), "left")
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("lines", i)), "\n")
    return joined.select("row", F.when(F.col("lines").isNull(), F.col("text")).otherwise(rest).alias("text"), F.coalesce(F.size("lines"), F.lit(0)).alias("n_removed"))
