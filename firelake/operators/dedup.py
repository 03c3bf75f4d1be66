"""Removal of re-delivered lines.

A line is a copy when an earlier line (smaller ``src_pos``) holds the same data
columns, NULLs equal and text compared exactly. Every operator here is built on
aggregations with map-side combine, so a group of copies holding a large share
of all rows collapses before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from firelake.schemas import DATA_COLUMNS
from firelake.settings import lookup, materialize


def dedup_rows(
    df: DataFrame,
    keys: Sequence[str] = DATA_COLUMNS,
    order_col: str = "src_pos",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Keep one row per distinct ``keys``: the one with the smallest ``order_col``.

    The aggregate keeps only the smallest position, a fixed-width buffer, so it
    runs as a hash aggregate with map-side combine. ``carry`` columns of the
    kept row are fetched back by joining on ``order_col``, which must be unique
    (a balanced join on a key with no hot values). Output keeps the input's
    column order, minus any input column not in ``keys``, ``order_col`` or
    ``carry``.
    """
    kept = df.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    if carry:
        kept = kept.join(df.select(order_col, *carry), order_col)
    wanted = set(keys) | {order_col} | set(carry)
    return kept.select(*[c for c in df.columns if c in wanted])


def dedup_stored(df: DataFrame, keys: Sequence[str] = DATA_COLUMNS, order_col: str = "src_pos") -> DataFrame:
    """The rows of ``dedup_rows`` for rows that are stored, mostly without a shuffle of whole rows.

    Lines whose hash occurs once have no copy and stay as they are; only the others are compared.
    """
    lines = df.select(*[c for c in df.columns if c == order_col or c in keys], line_digest(keys)[0])
    often = lines.groupBy("_h1").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_h1")
    often = lookup(materialize(often, "repeated-digests"))
    alone, shared = (lines.join(often, "_h1", how).drop("_h1") for how in ("left_anti", "left_semi"))
    # Grouping turns -0.0 into 0.0, and so does adding 0.0
    alone = alone.select(*[(F.col(c) + 0.0).alias(c) if kind == "double" else F.col(c) for c, kind in alone.dtypes])
    return alone.unionAll(dedup_rows(shared, keys, order_col))


def first_positions(
    df: DataFrame, keys: Sequence[str] = DATA_COLUMNS, order_col: str = "src_pos"
) -> DataFrame:
    """One row per distinct ``keys`` with the smallest position, ``_first_pos``."""
    return df.groupBy(*keys).agg(F.min(order_col).alias("_first_pos"))


def line_digest(keys: Sequence[str] = DATA_COLUMNS) -> list[Column]:
    """Two 64-bit hashes, ``_h1`` and ``_h2``, that together stand for a line's ``keys``.

    Spark's hashes skip NULLs, so the places of the NULLs are hashed too. That two different lines
    among ten billion get the same 128 bits has a chance below 1e-18.
    """
    nulls = F.concat(*[F.when(F.col(k).isNull(), "0").otherwise("1") for k in keys])
    return [F.xxhash64(nulls, *keys).alias("_h1"), F.xxhash64(F.lit(1), nulls, *keys).alias("_h2")]


def repeated_lines(df: DataFrame, keys: Sequence[str] = DATA_COLUMNS, order_col: str = "src_pos") -> DataFrame:
    """(``order_col``, ``_first_pos``) of every row that repeats an earlier one.

    The first hash finds the few lines that may have copies, and only for these both hashes and
    positions are compared; whole rows are never shuffled. Fails if such a line's position isn't unique.
    """
    lines = df.select(order_col, *line_digest(keys))
    often = lines.groupBy("_h1").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_h1")
    found = materialize(lines.join(lookup(materialize(often, "repeated-digests")), "_h1", "left_semi"), "repeated-lines")
    places = found.groupBy("_h1", "_h2", order_col).agg(F.count(F.lit(1)).alias("_n"))
    twice = F.raise_error(F.concat(F.lit(f"more than one line has {order_col} "), F.col(order_col).cast("string")))
    places = places.where(F.when(F.col("_n") > 1, twice).otherwise(F.lit(True)))
    firsts = found.groupBy("_h1", "_h2").agg(F.min(order_col).alias("_first_pos"))
    return places.join(firsts, ["_h1", "_h2"]).where(F.col(order_col) > F.col("_first_pos")).select(order_col, "_first_pos")


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def with_first_position(
    df: DataFrame, keys: Sequence[str] = DATA_COLUMNS, order_col: str = "src_pos"
) -> DataFrame:
    """Every row with ``_first_pos``, the smallest position among rows equal on ``keys``.

    The per-key table comes from a combining aggregate and is joined back with
    NULL-safe keys; a hot key on the row side is split by adaptive skew-join
    handling, since the key side holds one row per key.
    """
    firsts = first_positions(df, keys, order_col).alias("_f")
    rows = df.alias("_r")
    joined = rows.join(firsts, _null_safe_on(rows, firsts, keys), "inner")
    return joined.select(*[F.col(f"_r.{c}") for c in df.columns], F.col("_f._first_pos"))


def repeated_per_group(
    df: DataFrame,
    group_col: str,
    keys: Sequence[str] = DATA_COLUMNS,
    order_col: str = "src_pos",
) -> DataFrame:
    """Per ``group_col`` value, the number of rows that repeat an earlier row anywhere.

    Rows are first combined per (keys, group) so copies collapse map-side; the
    remaining window per key spans at most one row per group value.
    """
    per = df.groupBy(*keys, group_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_min_pos")
    )
    key_min = F.min("_min_pos").over(Window.partitionBy(*keys))
    per = per.withColumn(
        "_repeats", F.col("_n") - F.when(F.col("_min_pos") == key_min, 1).otherwise(0)
    )
    return per.groupBy(group_col).agg(F.sum("_repeats").cast("long").alias("linhas_repetidas"))
