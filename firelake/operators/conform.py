"""Conforming rows to declared storage types, and the checks a load must pass."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

_VARCHAR = re.compile(r"varchar\((\d+)\)")


def load_timestamp(ts: datetime | None = None) -> Column:
    """Load time in whole seconds, equal on every row (one value per query)."""
    if ts is not None:
        return F.lit(ts.replace(microsecond=0)).cast("timestamp_ntz")
    return F.date_trunc("second", F.current_timestamp()).cast("timestamp_ntz")


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), value.cast("string")))


def conform_column(name: str, typ: str, integer: bool = False) -> Column:
    """Cast a column to its storage type, raising on overflow or over-long text.

    Doubles become decimals rounded half away from zero from their shortest
    decimal text. Overflow is checked explicitly, so the load fails whether or
    not ANSI mode is on.
    """
    c = F.col(name)
    m = _VARCHAR.fullmatch(typ)
    if m:
        limit = int(m.group(1))
        return F.when(F.length(c) > limit, _fail(f"{name} longer than {limit}: ", c)).otherwise(c).alias(name)
    if typ.startswith("decimal"):
        stored = c.try_cast(typ)
        checked = F.when(c.isNotNull() & stored.isNull(), _fail(f"{name} overflows {typ}: ", c)).otherwise(stored)
        return (checked.cast("int") if integer else checked).alias(name)
    return c.cast(typ).alias(name)


def conform(
    df: DataFrame,
    types: Sequence[tuple[str, str]],
    integer_columns: Sequence[str] = (),
    load_column: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Select the declared columns in order, each cast to its storage type."""
    cols = []
    for name, typ in types:
        if name == load_column:
            cols.append(load_timestamp(load_time).alias(name))
        else:
            cols.append(conform_column(name, typ, name in integer_columns))
    return df.select(*cols)


def overflow_flag(types: Sequence[tuple[str, str]], skip: Sequence[str] = ()) -> Column:
    """True when any decimal column would overflow its type after rounding."""
    out = F.lit(False)
    for name, typ in types:
        if typ.startswith("decimal") and name not in skip:
            c = F.col(name)
            out = out | (c.isNotNull() & c.try_cast(typ).isNull())
    return out


def too_long_flag(types: Sequence[tuple[str, str]]) -> Column:
    """True when any text column exceeds its declared length."""
    out = F.lit(False)
    for name, typ in types:
        m = _VARCHAR.fullmatch(typ)
        if m:
            out = out | F.coalesce(F.length(F.col(name)) > int(m.group(1)), F.lit(False))
    return out


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """One-row table: number of rows whose ``key``, a whole number, is NULL or shared with another row.

    64 successive keys share a word with a bit for each. Only where a word has more rows than bits
    are keys counted one by one, so that sound keys are hardly shuffled.
    """
    word, block = F.floor(F.col(key) / 64).cast("long"), F.floor(F.col(key) / 1_000_000).cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.col(key), F.lit(64)).cast("int"))
    keys = df.select(key).where(F.col(key).isNotNull())
    words = keys.groupBy(block.alias("_block"), word.alias("_word")).agg(F.count(F.lit(1)).alias("_n"), F.bit_or(bit).alias("_bits"))
    crowded = words.where(F.col("_n") > F.bit_count("_bits")).select("_block").distinct()
    per_key = keys.withColumn("_block", block).join(F.broadcast(crowded), "_block", "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    shared = per_key.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("_shared"))
    missing = df.agg(F.count_if(F.col(key).isNull()).alias("_missing"))
    return shared.crossJoin(missing).select((F.col("_shared") + F.col("_missing")).cast("long").alias("linhas"))


def constraint_counts(df: DataFrame, types: Sequence[tuple[str, str]], key: str) -> DataFrame:
    """(regra, linhas) for decimal_overflow, text_too_long and key_invalid."""
    flags = df.agg(
        F.count(F.when(overflow_flag(types), 1)).cast("long").alias("decimal_overflow"),
        F.count(F.when(too_long_flag(types), 1)).cast("long").alias("text_too_long"),
    )
    keys = key_violations(df, key).withColumnRenamed("linhas", "key_invalid")
    both = flags.crossJoin(keys)
    rules = F.array(
        *[F.struct(F.lit(r).alias("regra"), F.col(r).alias("linhas")) for r in ("decimal_overflow", "text_too_long", "key_invalid")]
    )
    return both.select(F.explode(rules).alias("_r")).select("_r.*")
