"""Gap-free surrogate keys in input order, without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from firelake.settings import lookup, materialize

ROWS_PER_RANGE = 250_000


def assign_keys(
    df: DataFrame,
    name: str = "foco_id",
    order_col: str = "src_pos",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based rank of each row by ascending ``order_col`` (unique).

    Rows are split into contiguous ranges of ``order_col``, one for each
    ``ROWS_PER_RANGE`` rows unless ``buckets`` says how many. The row count of each
    range is prefix-summed over the range table, and the key is that offset plus
    the row's number within its range, so no task's share grows with the data.
    The key is the first column.
    """
    wanted = F.lit(buckets) if buckets else F.ceil(F.count(F.lit(1)) / ROWS_PER_RANGE)
    bounds = df.agg(F.min(order_col).alias("_lo"), F.max(order_col).alias("_hi"), F.greatest(wanted, F.lit(1)).alias("_ranges")).select(
        "_lo",
        F.greatest(
            F.lit(1).cast("long"),
            F.ceil((F.col("_hi") - F.col("_lo") + F.lit(1)) / F.col("_ranges")).cast("long"),
        ).alias("_width"),
    )
    bucket = F.floor((F.col(order_col) - F.col("_lo")) / F.col("_width")).cast("long")
    with_bucket = df.crossJoin(F.broadcast(bounds)).select(*df.columns, bucket.alias("_bucket"))
    sizes = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    prefix = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_bucket", (F.sum("_size").over(prefix) - F.col("_size")).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(order_col)
    key = (F.col("_offset") + F.row_number().over(within)).cast("long")
    return with_bucket.join(offsets, "_bucket").select(key.alias(name), *df.columns)


def assign_keys_to_stored(df: DataFrame, name: str = "foco_id", order_col: str = "src_pos") -> DataFrame:
    """The keys of ``assign_keys`` for rows that are stored, without a shuffle of whole rows.

    64 successive positions share a word with a bit for each position that is taken. A key is the
    number of rows before its word plus the bits up to its own. No rows, and rows with repeated or
    widely scattered positions, are numbered by ``assign_keys``.
    """
    word, bit = F.floor(F.col(order_col) / 64).cast("long"), F.pmod(F.col(order_col), F.lit(64)).cast("int")
    taken = df.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    words = materialize(taken.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"), F.count(F.lit(1)).alias("_rows")), "key-words")
    totals = words.agg(F.count(F.lit(1)).alias("words"), F.sum("_rows").alias("rows"), F.sum(F.bit_count("_bits")).alias("positions")).first()
    if not totals["rows"] or totals["rows"] != totals["positions"] or totals["words"] > 1000 + totals["rows"] / 8:
        return assign_keys(df, name, order_col)
    block = F.floor(F.col("_word") / ROWS_PER_RANGE).alias("_block")
    sizes = words.groupBy(block).agg(F.sum("_rows").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_block")) - F.col("_size")
    within = F.sum("_rows").over(Window.partitionBy("_block").orderBy("_word")) - F.col("_rows")
    offsets = words.select("*", block).join(F.broadcast(sizes.select("_block", before.alias("_before"))), "_block").select(
        "_word", "_bits", (F.col("_before") + within).alias("_offset"))
    up_to = F.call_function("shiftrightunsigned", F.lit(-1).cast("long"), 63 - bit)
    key = (F.col("_offset") + F.bit_count(F.col("_bits").bitwiseAND(up_to))).cast("long")
    return df.withColumn("_word", word).join(lookup(materialize(offsets, "key-offsets")), "_word").select(key.alias(name), *df.columns)
