"""Cleaning steps: incomplete rows, integer truncation, text, median imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from firelake.functions.text import normalize_label
from firelake.settings import materialize
from firelake.schemas import (
    IMPUTED_COLUMNS,
    INTEGER_COLUMNS,
    NOT_NULL_INTEGER_COLUMNS,
    REQUIRED_COLUMNS,
)


RANK_BUCKETS = 10_000


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows missing any required column (NaN must already be NULL)."""
    return df.na.drop(how="any", subset=list(required))


def integer_problems(df: DataFrame, cols: Sequence[str] = NOT_NULL_INTEGER_COLUMNS) -> Column:
    """Comma-separated names of the ``cols`` that are NULL on a row, else NULL."""
    return F.nullif(
        F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), F.lit("")
    )


def require_integers(df: DataFrame, cols: Sequence[str] = NOT_NULL_INTEGER_COLUMNS) -> DataFrame:
    """Fail the job on a row where any of ``cols`` is NULL.

    The check is a filter, not a projection, so column pruning in a report that
    never reads these columns cannot remove it.
    """
    bad = None
    for c in cols:
        cond = F.col(c).isNull()
        bad = cond if bad is None else bad | cond
    message = F.concat(
        F.lit("null integer column before truncation at src_pos "), F.col("src_pos").cast("string"),
        F.lit(": "), integer_problems(df, cols),
    )
    return df.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def truncate_integers(df: DataFrame, cols: Sequence[str] = INTEGER_COLUMNS) -> DataFrame:
    """Truncate float columns toward zero to integers."""
    return df.select(*[F.col(c).cast("int").alias(c) if c in cols else F.col(c) for c in df.columns])


def normalize_text(df: DataFrame, cols: Sequence[str] = ("tipo_cobertura",)) -> DataFrame:
    """Strip outer Unicode whitespace and lowercase; blanks become NULL."""
    return df.select(*[normalize_label(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(coluna, v) for every row and column, NULLs included."""
    pairs = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).cast("double").alias("v")) for c in cols])
    return df.select(F.explode(pairs).alias("_p")).select("_p.coluna", "_p.v")


def value_counts_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(coluna, v, cnt): counts of each distinct value per column, combined map-side."""
    return _long_values(df, cols).groupBy("coluna", "v").agg(F.count(F.lit(1)).alias("cnt"))


def _holds(start: str, end: str, rank: str) -> Column:
    """True when 0-based ``rank`` falls in the half-open range [start, end)."""
    return (F.col(start) <= F.col(rank)) & (F.col(rank) < F.col(end))


def values_at_ranks(counts: DataFrame, cols: Sequence[str], ranks: dict[str, Column]) -> DataFrame:
    """Per column: the values at given 0-based ranks of its sorted non-NULL values.

    ``counts`` is a stored table of (coluna, v, cnt), in which a value may stand more than once.
    ``ranks`` maps an output name to an expression of ``n`` (the column's count of non-NULL values). Returns (coluna, n, nulls, <one
    column per rank>). The work is distributed: ranks are located first among ``RANK_BUCKETS``
    equal slices of a column's range, and only the slices holding a wanted rank are ranked value
    by value, so no task holds more than one slice's distinct values.
    """
    ranges = materialize(  # one row per column
        counts.groupBy("coluna").agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum(F.when(F.col("v").isNull(), F.col("cnt"))).alias("_nulls")),
        "value-ranges")
    nulls, present = ranges.select("coluna", "_nulls"), counts.where(F.col("v").isNotNull())
    slice_ = F.when(F.col("hi") > F.col("lo"), F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * RANK_BUCKETS)).otherwise(0)
    vals = present.join(F.broadcast(ranges), "coluna").select("coluna", "v", "cnt", slice_.alias("b"))
    buckets = vals.groupBy("coluna", "b").agg(F.sum("cnt").alias("bc"))
    w = Window.partitionBy("coluna").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.sum("bc").over(w)
    n = F.sum("bc").over(Window.partitionBy("coluna"))
    buckets = buckets.select("coluna", "b", cum.alias("cum"), (cum - F.col("bc")).alias("before"), n.alias("n"))
    rank_cols = [f"_r_{name}" for name in ranks]
    buckets = buckets.select("*", *[expr.alias(f"_r_{name}") for name, expr in ranks.items()])
    wanted = None
    for name in ranks:
        cond = _holds("before", "cum", f"_r_{name}")
        wanted = cond if wanted is None else wanted | cond
    targets = buckets.where(wanted).select("coluna", "b", "before", "n", *rank_cols)
    # At most one bucket per wanted rank and column qualifies: a proven bound for the broadcast.
    inner = vals.join(F.broadcast(targets), ["coluna", "b"]).groupBy("coluna", "b", "v", "before", "n", *rank_cols).agg(F.sum("cnt").alias("cnt"))
    wv = Window.partitionBy("coluna", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.col("before") + F.sum("cnt").over(wv)
    inner = inner.select("*", running.alias("cum")).select("*", (F.col("cum") - F.col("cnt")).alias("start"))
    picked = inner.groupBy("coluna").agg(
        F.max("n").alias("n"),
        *[F.max(F.when(_holds("start", "cum", f"_r_{name}"), F.col("v"))).alias(name) for name in ranks],
    )
    names = counts.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in cols])).alias("coluna")
    )
    out = names.join(picked, "coluna", "left").join(nulls, "coluna", "left")
    return out.select(
        "coluna",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.col("_nulls"), F.lit(0)).cast("long").alias("nulls"),
        *list(ranks),
    )


def median_table(df: DataFrame, cols: Sequence[str] = IMPUTED_COLUMNS) -> DataFrame:
    """Exact median of each column's non-NULL values, and its number of NULLs; see ``median_of_counts``."""
    return median_of_counts(materialize(value_counts_long(df, cols), "value_counts"), cols)


def median_of_stored(df: DataFrame, cols: Sequence[str] = IMPUTED_COLUMNS) -> DataFrame:
    """``median_table`` for stored rows: they are read several times, but their distinct values aren't shuffled."""
    return median_of_counts(_long_values(df, cols).withColumn("cnt", F.lit(1)), cols)


def median_of_counts(counts: DataFrame, cols: Sequence[str] = IMPUTED_COLUMNS) -> DataFrame:
    """Exact median of each column from a stored table of value counts (see ``values_at_ranks``).

    Returns (coluna, mediana, preenchidos, n). The median is interpolated: the
    mean of the two middle values when the count is even; NULL for a column
    without values. See ``values_at_ranks`` for how the work is distributed.
    """
    ranks = {"v1": F.floor((F.col("n") - 1) / 2), "v2": F.floor(F.col("n") / 2)}
    t = values_at_ranks(counts, cols, ranks)
    return t.select(
        "coluna",
        ((F.col("v1") + F.col("v2")) / 2).alias("mediana"),
        F.col("nulls").alias("preenchidos"),
        "n",
    )


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> DataFrame:
    """One row with the exact percentiles of ``col`` at ``probs`` (columns q0, q1, ...).

    Linear interpolation at 0-based position p * (n - 1) of the sorted values,
    between the values at its floor and ceiling ranks.
    """
    ranks = {}
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        ranks[f"lo{i}"] = F.floor(pos)
        ranks[f"hi{i}"] = F.ceil(pos)
    t = values_at_ranks(materialize(value_counts_long(df, [col]), "value_counts"), [col], ranks)
    out = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        interp = (hi - pos) * F.col(f"lo{i}") + (pos - lo) * F.col(f"hi{i}")
        out.append(F.when(lo == hi, F.col(f"lo{i}")).otherwise(interp).alias(f"q{i}"))
    return t.select(*out)


def approx_median_table(
    df: DataFrame, cols: Sequence[str] = IMPUTED_COLUMNS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate medians with rank error at most n / ``accuracy``, exact NULL counts.

    One pass with bounded mergeable sketches per column: the cheaper option at
    scale when an exact median is not required.
    """
    aggs = []
    for c in cols:
        aggs.append(F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m_{c}"))
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"z_{c}"))
    wide = df.agg(*aggs)
    stacked = F.array(
        *[F.struct(F.lit(c).alias("coluna"), F.col(f"m_{c}").alias("mediana"), F.col(f"z_{c}").cast("long").alias("preenchidos")) for c in cols]
    )
    return wide.select(F.explode(stacked).alias("_s")).select("_s.*")


def impute_with(df: DataFrame, medians: DataFrame, cols: Sequence[str] = IMPUTED_COLUMNS) -> DataFrame:
    """Fill NULLs in ``cols`` from a (coluna, mediana) table; non-NULL values are untouched."""
    wide = medians.groupBy().agg(
        *[F.max(F.when(F.col("coluna") == c, F.col("mediana"))).alias(f"_med_{c}") for c in cols]
    )
    # ``wide`` has exactly one row, so broadcasting it is bounded.
    joined = df.crossJoin(F.broadcast(wide))
    return joined.select(
        *[
            (F.coalesce(F.col(c), F.col(f"_med_{c}")).alias(c) if c in cols else F.col(c))
            for c in df.columns
        ]
    )


def impute_medians(df: DataFrame, cols: Sequence[str] = IMPUTED_COLUMNS) -> DataFrame:
    """Fill each column's NULLs with its exact median; an all-NULL column stays NULL."""
    return impute_with(df, median_table(df, cols), cols)
