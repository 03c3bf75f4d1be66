"""Approximate aggregates with stated error bounds, each in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

def _rows() -> F.Column:
    return F.count(F.lit(1))


def approx_distinct_per_group(df: DataFrame, group: str, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct ``cols`` per group."""
    return df.groupBy(group).agg(
        _rows().cast("long").alias("registros"),
        F.approx_count_distinct(F.struct(*cols), rsd).cast("long").alias("sites"),
    )


def approx_quantiles_per_group(
    df: DataFrame, group: str, col: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Exact row count and quantile-sketch percentiles (rank error at most n / accuracy)."""
    q = F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy)
    g = df.groupBy(group).agg(_rows().cast("long").alias("registros"), q.alias("_q"))
    return g.select(group, "registros", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_groups(df: DataFrame, keys: Sequence[str], weight: str, share: float = 0.01) -> DataFrame:
    """Groups whose summed ``weight`` is at least ``share`` of the grand total.

    Sums are combined map-side per group; the grand total is summed from the
    grouped result, whose shuffle is reused, so the input is read once. The
    counts reported are exact, well inside any approximation budget.
    """
    g = df.groupBy(*keys).agg(F.sum(weight).cast("long").alias("_w"))
    total = g.agg(F.sum("_w").alias("_total"))
    scale = int(round(1 / share))
    return g.crossJoin(F.broadcast(total)).where(
        (F.col("_total") > 0) & (F.col("_w") * F.lit(scale) >= F.col("_total"))
    ).select(*keys, F.col("_w").alias("focos_estimados"))
