"""Value counts and shares of a grand total, computed from grouped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from firelake.functions.numeric import percent


def value_counts(df: DataFrame, col: str, name: str = "linhas") -> DataFrame:
    """Frequency of each non-NULL value, largest first, ties by value."""
    return (
        df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("long").alias(name))
        .orderBy(F.desc(name), F.asc(col))
    )


def share_of_total(grouped: DataFrame, count_col: str, name: str = "percentual", scale: int = 1) -> DataFrame:
    """Each group's ``count_col`` as a percentage of the grand total.

    The total is a window over the grouped rows, so the input is read once.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.select("*", percent(F.col(count_col), total, scale).alias(name))
