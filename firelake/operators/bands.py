"""Whole-degree latitude bands, on which observations and locations are joined."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firelake.functions.numeric import whole_degree_band


def with_band(df: DataFrame, col: str = "latitude", name: str = "faixa") -> DataFrame:
    """Add the whole-degree band of a stored latitude (half away from zero)."""
    return df.withColumn(name, whole_degree_band(col))
