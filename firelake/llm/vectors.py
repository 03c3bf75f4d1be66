"""Columns of vectors: which can be used, and how tasks read them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column | str) -> Column:
    """True for a vector whose entries are all present and finite; null for a null vector."""
    return F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def scaled(vector: Column | str, factor: int, shift: int = 0) -> Column:
    """Whole numbers floor(factor * entry) + shift for each entry."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * factor) + shift)


def of_common_length(df: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has the most frequent length above zero, of equally frequent ones the largest."""
    sizes = df.groupBy(F.size(column).alias("size")).count().where("size > 0")
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return df.where(F.size(column) == (common["size"] if common else 0))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
