"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelake.settings import materialize


def _edges(df: DataFrame) -> DataFrame:
    return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """Columns node and root for every node of ``edges`` (a, b); root is the lowest node of its component.

    Alternates two steps until nothing changes: tie each node's higher neighbours to its
    lowest neighbour, then tie its lower neighbours to the lowest. Both only reduce and join
    edges, so no component is gathered in one place.
    """
    current = materialize(_edges(edges), "edges")
    state = None
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")).withColumnRenamed("a", "at")
        raised = _edges(both.where("b > a").join(least, F.col("a") == F.col("at")).select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = raised.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "at")
        tied = raised.join(lowest, F.col("a") == F.col("at"))
        current = materialize(_edges(tied.select(F.col("b").alias("a"), F.col("low").alias("b")).union(tied.select("a", F.col("low").alias("b")))), "edges")
        before, state = state, current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(current.select("b", "b").distinct())
