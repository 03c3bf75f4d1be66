"""Runs of successive readings in the same state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

ORDER = ["inicio", "resp_id"]


def merge_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Join successive runs of a key that have the same ``seco``.

    Runs have the columns ``resp_id`` and ``inicio`` of their first reading, ``seco``, ``leituras``,
    ``umid_min`` and ``temp_max``. A reading is a run of one. Because runs merge again, each day
    can be reduced by itself and the days then joined.
    """
    order = Window.partitionBy(*keys).orderBy(*ORDER)
    turns = runs.withColumn("_turn", F.when(F.col("seco") == F.lag("seco").over(order), 0).otherwise(1))
    numbered = turns.withColumn("_run", F.sum("_turn").over(order))
    merged = numbered.groupBy(*keys, "_run", "seco").agg(
        F.min(F.struct(*ORDER)).alias("_first"), F.sum("leituras").alias("leituras"),
        F.min("umid_min").alias("umid_min"), F.max("temp_max").alias("temp_max"))
    return merged.select(*keys, "_first.*", "seco", "leituras", "umid_min", "temp_max")


def dry_alerts(runs: DataFrame) -> DataFrame:
    """One row per longest dry run of a site; ``fim`` is when its next reading ended it, or null."""
    merged = merge_runs(runs, "site_pos")
    ended = merged.withColumn("fim", F.lead("inicio").over(Window.partitionBy("site_pos").orderBy(*ORDER)))
    return ended.where("seco").select("resp_id", "site_pos", "inicio", "fim", "leituras", "umid_min", "temp_max")
