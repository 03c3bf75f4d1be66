"""Alerts for critically dry air, kept current while weather lookups stream in.

A log line may arrive at any time after its reading and then extend, join, split or start
alerts. Spark's state store therefore holds the readings of each site and UTC day, and each
batch hands on only the days that it changed. These are reduced to runs of dry and other
readings, and replace the runs of the same days in a small table. Alerts are read from that
table, joined across midnight.

Each batch writes the table to a new folder and builds on the newest one of an earlier batch,
so a batch that is repeated after a crash changes nothing. The query deletes its own older
folders but the last few, which readers may still have open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from firelake.functions.times import utc_date
from firelake.operators.lookups import dry_readings
from firelake.operators.runs import dry_alerts, merge_runs
from firelake.settings import new_run_id
from firelake.sources.copies import delete_copy, newest_copy
from firelake.streaming.weather import KEPT_TABLES, log_stream, with_trigger

RUNS_SCHEMA = (
    "site_pos bigint, dia date, inicio timestamp, resp_id bigint, seco boolean, leituras bigint, umid_min double, temp_max double")


def start_dry_air_stream(
    spark: SparkSession, landing_dir: str, out_root: str, files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Start or resume the query that keeps the runs of each site and day."""
    readings = dry_readings(log_stream(spark, landing_dir, files_per_trigger))
    kept = [c for c in readings.columns if c != "site_pos"]
    days = readings.groupBy("site_pos", utc_date("inicio").alias("dia")).agg(F.collect_set(F.struct(*kept)).alias("_readings"))
    written: list[str] = []

    def replace_days(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        new = merge_runs(changed.select("site_pos", "dia", F.inline("_readings")), "site_pos", "dia")
        before = newest_copy(session, f"{out_root}/dry_runs", f"{batch_id:012d}")
        if before:
            others = session.read.parquet(before).join(changed.select("site_pos", "dia"), ["site_pos", "dia"], "left_anti")
            new = new.unionByName(others)
        path = f"{out_root}/dry_runs/{batch_id:012d}-{new_run_id()}"
        new.write.mode("errorifexists").parquet(path)
        written.append(path)
        while len(written) > KEPT_TABLES:
            delete_copy(session, written.pop(0))

    writer = days.writeStream.outputMode("update").foreachBatch(replace_days).option(
        "checkpointLocation", f"{out_root}/_checkpoint_dry_air")
    return with_trigger(writer, available_now).start()


def dry_air_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """All alerts as of the last finished batch."""
    newest = newest_copy(spark, f"{out_root}/dry_runs")
    return dry_alerts(spark.read.parquet(newest) if newest else spark.createDataFrame([], RUNS_SCHEMA))
