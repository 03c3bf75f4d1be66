"""Streaming views of the current-weather lookup log.

The log is read as a stream of files in ascending ``logged_at``, so a line
logged long after its reply arrives late. Two stateful jobs run on it:

* current weather per site: each batch merges its lines with the table that the
  batch before it left, one row per site with the attempt of the latest
  (requested_at, resp_id), and writes it to a new folder; readers take the newest
  complete one, so they never see half a change. A batch repeated after a crash
  starts from the same table. The query deletes its own older folders but the
  last few, which readers may still have open. An attempt that arrives after a
  newer one never wins the max, so late lines cannot replace fresher readings;
* daily weather per site: each batch's successful readings are stored by the UTC
  day of the request. Repeated log lines are dropped when a day is summed up, so
  lines may arrive in any order and any delay and still count once, on their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from firelake.functions.replies import reply_columns
from firelake.functions.times import utc_date
from firelake.operators.lookups import parse_attempts
from firelake.schemas import RESPONSES_SCHEMA, SOURCE_FALLBACK, SOURCE_OK, WEATHER_MEASURES
from firelake.settings import new_run_id
from firelake.sources.copies import delete_copy, newest_copy

BATCH = "lote"
KEPT_TABLES = 5


def log_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(RESPONSES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)


def with_trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_current_weather_stream(
    spark: SparkSession, landing_dir: str, out_root: str, files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Maintain the table of each site's latest attempt."""
    attempt = ["requested_at", "resp_id", "http_status", "body", "error"]
    written: list[str] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lines = batch.select("site_pos", *attempt)
        before = newest_copy(session, f"{out_root}/current_sites", f"{batch_id:012d}")
        if before:
            lines = lines.unionByName(session.read.schema(lines.schema).parquet(before))
        latest = lines.groupBy("site_pos").agg(F.max(F.struct(*attempt)).alias("_a"))
        path = f"{out_root}/current_sites/{batch_id:012d}-{new_run_id()}"
        latest.select("site_pos", "_a.*").write.mode("errorifexists").parquet(path)
        written.append(path)
        while len(written) > KEPT_TABLES:
            delete_copy(session, written.pop(0))

    source = log_stream(spark, landing_dir, files_per_trigger)
    writer = source.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{out_root}/_checkpoint_current")
    return with_trigger(writer, available_now).start()


def current_weather(spark: SparkSession, sites: DataFrame, out_root: str) -> DataFrame:
    """The newest current-weather table, parsed; sites without an attempt so far fall back."""
    newest = newest_copy(spark, f"{out_root}/current_sites")
    latest = spark.read.parquet(newest) if newest else spark.createDataFrame([], RESPONSES_SCHEMA)
    joined = sites.join(latest.select("site_pos", *reply_columns("http_status", "body")), "site_pos", "left")
    return joined.select(
        "site_pos", "regiao", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), *WEATHER_MEASURES,
        F.coalesce(F.col("fonte"), F.lit(SOURCE_FALLBACK)).alias("fonte"),
    )


def start_daily_weather_stream(
    spark: SparkSession, landing_dir: str, out_root: str, files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Per batch, store the successful readings by request day."""

    def add(batch: DataFrame, batch_id: int) -> None:
        ok = parse_attempts(batch).where(F.col("fonte") == SOURCE_OK).dropDuplicates(["resp_id"])
        readings = ok.select("resp_id", "site_pos", *WEATHER_MEASURES, utc_date("requested_at").alias("dia"))
        readings.write.mode("overwrite").partitionBy("dia").parquet(f"{out_root}/daily_readings/{BATCH}={batch_id}")

    source = log_stream(spark, landing_dir, files_per_trigger)
    writer = source.writeStream.foreachBatch(add).option("checkpointLocation", f"{out_root}/_checkpoint_daily")
    return with_trigger(writer, available_now).start()


def daily_site_weather(spark: SparkSession, out_root: str) -> DataFrame:
    """Daily weather per site from the readings of all batches, each attempt counted once."""
    readings = spark.read.parquet(f"{out_root}/daily_readings").dropDuplicates(["dia", "resp_id"])
    return readings.groupBy("site_pos", "dia").agg(
        F.count(F.lit(1)).cast("long").alias("leituras"), F.avg("temperatura_c").alias("temp_media"),
        F.max("temperatura_c").alias("temp_max"), F.min("umidade_relativa").alias("umid_min"),
        F.sum("precipitacao_mm").alias("precip_total"),
    )
