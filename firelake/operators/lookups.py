"""Current-weather lookups: parsing attempts and picking each site's current one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from firelake.functions.replies import reply_columns
from firelake.schemas import SOURCE_FALLBACK, SOURCE_OK, WEATHER_MEASURES


def failure_text() -> Column:
    """Why an attempt with ``fonte``, ``http_status`` and ``error`` fell back; NULL if it didn't."""
    reason = F.coalesce(
        F.col("error"),
        F.when(F.col("http_status").isNull(), F.lit("no reply")),
        F.concat(F.lit("unusable reply, HTTP "), F.col("http_status").cast("string")),
    )
    return F.when(F.col("fonte") == SOURCE_FALLBACK, reason)


def parse_attempts(attempts: DataFrame) -> DataFrame:
    """Each attempt with its four measures, ``fonte`` and the failure text of a fallback."""
    parsed = attempts.select(
        "resp_id", "site_pos", "requested_at", *reply_columns("http_status", "body"),
        "http_status", "error",
    )
    return parsed.withColumn("falha", failure_text()).drop("http_status", "error")


def dry_readings(attempts: DataFrame, below: float = 30.0) -> DataFrame:
    """Successful readings with a humidity, each as a run of one reading; ``seco`` if it is under ``below``."""
    read = parse_attempts(attempts).where((F.col("fonte") == SOURCE_OK) & F.col("umidade_relativa").isNotNull())
    return read.select(
        "site_pos", F.col("requested_at").alias("inicio"), "resp_id", (F.col("umidade_relativa") < below).alias("seco"),
        F.lit(1).cast("long").alias("leituras"), F.col("umidade_relativa").alias("umid_min"), F.col("temperatura_c").alias("temp_max"))


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """Per site, its attempt with the latest ``requested_at``, ties to the larger ``resp_id``.

    A grouped max over a struct: combined map-side, one row per site.
    """
    latest = F.max(F.struct("requested_at", "resp_id", "http_status", "body", "error")).alias("_a")
    return attempts.groupBy("site_pos").agg(latest).select(
        "site_pos", "_a.requested_at", "_a.resp_id", "_a.http_status", "_a.body", "_a.error"
    )


def current_weather(sites: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per site with its current measures; a site without attempts falls back."""
    parsed = parse_attempts(latest_attempts(attempts))
    joined = sites.join(parsed.drop("requested_at", "resp_id"), "site_pos", "left")
    return joined.select(
        "site_pos", "regiao", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        *[F.col(m) for m in WEATHER_MEASURES],
        F.coalesce(F.col("fonte"), F.lit(SOURCE_FALLBACK)).alias("fonte"),
        F.coalesce(F.col("falha"), F.when(F.col("fonte").isNull(), F.lit("no attempt"))).alias("falha"),
    )
