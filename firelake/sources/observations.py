"""Delivered fire-observation files and the monitoring-site and weather-log tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from firelake.functions.numeric import nan_to_null
from firelake.schemas import DATA_COLUMNS, FLOAT_COLUMNS, RAW_COLUMNS, RAW_SCHEMA, RESPONSES_SCHEMA, SITES_SCHEMA
from firelake.settings import materialize
from firelake.sources.staging import MISSING_TOKENS, csv_reader

OBSERVATIONS = "fire_observations"
SITES = "monitoring_sites"
RESPONSES = "weather_responses"


def table_path(base_dir: str, name: str) -> str:
    """Location of one delivered table inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def missing_tokens_to_null(df: DataFrame) -> DataFrame:
    """NaN in a float column stands for a missing token; make it NULL."""
    return df.select(
        *[nan_to_null(c).alias(c) if c in FLOAT_COLUMNS else F.col(c) for c in df.columns]
    )


def read_raw_observations(spark: SparkSession, path: str) -> DataFrame:
    """Observation lines as delivered, bound by column name to the raw schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Observation lines with missing tokens as NULL; nothing dropped or reordered."""
    return missing_tokens_to_null(read_raw_observations(spark, path))


def _places(header: Column) -> Column:
    """Place of each data column in a file's header, from 0; fails if one is missing."""
    missing = F.concat(F.lit("CSV header lacks columns in "), F.col("src_file"), F.lit(": "), F.array_join(F.array_except(F.lit(DATA_COLUMNS), header), ", "))
    places = F.array(*[F.array_position(header, c) - 1 for c in DATA_COLUMNS])
    return F.when(F.array_min(places) < 0, F.raise_error(missing)).otherwise(places)


def read_delivered_csv(spark: SparkSession, path: str, by_name: bool = False) -> DataFrame:
    """Observation lines from headed CSV files that hold the 13 data columns, each file in its own order.

    ``src_pos`` numbers all lines from 1: files by modification time and path, or ``by_name`` by path
    alone, and lines as they stand in their file. ``MISSING_TOKENS`` become NULL, in text too. A
    file is read by one task, so its lines have consecutive ids there. The files are parsed
    once; one row per file then places their lines and columns.
    """
    fields = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(DATA_COLUMNS))])
    lines = materialize(csv_reader(spark).schema(fields).csv(path).select(
        F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.file_modification_time").alias("ingested_at"),
        F.monotonically_increasing_id().alias("line"), F.array(*fields.names).alias("fields")), "csv_lines")
    files = lines.groupBy("src_file", "ingested_at").agg(F.min("line").alias("line"), F.count("*").alias("n"))
    order = ["src_file"] if by_name else ["ingested_at", "src_file"]
    earlier = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("offset", F.coalesce(F.sum(F.col("n") - 1).over(earlier), F.lit(0)) - F.col("line"))
    headers = lines.select("src_file", "line", "fields").join(F.broadcast(files), ["src_file", "line"]).select(
        "src_file", F.col("line").alias("first"), "offset", _places(F.col("fields")).alias("places"))
    data = lines.join(F.broadcast(materialize(headers, "csv_headers")), "src_file").where(F.col("line") > F.col("first")).withColumn("src_pos", F.col("line") + F.col("offset"))
    values = [F.get("fields", F.col("places")[i]) for i in range(len(DATA_COLUMNS))]
    columns = [F.when(~v.isin(MISSING_TOKENS), v).cast(RAW_SCHEMA[c].dataType).alias(c) for c, v in zip(DATA_COLUMNS, values)]
    return data.select("src_pos", "src_file", "ingested_at", *columns)


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """Ordered monitoring sites that drive the current-weather lookup."""
    return spark.read.schema(SITES_SCHEMA).parquet(path).select(*SITES_SCHEMA.fieldNames())


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Raw log of current-weather lookup attempts, repeated log lines included."""
    return spark.read.schema(RESPONSES_SCHEMA).parquet(path).select(*RESPONSES_SCHEMA.fieldNames())


def attempts(responses: DataFrame) -> DataFrame:
    """One row per lookup attempt: identical repeated log lines count once.

    Rows equal in ``resp_id`` are copies, so any one of them stands for the
    attempt; the greatest row is picked deterministically in a partial
    aggregate, which collapses copies before the shuffle.
    """
    others = [c for c in responses.columns if c != "resp_id"]
    picked = F.max(F.struct(*others)).alias("a")
    return responses.groupBy("resp_id").agg(picked).select("resp_id", *[f"a.{c}" for c in others])
