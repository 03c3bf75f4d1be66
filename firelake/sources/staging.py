"""Staging copies between pipeline steps: headed CSV, JSON records and Parquet.

Each writer replaces the previous copy at its path. CSV keeps outer whitespace
of text and is read back by header name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, functions as F, types as T

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_TS_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Fields of a delivered CSV file that stand for a missing value, quoted or not.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def write_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Overwrite a folder of headed CSV files, keeping text exactly (quotes, padding, newlines).

    Quoted line breaks keep a reader from splitting a file, so ``rows_per_file`` bounds its tasks.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", rows_per_file)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", _TS_FORMAT)
        .option("timestampNTZFormat", _TS_NTZ_FORMAT)
        .option("escape", "\"")
        .csv(path)
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Reader of CSV files with quoted line breaks and padded text."""
    return (
        spark.read.option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", "\"")
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a staging copy in headed CSV, bind columns by header name and cast to ``schema``.

    Fields are read as text first, so a numeric column holding a missing token
    is not misread; missing tokens and blanks become NULL for non-text columns,
    and an empty text field becomes NULL, as the source's own round trip does.
    """
    raw = csv_reader(spark).option("header", True).option("enforceSchema", False).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns: {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            cols.append(F.nullif(c, F.lit("")).alias(f.name))
            continue
        c = F.when(~c.isin(MISSING_TOKENS), c)
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.to_timestamp(c, _TS_FORMAT).alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.to_timestamp_ntz(c, F.lit(_TS_NTZ_FORMAT)).alias(f.name))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            cols.append(c.cast("double").cast(f.dataType).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite a folder of JSON records, writing NULL fields explicitly."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("timestampFormat", _TS_FORMAT)
        .option("timestampNTZFormat", _TS_NTZ_FORMAT)
        .json(path)
    )


def read_json(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read JSON records with a fixed schema (one record per line, or one array)."""
    return (
        spark.read.schema(schema)
        .option("multiLine", multi_line)
        .option("timestampFormat", _TS_FORMAT)
        .option("timestampNTZFormat", _TS_NTZ_FORMAT)
        .json(path)
        .select(*schema.fieldNames())
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet staging copy."""
    df.write.mode("overwrite").parquet(path, compression="zstd")
