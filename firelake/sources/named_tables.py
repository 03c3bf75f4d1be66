"""The published tables under their SQL names.

``foco_queimada`` and ``clima_atual`` are external tables in the session's catalog. Each holds the
declared column types, its key as the table property ``firelake.key``, and a location: the
folder of one committed run. A new refresh changes the locations, so a name always shows a
complete table, and a query that has begun goes on reading the run it began with. Dropping a name
deletes no files.

On a cluster, other applications see the names if the catalog is a shared one (a Hive metastore).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from firelake.schemas import FACT_TABLE, WEATHER_TABLE
from firelake.sources.published import TABLE_KEYS, TABLE_TYPES, RunStore, spark_type

DATABASE_CONF = "spark.firelake.database"
KEY_PROPERTY = "firelake.key"
TABLES = (FACT_TABLE, WEATHER_TABLE)


class NotOurTable(RuntimeError):
    """A table of this name exists, but it wasn't made by this library."""


def configured_database(spark: SparkSession) -> str:
    """Database that holds the names: ``spark.firelake.database``, or else ``default``."""
    return spark.conf.get(DATABASE_CONF, "default")


def _name(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def _quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _location(spark: SparkSession, database: str, table: str) -> str | None:
    """Folder that the name stands for; None if there is no such table."""
    if not spark.catalog.tableExists(f"{database}.{table}"):
        return None
    details = dict(spark.sql(f"DESCRIBE TABLE EXTENDED {_name(database, table)}").select("col_name", "data_type").collect())
    if details.get("Type") != "EXTERNAL" or KEY_PROPERTY not in details.get("Table Properties", ""):
        raise NotOurTable(f"{database}.{table}")
    return details["Location"]


def _create(spark: SparkSession, database: str, table: str, folder: str) -> None:
    columns = ", ".join(f"`{name}` {typ if typ.startswith('varchar') else spark_type(typ)}" for name, typ in TABLE_TYPES[table])
    spark.sql(
        f"CREATE TABLE {_name(database, table)} ({columns}) USING parquet "
        f"LOCATION {_quoted(folder)} TBLPROPERTIES ('{KEY_PROPERTY}' = '{TABLE_KEYS[table]}')")


def recreate_tables(spark: SparkSession, database: str, folder: str) -> None:
    """Drop both tables if they exist and create them empty, in new folders below ``folder``.

    Runs published before keep their files; the next refresh fills the tables again. Every error
    is raised, except that a table to drop may be missing. A table that this library didn't make
    is never dropped.
    """
    for table in TABLES:
        _location(spark, database, table)
        spark.sql(f"DROP TABLE IF EXISTS {_name(database, table)}")
        _create(spark, database, table, f"{folder}/{table}")


def follow_newest_run(store: RunStore, database: str) -> str:
    """Let both names stand for the newest committed full refresh, and return its id.

    A table's name has one folder, so it can't show what an incremental refresh has put together.
    Refreshes may end at the same time. Each looks at the commit log again after the change, so
    the last one to end leaves the newest run behind.
    """
    spark, run = store.spark, None
    while run != (newest := store.latest_run(in_one_folder=True)):
        run = newest
        for table in TABLES:
            folder = store.table_path(run, table)
            if _location(spark, database, table) is None:
                _create(spark, database, table, folder)
            else:
                spark.sql(f"ALTER TABLE {_name(database, table)} SET LOCATION {_quoted(folder)}")
                spark.catalog.refreshTable(f"{database}.{table}")
    return run


def _runs(spark: SparkSession, database: str) -> set[str]:
    return {str(_location(spark, database, table)).rsplit("/", 2)[-2] for table in TABLES}


def tables_of_one_run(spark: SparkSession, database: str) -> tuple[DataFrame, DataFrame]:
    """Both tables by name, as one refresh left them, whatever is published later."""
    while True:
        before = _runs(spark, database)
        found = spark.table(_name(database, FACT_TABLE)), spark.table(_name(database, WEATHER_TABLE))
        if len(before) == 1 and before == _runs(spark, database):
            return found


def declared_columns(spark: SparkSession, database: str) -> DataFrame:
    """Columns tabela, coluna, tipo and chave (part of the key) of both tables, as the catalog has them."""
    rows = []
    for table in TABLES:
        described = spark.sql(f"DESCRIBE TABLE {_name(database, table)}").collect()
        key = spark.sql(f"SHOW TBLPROPERTIES {_name(database, table)} ('{KEY_PROPERTY}')").first()["value"]
        rows += [(table, c["col_name"], c["data_type"], c["col_name"] == key) for c in described]
    return spark.createDataFrame(rows, "tabela string, coluna string, tipo string, chave boolean")
