"""Session settings and the folders a job writes to.

Jobs never invent machine-local folders. Published tables and staging copies go
under the workspace folder, taken from ``spark.firelake.workspace`` or else from
``spark.sql.warehouse.dir``. Streaming checkpoints go under the shared folder
named by ``spark.checkpoint.dir``, falling back to the workspace when unset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.functions import broadcast

WORKSPACE_CONF = "spark.firelake.workspace"
BROADCAST_ROWS = 5_000_000


def build_session(master: str | None = None, app_name: str = "firelake", **conf: str) -> SparkSession:
    """Session with the settings the jobs are tuned for (AQE, UTC, ANSI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def workspace(spark: SparkSession) -> str:
    """Root folder for staging copies and published tables."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = _strip_slash(spark.conf.get("spark.sql.warehouse.dir")) + "/firelake"
    return _strip_slash(root)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for streaming checkpoints and lineage cuts."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = workspace(spark) + "/_checkpoints"
    return _strip_slash(root)


def new_run_id() -> str:
    """Sortable, unique identifier for one refresh run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def written_folders() -> Iterator[list[str]]:
    """Collect the folders that jobs write meanwhile in this thread, in the order of writing."""
    folders: list[str] = []
    token = _written.set(folders)
    try:
        yield folders
    finally:
        _written.reset(token)


def new_folder(path: str) -> str:
    """Note that ``path`` is about to be written for the first time, and return it."""
    if (folders := _written.get()) is not None:
        folders.append(path)
    return path


def append_entry(rows, log: str) -> None:
    """Add rows to a log as a folder of their own, so that writers never touch each other's files."""
    rows.coalesce(1).write.mode("errorifexists").parquet(new_folder(f"{log}/entry={new_run_id()}"))


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts lineage (a lost executor does not recompute earlier stages) and lets
    several consumers of one intermediate result scan it, with column pruning,
    instead of recomputing it.
    """
    spark = df.sparkSession
    path = new_folder(f"{checkpoint_root(spark)}/{name}-{new_run_id()}")
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return spark.read.parquet(path)


def lookup(table):
    """``table``, stored and of a few numbers a row, to be joined without a shuffle of the other side.

    It is broadcast up to ``BROADCAST_ROWS`` rows, which take about 200 MB; beyond, Spark chooses the join.
    """
    return broadcast(table) if table.count() <= BROADCAST_ROWS else table
