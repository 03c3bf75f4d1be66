"""Jobs that write: staging round trips, the two-table refresh and the JDBC load.

Each takes a session and a folder of delivered Parquet tables, writes under the
workspace folder (``firelake.settings.workspace``) and returns what it read
back, so a caller sees exactly what was stored.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from firelake.functions.replies import reply_columns
from firelake.functions.times import utc_date
from firelake.functions.urls import request_url
from firelake.operators.lookups import failure_text
from firelake.plans import jobs, published_reports
from firelake.plans.refresh import RefreshResult, audit_frame, refresh
from firelake.plans.withdraw import withdraw_files
from firelake.plans.curate import curate_observations as curate_observations_plan, rejected, risk_histogram
from firelake.schemas import (
    CURATED_SCHEMA, CURATED_WEATHER_SCHEMA, DEFAULT_FORECAST_URL, FACT_TABLE, FACT_TYPES, RAW_SCHEMA, WEATHER_TABLE,
)
from firelake.settings import append_entry, materialize, new_run_id, workspace
from firelake.sources import staging
from firelake.sources.jdbc import (
    column_types, embedded_derby_url, jdbc_bulk_write, jdbc_query, jdbc_scan, lowercase_columns,
)
from firelake.sources.named_tables import configured_database, declared_columns, recreate_tables, tables_of_one_run
from firelake.sources.observations import read_delivered_csv
from firelake.sources.published import RunStore
from firelake.sources.weather_api import Fetch, http_lookup, urlopen_fetch

log = logging.getLogger(__name__)
_DATABASE_SQL = Path(__file__).with_name("database_sql")


def _staging(spark: SparkSession, name: str) -> str:
    """A new folder for this run's copy; earlier copies stay readable for whoever reads them.

    Run ids sort by time and complete copies hold a ``_SUCCESS`` file, which marks the newest one.
    """
    return f"{workspace(spark)}/staging/{name}/{new_run_id()}"


_AUDIT_SCHEMA = "job string, stage string, rows bigint, recorded_at timestamp"


def record_counts(spark: SparkSession, job: str, counts: dict[str, int]) -> None:
    """Append (job, stage, rows) lines to the workspace's audit table and the log."""
    now = datetime.now(timezone.utc)
    rows = [(job, stage, int(n), now) for stage, n in counts.items()]
    append_entry(spark.createDataFrame(rows, _AUDIT_SCHEMA), f"{workspace(spark)}/_audit_log")
    log.info("%s: %s", job, counts)


def extract_observation_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage an exact raw copy (missing tokens as NULL) and return it as stored.

    Row counts come from the written copy's Parquet footers, not a new pass.
    """
    path = _staging(spark, "raw_observations")
    staging.write_parquet(jobs.raw_observations(spark, base_dir), path)
    staged = spark.read.schema(RAW_SCHEMA).parquet(path)
    record_counts(spark, "extract_observation_files", {"extracted": staged.count()})
    return staged


def curate_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curate, write the curated staging copy, record counts and the risk histogram."""
    raw = jobs.raw_observations(spark, base_dir)
    path = _staging(spark, "curated_observations")
    staging.write_parquet(curate_observations_plan(raw), path)
    curated = spark.read.schema(CURATED_SCHEMA).parquet(path)
    counts = {"before_cleaning": raw.count(), "after_cleaning": curated.count()}
    counts.update({f"risk:{r.risco_classe}": r.linhas for r in risk_histogram(curated).collect()})
    record_counts(spark, "curate_observations", counts)
    return curated


def rejected_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantine table next to the curated staging copy and return it."""
    path = _staging(spark, "rejected_observations")
    staging.write_parquet(rejected(jobs.raw_observations(spark, base_dir)), path)
    return spark.read.parquet(path).select("src_pos", "src_file", "motivo", "duplicado_de")


def extract_current_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the raw weather staging copy (with each fallback's failure text) and return it."""
    path = _staging(spark, "raw_weather")
    staging.write_parquet(jobs.extracted_weather(spark, base_dir), path)
    current = spark.read.parquet(path)
    record_counts(spark, "extract_current_weather", {"weather_sites": current.count()})
    return current.drop("falha")


def parse_weather_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage every parsed attempt with the failure text of each fallback, and return the measures."""
    path = _staging(spark, "parsed_responses")
    staging.write_parquet(jobs.parsed_responses(spark, base_dir), path)
    return spark.read.parquet(path).drop("falha")


def curate_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the curated weather staging copy and return it."""
    path = _staging(spark, "curated_weather")
    staging.write_parquet(jobs.curated_weather(spark, base_dir), path)
    return spark.read.schema(CURATED_WEATHER_SCHEMA).parquet(path)


def csv_staging_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the extracted rows as headed CSV and read them back by header name."""
    path = _staging(spark, "raw_observations_csv")
    staging.write_csv(jobs.raw_observations(spark, base_dir), path)
    return staging.read_csv(spark, path, RAW_SCHEMA)


def json_staging_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the curated weather rows as JSON records with explicit NULLs and read them back."""
    path = _staging(spark, "curated_weather_json")
    staging.write_json(jobs.curated_weather(spark, base_dir), path)
    return staging.read_json(spark, path, CURATED_WEATHER_SCHEMA)


def _refresh(spark: SparkSession, base_dir: str, **kwargs) -> tuple[RunStore, RefreshResult]:
    root = workspace(spark)
    result = refresh(spark, base_dir, root, database=configured_database(spark), **kwargs)
    log.info("refresh %s published: %s", result.run_id, result.counts)
    return RunStore(spark, root), result


def load_foco_queimada(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh both tables under one commit and return the published foco_queimada."""
    store, result = _refresh(spark, base_dir, run_reports=False)
    return store.read(FACT_TABLE, result.run_id)


def load_clima_atual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh both tables under one commit and return the published clima_atual."""
    store, result = _refresh(spark, base_dir, run_reports=False)
    return store.read(WEATHER_TABLE, result.run_id)


def refresh_and_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract, curate, load both tables, run the seven reports; return the stage audit."""
    _, result = _refresh(spark, base_dir, run_reports=True)
    record_counts(spark, "refresh_and_report", result.counts)
    return audit_frame(spark, result.counts)


def refresh_from_csv(spark: SparkSession, files: str, base_dir: str) -> DataFrame:
    """Refresh from the CSV files at ``files``, ordered by name, and return the published foco_queimada.

    Sites and weather lookups come from the tables in ``base_dir``.
    """
    store, result = _refresh(spark, base_dir, run_reports=False, observations=read_delivered_csv(spark, files, by_name=True))
    return store.read(FACT_TABLE, result.run_id)


def refresh_with_live_weather(spark: SparkSession, base_dir: str, fetch: Fetch = urlopen_fetch, concurrency: int = 8) -> DataFrame:
    """Refresh with current weather requested now, run the seven reports, and return the published clima_atual.

    Every site is requested once. The replies are written, each fallback with its failure text,
    before anything reads them, so reading the result sends no request. Bad and missing replies
    leave their site without measures.
    """
    sites = jobs.sites(spark, base_dir).withColumn("resp_id", F.col("site_pos"))
    requests = sites.select("resp_id", "site_pos", request_url(DEFAULT_FORECAST_URL, "lat", "lon").alias("url"))
    replies = http_lookup(requests, fetch=fetch, concurrency=concurrency)
    path = _staging(spark, "weather_replies")
    staging.write_parquet(replies.withColumn("fonte", reply_columns()[-1]).withColumn("falha", failure_text()), path)
    store, result = _refresh(spark, base_dir, run_reports=True, lookups=spark.read.parquet(path))
    return store.read(WEATHER_TABLE, result.run_id)


def withdraw_observation_files(spark: SparkSession, base_dir: str, month: str = "2026-06") -> DataFrame:
    """Withdraw the files that began to arrive in ``month`` (UTC), and report every published line that this changes."""
    raw = jobs.raw_observations(spark, base_dir)
    arrivals = raw.groupBy("src_file").agg(F.min("ingested_at").alias("first"))
    wrong = arrivals.where(F.date_format(utc_date("first"), "yyyy-MM") == month).select("src_file")
    return withdraw_files(spark, base_dir, raw, wrong, workspace(spark), configured_database(spark))


def report_published_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh, then run the seven reports on the tables named foco_queimada and clima_atual; one row per cell."""
    _refresh(spark, base_dir, run_reports=False)
    return published_reports.all_cells(*tables_of_one_run(spark, configured_database(spark)))


def recreate_target_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop and create both published tables, and refresh them from the delivered tables.

    Returns each declared column with its type, whether it is the key, and how many rows and how
    many missing values it had right after the creation and has after the refresh.
    """
    database = configured_database(spark)
    recreate_tables(spark, database, f"{workspace(spark)}/tables/{new_run_id()}")
    created = {t: spark.table(f"`{database}`.`{t}`").count() for t in (FACT_TABLE, WEATHER_TABLE)}
    _refresh(spark, base_dir, run_reports=False)
    filled = []
    for name, table in zip(created, tables_of_one_run(spark, database)):
        counts = table.agg(F.count("*").alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns])
        columns = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("nulos")) for c in table.columns])
        filled.append(counts.select(F.lit(name).alias("tabela"), F.lit(created[name]).alias("linhas_criada"), F.col("rows").alias("linhas"), F.inline(columns)))
    return declared_columns(spark, database).join(filled[0].unionAll(filled[1]), ["tabela", "coluna"])


def resume_after_failed_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """A refresh that stops before its commit is never served; the rerun completes it.

    Runs a complete refresh, then one that stops after writing its tables but
    before committing, checks that readers still get the first run, then reruns.
    Returns one row per step with the run served afterwards and its row counts.
    """
    store, first = _refresh(spark, base_dir, run_reports=False)
    steps = [("complete", first.run_id)]
    try:
        _refresh(spark, base_dir, run_reports=False, fail_before_commit=True)
    except RuntimeError:
        steps.append(("stopped_before_commit", store.latest_run()))
    _, rerun = _refresh(spark, base_dir, run_reports=False)
    steps.append(("rerun", rerun.run_id))
    out = []
    for step, served in steps:
        facts = store.read(FACT_TABLE, served).count()
        weather = store.read(WEATHER_TABLE, served).count()
        out.append((step, served, served == first.run_id if step != "rerun" else served == rerun.run_id, facts, weather))
    return spark.createDataFrame(
        out, "etapa string, run_servido string, esperado boolean, linhas_foco_queimada bigint, linhas_clima_atual bigint"
    )


def _jdbc_load(spark: SparkSession, base_dir: str) -> tuple[str, str]:
    url = embedded_derby_url("firelake_" + new_run_id().replace("-", "_"))
    facts = materialize(jobs.loaded_facts(spark, base_dir), "jdbc-load")
    jdbc_bulk_write(facts, url, FACT_TABLE, table_types=column_types(FACT_TYPES))
    return url, FACT_TABLE


def jdbc_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bulk-write the loaded facts to an embedded database and read them back in key ranges."""
    url, table = _jdbc_load(spark, base_dir)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    back = lowercase_columns(jdbc_scan(spark, url, table, "foco_id", parts))
    return materialize(back.select(*[f for f, _ in FACT_TYPES]), "jdbc-read")


def jdbc_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly fire-rate report computed inside the database holding the fact table."""
    url, _ = _jdbc_load(spark, base_dir)
    sql = (_DATABASE_SQL / "monthly_fire_rate.sql").read_text()
    back = lowercase_columns(jdbc_query(spark, url, sql))
    return back.select(
        F.col("mes").cast("int"), F.col("total_observacoes").cast("long"), F.col("total_focos").cast("long"),
        F.col("taxa_foco_pct").cast("double"),
    )
