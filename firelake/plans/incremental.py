"""Incremental refresh: merge newly delivered observation files into the published tables.

A full refresh (``plans.refresh``) stores its deduplicated, complete rows. An incremental refresh
adds a part with the new ones and publishes foco_queimada as a list of folders:

1. new lines that repeat a line of an earlier part are dropped; stored rows whose hash no new line
   has are passed over, the others compared. Keys go on where the last part ended;
2. each part stores how often each value occurs in the imputed columns. These counts add up, so
   new medians need no pass over the rows;
3. rows that miss nothing never change, and their folder is written once for each part;
4. the few rows that miss a value are kept apart. They are imputed and written anew if a median
   has changed, and else taken from the last run;
5. the commit lists the folders, and makes tables and part visible together.

The first incremental refresh after a full one splits its rows that way. A run that fails before
step 5 leaves folders that no later run reads. ``data_carga`` tells when a row was last written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from firelake.operators.cleaning import impute_with, median_of_counts, value_counts_long
from firelake.operators.keys import assign_keys_to_stored
from firelake.operators.dedup import line_digest
from firelake.plans.curate import classify, complete, typed
from firelake.plans.load import conform_facts, conform_weather, fact_constraints, weather_constraints
from firelake.plans.refresh import RefreshRejected, RefreshResult, _check_zero
from firelake.schemas import CURATED_SCHEMA, DATA_COLUMNS, FACT_TABLE, IMPUTED_COLUMNS, WEATHER_TABLE
from firelake.settings import lookup, materialize, new_folder, new_run_id
from firelake.sources.copies import newest_copy
from firelake.sources.published import STATE_APPEND, STATE_FULL, RunStore, state_path


def _null_safe(left: DataFrame, right: DataFrame):
    cond = None
    for k in DATA_COLUMNS:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


class _Parts:
    """Stored parts of the newest full refresh and the appends after it.

    Every part has a folder for each of its tables, with one subfolder per attempt; the newest
    complete one counts, so an attempt that broke off is made again.
    """

    def __init__(self, store: RunStore):
        self.store, self.spark = store, store.spark
        self.runs = _state_runs(store)

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(*[state_path(self.store.root, r) for r in self.runs])

    def stored(self, kind: str, run: str) -> str | None:
        return newest_copy(self.spark, f"{self.store.root}/parts/{run}/{kind}")

    def write(self, kind: str, run: str, rows: DataFrame) -> str:
        path = new_folder(f"{self.store.root}/parts/{run}/{kind}/{new_run_id()}")
        rows.write.mode("errorifexists").parquet(path)
        return path

    def read(self, kind: str) -> DataFrame:
        return self.spark.read.parquet(*[self.stored(kind, r) for r in self.runs])

    def split(self, run: str, keys_before: int, load_time: datetime | None) -> None:
        """Write a part's value counts, its finished rows and its rows with missing values, unless stored."""
        if self.stored("finished", run):
            return
        rows = typed(self.spark.read.parquet(state_path(self.store.root, run)))
        keyed = materialize(assign_keys_to_stored(rows, "foco_id", "src_pos").withColumn("foco_id", F.col("foco_id") + keys_before), "keyed-observations")
        _check_zero(fact_constraints(_curated(keyed)), FACT_TABLE)
        self.write("value_counts", run, value_counts_long(keyed, IMPUTED_COLUMNS))
        whole = F.forall(F.array(*[F.col(c).isNotNull() for c in IMPUTED_COLUMNS]), lambda present: present)
        self.write("missing", run, keyed.where(~whole))
        self.write("finished", run, conform_facts(_curated(keyed.where(whole)), load_time))


def _curated(keyed: DataFrame) -> DataFrame:
    return classify(keyed).select(*CURATED_SCHEMA.fieldNames())


def _filled_rows(parts: _Parts, run_id: str, load_time: datetime | None) -> str:
    """Folder of all rows with imputed values; a new one only if a median or the rows have changed."""
    counts = parts.read("value_counts").groupBy("coluna", "v").agg(F.sum("cnt").alias("cnt"))
    medians = median_of_counts(materialize(counts, "value_counts")).select("coluna", "mediana", "preenchidos")
    now = {(r["coluna"], r["mediana"], r["preenchidos"]) for r in medians.collect()}  # one row per column
    for earlier in reversed(parts.runs[:-1]):
        used = parts.stored("medians", earlier)
        if used:
            if now == {tuple(r) for r in parts.spark.read.parquet(used).collect()}:
                parts.write("medians", run_id, medians)
                folder = next(f for f in parts.store.folders(earlier, FACT_TABLE) if "/imputed/" in f)
                return folder
            break
    rows = impute_with(parts.read("missing"), medians)
    path = parts.write("imputed", run_id, conform_facts(_curated(rows), load_time))
    parts.write("medians", run_id, medians)
    return path


def incremental_refresh(
    spark: SparkSession,
    new_lines: DataFrame,
    current_weather_rows: DataFrame,
    root: str,
    load_time: datetime | None = None,
) -> RefreshResult:
    """Merge ``new_lines`` (raw lines, missing tokens as NULL) and publish a new run."""
    store = RunStore(spark, root)
    parts = _Parts(store)
    state, run_id = parts.rows(), new_run_id()

    candidates = materialize(complete(new_lines), "new-lines").alias("_n")
    digest = line_digest()[0]
    known = state.select(*DATA_COLUMNS, digest).join(lookup(candidates.select(digest)), "_h1", "left_semi").drop("_h1").alias("_s")
    fresh = candidates.join(known, _null_safe(candidates, known), "left_anti").select(*state.columns)
    fresh.write.mode("errorifexists").parquet(new_folder(state_path(root, run_id)))
    first = spark.read.schema(state.schema).parquet(state_path(root, run_id)).agg(F.min("src_pos").alias("lo")).first()["lo"]
    if first is not None and first <= (state.agg(F.max("src_pos").alias("hi")).first()["hi"] or 0):
        raise RefreshRejected("new lines must come after every line already published")
    _check_zero(weather_constraints(current_weather_rows), WEATHER_TABLE)

    parts.runs.append(run_id)
    total = added = 0
    for run in parts.runs:
        parts.split(run, total, load_time)
        added = spark.read.parquet(state_path(root, run)).count()
        total += added
    folders = [parts.stored("finished", run) for run in parts.runs] + [_filled_rows(parts, run_id, load_time)]
    store.write(run_id, WEATHER_TABLE, conform_weather(current_weather_rows, load_time))
    weather = store.read_run(run_id, WEATHER_TABLE).count()
    store.commit(run_id, {FACT_TABLE: total, WEATHER_TABLE: weather, STATE_APPEND: added}, {FACT_TABLE: folders})
    return RefreshResult(run_id, {"appended": added, "loaded_foco_queimada": total, "loaded_clima_atual": weather})


def _state_runs(store: RunStore) -> list[str]:
    """Run ids of the newest committed base state and the committed appends after it.

    The commit log holds a few rows per run, so it is read on the driver.
    """
    log = store.commits().where(F.col("tabela").isin(STATE_FULL, STATE_APPEND)).select(
        "run_id", "committed_at", "tabela"
    ).orderBy("committed_at", "run_id").collect()
    base = max((i for i, r in enumerate(log) if r["tabela"] == STATE_FULL), default=None)
    if base is None:
        raise RefreshRejected("no committed full refresh to append to")
    return [r["run_id"] for r in log[base:]]
