"""Curation of observations and current weather, in the source's fixed step order.

Order matters: copies are removed before text is normalised or numbers are
truncated, medians are taken over deduplicated complete rows, the class sees the
imputed FWI, and keys are assigned last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from firelake.functions.risk import classify_thresholds
from firelake.operators.cleaning import (
    drop_incomplete,
    impute_with,
    integer_problems,
    median_of_stored,
    median_table,
    normalize_text,
    require_integers,
    truncate_integers,
)
from firelake.operators.conform import overflow_flag, too_long_flag
from firelake.operators.dedup import dedup_rows, dedup_stored, with_first_position
from firelake.operators.keys import assign_keys, assign_keys_to_stored
from firelake.operators.measures import value_counts
from firelake.schemas import CURATED_SCHEMA, DATA_COLUMNS, FACT_TYPES, IMPUTED_COLUMNS, REQUIRED_COLUMNS, WEATHER_MEASURES
from firelake.settings import lookup, materialize


def deduplicated(raw: DataFrame) -> DataFrame:
    """Step 1: one row per distinct data line, the earliest kept."""
    return dedup_rows(raw)


def complete(raw: DataFrame) -> DataFrame:
    """Steps 1 and 2: deduplicated rows that have temperature, humidity and the fire flag."""
    return drop_incomplete(deduplicated(raw))


def integer_column_problems(raw: DataFrame) -> DataFrame:
    """Complete rows whose month or dry-day count is missing; any row aborts a refresh."""
    rows = drop_incomplete(dedup_rows(raw, carry=("src_file",)))
    return rows.select("src_pos", "src_file", integer_problems(rows).alias("problema")).where(
        F.col("problema").isNotNull()
    )


def classify(df: DataFrame, col: str = "indice_fwi", name: str = "risco_classe") -> DataFrame:
    """Step 6: risk class from the unrounded FWI."""
    return df.withColumn(name, classify_thresholds(col))


def typed(rows: DataFrame) -> DataFrame:
    """Steps 3 and 4 on complete rows: integer truncation (a NULL month or dry-day
    count fails the job) and land-cover normalisation."""
    return normalize_text(truncate_integers(require_integers(rows)))


def typed_complete(raw: DataFrame) -> DataFrame:
    """Steps 1 to 4: deduplicated, complete, integer-truncated rows with normalised text."""
    return typed(complete(raw))


def curate_complete(rows: DataFrame, materialize_rows: bool = True) -> DataFrame:
    """Steps 3 to 7 on deduplicated complete rows (see ``curate_observations``)."""
    rows = typed(rows)
    if materialize_rows:
        rows = materialize(rows, "typed-observations")
    keyed = assign_keys_to_stored(rows, "foco_id", "src_pos")
    imputed = impute_with(keyed, median_of_stored(rows, IMPUTED_COLUMNS), IMPUTED_COLUMNS)
    return classify(imputed).select(*CURATED_SCHEMA.fieldNames())


def curate_observations(raw: DataFrame, materialize_rows: bool = True) -> DataFrame:
    """Steps 1 to 7 on raw observation lines (NaN already NULL); see the module docstring.

    The rows after step 4 are written once (see ``firelake.settings.materialize``)
    because steps 5 and 7 each need a global pass (medians, position ranges)
    before the row-wise pass. Keys depend only on the order of those rows, so
    they are assigned before imputation, which changes no row and no order.
    ``raw`` should be stored, since finding its copies reads it more than once.
    """
    return curate_complete(drop_incomplete(dedup_stored(raw)), materialize_rows)


def curate_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Only ``columns`` of the curated rows, with only the work that they need.

    Medians are computed for the imputed columns among them, and positions are
    numbered if the key is; without either, the rows are read in one pass and
    nothing is written. The load checks see every row in any case.
    """
    wanted = set(columns) | ({"indice_fwi"} if "risco_classe" in columns else set())
    rows = require_loadable(typed_complete(raw))
    rows = rows.select("src_pos", *[c for c in rows.columns if c in wanted and c != "src_pos"])
    imputed = [c for c in IMPUTED_COLUMNS if c in wanted]
    if imputed or "foco_id" in wanted:
        rows = materialize(rows, "typed-observations")
    keyed = assign_keys(rows, "foco_id", "src_pos") if "foco_id" in wanted else rows
    filled = impute_with(keyed, median_table(rows, imputed), imputed) if imputed else keyed
    classed = classify(filled) if "risco_classe" in wanted else filled
    return classed.select(*columns)


def require_loadable(rows: DataFrame) -> DataFrame:
    """Fail on a row that the fact table can't store. Imputed medians lie between stored values."""
    present = [t for t in FACT_TYPES if t[0] in rows.columns]
    message = F.concat(F.lit("value out of range or text too long at src_pos "), F.col("src_pos").cast("string"))
    return rows.where(F.when(overflow_flag(present) | too_long_flag(present), F.raise_error(message)).otherwise(F.lit(True)))


def risk_histogram(curated: DataFrame) -> DataFrame:
    """Frequency of each risk class, largest first, NULL classes left out."""
    return value_counts(curated, "risco_classe", "linhas")


def rejected(raw: DataFrame) -> DataFrame:
    """Every raw line that curation removes, with its reason.

    'duplicate' when an earlier line holds the same data columns (then
    ``duplicado_de`` is the earliest such line), otherwise 'incomplete'.
    """
    return _rejected(with_first_position(raw))


def _rejected(rows: DataFrame) -> DataFrame:
    """``rejected`` for lines with ``_first_pos``, which may be NULL on lines that repeat nothing."""
    incomplete = None
    for c in REQUIRED_COLUMNS:
        cond = F.col(c).isNull()
        incomplete = cond if incomplete is None else incomplete | cond
    dup = F.coalesce(F.col("src_pos") > F.col("_first_pos"), F.lit(False))
    return rows.where(dup | incomplete).select(
        "src_pos", "src_file",
        F.when(dup, "duplicate").otherwise("incomplete").alias("motivo"),
        F.when(dup, F.col("_first_pos")).alias("duplicado_de"),
    )


def split_lines(raw: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``complete`` and ``rejected`` lines of ``raw``, given the stored ``repeated_lines`` among them."""
    repeated = lookup(repeated)
    kept = raw.join(repeated, "src_pos", "left_anti").select("src_pos", *DATA_COLUMNS)
    return drop_incomplete(kept), _rejected(raw.join(repeated, "src_pos", "left"))


def curate_weather(current: DataFrame) -> DataFrame:
    """Number current-weather rows 1..N by site order; never deduplicated or imputed."""
    keyed = assign_keys(current, "clima_id", "site_pos")
    return keyed.select("clima_id", "regiao", "latitude", "longitude", *WEATHER_MEASURES, "fonte")
