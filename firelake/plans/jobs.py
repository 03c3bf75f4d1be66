"""Runnable jobs: each takes a session and a folder of delivered Parquet tables.

``base_dir`` holds fire_observations, monitoring_sites and weather_responses.
Report jobs build the loaded tables lazily from the delivered rows (curate,
then conform) and return the report as a DataFrame; jobs that publish or stage
write under the workspace folder (see ``firelake.settings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from firelake.operators import sketches
from firelake.operators.classifier import fire_probability
from firelake.operators.cleaning import approx_median_table, median_table
from firelake.operators.cleaning import drop_incomplete
from firelake.operators.dedup import dedup_rows, repeated_per_group
from firelake.operators.keys import assign_keys
from firelake.operators.lookups import current_weather, dry_readings
from firelake.operators.runs import dry_alerts, merge_runs
from firelake.functions.text import normalize_label
from firelake.functions.times import utc_date, utc_month
from firelake.plans import field_reports, reports, site_proposals, weather_reports
from firelake.plans.curate import (
    classify, complete, curate_columns, curate_observations, curate_weather, integer_column_problems,
    rejected, risk_histogram,
)
from firelake.plans.fire_patterns import fire_condition_patterns as condition_patterns
from firelake.plans.load import conform_columns, conform_facts, conform_weather, fact_constraints
from firelake.schemas import FLOAT_COLUMNS, IMPUTED_COLUMNS, RAW_COLUMNS
from firelake.sources.observations import (
    OBSERVATIONS, RESPONSES, SITES, attempts, read_observations, read_raw_observations, read_responses,
    read_sites, table_path,
)


def raw_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_observations(spark, table_path(base_dir, OBSERVATIONS))


def sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_sites(spark, table_path(base_dir, SITES))


def lookup_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return attempts(read_responses(spark, table_path(base_dir, RESPONSES)))


def curated(spark: SparkSession, base_dir: str) -> DataFrame:
    return curate_observations(raw_observations(spark, base_dir))


def loaded_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """foco_queimada rows as a load would store them (not published)."""
    return conform_facts(curated(spark, base_dir))


def loaded_columns(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Some columns of the foco_queimada rows, computed with no more work than they need."""
    return conform_columns(curate_columns(raw_observations(spark, base_dir), columns))


def extracted_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_weather(sites(spark, base_dir), lookup_attempts(spark, base_dir))


def curated_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return curate_weather(extracted_weather(spark, base_dir))


def loaded_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """clima_atual rows as a load would store them (not published)."""
    return conform_weather(curated_weather(spark, base_dir))


# Cleaning steps ------------------------------------------------------------

def dedup_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup_rows(raw_observations(spark, base_dir), carry=("src_file", "ingested_at"))


def drop_incomplete_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_incomplete(dedup_observations(spark, base_dir))


def validate_integer_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return integer_column_problems(raw_observations(spark, base_dir))


def normalize_land_cover(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw_observations(spark, table_path(base_dir, OBSERVATIONS))
    g = raw.groupBy(F.col("tipo_cobertura").alias("tipo_cobertura_bruta")).agg(F.count(F.lit(1)).alias("linhas"))
    return g.select(
        "tipo_cobertura_bruta", normalize_label("tipo_cobertura_bruta").alias("cobertura_normalizada"),
        F.col("linhas").cast("long"),
    )


def impute_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    return median_table(complete(raw_observations(spark, base_dir)), IMPUTED_COLUMNS).drop("n")


def approx_median_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_median_table(complete(raw_observations(spark, base_dir)), IMPUTED_COLUMNS)


def classify_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify(raw_observations(spark, base_dir)).select("src_pos", "indice_fwi", "risco_classe")


def assign_surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return assign_keys(complete(raw_observations(spark, base_dir)).select("src_pos"), "foco_id").select(
        "src_pos", "foco_id"
    )


def missing_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_raw_observations(spark, table_path(base_dir, OBSERVATIONS))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in RAW_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"z_{c}"))
        nan = F.count(F.when(F.isnan(F.col(c)), 1)) if c in FLOAT_COLUMNS else F.lit(0)
        aggs.append(nan.alias(f"n_{c}"))
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("coluna"), F.col("_rows").cast("long").alias("linhas"),
                     F.col(f"z_{c}").cast("long").alias("nulos"), F.col(f"n_{c}").cast("long").alias("nans"))
            for c in RAW_COLUMNS
        ]
    )
    return wide.select(F.explode(rows).alias("_r")).select("_r.*")


def validate_load_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    return fact_constraints(curated(spark, base_dir))


def rejected_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejected(raw_observations(spark, base_dir))


def curate_observations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return curated(spark, base_dir)


def risk_class_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk_histogram(curated(spark, base_dir))


def file_delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: rows, position range, arrival, late-month rows and repeats."""
    raw = raw_observations(spark, base_dir)
    per_month = raw.groupBy("src_file", "mes").agg(
        F.count(F.lit(1)).alias("_n"), F.min("src_pos").alias("_lo"), F.max("src_pos").alias("_hi"),
        F.min("ingested_at").alias("_first"),
    )
    arrival = F.min("_first").over(Window.partitionBy("src_file"))
    late = F.when(F.col("mes") != utc_month(F.col("_arrival")), F.col("_n")).otherwise(0)
    files = per_month.withColumn("_arrival", arrival).groupBy("src_file").agg(
        F.sum("_n").cast("long").alias("linhas"), F.min("_lo").alias("primeira_pos"), F.max("_hi").alias("ultima_pos"),
        F.min("_first").alias("recebido_em"), F.sum(late).cast("long").alias("linhas_mes_diferente"),
    )
    return files.join(repeated_per_group(raw, "src_file"), "src_file", "left").select(
        *files.columns, F.coalesce(F.col("linhas_repetidas"), F.lit(0)).cast("long").alias("linhas_repetidas")
    )


# Weather ---------------------------------------------------------------------

def parsed_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lookup attempt, parsed, with the failure text of each fallback."""
    return weather_reports.parse_weather_responses(lookup_attempts(spark, base_dir))


def build_request_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_reports.build_request_urls(sites(spark, base_dir))


def duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_reports.duplicate_key_report(read_responses(spark, table_path(base_dir, RESPONSES)))


def lookup_failure_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = weather_reports.parse_weather_responses(lookup_attempts(spark, base_dir))
    return weather_reports.lookup_failure_rate(sites(spark, base_dir), parsed)


def monthly_lookup_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_reports.monthly_lookup_health(weather_reports.parse_weather_responses(lookup_attempts(spark, base_dir)))


def reply_shape_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_reports.reply_shape_profile(lookup_attempts(spark, base_dir))


def lookup_latency_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_reports.lookup_latency_by_site(lookup_attempts(spark, base_dir))


def late_weather_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_reports.late_weather_log_lines(lookup_attempts(spark, base_dir))


def daily_site_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_reports.daily_site_weather(weather_reports.parse_weather_responses(lookup_attempts(spark, base_dir)))


def dry_air_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each time the air at a site was critically dry, from the first dry reading to the next normal one."""
    readings = dry_readings(lookup_attempts(spark, base_dir)).withColumn("dia", utc_date("inicio"))
    return dry_alerts(merge_runs(readings, "site_pos", "dia"))


def extract_current_weather_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracted_weather(spark, base_dir).drop("falha")


def curate_weather_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return curated_weather(spark, base_dir)


# Reports over complete observations as delivered ------------------------------

def weather_at_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    return field_reports.weather_at_delivery(
        drop_incomplete_observations(spark, base_dir), sites(spark, base_dir), parsed_responses(spark, base_dir))


def fire_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return field_reports.fire_zones(complete(raw_observations(spark, base_dir)))


def propose_monitoring_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_proposals.propose_sites(complete(raw_observations(spark, base_dir)), sites(spark, base_dir))


# Reports over the loaded tables ---------------------------------------------

def _facts_report(name: str, columns: str):
    """The report ``name`` over the named columns of the loaded rows."""

    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return getattr(reports, name)(loaded_columns(spark, base_dir, *columns.split()))

    job.__name__ = name
    job.__doc__ = getattr(reports, name).__doc__
    return job


def _band_report(name: str, columns: str):
    """The report ``name`` over the named columns of the loaded rows, and the loaded weather."""

    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return getattr(reports, name)(loaded_columns(spark, base_dir, *columns.split()), loaded_weather(spark, base_dir))

    job.__name__ = name
    job.__doc__ = getattr(reports, name).__doc__
    return job


monthly_fire_rate = _facts_report("monthly_fire_rate", "mes ocorrencia_foco")
land_cover_stats = _facts_report("land_cover_stats", "tipo_cobertura temperatura_c umidade_relativa indice_fwi ocorrencia_foco")
season_comparison = _facts_report("season_comparison", "mes temperatura_c dias_sem_chuva ocorrencia_foco")
top_fire_months = _facts_report("top_fire_months", "mes ocorrencia_foco")
risk_class_distribution = _facts_report("risk_class_distribution", "risco_classe indice_fwi")
critical_conditions = _facts_report("critical_conditions", "foco_id tipo_cobertura temperatura_c umidade_relativa dias_sem_chuva indice_fwi risco_classe")
critical_rows_by_cover = _facts_report("critical_rows_by_cover", "tipo_cobertura umidade_relativa dias_sem_chuva indice_fwi risco_classe ocorrencia_foco")
monthly_land_cover_rate = _facts_report("monthly_land_cover_rate", "mes tipo_cobertura ocorrencia_foco")
latitude_band_fire_rate = _facts_report("latitude_band_fire_rate", "latitude indice_fwi ocorrencia_foco")
risk_class_by_season = _facts_report("risk_class_by_season", "mes risco_classe ocorrencia_foco")
land_cover_risk_mix = _facts_report("land_cover_risk_mix", "tipo_cobertura risco_classe ocorrencia_foco")
monthly_risk_class_mix = _facts_report("monthly_risk_class_mix", "mes risco_classe ocorrencia_foco")
conditions_by_fire_flag = _facts_report("conditions_by_fire_flag", "ocorrencia_foco temperatura_c umidade_relativa velocidade_vento_kmh indice_fwi dias_sem_chuva ndvi")
fwi_histogram = _facts_report("fwi_histogram", "indice_fwi ocorrencia_foco")
ndvi_band_fire_rate = _facts_report("ndvi_band_fire_rate", "ndvi ocorrencia_foco")
altitude_band_fire_rate = _facts_report("altitude_band_fire_rate", "altitude_m temperatura_c ocorrencia_foco")
dry_days_fire_rate = _facts_report("dry_days_fire_rate", "dias_sem_chuva ocorrencia_foco")
top_fire_sites = _facts_report("top_fire_sites", "latitude longitude ocorrencia_foco")
risk_class_rounding_conflicts = _facts_report("risk_class_rounding_conflicts", "risco_classe indice_fwi")
fire_weather_index_trend = _facts_report("fire_weather_index_trend", "tipo_cobertura mes indice_fwi ocorrencia_foco")
site_fire_warning = _band_report("site_fire_warning", "latitude temperatura_c umidade_relativa ocorrencia_foco")
weather_band_summary = _band_report("weather_band_summary", "latitude indice_fwi")
latitude_band_matches = _band_report("latitude_band_matches", "latitude")
current_weather_vs_history = _band_report("current_weather_vs_history", "latitude temperatura_c umidade_relativa")
enrich_observations_with_weather = _band_report("enrich_observations_with_weather", "latitude foco_id indice_fwi ocorrencia_foco")


def fire_condition_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    columns = "mes tipo_cobertura risco_classe umidade_relativa dias_sem_chuva ocorrencia_foco"
    return condition_patterns(loaded_columns(spark, base_dir, *columns.split()))


def fwi_quartile_risk_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.fwi_quartile_risk_bands(curated(spark, base_dir))


def approx_distinct_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_per_group(loaded_columns(spark, base_dir, "tipo_cobertura", "latitude", "longitude"), "tipo_cobertura", ["latitude", "longitude"])


def fwi_quantiles_by_cover(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_quantiles_per_group(
        loaded_columns(spark, base_dir, "tipo_cobertura", "indice_fwi"), "tipo_cobertura", "indice_fwi", [0.25, 0.5, 0.75, 0.9], ["p25", "p50", "p75", "p90"]
    )


def approx_heavy_fire_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.heavy_groups(loaded_columns(spark, base_dir, "latitude", "longitude", "ocorrencia_foco"), ["latitude", "longitude"], "ocorrencia_foco", 0.01)


def fire_occurrence_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return fire_probability(loaded_facts(spark, base_dir))
