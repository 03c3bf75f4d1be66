"""Reports over the published fact table foco_queimada (and clima_atual).

Every report takes the loaded rows with their storage types. Means and rates are
computed exactly from integer sums and counts and rounded once, half away from
zero. Sorted reports break ties explicitly, with NULLs last ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from firelake.functions.numeric import exact_mean, floor_band, percent, unscaled
from firelake.functions.risk import classify_thresholds, season
from firelake.operators.cleaning import exact_quantiles
from firelake.operators.measures import share_of_total
from firelake.operators.bands import with_band

def _rows() -> F.Column:
    return F.count(F.lit(1))


def _fires() -> F.Column:
    return F.sum("ocorrencia_foco").cast("long")


def _mean(col: str, scale: int, out_scale: int = 1):
    """Aggregates (sum of unscaled values, non-NULL count) for an exact mean."""
    return (
        F.sum(unscaled(col, scale)).alias(f"_s_{col}"),
        F.count(col).alias(f"_n_{col}"),
    )


def _mean_value(col: str, scale: int, out_scale: int = 1):
    return exact_mean(F.col(f"_s_{col}"), F.col(f"_n_{col}"), scale, out_scale)


def _rate_report(facts: DataFrame, keys, extra=()) -> DataFrame:
    """Per ``keys``: registros, focos and taxa_foco_pct."""
    return facts.groupBy(*keys).agg(_rows().alias("registros"), _fires().alias("focos"), *extra).withColumn(
        "taxa_foco_pct", percent(F.col("focos"), F.col("registros"))
    )


def monthly_fire_rate(facts: DataFrame) -> DataFrame:
    """Observations, fires and fire rate per month, by month ascending."""
    g = facts.groupBy("mes").agg(_rows().alias("total_observacoes"), _fires().alias("total_focos"))
    return g.select(
        "mes", F.col("total_observacoes").cast("long"), "total_focos",
        percent(F.col("total_focos"), F.col("total_observacoes")).alias("taxa_foco_pct"),
    ).orderBy(F.asc_nulls_last("mes"))


def land_cover_stats(facts: DataFrame) -> DataFrame:
    """Climate statistics and fire rate per land cover, highest rate first."""
    g = facts.groupBy("tipo_cobertura").agg(
        _rows().alias("registros"), *_mean("temperatura_c", 1),
        F.min("umidade_relativa").alias("umid_min"), F.max("indice_fwi").alias("fwi_max"),
        _fires().alias("_focos"),
    )
    return g.select(
        "tipo_cobertura", F.col("registros").cast("long"),
        _mean_value("temperatura_c", 1).alias("temp_media"),
        F.col("umid_min").cast("double"), F.col("fwi_max").cast("double"),
        percent(F.col("_focos"), F.col("registros")).alias("taxa_foco_pct"),
    ).orderBy(F.desc_nulls_last("taxa_foco_pct"), F.asc_nulls_last("tipo_cobertura"))


def season_comparison(facts: DataFrame) -> DataFrame:
    """Dry versus wet season: rows, mean temperature, mean dry days, fire rate."""
    g = facts.groupBy(season("mes").alias("estacao")).agg(
        _rows().alias("observacoes"), *_mean("temperatura_c", 1), *_mean("dias_sem_chuva", 0),
        _fires().alias("_focos"),
    )
    return g.select(
        "estacao", F.col("observacoes").cast("long"),
        _mean_value("temperatura_c", 1).alias("temp_media"),
        _mean_value("dias_sem_chuva", 0).alias("dias_secos_media"),
        percent(F.col("_focos"), F.col("observacoes")).alias("taxa_foco_pct"),
    ).orderBy(F.desc_nulls_last("taxa_foco_pct"), F.asc("estacao"))


def top_fire_months(facts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` months with most fires, descending; ties keep the lower month."""
    g = facts.groupBy("mes").agg(_fires().alias("total_focos"))
    return g.orderBy(F.desc_nulls_last("total_focos"), F.asc_nulls_last("mes")).limit(n)


def risk_class_distribution(facts: DataFrame) -> DataFrame:
    """Rows, share of all rows and mean FWI per risk class, largest first.

    The grand total is summed over the grouped rows, one per class.
    """
    g = facts.groupBy("risco_classe").agg(_rows().alias("registros"), *_mean("indice_fwi", 1))
    return share_of_total(g, "registros").select(
        "risco_classe", F.col("registros").cast("long"), "percentual",
        _mean_value("indice_fwi", 1).alias("fwi_medio"),
    ).orderBy(F.desc("registros"), F.asc_nulls_last("risco_classe"))


def critical_filter(facts: DataFrame) -> DataFrame:
    """Critical class, stored humidity below 30 and more than 20 dry days."""
    return facts.where(
        (F.col("risco_classe") == "critico") & (F.col("umidade_relativa") < 30) & (F.col("dias_sem_chuva") > 20)
    )


def critical_conditions(facts: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` qualifying rows by stored FWI descending, ties by foco_id (a top-k)."""
    return critical_filter(facts).select(
        "foco_id", "tipo_cobertura", "temperatura_c", "umidade_relativa", "dias_sem_chuva",
        "indice_fwi", "risco_classe",
    ).orderBy(F.desc_nulls_last("indice_fwi"), F.asc("foco_id")).limit(n)


def critical_rows_by_cover(facts: DataFrame) -> DataFrame:
    """All critical-condition rows, summarised per land cover."""
    return critical_filter(facts).groupBy("tipo_cobertura").agg(
        _rows().cast("long").alias("linhas"), _fires().alias("focos"), F.max("indice_fwi").alias("fwi_max")
    )


def weather_locations(weather: DataFrame) -> DataFrame:
    """clima_atual rows with their latitude band."""
    return with_band(weather, "latitude", "faixa")


def fact_bands(facts: DataFrame) -> DataFrame:
    return with_band(facts, "latitude", "faixa")


def weather_band_summary(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Per (regiao, current temperature): observations in the location's band and their mean FWI.

    Observations are first reduced to one row per band (count and unscaled FWI
    sum), so the join with the locations touches a table of at most ~180 rows
    and a hot band never concentrates rows in one task.
    """
    per_band = fact_bands(facts).groupBy("faixa").agg(
        _rows().alias("_rows"), F.sum(unscaled("indice_fwi", 1)).alias("_fwi_s"), F.count("indice_fwi").alias("_fwi_n")
    )
    pairs = weather_locations(weather).join(per_band, "faixa")
    g = pairs.groupBy("regiao", F.col("temperatura_c").alias("temp_atual_api")).agg(
        F.sum("_rows").cast("long").alias("focos_na_faixa"),
        F.sum("_fwi_s").alias("_s"), F.sum("_fwi_n").alias("_n"),
    )
    return g.select(
        "regiao", "temp_atual_api", "focos_na_faixa",
        exact_mean(F.col("_s"), F.col("_n"), 1).alias("fwi_medio_historico"),
    ).orderBy(F.desc("focos_na_faixa"), F.asc_nulls_last("regiao"), F.asc_nulls_last("temp_atual_api"))


def latitude_band_matches(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Per clima_atual row: its band and the number of observations in that band."""
    per_band = fact_bands(facts).groupBy("faixa").agg(_rows().alias("_rows"))
    locs = weather_locations(weather)
    return locs.join(per_band, "faixa", "left").select(
        "clima_id", "regiao", "faixa", F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("observacoes")
    )


def current_weather_vs_history(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Each location's current temperature and humidity against its band's historical means."""
    per_band = fact_bands(facts).groupBy("faixa").agg(*_mean("temperatura_c", 1), *_mean("umidade_relativa", 1))
    locs = weather_locations(weather).join(per_band, "faixa", "left")
    out = locs.select(
        "clima_id", "regiao", F.col("temperatura_c").alias("temp_atual"),
        _mean_value("temperatura_c", 1).alias("temp_historica"),
        F.col("umidade_relativa").alias("umid_atual"),
        _mean_value("umidade_relativa", 1).alias("umid_historica"),
    )
    tenths_now = F.round(F.col("temp_atual") * 10).cast("long")
    tenths_then = F.round(F.col("temp_historica") * 10).cast("long")
    dif = (tenths_now - tenths_then) / F.lit(10.0)
    return out.select(
        "clima_id", "regiao", "temp_atual", "temp_historica", dif.alias("dif_temp"), "umid_atual", "umid_historica"
    )


def enrich_observations_with_weather(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Each observation paired with every location in its band (row-level band join).

    Adaptive execution broadcasts the locations if they are small, and otherwise
    splits a hot band.
    """
    locs = weather_locations(weather).select(
        "faixa", "clima_id", "regiao", F.col("temperatura_c").alias("temp_atual_api"), "fonte"
    )
    obs = fact_bands(facts).select("faixa", "foco_id", "indice_fwi", "ocorrencia_foco")
    return obs.join(locs, "faixa").select(
        "foco_id", "clima_id", "indice_fwi", "ocorrencia_foco", "regiao", "temp_atual_api", "fonte"
    )


def monthly_land_cover_rate(facts: DataFrame) -> DataFrame:
    """Fire rate per (month, land cover)."""
    return _rate_report(facts, ["mes", "tipo_cobertura"]).select(
        "mes", "tipo_cobertura", F.col("registros").cast("long"), "focos", "taxa_foco_pct"
    )


def fire_weather_index_trend(facts: DataFrame) -> DataFrame:
    """Monthly mean FWI and fire rate per land cover, and their change since the month before.

    Changes are taken between the rounded values. They are NULL where the cover has
    no row for the month before; January has none, because rows carry no year.
    """
    g = _rate_report(facts, ["tipo_cobertura", "mes"], _mean("indice_fwi", 1)).withColumn("fwi_medio", _mean_value("indice_fwi", 1))
    earlier = Window.partitionBy("tipo_cobertura").orderBy("mes")
    follows = F.lag("mes").over(earlier) == F.col("mes") - 1
    change = lambda c: F.when(follows, F.round(F.col(c) - F.lag(c).over(earlier), 1))
    return g.select(
        "tipo_cobertura", "mes", F.col("registros").cast("long"), "fwi_medio", change("fwi_medio").alias("fwi_variacao"),
        "taxa_foco_pct", change("taxa_foco_pct").alias("taxa_variacao"),
    )


def site_fire_warning(facts: DataFrame, weather: DataFrame, max_temp_gap: float = 3.0, max_humidity_gap: float = 10.0) -> DataFrame:
    """Locations ranked by how often fires occurred in their band under conditions like the current ones.

    Observations are first counted per band and stored condition, so the join with
    the locations never sees the rows of a hot band.
    """
    conditions = fact_bands(facts).groupBy("faixa", F.col("temperatura_c").alias("_t"), F.col("umidade_relativa").alias("_u")).agg(
        _rows().alias("_n"), _fires().alias("_f")
    )
    locs = weather_locations(weather).select(
        "clima_id", "regiao", F.col("temperatura_c").alias("temp_atual"), F.col("umidade_relativa").alias("umid_atual"), F.col("faixa").alias("_faixa")
    )
    alike = (
        (F.col("faixa") == F.col("_faixa")) & (F.abs(F.col("_t") - F.col("temp_atual")) <= F.lit(str(max_temp_gap)).cast("decimal(5,1)"))
        & (F.abs(F.col("_u") - F.col("umid_atual")) <= F.lit(str(max_humidity_gap)).cast("decimal(5,1)"))
    )
    g = locs.join(conditions, alike, "left").groupBy("clima_id", "regiao", "temp_atual", "umid_atual").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("observacoes"), F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("focos")
    ).withColumn("taxa_foco_pct", percent(F.col("focos"), F.col("observacoes")))
    order = Window.orderBy(F.desc_nulls_last("taxa_foco_pct"), F.desc("focos"), F.asc("clima_id"))  # one row per location
    return g.withColumn("prioridade", F.row_number().over(order))


def latitude_band_fire_rate(facts: DataFrame) -> DataFrame:
    """Fire incidence and mean FWI per whole-degree latitude band."""
    g = _rate_report(fact_bands(facts).withColumnRenamed("faixa", "faixa_latitude"), ["faixa_latitude"], _mean("indice_fwi", 1))
    return g.select(
        "faixa_latitude", F.col("registros").cast("long"), "focos", "taxa_foco_pct",
        _mean_value("indice_fwi", 1).alias("fwi_medio"),
    )


def _share_within(facts: DataFrame, outer: str, outer_expr, share_name: str) -> DataFrame:
    """Per (outer, risco_classe): rows, share within ``outer`` and fire rate.

    The per-outer total is a window over the grouped rows, which hold at most
    one row per (outer, class) pair.
    """
    g = facts.groupBy(outer_expr.alias(outer), "risco_classe").agg(_rows().alias("registros"), _fires().alias("_focos"))
    total = F.sum("registros").over(Window.partitionBy(outer))
    return g.select(
        outer, "risco_classe", F.col("registros").cast("long"),
        percent(F.col("registros"), total).alias(share_name),
        percent(F.col("_focos"), F.col("registros")).alias("taxa_foco_pct"),
    )


def risk_class_by_season(facts: DataFrame) -> DataFrame:
    """Share of each risk class within each season, with the class's fire rate."""
    return _share_within(facts, "estacao", season("mes"), "pct_da_estacao")


def monthly_risk_class_mix(facts: DataFrame) -> DataFrame:
    """Share of each risk class within each month, with the class's fire rate.

    Shows how the risk mix shifts through the year and whether the classes keep
    separating fires month by month.
    """
    return _share_within(facts, "mes", F.col("mes"), "pct_do_mes")


def land_cover_risk_mix(facts: DataFrame) -> DataFrame:
    """Share of each risk class within each land cover, with its fire rate."""
    return _share_within(facts, "tipo_cobertura", F.col("tipo_cobertura"), "pct_da_cobertura")


def conditions_by_fire_flag(facts: DataFrame) -> DataFrame:
    """Mean conditions of observations with and without fire."""
    g = facts.groupBy("ocorrencia_foco").agg(
        _rows().alias("registros"), *_mean("temperatura_c", 1), *_mean("umidade_relativa", 1),
        *_mean("velocidade_vento_kmh", 1), *_mean("indice_fwi", 1), *_mean("dias_sem_chuva", 0),
        *_mean("ndvi", 3),
    )
    return g.select(
        "ocorrencia_foco", F.col("registros").cast("long"),
        _mean_value("temperatura_c", 1).alias("temp_media"),
        _mean_value("umidade_relativa", 1).alias("umid_media"),
        _mean_value("velocidade_vento_kmh", 1).alias("vento_media"),
        _mean_value("indice_fwi", 1).alias("fwi_medio"),
        _mean_value("dias_sem_chuva", 0).alias("dias_secos_media"),
        _mean_value("ndvi", 3, 3).alias("ndvi_medio"),
    )


def fwi_histogram(facts: DataFrame) -> DataFrame:
    """Rows and fire rate per five-point FWI band."""
    g = _rate_report(facts.withColumn("faixa_fwi", floor_band("indice_fwi", 5)), ["faixa_fwi"])
    return g.select("faixa_fwi", F.col("registros").cast("long"), "focos", "taxa_foco_pct")


def ndvi_band_fire_rate(facts: DataFrame) -> DataFrame:
    """Fire rate per NDVI band of width 0.1 (band = floor(ndvi * 10))."""
    band = F.floor(F.col("ndvi") * 10).cast("int")
    g = _rate_report(facts.withColumn("faixa_ndvi", band), ["faixa_ndvi"])
    return g.select("faixa_ndvi", F.col("registros").cast("long"), "focos", "taxa_foco_pct")


def altitude_band_fire_rate(facts: DataFrame) -> DataFrame:
    """Fire rate and mean temperature per 250-metre altitude band."""
    g = _rate_report(facts.withColumn("faixa_altitude", floor_band("altitude_m", 250)), ["faixa_altitude"], _mean("temperatura_c", 1))
    return g.select(
        "faixa_altitude", F.col("registros").cast("long"), "taxa_foco_pct",
        _mean_value("temperatura_c", 1).alias("temp_media"),
    )


def dry_days_fire_rate(facts: DataFrame) -> DataFrame:
    """Fire rate for each (truncated) number of days without rain."""
    g = _rate_report(facts, ["dias_sem_chuva"])
    return g.select("dias_sem_chuva", F.col("registros").cast("long"), "focos", "taxa_foco_pct")


def top_fire_sites(facts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` sites (stored latitude, longitude) with most fires (a top-k)."""
    g = _rate_report(facts, ["latitude", "longitude"])
    return g.select("latitude", "longitude", F.col("registros").cast("long"), "focos", "taxa_foco_pct").orderBy(
        F.desc_nulls_last("focos"), F.asc_nulls_last("latitude"), F.asc_nulls_last("longitude")
    ).limit(n)


def risk_class_rounding_conflicts(facts: DataFrame) -> DataFrame:
    """Rows whose class (from the unrounded FWI) differs from the stored FWI's class."""
    stored = classify_thresholds(F.col("indice_fwi").cast("double"))
    return (
        facts.withColumn("classe_pelo_gravado", stored)
        .where(~F.col("risco_classe").eqNullSafe(F.col("classe_pelo_gravado")))
        .groupBy("risco_classe", "classe_pelo_gravado")
        .agg(_rows().cast("long").alias("linhas"))
    )


def fwi_quartile_risk_bands(curated: DataFrame) -> DataFrame:
    """Risk bands calibrated on exact FWI quartiles of the curated (unrounded) rows.

    Quartiles are exact, linearly interpolated percentiles, computed by the
    distributed rank search of ``exact_quantiles`` (one row, crossed in by
    broadcast).
    """
    q = exact_quantiles(curated, "indice_fwi", [0.25, 0.5, 0.75]).select(
        F.col("q0").alias("q1"), F.col("q1").alias("q2"), F.col("q2").alias("q3")
    )
    rows = curated.crossJoin(F.broadcast(q))
    fwi = F.col("indice_fwi")
    classe = (
        F.when(fwi < F.col("q1"), "baixo").when(fwi < F.col("q2"), "moderado")
        .when(fwi < F.col("q3"), "alto").otherwise("critico")
    )
    bound = (
        F.when(classe == "baixo", F.lit(None).cast("double")).when(classe == "moderado", F.col("q1"))
        .when(classe == "alto", F.col("q2")).otherwise(F.col("q3"))
    )
    g = rows.groupBy(classe.alias("classe"), bound.alias("limite_inferior")).agg(
        _rows().alias("registros"), F.sum("ocorrencia_foco").cast("long").alias("_focos")
    )
    return g.select(
        "classe", "limite_inferior", F.col("registros").cast("long"),
        percent(F.col("_focos"), F.col("registros")).alias("taxa_foco_pct"),
    )


# The seven published reports, in the order the refresh runs them.
SEVEN_REPORTS = (
    "monthly_fire_rate", "land_cover_stats", "season_comparison", "top_fire_months",
    "risk_class_distribution", "critical_conditions", "weather_band_summary",
)
