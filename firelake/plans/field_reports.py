"""Reports over complete observations as delivered, before anything is imputed or rounded."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from firelake.functions.numeric import whole_degree_band
from firelake.functions.times import seconds_between
from firelake.operators.asof import latest_before
from firelake.operators.grid import cell_number, connected_cells, south_edge, west_edge
from firelake.schemas import SOURCE_OK, WEATHER_MEASURES
from firelake.settings import materialize


def weather_at_delivery(observations: DataFrame, sites: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each observation with the last weather read at every site of its latitude band when it arrived.

    Later readings never change an earlier observation's rows. Failed lookups don't count;
    a site without a reading so far gives nulls, and observations without a latitude give no row.
    """
    rows = observations.select("src_pos", "ingested_at", whole_degree_band("latitude").alias("faixa"))
    pairs = rows.join(sites.select("site_pos", whole_degree_band("lat").alias("faixa")), "faixa").drop("faixa")
    readings = parsed.where(F.col("fonte") == SOURCE_OK)
    found = latest_before(
        materialize(pairs, "observation_sites"), readings, "site_pos", "ingested_at", "requested_at", "resp_id", WEATHER_MEASURES)
    return found.select(
        "src_pos", "site_pos", "resp_id", seconds_between("ingested_at", "requested_at").alias("idade_s"), *WEATHER_MEASURES)


def fire_zones(observations: DataFrame, times_mean: int = 2, cells_per_degree: int = 2) -> DataFrame:
    """Zones of neighbouring map cells that have many fires, ranked by their fires.

    A cell counts if it has at least ``times_mean`` times the mean number of fires of the cells
    with any. Observations without both coordinates are left out.
    """
    cells = observations.groupBy(cell_number("latitude", "longitude", cells_per_degree).alias("cell")).agg(
        F.count("*").alias("observacoes"), F.sum(F.col("ocorrencia_foco").cast("long")).alias("focos"))
    cells = materialize(cells.where("cell IS NOT NULL"), "fire_cells")
    burnt = cells.where("focos > 0").agg(F.count("*").alias("n"), F.sum("focos").alias("total"))
    hot = cells.crossJoin(F.broadcast(burnt)).where(F.col("focos") * F.col("n") >= times_mean * F.col("total")).select(*cells.columns)
    zoned = hot.join(connected_cells(hot.select("cell")), "cell")
    ranked = zoned.groupBy("zone").agg(F.sum("focos").alias("focos_zona")).withColumn(
        "zona", F.expr("row_number() OVER (ORDER BY focos_zona DESC, zone)").cast("long"))  # one row per zone
    cell = F.col("cell")
    return zoned.join(ranked, "zone").select(
        south_edge(cell, cells_per_degree).alias("lat_sul"), west_edge(cell, cells_per_degree).alias("lon_oeste"),
        "observacoes", "focos", "zona", "focos_zona")
