"""Where to add weather lookups so that most fires have one nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from firelake.operators.grid import cell_centre, cell_number, cells_within, great_circle_km, same_square
from firelake.settings import materialize


def propose_sites(observations: DataFrame, sites: DataFrame, steps: int = 20, km: float = 100.0) -> DataFrame:
    """Up to ``steps`` new sites, each covering the most fires that no site covers yet.

    A site covers the fires at most ``km`` away. Proposed are centres of half-degree map cells
    that hold a fire; ties go to the southernmost, then the westernmost. Fires without both
    coordinates are left out. It ends early when no cell covers another fire.

    Fires within reach of the same cells are interchangeable, so they are counted once per such
    set of cells. There are only so many sets on the map, however many fires there are, and each
    step reads nothing but those counts.
    """
    fires = observations.where("CAST(ocorrencia_foco AS BIGINT) = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL")
    fires = fires.select("latitude", "longitude", cell_number("latitude", "longitude").alias("cell"))
    placed = sites.where("lat IS NOT NULL AND lon IS NOT NULL").select("lat", "lon", F.explode(cells_within("lat", "lon", km)).alias("square"))
    nearby = placed.groupBy("square").agg(F.collect_set(F.struct("lat", "lon")).alias("_sites"))
    reached = F.exists("_sites", lambda s: great_circle_km("latitude", "longitude", s["lat"], s["lon"]) <= km)
    near = F.filter(cells_within("latitude", "longitude", km),
                    lambda c: great_circle_km("latitude", "longitude", *cell_centre(c)) <= km)
    counted = fires.withColumn("square", same_square(F.col("cell"))).join(nearby, "square", "left").groupBy(
        F.when(F.coalesce(reached, F.lit(False)), F.array().cast("array<bigint>")).otherwise(near).alias("near"), "cell").agg(F.count("*").alias("fires"))
    counted = materialize(counted, "fires_by_reach")
    # One row per half-degree cell of the map at most
    candidates = F.broadcast(materialize(counted.groupBy(same_square(F.col("cell")).alias("square")).agg(F.min("cell").alias("cell")), "site_candidates"))
    open_fires = materialize(counted.where(F.size("near") > 0).groupBy("near").agg(F.sum("fires").alias("fires")), "open_fires")
    left = open_fires.agg(F.sum("fires")).first()[0] or 0
    chosen: list[tuple] = []
    while left and len(chosen) < steps:
        gains = open_fires.select(F.explode("near").alias("square"), "fires").groupBy("square").agg(F.sum("fires").alias("fires"))
        best = gains.join(candidates, "square").orderBy(F.desc("fires"), "cell").select("square", "fires", *cell_centre(F.col("cell"))).first()
        if best is None:
            break
        square, gain, latitude, longitude = best
        left -= gain
        chosen.append((len(chosen) + 1, latitude, longitude, gain, left))
        open_fires = open_fires.where(~F.array_contains("near", square))
    schema = "ordem int, latitude double, longitude double, focos_novos bigint, focos_restantes bigint"
    return observations.sparkSession.createDataFrame(chosen, schema)
