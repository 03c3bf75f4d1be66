"""Map cells and the connected areas that they form."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from firelake.settings import materialize

_ROW = 1 << 32
EARTH_KM = 6371.0


def cell_number(lat: Column | str, lon: Column | str, cells_per_degree: int = 2) -> Column:
    """Number of the cell that holds a point; lower numbers lie further south, then further west.

    A point on an edge belongs to the cell north or east of it.
    """
    south, west = (F.floor((F.col(c) if isinstance(c, str) else c) * cells_per_degree) for c in (lat, lon))
    return south * _ROW + west


def south_edge(cell: Column, cells_per_degree: int = 2) -> Column:
    return F.round(cell / _ROW) / cells_per_degree


def west_edge(cell: Column, cells_per_degree: int = 2) -> Column:
    return (cell - F.round(cell / _ROW).cast("long") * _ROW) / cells_per_degree


def cell_centre(cell: Column, cells_per_degree: int = 2) -> tuple[Column, Column]:
    half = 0.5 / cells_per_degree
    return south_edge(cell, cells_per_degree) + half, west_edge(cell, cells_per_degree) + half


def same_square(cell: Column, cells_per_degree: int = 2) -> Column:
    """The cell's number with its western edge from -180 to below 180 degrees."""
    row = F.round(cell / _ROW).cast("long")
    return row * _ROW + _wrapped(cell - row * _ROW, cells_per_degree)


def _wrapped(column: Column, cells_per_degree: int) -> Column:
    half = 180 * cells_per_degree
    return F.pmod(column + half, F.lit(2 * half)) - half


def great_circle_km(lat: Column | str, lon: Column | str, to_lat: Column, to_lon: Column) -> Column:
    """Distance on a sphere of the Earth's mean radius."""
    a, b, c, d = (F.radians(x) for x in (lat, lon, to_lat, to_lon))
    chord = F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def cells_within(lat: Column | str, lon: Column | str, km: float, cells_per_degree: int = 2) -> Column:
    """Numbers of all cells that reach within ``km`` of a point, and a few more; longitude wraps."""
    lat, lon = (F.col(c) if isinstance(c, str) else c for c in (lat, lon))
    high = math.degrees(km / EARTH_KM)
    # Near a pole the circle spans all longitudes
    wide = F.when(F.abs(lat) + high >= 90, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), math.sin(math.radians(high)) / F.cos(F.radians(lat))))))
    span = lambda at, reach: F.sequence(F.floor((at - reach) * cells_per_degree), F.floor((at + reach) * cells_per_degree))
    columns = F.array_distinct(F.transform(span(lon, wide), lambda c: _wrapped(c, cells_per_degree)))
    return F.flatten(F.transform(span(lat, F.lit(high)), lambda row: F.transform(columns, lambda c: row * _ROW + c)))


def connected_cells(cells: DataFrame) -> DataFrame:
    """Columns ``cell`` and ``zone`` for a table of different cell numbers.

    Cells that share an edge or a corner are in one zone, and so are all cells linked through
    such neighbours; ``zone`` is the lowest number among them. Longitude doesn't wrap. Every cell
    points at a lower one of its zone. In each step a cell, and the cell that it points at, turn
    to the lowest one that a neighbour points at, and then to where that one points, so that
    chains are halved and long ones need few steps. Cells are only joined with their at most eight
    neighbours, and no zone is gathered in one task.
    """
    around = F.array(*[F.lit(row * _ROW + column) for row in (-1, 0, 1) for column in (-1, 0, 1) if row or column])
    links = cells.select("cell", F.explode(F.transform(around, lambda step: F.col("cell") + step)).alias("near"))
    links = materialize(links.join(cells.select(F.col("cell").alias("near")), "near"), "cell_links")
    zones, before = cells.select("cell", F.col("cell").alias("zone")), None
    while True:
        zones = materialize(zones, "cell_zones")
        state = zones.agg(F.sum(F.col("zone").cast("decimal(38,0)"))).first()
        if state == before:
            return zones
        before = state
        near = links.join(zones.select(F.col("cell").alias("near"), F.col("zone").alias("low")), "near").groupBy("cell").agg(F.min("low").alias("low"))
        turned = zones.join(near, "cell").select(F.explode(F.array("cell", "zone")).alias("cell"), F.col("low").alias("zone"))
        lowest = zones.unionByName(turned).groupBy("cell").agg(F.min("zone").alias("zone"))
        zones = lowest.join(lowest.select(F.col("cell").alias("zone"), F.col("zone").alias("next")), "zone").select("cell", F.col("next").alias("zone"))
