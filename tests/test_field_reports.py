"""Weather at delivery, as-of joins and connected map cells, by hand and against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from firelake.operators.asof import latest_before
from firelake.operators.grid import cell_number, connected_cells, south_edge, west_edge
from firelake.plans import field_reports, jobs
from tests.builders import T0, observation_rows, reply, response, write_tables
from tests.support import data_dir


def line(latitude, fwi=5.0):
    return (1.0, 20.0, 50.0, 1.0, 0.0, 1.0, 0.5, fwi, latitude, -50.0, 10.0, "teste", 1.0)


def test_weather_at_delivery(spark, scratch):
    """The observations arrive 1, 2 and 3 s after T0; sites and replies are made up for the test."""
    sites = [(1, "Boia 1", -18.5, -30.0), (2, "Boia 2", -19.4, -30.0), (3, "Boia 3", -18.4, -30.0), (4, "Boia 4", -19.0, -31.0)]
    responses = [
        response(1, 1, body=reply(10.0), minutes=-9000), response(2, 1, body=reply(11.0), minutes=-30), response(3, 1, status=500, minutes=-1),
        response(4, 2, body=reply(None), minutes=0), response(5, 2, body=reply(13.0), minutes=0), response(6, 4, body=reply(14.0), minutes=1),
    ]
    base = write_tables(spark, scratch, observation_rows([line(-18.5), line(None), line(-40.0)]), sites, responses)
    rows = {r.site_pos: r for r in jobs.weather_at_delivery(spark, base).collect()}
    assert {s: (r.src_pos, r.resp_id, r.idade_s, r.temperatura_c) for s, r in rows.items()} == {
        1: (1, 2, 1801.0, 11.0), 2: (1, 5, 1.0, 13.0), 4: (1, None, None, None)}


def test_later_readings_change_nothing(spark):
    base = data_dir("sf0.001")
    parsed = jobs.parsed_responses(spark, base)
    newest = parsed.where("fonte = 'open-meteo'").agg(F.max("requested_at").alias("t")).first().t
    cut = newest - dt.timedelta(days=100)
    rows = jobs.drop_incomplete_observations(spark, base).where(F.col("ingested_at") < cut)
    report = lambda readings: sorted(map(str, field_reports.weather_at_delivery(rows, jobs.sites(spark, base), readings).collect()))
    assert report(parsed) == report(parsed.where(F.col("requested_at") < cut))


def test_last_event_matches_brute_force(spark):
    """Many equal times, long gaps, and one key that holds most rows."""
    rng = random.Random(3)
    at = lambda: T0 + dt.timedelta(hours=rng.choice([rng.randint(0, 60), 4000 + rng.randint(0, 30)]))
    points = [(i, rng.choice("aaab"), at()) for i in range(300)] + [(300, "c", T0), (301, "a", None), (302, None, T0)]
    events = [(i, rng.choice("aaabd"), at(), i * 2) for i in range(90)]
    found = latest_before(
        spark.createDataFrame(points, "id long, k string, t timestamp"), spark.createDataFrame(events, "n long, k string, s timestamp, v long"),
        "k", "t", "s", "n", ["v"], hours=5)
    last = lambda k, t: max(((s, n, v) for n, key, s, v in events if t and key == k and s <= t), default=(None, None, None))
    assert {r.id: (r.n, r.v) for r in found.collect()} == {i: last(k, t)[1:] for i, k, t in points}


def zones_by_hand(cells):
    zone = {}
    for start in sorted(cells):
        reach = [start] if start not in zone else []
        while reach:
            row, column = here = reach.pop()
            if here in cells and here not in zone:
                zone[here] = start
                reach += [(row + i, column + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    return zone


def test_connected_cells_match_brute_force(spark):
    """A chain of 50 cells, a winding one, cells around the zero lines and scattered ones."""
    rng = random.Random(4)
    cells = {(100, x) for x in range(50)} | {(110 + abs(x % 6 - 3), 2 * x % 31 - x) for x in range(60)}
    cells |= {(rng.randint(-12, 12), rng.randint(-12, 12)) for _ in range(180)}
    df = spark.createDataFrame([(r / 2 + 0.1, c / 2 + 0.1) for r, c in cells], "lat double, lon double")
    found = connected_cells(df.select(cell_number("lat", "lon").alias("cell")))
    edges = [(south_edge(F.col(c)) * 2).cast("int") for c in ("cell", "zone")] + [(west_edge(F.col(c)) * 2).cast("int") for c in ("cell", "zone")]
    assert {(a, c): (b, d) for a, b, c, d in found.select(*edges).collect()} == zones_by_hand(cells)


def test_fire_zones_rank_by_fires(spark):
    """Four fires in each of two touching cells, nine in one alone, one in a cell that isn't hot; made up for the test."""
    places = [(-10.0, -50.0)] * 4 + [(-9.5, -49.5)] * 4 + [(0.0, 0.25)] * 9 + [(5.1, 5.1), (None, 1.0)] + [(20.0 + i, 1.0) for i in range(20)]
    df = spark.createDataFrame([(a, b, 1.0) for a, b in places], "latitude double, longitude double, ocorrencia_foco double")
    rows = field_reports.fire_zones(df).orderBy("zona", "lat_sul").collect()
    assert [tuple(r) for r in rows] == [(0.0, 0.0, 9, 9, 1, 9), (-10.0, -50.0, 4, 4, 2, 8), (-9.5, -49.5, 4, 4, 2, 8)]
    assert field_reports.fire_zones(df.limit(0)).count() == 0
