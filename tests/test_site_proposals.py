"""Proposed weather sites against a search by hand; all places are made up for the test."""

import math
import random

from firelake.plans.site_proposals import propose_sites


def km(a, b):
    (p, l), (q, m) = ([math.radians(x) for x in place] for place in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2))


def by_hand(fires, sites, steps):
    centres = sorted({(math.floor(a * 2) / 2 + 0.25, math.floor(b * 2) / 2 + 0.25) for a, b in fires})
    left = [f for f in fires if all(km(f, s) > 100 for s in sites)]
    rows = []
    while left and len(rows) < steps:
        gain, place = max(((sum(km(f, c) <= 100 for f in left), c) for c in centres), key=lambda x: (x[0], [-v for v in x[1]]))
        left = [f for f in left if km(f, place) > 100]
        rows.append((len(rows) + 1, *place, gain, len(left)))
    return rows


def proposed(spark, fires, sites, steps):
    rows = [(a, b, 1.0) for a, b in fires] + [(1.0, None, 1.0), (None, 2.0, 1.0), (50.0, 50.0, 0.0)]
    observations = spark.createDataFrame(rows, "latitude double, longitude double, ocorrencia_foco double")
    places = spark.createDataFrame(sites + [(None, 1.0)], "lat double, lon double")
    return [tuple(r) for r in propose_sites(observations, places, steps).collect()]


def test_matches_search_by_hand(spark):
    """Fires around the date line, near a pole, at shared places, and some that a site covers."""
    rng = random.Random(8)
    fires = [(rng.uniform(-3, 3), rng.uniform(-4, 4)) for _ in range(200)] + [(1.5, 2.5)] * 9
    fires += [(rng.uniform(60, 62), rng.choice([-1, 1]) * rng.uniform(178, 180)) for _ in range(60)]
    fires += [(rng.uniform(88.5, 89.9), rng.uniform(-180, 180)) for _ in range(20)]
    sites = [(0.2, 0.1), (61.0, -179.9)]
    assert proposed(spark, fires, sites, 12) == by_hand(fires, sites, 12)


def test_ends_when_every_fire_is_covered(spark):
    assert proposed(spark, [(0.1, 0.1), (0.1, 0.1), (9.0, 9.0)], [(9.1, 9.1)], 5) == [(1, 0.25, 0.25, 2, 0)]
    assert proposed(spark, [], [(9.1, 9.1)], 5) == []
