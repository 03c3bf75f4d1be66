"""Approximate queries meet their stated error bounds; the fire model beats chance on held-out rows."""

import pytest
from pyspark.sql import functions as F

from firelake.plans import jobs
from tests.support import data_dir


@pytest.fixture(scope="module")
def loaded(spark):
    return jobs.loaded_facts(spark, data_dir("sf0.01")).cache()


def test_approx_distinct_sites_within_five_percent(spark, loaded):
    exact = {
        r.tipo_cobertura: (r.registros, r.sites)
        for r in loaded.groupBy("tipo_cobertura").agg(
            F.count(F.lit(1)).alias("registros"), F.countDistinct("latitude", "longitude").alias("sites")
        ).collect()
    }
    got = {r.tipo_cobertura: (r.registros, r.sites) for r in jobs.approx_distinct_sites(spark, data_dir("sf0.01")).collect()}
    assert got.keys() == exact.keys()
    for cover, (rows, sites) in exact.items():
        assert got[cover][0] == rows
        assert abs(got[cover][1] - sites) <= 0.05 * sites


def _rank_ok(values, v, q, n):
    below = sum(1 for x in values if x < v)
    above = sum(1 for x in values if x > v)
    return below <= q * n + n / 100 and above <= (1 - q) * n + n / 100


def test_fwi_quantiles_within_rank_error(spark, loaded):
    groups = {}
    for r in loaded.select("tipo_cobertura", F.col("indice_fwi").cast("double").alias("f")).collect():
        groups.setdefault(r.tipo_cobertura, []).append(r.f)
    for r in jobs.fwi_quantiles_by_cover(spark, data_dir("sf0.01")).collect():
        values = groups[r.tipo_cobertura]
        n = len(values)
        assert r.registros == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert v in values and _rank_ok(values, v, q, n)


def test_approx_median_within_rank_error(spark):
    base = data_dir("sf0.01")
    exact = {r.coluna: r for r in jobs.impute_medians(spark, base).collect()}
    from firelake.plans.curate import complete

    rows = complete(jobs.raw_observations(spark, base)).collect()
    for r in jobs.approx_median_impute(spark, base).collect():
        assert r.preenchidos == exact[r.coluna].preenchidos
        values = [getattr(x, r.coluna) for x in rows if getattr(x, r.coluna) is not None]
        assert r.mediana in values and _rank_ok(values, r.mediana, 0.5, len(values))


def test_heavy_fire_sites_against_brute_force(spark, loaded):
    per_site = {}
    total = 0
    for r in loaded.select("latitude", "longitude", "ocorrencia_foco").collect():
        per_site[(r.latitude, r.longitude)] = per_site.get((r.latitude, r.longitude), 0) + r.ocorrencia_foco
        total += r.ocorrencia_foco
    got = {(r.latitude, r.longitude): r.focos_estimados for r in jobs.approx_heavy_fire_sites(spark, data_dir("sf0.01")).collect()}
    must = {k for k, v in per_site.items() if v * 100 >= total}
    assert must <= got.keys()
    for k, est in got.items():
        assert per_site[k] * 100 >= 0.9 * total
        assert abs(est - per_site[k]) <= total / 1000


def test_fire_model_auc_on_held_out_rows(spark, loaded):
    scores = jobs.fire_occurrence_classifier(spark, data_dir("sf0.01"))
    assert scores.count() == loaded.count()
    held = scores.join(loaded.select("foco_id", "ocorrencia_foco"), "foco_id").where(F.col("foco_id") % 5 == 0).collect()
    pos = [r.prob_foco for r in held if r.ocorrencia_foco == 1]
    neg = [r.prob_foco for r in held if r.ocorrencia_foco == 0]
    assert all(0.0 <= p <= 1.0 for p in pos + neg)
    neg_sorted = sorted(neg)
    import bisect

    wins = sum(bisect.bisect_left(neg_sorted, p) + 0.5 * (bisect.bisect_right(neg_sorted, p) - bisect.bisect_left(neg_sorted, p)) for p in pos)
    auc = wins / (len(pos) * len(neg))
    assert auc >= 0.75, auc
