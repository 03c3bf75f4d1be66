"""Hand-worked reports over small tables made up for the test, and the work that reports do."""

import pytest
from pyspark.sql import functions as F

from firelake.functions.numeric import exact_mean
from firelake.functions.replies import reply_columns
from firelake.plans import jobs
from tests.builders import observation_rows, reply, response, write_tables


def line(mes=1.0, temp=20.0, umid=50.0, ndvi=0.5, fwi=5.0, lat=-10.0, cover="mata", fogo=0.0):
    return (mes, temp, umid, 1.0, 0.0, 1.0, ndvi, fwi, lat, -50.0, 10.0, cover, fogo)


LINES = [
    line(lat=-18.5, fwi=10.0, fogo=1.0), line(lat=-19.2, fwi=20.0, temp=24.0), line(lat=-18.4, fwi=30.0),
    line(mes=2.0, lat=-19.0, fwi=11.0, temp=20.5), line(mes=4.0, lat=-3.0, fwi=1.0),
]
SITES = [(1, "Posto A", -19.0, -50.0), (2, "Posto B", -18.6, -51.0), (3, "Posto A", -19.4, -52.0), (4, "Posto C", 7.0, -50.0)]
REPLIES = [response(i, i, body=reply(21.0, 55, 1.0, 0.0)) for i in (1, 2, 3, 4)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("reports")), observation_rows(LINES), SITES, REPLIES)


def test_bands_round_half_away_from_zero_and_equal_sites_merge(spark, folder):
    rows = [(r.regiao, r.focos_na_faixa, r.fwi_medio_historico) for r in jobs.weather_band_summary(spark, folder).collect()]
    # Latitudes -18.5, -19.2 and -19.0 lie in band -19. Both sites named Posto A read 21 degrees, so they share a row.
    assert rows == [("Posto A", 6, 13.7), ("Posto B", 3, 13.7)]
    matches = {r.clima_id: r.observacoes for r in jobs.latitude_band_matches(spark, folder).collect()}
    assert matches == {1: 3, 2: 3, 3: 3, 4: 0}


def test_site_fire_warning(spark, folder):
    rows = {r.clima_id: (r.observacoes, r.focos, r.taxa_foco_pct, r.prioridade) for r in jobs.site_fire_warning(spark, folder).collect()}
    # The row at 24.0 degrees is exactly 3.0 away, so it counts.
    assert rows == {1: (3, 1, 33.3, 1), 2: (3, 1, 33.3, 2), 3: (3, 1, 33.3, 3), 4: (0, 0, None, 4)}


def test_trend_compares_with_the_month_before_only(spark, folder):
    rows = {r.mes: (r.registros, r.fwi_medio, r.fwi_variacao, r.taxa_variacao) for r in jobs.fire_weather_index_trend(spark, folder).collect()}
    assert rows == {1: (3, 20.0, None, None), 2: (1, 11.0, -9.0, -33.3), 4: (1, 1.0, None, None)}


def test_file_delivery_audit(spark, folder):
    row = jobs.file_delivery_audit(spark, folder).first()
    assert (row.linhas, row.primeira_pos, row.ultima_pos, row.linhas_mes_diferente, row.linhas_repetidas) == (5, 1, 5, 5, 0)


def test_reports_do_only_the_work_they_need(spark, folder):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    lean = plan(jobs.monthly_fire_rate(spark, folder))
    assert "typed-observations" not in lean and "Generate" not in lean and "_bucket" not in lean
    assert plan(jobs.risk_class_distribution(spark, folder)).count("Aggregate [risco_classe") == 1


def test_reports_fail_on_rows_that_cannot_be_stored(spark, tmp_path):
    bad = write_tables(spark, str(tmp_path), observation_rows([line(ndvi=1234.5)]))
    with pytest.raises(Exception, match="out of range"):
        jobs.monthly_fire_rate(spark, bad).collect()


def test_only_whole_json_objects_count_as_replies(spark):
    good = reply()
    bodies = [good, good + " x", good + good, good.replace('"', "'"), '{"current":"{\\"temperature_2m\\":1}"}', "[" + good + "]", None]
    df = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "i int, http_status int, body string")
    got = {r.i: r.fonte for r in df.select("i", *reply_columns()).collect()}
    assert got == {0: "open-meteo"} | dict.fromkeys(range(1, 7), "fallback")


def test_means_stay_exact_for_very_many_rows(spark):
    count = 10**12
    means = [(count * k + 5 * count // 10, count) for k in range(1, 999)]  # every mean lies half-way between two thousandths
    df = spark.createDataFrame(means, "total long, n long").select("total", exact_mean(F.col("total"), F.col("n"), 3, 3).alias("m"))
    assert all(r.m == (r.total // count + 1) / 1000 for r in df.collect())
