"""Current-weather lookups: every failure kind falls back and one row comes out per site."""

import pytest

from firelake.plans import jobs
from tests.builders import reply, response, write_tables

# Buoys made up for the test, along a line in the open sea.
SITES = [(n, f"Boia {n}", 10.0 + n / 4, -30.0 - n / 2) for n in range(1, 9)]
# Made-up replies; site 3 timed out, site 4 lacks a key, site 7's body is cut short.
RESPONSES = [
    response(1, 1, body=reply(31.2, 78, 6.5, 1.4)),
    response(2, 2, body=reply(27.0, 24, 14.1, 0.0, extra='"hourly":{"time":[1,2,3]},')),
    response(3, 3, status=None, error="timed out"),
    response(4, 4, body=reply(drop=("precipitation",))),
    response(5, 5, body=reply(None, 65, 9.0, 0.2)),
    response(7, 7, body='{"latitude":-1.0,"current":{"temperature_2m":2'),
    response(8, 8, status=503, body='{"error":true,"reason":"busy"}', error="HTTP Error 503"),
    response(9, 1, body=reply(20.0, 50, 1.0, 0.0), minutes=-30),
    response(10, 2, body=reply(99.0, 99, 99.0, 99.0), minutes=-1),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("weather")), sites=SITES, responses=RESPONSES + RESPONSES[:2])


def test_current_weather_per_site(spark, folder):
    rows = {r.site_pos: r for r in jobs.extract_current_weather_view(spark, folder).collect()}
    measures = lambda r: (r.temperatura_c, r.umidade_relativa, r.velocidade_vento_kmh, r.precipitacao_mm, r.fonte)
    assert measures(rows[1]) == (31.2, 78.0, 6.5, 1.4, "open-meteo")
    assert measures(rows[2]) == (27.0, 24.0, 14.1, 0.0, "open-meteo")
    assert measures(rows[3]) == (None, None, None, None, "fallback")
    assert measures(rows[4]) == (None, None, None, None, "fallback")
    assert measures(rows[5]) == (None, 65.0, 9.0, 0.2, "open-meteo")
    for site in (6, 7, 8):
        assert measures(rows[site]) == (None, None, None, None, "fallback")
    assert len(rows) == len(SITES)


def test_curated_weather_keys_follow_site_order(spark, folder):
    rows = jobs.curate_weather_view(spark, folder).orderBy("clima_id").collect()
    assert [r.regiao for r in rows] == [s[1] for s in SITES]


def test_reply_shapes(spark, folder):
    got = {r.categoria: r.tentativas for r in jobs.reply_shape_profile(spark, folder).collect()}
    assert got == {"complete": 4, "no_reply": 1, "missing_key": 1, "null_value": 1, "not_json": 1, "error_status": 1}


def test_repeated_log_lines_count_once(spark, folder):
    dup = {r.resp_id: (r.copias, r.identicas) for r in jobs.duplicate_key_report(spark, folder).collect()}
    assert dup == {1: (2, True), 2: (2, True)}
    rates = {r.site_pos: (r.tentativas, r.falhas, r.taxa_falha_pct) for r in jobs.lookup_failure_rate(spark, folder).collect()}
    assert rates[1] == (2, 0, 0.0) and rates[3] == (1, 1, 100.0) and rates[6] == (0, 0, None)


def test_request_urls(spark, folder):
    urls = {r.site_pos: r.url for r in jobs.build_request_urls(spark, folder).collect()}
    assert urls[1] == (
        "https://tempo.previsao.invalid/v1/forecast?latitude=10.25&longitude=-30.5"
        "&current=temperature_2m,relative_humidity_2m,wind_speed_10m,precipitation"
    )
    assert "latitude=11.5&longitude=-33.0&" in urls[6]
