"""The live lookup keeps one row per location and never fails, whatever the reply."""

import glob
import uuid
from firelake.plans import io_jobs
from firelake.settings import workspace
from tests.builders import observation_rows, reply, write_tables


def fake_fetch(url, timeout):
    """Replies made up for the test, chosen by latitude."""
    if "latitude=10.5&" in url:
        return 200, reply(31.2, 78, 6.5, 1.4)
    if "latitude=11.0&" in url:
        raise TimeoutError("timed out")
    if "latitude=11.5&" in url:
        return 200, reply(drop=("precipitation",))
    if "latitude=12.0&" in url:
        return 503, "<html>busy</html>"
    return 200, "not json at all"


class Counted:
    """Answers as ``fake_fetch`` does and leaves one file for each request."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url, timeout):
        open(f"{self.folder}/{uuid.uuid4()}.request", "x").close()
        return fake_fetch(url, timeout)


def test_refresh_requests_each_site_once(spark, scratch):
    """Sites 1 and 6 share a place and a name; all are made up for the test."""
    line = (1.0, 20.0, 50.0, 1.0, 0.0, 1.0, 0.5, 5.0, 11.0, -50.0, 10.0, "teste", 0.0)
    sites = [(n, "Boia", 10.0 + n / 2 if n < 6 else 10.5, -30.0) for n in range(1, 7)]
    base = write_tables(spark, f"{scratch}/tables", observation_rows([line]), sites=sites)
    weather = io_jobs.refresh_with_live_weather(spark, base, fetch=Counted(scratch))
    rows = [weather.orderBy("clima_id").collect() for _ in range(2)][1]
    assert [(r.clima_id, r.fonte) for r in rows] == [(n, "open-meteo" if n in (1, 6) else "fallback") for n in range(1, 7)]
    assert float(rows[5].temperatura_c) == 31.2 and rows[1].temperatura_c is None
    assert len(glob.glob(f"{scratch}/*.request")) == 6
    newest = max(glob.glob(f"{workspace(spark)}/staging/weather_replies/*"))
    assert {r.site_pos: r.falha for r in spark.read.parquet(newest).collect()} == {
        1: None, 2: "timed out", 3: "unusable reply, HTTP 200", 4: "HTTP Error 503", 5: "unusable reply, HTTP 200", 6: None}
