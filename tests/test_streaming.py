"""Streaming jobs: results do not depend on batch boundaries, and a restart loses or repeats nothing."""

import datetime as dt
import os
import random

from firelake.plans import jobs
from firelake.streaming import dry_air
from firelake.streaming import weather as weather_stream
from tests.builders import observation_rows, reply, response, write_tables
from tests.support import assert_same_rows, spark_rows

BASE = (1.0, 20.0, 50.0, 1.0, 0.0, 1.0, 0.5, 5.0, -10.0, -50.0, 10.0, "floresta", 0.0)


def _line(i, **changes):
    values = list(BASE)
    values[1] = 20.0 + (i % 7)
    values[10] = float(i)
    for k, v in changes.items():
        values[int(k[1:])] = v
    return tuple(values)


def _deliveries(spark, folder, rows, per_file):
    """Write ``rows`` as landing files of ``per_file`` lines, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    schema = spark.read.parquet(f"{os.path.dirname(folder)}/tables/fire_observations.parquet").schema
    paths = []
    for n, start in enumerate(range(0, len(rows), per_file)):
        part = f"{folder}_tmp/{n}"
        spark.createDataFrame(rows[start:start + per_file], schema).coalesce(1).write.parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        final = os.path.join(folder, f"delivery-{n:04d}.parquet")
        os.replace(os.path.join(part, name), final)
        os.utime(final, (1_000_000 + n, 1_000_000 + n))
        paths.append(final)
    return paths


def _rows():
    lines = [_line(i) for i in range(40)]
    lines += [lines[3], lines[10]]                       # exact re-deliveries in later files
    lines += [_line(5, c11=" Floresta ")]                # differs only in padding: not a copy
    lines += [_line(50, c1=None), _line(51, c1=None)]    # incomplete lines
    lines += [lines[-1], lines[0]]                       # a copy of an incomplete line, and of the first
    return observation_rows(lines)


def test_late_weather_lines_never_replace_newer_readings(spark, scratch):
    sites = [(1, "Local A", -3.0, -60.0), (2, "Local B", -10.0, -50.0)]
    newer = response(2, 1, body=reply(30.0, 40, 5.0, 0.0), minutes=10)
    older = response(1, 1, body=reply(10.0, 90, 1.0, 9.0), minutes=0)
    # The older attempt's log line is written two days late, after the newer one.
    older = older[:4] + (older[4] + dt.timedelta(days=2),) + older[5:]
    other = response(3, 2, body=reply(25.0, 60, 3.0, 1.0), minutes=5)
    log = [newer, other, older, older]
    tables = write_tables(spark, f"{scratch}/tables", sites=sites, responses=log)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    schema = spark.read.parquet(f"{tables}/weather_responses.parquet").schema
    for n, line in enumerate(sorted(log, key=lambda r: r[4])):
        part = f"{scratch}/tmp/{n}"
        spark.createDataFrame([line], schema).coalesce(1).write.parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.replace(os.path.join(part, name), os.path.join(landing, f"log-{n}.parquet"))
        os.utime(os.path.join(landing, f"log-{n}.parquet"), (1_000_000 + n, 1_000_000 + n))
    out = f"{scratch}/out"
    weather_stream.start_current_weather_stream(spark, landing, out, files_per_trigger=1).awaitTermination()
    weather_stream.start_daily_weather_stream(spark, landing, out, files_per_trigger=1).awaitTermination()
    current = spark_rows(weather_stream.current_weather(spark, jobs.sites(spark, tables), out))[1]
    assert_same_rows(current, spark_rows(jobs.extract_current_weather_view(spark, tables))[1])
    daily = spark_rows(weather_stream.daily_site_weather(spark, out))[1]
    assert_same_rows(daily, spark_rows(jobs.daily_site_weather(spark, tables))[1])
    by_site = {r[0]: r for r in current}
    assert by_site[1][4] == 30.0


def test_current_weather_keeps_few_files_and_readers_stay(spark, scratch):
    """Twelve made-up batches of one attempt each; a table opened before the last ones stays readable."""
    sites = [(1, "Boia 1", 10.0, -30.0)]
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    opened = None
    for n in range(12):
        tables = write_tables(spark, f"{scratch}/tables{n}", sites=sites, responses=[response(n, 1, body=reply(float(n)), minutes=n if n != 7 else -9)])
        spark.read.parquet(f"{tables}/weather_responses.parquet").coalesce(1).write.mode("append").parquet(landing)
        if n in (5, 11):
            weather_stream.start_current_weather_stream(spark, landing, out).awaitTermination()
            table = weather_stream.current_weather(spark, spark.createDataFrame(sites, "site_pos long, regiao string, lat double, lon double"), out)
            assert table.first().temperatura_c == n
            opened = opened or table
    assert opened.first().temperatura_c == 5
    assert len(os.listdir(f"{out}/current_sites")) <= 2 * weather_stream.KEPT_TABLES


def test_late_lines_correct_dry_air_alerts(spark, scratch):
    """Made-up readings around midnight, logged in random order over several runs of the query."""
    rng = random.Random(5)
    log = [response(n, n % 2, body=reply(20.0 + n % 5, rng.choice([12, 25, 29.9, 30, 60, None])), minutes=60 * (n // 3)) for n in range(90)]
    log += [response(90 + n, n % 2, status=500, minutes=60 * n) for n in range(5)] + log[:6]
    rng.shuffle(log)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for n in range(4):
        tables = write_tables(spark, f"{scratch}/tables{n}", responses=log[n::4])
        spark.read.parquet(f"{tables}/weather_responses.parquet").coalesce(2).write.mode("append").parquet(landing)
        dry_air.start_dry_air_stream(spark, landing, out).awaitTermination()
        so_far = write_tables(spark, f"{scratch}/so_far{n}", responses=[line for m in range(n + 1) for line in log[m::4]])
        assert_same_rows(spark_rows(dry_air.dry_air_alerts(spark, out))[1], spark_rows(jobs.dry_air_alerts(spark, so_far))[1])
    assert dry_air.dry_air_alerts(spark, out).count() > 5
