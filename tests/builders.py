"""Small tables built by the tests, written as Parquet folders like the delivered ones."""

from __future__ import annotations

import datetime as dt
import os

from firelake.schemas import DATA_COLUMNS, RAW_SCHEMA, RESPONSES_SCHEMA, SITES_SCHEMA

T0 = dt.datetime(2026, 6, 1, 12, 0, tzinfo=dt.timezone.utc)


def observation_rows(lines):
    """Raw rows from tuples of the 13 data columns, numbered from 1 in one file."""
    out = []
    for i, data in enumerate(lines, start=1):
        assert len(data) == len(DATA_COLUMNS)
        out.append((i, "entrega/teste.csv", T0 + dt.timedelta(seconds=i), *data))
    return out


def write_tables(spark, folder, observations=(), sites=(), responses=()):
    """Write the three tables under ``folder`` and return it."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(list(observations), RAW_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/fire_observations.parquet"
    )
    spark.createDataFrame(list(sites), SITES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/monitoring_sites.parquet")
    spark.createDataFrame(list(responses), RESPONSES_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/weather_responses.parquet"
    )
    return folder


def reply(temp=31.2, hum=78, wind=6.5, precip=1.4, drop=(), extra=""):
    """A current-weather reply body; ``drop`` names keys to leave out."""
    values = {"temperature_2m": temp, "relative_humidity_2m": hum, "wind_speed_10m": wind, "precipitation": precip}
    parts = []
    for k, v in values.items():
        if k in drop:
            continue
        parts.append(f'"{k}":{"null" if v is None else v}')
    return '{"latitude":-3.1,' + extra + '"current":{"time":"2026-06-01T12:00",' + ",".join(parts) + "}}"


def response(resp_id, site_pos, status=200, body=None, error=None, minutes=0):
    requested = T0 + dt.timedelta(minutes=minutes)
    received = None if status is None else requested + dt.timedelta(seconds=2)
    return (resp_id, site_pos, requested, received, requested + dt.timedelta(seconds=3), status, body, error)
