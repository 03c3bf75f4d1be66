"""DuckDB reference SQL for the jobs, used as an independent check of their results.

Each query's SQL lives in ``sql/<name>.sql`` beside this module. Queries over
observations or weather are prefixed with the shared CTE chains that build the
curated and loaded rows in plain SQL; the tables are expected as views named
fire_observations, monitoring_sites and weather_responses.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_PRELUDES = {"observations": "observations_prelude.sql", "weather": "weather_prelude.sql"}

# Queries whose SQL reads the weather prelude, the observation prelude, or both.
_WEATHER_ONLY = {
    "parse_weather_responses", "extract_current_weather", "curate_weather", "lookup_failure_rate",
    "monthly_lookup_health", "reply_shape_profile", "lookup_latency_by_site", "late_weather_log_lines",
    "daily_site_weather", "dry_air_alerts",
}
_BOTH = {"weather_band_summary", "latitude_band_matches", "current_weather_vs_history", "enrich_observations_with_weather", "weather_at_delivery"}
_STANDALONE = {"build_request_urls", "duplicate_key_report", "missing_value_profile", "normalize_land_cover"}


@cache
def _read(name: str) -> str:
    return (_DIR / name).read_text()


def names() -> list[str]:
    skip = set(_PRELUDES.values())
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.name not in skip)


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for one query."""
    body = _read(f"{name}.sql").strip()
    if name in _STANDALONE:
        return body
    if name in _WEATHER_ONLY:
        ctes = [_read(_PRELUDES["weather"])]
    elif name in _BOTH:
        ctes = [_read(_PRELUDES["observations"]), _read(_PRELUDES["weather"])]
    else:
        ctes = [_read(_PRELUDES["observations"])]
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in names()}
