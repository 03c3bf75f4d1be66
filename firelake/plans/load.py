"""Conforming curated rows to the two published tables' storage types."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from firelake.functions.numeric import nan_to_null
from firelake.operators.conform import conform, constraint_counts
from firelake.schemas import FACT_INTEGER_COLUMNS, FACT_TYPES, WEATHER_MEASURES, WEATHER_TYPES


def conform_facts(curated: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """foco_queimada rows: decimals rounded to their scale, overflow and long text rejected."""
    return conform(curated, FACT_TYPES, FACT_INTEGER_COLUMNS, "data_carga", load_time)


def conform_columns(curated: DataFrame) -> DataFrame:
    """The columns that ``curated`` has, as foco_queimada stores them."""
    return conform(curated, [t for t in FACT_TYPES if t[0] in curated.columns], FACT_INTEGER_COLUMNS)


def conform_weather(curated_weather: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """clima_atual rows: missing measures stored as NULL, never NaN."""
    cleaned = curated_weather.select(
        *[nan_to_null(c).alias(c) if c in WEATHER_MEASURES else c for c in curated_weather.columns]
    )
    return conform(cleaned, WEATHER_TYPES, (), "coletado_em", load_time)


def fact_constraints(curated: DataFrame) -> DataFrame:
    """(regra, linhas): curated rows that would break foco_queimada's constraints."""
    return constraint_counts(curated, [t for t in FACT_TYPES if t[0] != "data_carga"], "foco_id")


def weather_constraints(curated_weather: DataFrame) -> DataFrame:
    """(regra, linhas): curated weather rows that would break clima_atual's constraints."""
    return constraint_counts(curated_weather, [t for t in WEATHER_TYPES if t[0] != "coletado_em"], "clima_id")
