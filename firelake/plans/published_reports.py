"""The seven reports over the published tables, line by line and cell by cell."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F, types as T

from firelake.plans import reports

# Order of each report's lines. Reports are short, so one task can number them.
LINE_ORDER = {
    "monthly_fire_rate": "mes NULLS LAST",
    "land_cover_stats": "taxa_foco_pct DESC NULLS LAST, tipo_cobertura NULLS LAST",
    "season_comparison": "taxa_foco_pct DESC NULLS LAST, estacao",
    "top_fire_months": "total_focos DESC NULLS LAST, mes NULLS LAST",
    "risk_class_distribution": "registros DESC, risco_classe NULLS LAST",
    "critical_conditions": "indice_fwi DESC NULLS LAST, foco_id",
    "weather_band_summary": "focos_na_faixa DESC, regiao NULLS LAST, temp_atual_api NULLS LAST",
}


def cells(report: DataFrame, number: int, order: str) -> DataFrame:
    """Columns consulta, linha, coluna, numero and texto: one row for each cell of ``report``."""
    values = []
    for field in report.schema.fields:
        text = isinstance(field.dataType, T.StringType)
        values.append(F.struct(
            F.lit(field.name).alias("coluna"),
            (F.lit(None) if text else F.col(field.name)).cast("double").alias("numero"),
            (F.col(field.name) if text else F.lit(None)).cast("string").alias("texto")))
    lines = report.select(F.expr(f"row_number() OVER (ORDER BY {order})").alias("linha"), F.array(*values).alias("cells"))
    return lines.select(F.lit(number).alias("consulta"), "linha", F.inline("cells"))


def all_cells(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Every cell of the seven reports, numbered from 1 in their usual order."""
    parts = []
    for number, name in enumerate(reports.SEVEN_REPORTS, 1):
        tables = (facts, weather) if name == "weather_band_summary" else (facts,)
        parts.append(cells(getattr(reports, name)(*tables), number, LINE_ORDER[name]))
    return reduce(DataFrame.unionAll, parts)
