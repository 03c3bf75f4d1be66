"""Threshold classification and season labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

from firelake.schemas import DRY_LABEL, DRY_SEASON, RISK_BOUNDS, RISK_LABELS, WET_LABEL


def classify_thresholds(
    col: Column | str,
    bounds: Sequence[float] = RISK_BOUNDS,
    labels: Sequence[str] = RISK_LABELS,
    null_label: str | None = None,
) -> Column:
    """Label values by ascending bounds; a bound belongs to the higher class.

    ``labels`` has one more entry than ``bounds``. A NULL value fails every
    comparison and takes the last label, unless ``null_label`` is given.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels must have one more entry than bounds")
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for bound, label in zip(bounds, labels):
        cond = c < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.otherwise(labels[-1])
    if null_label is not None:
        expr = F.when(c.isNull(), null_label).otherwise(expr)
    return expr


def case_between(col: Column | str, lo, hi, inside: str, outside: str) -> Column:
    """Label an inclusive range; NULL takes the outside label, like SQL's CASE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.between(lo, hi), inside).otherwise(outside)


def season(col: Column | str = "mes") -> Column:
    """Dry season for months 5 to 9 inclusive, wet otherwise."""
    return case_between(col, DRY_SEASON[0], DRY_SEASON[1], DRY_LABEL, WET_LABEL)
