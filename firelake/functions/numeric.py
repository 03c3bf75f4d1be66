"""Exact decimal arithmetic, half-away-from-zero rounding and numeric bands."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN is a missing token of the source files; store it as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for integral a and positive integral b."""
    return F.call_function("div", a - F.pmod(a, b), b)


def rounded_quotient(num: Column, den: Column, scale: int = 1) -> Column:
    """num / den rounded half away from zero to ``scale`` decimals, as a double.

    ``num`` and ``den`` are integral (counts, sums of unscaled decimals). The
    quotient is computed in integer arithmetic, so no intermediate rounding can
    move a value across a half-way point. NULL when ``den`` is 0 or NULL.
    """
    f = 10 ** scale
    n = num.cast("long") * F.lit(f)
    d = den.cast("long")
    mag = _floor_div(F.abs(n) * 2 + d, d * 2)
    signed = F.when(n < 0, -mag).otherwise(mag)
    return F.when(d > 0, signed / F.lit(float(f)))


def unscaled(col: Column | str, scale: int) -> Column:
    """Integer count of 10**-scale units in a decimal value (exact)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * F.lit(10 ** scale)).cast("long")


def exact_mean(sum_unscaled: Column, count: Column, in_scale: int, out_scale: int = 1) -> Column:
    """Mean of decimals from their unscaled sum and count, rounded half away from zero."""
    return rounded_quotient(sum_unscaled, count * F.lit(10 ** in_scale), out_scale)


def percent(part: Column, whole: Column, scale: int = 1) -> Column:
    """part * 100 / whole, exact, rounded half away from zero."""
    return rounded_quotient(part * F.lit(100), whole, scale)


def whole_degree_band(col: Column | str) -> Column:
    """Latitude band: the stored decimal rounded half away from zero to an integer."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 0).cast("int")


def floor_band(col: Column | str, width: int | float) -> Column:
    """Largest multiple of ``width`` not above the value (as an int)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.floor(c / F.lit(width)) * F.lit(width)).cast("int")
