"""Rounding and exact averaging helpers.

Floating rounding differs between engines, so every rounded double goes through one
formula, ``floor(x * 10^d + 0.5) / 10^d`` (halves up).  Money and BMI stored as decimals are
averaged as integer units and divided once with exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` places, halves up, as a double."""
    scale = float(10 ** digits)
    return (F.floor(x.cast("double") * scale + F.lit(0.5)).cast("double") / F.lit(scale))


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of longs for b > 0 (the remainder is removed before dividing)."""
    exact = (a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    return exact.cast("long")


def units(x: Column, scale: int) -> Column:
    """A decimal with ``scale`` places as a long count of its smallest unit (cents for 2)."""
    return (x * F.lit(10 ** scale)).cast("long")


def ratio_half_up(num: Column, den: Column, digits: int, num_scale: int = 0) -> Column:
    """``num / (den * 10^num_scale)`` rounded halves up to ``digits`` places, exactly.

    ``num`` and ``den`` are long sums; the result is a double, null when ``den`` is 0 or null.
    """
    # Decimals: twice a sum of cents, scaled, outgrows a long on large books.
    big = F.lit(10 ** num_scale)
    top = num.cast("decimal(38,0)") * F.lit(2 * 10 ** digits) + den.cast("decimal(38,0)") * big
    bottom = F.when(den > 0, den.cast("decimal(38,0)") * (big * 2))
    q = floor_div(top, bottom)
    return F.when(den > 0, q.cast("double") / F.lit(float(10 ** digits)))


def mean_half_up(x: Column, digits: int, scale: int) -> Column:
    """Aggregate: mean of a decimal (or integer when scale is 0) column, halves up, exact."""
    return ratio_half_up(F.sum(units(x, scale)), F.count(x), digits, scale)
