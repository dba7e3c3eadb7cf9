"""Exact rounding rules used by the reports.

Three conventions appear in the reports:

* reports: half-up (away from zero) to a fixed number of decimals, computed from exact integer
  sums so that partitioning or floating point can never move a tie;
* cluster profiles: ``rint(10 * x) / 10`` in double precision (ties to even);
* dashboards: ``floor(100 * (a / b) + 0.5)`` in double precision, dividing first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(x: Column, y: Column) -> Column:
    """Exact floor division of a non-negative long by a positive long, as a long."""
    return ((x - F.pmod(x, y)) / y).cast("long")


def _half_up_ratio(num: Column, den: Column) -> Column:
    """round_half_up(num / den) for longs with den > 0, rounding ties away from zero."""
    mag = _floor_div(2 * F.abs(num) + den, 2 * den)
    return F.when(num >= 0, mag).otherwise(-mag)


def pct(num: Column, den: Column) -> Column:
    """100·num/den rounded half-up to one decimal; NULL when den is 0 or NULL."""
    num = num.cast("long")
    den = den.cast("long")
    return F.when(den != 0, _half_up_ratio(num * 1000, den).cast("double") / 10.0)


def mean_half_up(total: Column, count: Column, scale: int = 1, decimals: int = 1) -> Column:
    """Exact mean total/count rounded half-up to ``decimals`` places.

    ``total`` is an exact sum expressed in units of ``10**-scale`` (for example a decimal(5,1)
    sum multiplied by 10 and cast to long), ``count`` the number of summed values. NULL when
    ``count`` is 0.
    """
    shift = decimals - scale
    num = total.cast("long")
    den = count.cast("long")
    if shift >= 0:
        num = num * (10**shift)
    else:
        den = den * (10 ** (-shift))
    rounded = _half_up_ratio(num, den)
    if decimals == 0:
        return F.when(den != 0, rounded)
    return F.when(den != 0, rounded.cast("double") / float(10**decimals))


def decimal_tenths(col: Column) -> Column:
    """A decimal(p,1) value as an exact long count of tenths."""
    return (col * 10).cast("long")


def rint_tenth(x: Column) -> Column:
    """rint(10·x)/10 in double precision: one decimal, ties to even."""
    return F.rint(x * 10.0) / 10.0


def whole_percent_js(num: Column, den: Column) -> Column:
    """floor(100·(num/den) + 0.5) in double precision, dividing first; NULL when den is 0."""
    return F.when(den != 0, F.floor((num.cast("double") / den.cast("double")) * 100.0 + 0.5).cast("int"))


def whole_percent_even(num: Column, den: Column) -> Column:
    """100·num/den rounded to a whole number with ties to even; NULL when den is 0."""
    return F.when(den != 0, F.rint(num.cast("double") * 100.0 / den.cast("double")).cast("int"))
