"""Time helpers that do not depend on the session time zone.

Register timestamps are instants; dates derived from them are UTC dates, computed from epoch
microseconds so that a session configured for another zone gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_week_start(ts: Column) -> Column:
    """The Monday (UTC) on or before the date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int")
    # 1970-01-01 was a Thursday, three days after a Monday.
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))


def hours_between(later: Column, earlier: Column) -> Column:
    """later − earlier in hours, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / float(MICROS_PER_HOUR)


def utc_month(ts: Column) -> Column:
    """The UTC calendar month of a timestamp, as months since January of year 0."""
    return F.year(utc_date(ts)) * 12 + F.month(utc_date(ts)) - 1


def month_start(month: Column) -> Column:
    """The first day of a month given as ``utc_month`` gives it."""
    return F.make_date(F.floor(month / 12).cast("int"), F.pmod(month, F.lit(12)) + 1, F.lit(1))
