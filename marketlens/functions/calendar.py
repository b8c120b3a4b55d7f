"""Calendar expressions on time-zone-free timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_text(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp_ntz, NULL for NULL, independent of the session time zone."""
    return F.substring(ts.cast("string"), 1, 7)


def week_monday(day: Column) -> Column:
    """Week of the year, Monday-start, 0 to 53, week 1 the first with four days.

    floor((day_of_year + 9 - w) / 7) with w = 0 for Monday to 6 for Sunday.
    """
    return F.floor((F.dayofyear(day) + F.lit(9) - F.weekday(day)) / 7).cast("int")


def week_sunday(day: Column) -> Column:
    """Week of the year, Sunday-start, 0 before the year's first Sunday, up to 53.

    floor((day_of_year + 7 - w) / 7) with w = 1 for Sunday to 7 for Saturday.
    """
    return F.floor((F.dayofyear(day) + F.lit(7) - F.dayofweek(day)) / 7).cast("int")


def hour_start(ts: Column) -> Column:
    """The full hour that a timestamp_ntz falls in, also where the session's time zone skips that hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one timestamp_ntz to another, independent of the session time zone."""
    return ((end - start).cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")
