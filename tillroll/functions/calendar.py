"""Truncation and duration helpers for wall-clock timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``TIMESTAMP_NTZ`` through the session
time zone, so daylight saving can shift the result. These helpers avoid that conversion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def truncate_to_day(time: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.to_date(time)


def truncate_to_month(time: Column | str) -> Column:
    """Return the first day of the month as a date, for use as a compact grouping key."""
    return F.trunc(truncate_to_day(time), "month")


def month_label(time: Column | str) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return F.substring_index(truncate_to_day(time).cast("string"), "-", 2)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar months; January 31 to February 1 counts as one."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def truncate_to_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in seconds, with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration in fractional days."""
    return _seconds_to_units(seconds_between(start, end), SECONDS_PER_DAY)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration in fractional hours."""
    return _seconds_to_units(seconds_between(start, end), SECONDS_PER_HOUR)


def timestamp_ntz_literal(time: str | dt.date) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal from a value such as ``2024-07-01`` or ``2024-07-01 12:00:00``."""
    return F.lit(str(time)).cast("timestamp_ntz")


def month_start(month: str, months_later: int = 0) -> Column:
    """Return midnight on the first day of a ``YYYY-MM`` month, offset by ``months_later`` months."""
    first_day = dt.datetime.strptime(month, "%Y-%m").date()
    return timestamp_ntz_literal(first_day) + F.make_ym_interval(
        months=F.lit(months_later)
    )


def _seconds_to_units(seconds: Column, seconds_per_unit: int) -> Column:
    """Convert seconds to another unit. Whole microseconds are exact as doubles, so only the division rounds."""
    return F.rint(seconds.cast("double") * 1e6) / (seconds_per_unit * 1e6)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
