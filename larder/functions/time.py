"""Timestamps and calendar parts.

All times are local wall-clock TIMESTAMP_NTZ values; sessions are pinned to UTC so that no
conversion ever happens.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound of an open (current) version in a versioned dimension.
OPEN_END = dt.datetime(2099, 12, 31, 0, 0, 0)
# Cursor used for document loads when none is stored yet.
DOCUMENT_START = dt.datetime(2022, 1, 1, 0, 0, 0)
# Years the time dimension accepts.
MIN_YEAR, MAX_YEAR = 2022, 2499


def literal(value) -> Column:
    """A literal for comparisons with TIMESTAMP_NTZ columns, free of any time zone.

    A Python datetime becomes a zoned timestamp in Spark; its text cast to TIMESTAMP_NTZ
    is the same wall-clock instant whatever the session or process zone.
    """
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)


def open_end() -> Column:
    return literal(OPEN_END)


def read_ts(text: Column) -> Column:
    """Timestamp text (``YYYY-MM-DD HH:MM:SS`` with optional fraction) at full precision."""
    return text.try_cast("timestamp_ntz")


def time_text(ts: Column) -> Column:
    """Time of day as ``HH:mm:ss.SSSSSS`` (always six fractional digits)."""
    return F.date_format(ts, "HH:mm:ss.SSSSSS")


def minus_one_microsecond(ts: Column) -> Column:
    return ts - F.expr("INTERVAL 1 MICROSECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with microsecond fractions, as DOUBLE."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole microseconds; zone-free on TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", start, end)


def month_bounds_before(run_date: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month before ``run_date``."""
    first_this = run_date.replace(day=1)
    last_prev = first_this - dt.timedelta(days=1)
    return last_prev.replace(day=1), last_prev


def year_in_range(ts: Column) -> Column:
    y = F.year(ts)
    return (y >= F.lit(MIN_YEAR)) & (y <= F.lit(MAX_YEAR))
