"""Date and time helpers. All timestamps are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def floor_timestamp(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned window of ``seconds``."""
    epoch = unix_seconds(timestamp)
    return timestamp_seconds(epoch - pmod(epoch, lit(seconds)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def timestamp_from_nanos(name: str) -> Column:
    """Convert a column of epoch nanoseconds to a timestamp, rounding down to microseconds."""
    floored_nanos = col(name) - pmod(name, lit(1000))
    return timestamp_micros(call_function("div", floored_nanos, lit(1000)))


def month_index(date: Column | str) -> Column:
    """Return a sequential month number for computing differences in calendar months."""
    return year(date) * 12 + month(date)


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO day of the week (Monday is 1, Sunday is 7)."""
    return weekday(date) + 1
