"""Strict date and timestamp parsing, and date arithmetic in UTC."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

# Accepted formats: yyyy-MM-dd and yyyy-MM-dd'T'HH:mm:ss.SSS'Z'.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark triggers, watermarks and windows."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def leading_date(text: Column) -> Column:
    """Parse the first ten characters of ``text`` as a ``yyyy-MM-dd`` date. Return null if invalid."""
    prefix = substring(text, 1, 10)
    return when(prefix.rlike(DATE_PATTERN), prefix.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` timestamp. Return null if invalid or in another format."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def floor_timestamp(instant: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the Unix epoch."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def shift_timestamp(instant: Column, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving or other clock changes."""
    return timestamp_micros(unix_micros(instant) + to_micros(duration))


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def is_on_utc_date(instant: Column, day: date) -> Column:
    """Check whether a timestamp falls on ``day`` in UTC, using a range predicate to allow data skipping."""
    return instant.between(
        datetime.combine(day, time.min, UTC), datetime.combine(day, time.max, UTC)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def periods_between(start: Column, end: Column) -> Column:
    """Count the periods from ``start`` to ``end``: days for dates, the numeric difference for years and seasons."""
    return (end - start).cast("int")
