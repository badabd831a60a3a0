"""Event time helpers and epoch conversions. Timestamps are stored as UTC instants with microsecond precision."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.expressions import floor_div

EPOCH = datetime(1970, 1, 1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive inputs are assumed to be in UTC."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_epoch_micros(dt: datetime) -> int:
    return to_micros(as_utc(dt) - EPOCH)


def time_literal(dt: datetime) -> Column:
    """Build a timestamp literal from `dt`, independent of the system time zone."""
    return timestamp_micros(lit(to_epoch_micros(dt)))


def zero_time() -> Column:
    """Return 0001-01-01 00:00:00, the sentinel that producers use for an unset timestamp."""
    return time_literal(datetime.min)


def null_if_zero_time(timestamp: Column) -> Column:
    """Cast to a timestamp, replacing the zero time with null."""
    return nullif(timestamp.cast("timestamp"), zero_time())


def event_time(designated_time: Column, arrival_time: Column) -> Column:
    """Return the record's designated timestamp, falling back to its arrival time if unset."""
    return coalesce(null_if_zero_time(designated_time), arrival_time.cast("timestamp"))


def from_epoch(offset: Column, unit_micros: int) -> Column:
    """Convert an epoch offset in units of `unit_micros` to a timestamp, or null outside the years 1 to 9999."""
    in_range = offset.between(
        to_epoch_micros(datetime.min) // unit_micros,
        to_epoch_micros(datetime.max) // unit_micros,
    )
    return when(in_range, timestamp_micros(offset * unit_micros))


def from_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to microseconds."""
    return timestamp_micros(floor_div(nanos, 1000))


def in_range(timestamp: Column, start: datetime | None, end: datetime | None) -> Column:
    """Return whether `timestamp` is in [start, end). Pass None to leave either side unbounded."""
    start_condition = lit(True) if start is None else timestamp >= time_literal(start)
    return (
        start_condition
        if end is None
        else start_condition & (timestamp < time_literal(end))
    )


def fits_nanos(timestamp: Column) -> Column:
    """Return whether `timestamp` is in 1678 to 2261, the full years representable as 64-bit epoch nanoseconds."""
    return in_range(timestamp, datetime(1678, 1, 1), datetime(2262, 1, 1))


def format_epoch_nanos(timestamp: Column) -> Column:
    """Format `timestamp` as a string of epoch nanoseconds."""
    micros = unix_micros(timestamp)
    return when(micros == 0, "0").otherwise(concat(micros.cast("string"), lit("000")))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `width` that contains `timestamp`."""
    return floor_div(unix_micros(timestamp), to_micros(width))


def micros_between(start: Column, end: Column) -> Column:
    return unix_micros(end.cast("timestamp")) - unix_micros(start.cast("timestamp"))
