"""Durations in integer microseconds, and UTC calendar fields independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from airside.functions.columns import ColumnOrName
from airside.functions.exact import floor_div, to_wide_decimal

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    return F.lit(as_utc(moment))


def add_micros(timestamp: ColumnOrName, micros: Column | int) -> Column:
    """Add microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional minutes from ``start`` to ``end``."""
    return micros_between(start, end) / MINUTE


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / HOUR


def total_micros(micros: ColumnOrName) -> Column:
    """Aggregate: sum durations exactly, so the result does not depend on partitioning."""
    return F.sum(to_wide_decimal(micros))


def total_duration(micros: ColumnOrName, unit: int) -> Column:
    """Aggregate: sum durations in ``unit``. Returns null if there are none."""
    return total_micros(micros).cast("double") / unit


def mean_duration(micros: ColumnOrName, unit: int) -> Column:
    """Aggregate: average the non-null durations in ``unit``. Returns null if there are none."""
    return F.try_divide(total_duration(micros, unit), F.count(micros))


def time_bucket_index(timestamp: ColumnOrName, bucket_micros: int) -> Column:
    """Return the index of the timestamp's bucket, counting buckets of ``bucket_micros`` from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), bucket_micros)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(time_bucket_index(timestamp, HOUR) * HOUR)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")
