"""Arithmetic on TIMESTAMP_NTZ values interpreted as UTC, regardless of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def moment(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``F.lit`` alone would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def to_instant(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to a TIMESTAMP, as required for watermarks."""
    return F.timestamp_seconds(seconds_between(moment(EPOCH), timestamp_ntz))


def from_instant(instant: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), moment(EPOCH))
