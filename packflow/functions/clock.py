"""Timestamp arithmetic in plant-local time.

Timestamps are timezone-naive. Spark's standard date functions would convert them through the
session time zone, shifting them around daylight saving transitions. These expressions avoid that.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    substring,
    timestamp_seconds,
    translate,
    try_subtract,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_EPOCH = datetime(1970, 1, 1)


def at(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for a plant-local datetime."""
    return expr(f"timestamp_ntz '{moment:%Y-%m-%d %H:%M:%S.%f}'")


def seconds(num_seconds: Column | int) -> Column:
    """Return an interval of the given number of seconds."""
    return expr("interval 1 second") * num_seconds


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return try_subtract(end, start).cast("bigint")


def to_seconds(moment: Column | str) -> Column:
    """Convert a timestamp to whole epoch seconds."""
    return seconds_between(at(_EPOCH), moment)


def from_seconds(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of :func:`to_seconds`."""
    return at(_EPOCH) + seconds(epoch_seconds)


def to_micros(moment: Column | str) -> Column:
    """Convert a timestamp to epoch microseconds, avoiding time zone conversion in Python."""
    return (
        try_subtract(moment, at(_EPOCH)).cast("decimal(20, 6)") * MICROS_PER_SECOND
    ).cast("bigint")


def from_micros(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_micros`."""
    return at(_EPOCH) + expr("interval 0.000001 second") * epoch_micros


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return from_seconds(floor(to_seconds(moment) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def to_utc_instant(moment: Column | str) -> Column:
    """Interpret a timestamp as UTC, to the second. Watermarks require timezone-aware timestamps."""
    return timestamp_seconds(to_seconds(moment))


def compact_time(moment: Column) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss``."""
    return translate(substring(moment.cast("string"), 1, 19), "- :", "")


def time_of_day(moment: Column) -> Column:
    """Format a timestamp as ``HH:mm:ss``."""
    return substring(moment.cast("string"), 12, 8)
