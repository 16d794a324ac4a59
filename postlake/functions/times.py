"""Time helpers that give UTC results whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_date_of_epoch(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds held as a double."""
    return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour (a tumbling one-hour window)."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_format(ts: Column, pattern: str) -> Column:
    """Render a timestamp as UTC wall-clock text with a datetime pattern."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000.0


# Batch-file time stamp: compact UTC, no colons or spaces, seconds resolution.
BATCH_TIME_PATTERN = "yyyyMMdd'T'HHmmss"
