"""Time arithmetic on ``timestamp_ntz`` columns, kept inside Spark's codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as a double, fractions kept."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / MICROS_PER_SECOND


def days_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in days as a double, fractions kept."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / MICROS_PER_DAY


def day_range(day: str | Column) -> tuple[Column, Column]:
    """Start and end (exclusive) of a UTC calendar day, as ``timestamp_ntz``."""
    start = _c(day).cast("timestamp_ntz")
    return start, F.timestamp_add("DAY", F.lit(1), start)
