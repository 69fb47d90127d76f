"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value worked out once per row, also where `use` reads it within a loop over an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
