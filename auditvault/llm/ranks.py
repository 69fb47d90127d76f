"""Numbering the rows of a whole table in order, without gathering them in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditvault.session import saved


def numbered(rows: DataFrame, *order: str | Column, name: str = "rank") -> DataFrame:
    """Add `name`, which counts the rows from 1 without gaps in the given order; rows equal in it follow in any order.

    Rows are dealt into ranges and sorted within each; a range starts after the rows of the ranges before it,
    so only one count per range meets in one task.  The order is written once, so repeated reads agree.
    """
    # an id from this function holds the number of its range above bit 33 and the row's place in the range below
    placed = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id()))
    placed = placed.withColumn("__range", F.shiftright("__at", 33))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    starts = counts.select("__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    place = F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))
    # one row per range
    return placed.join(F.broadcast(starts), "__range").select(*rows.columns, (F.col("__start") + place + 1).alias(name))
