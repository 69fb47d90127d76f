"""Data checks: each returns one row (check_name, failures, passed).

Every check is a single aggregate, so it costs one scan of the columns it
reads, with partial results combined before any shuffle.  The caller decides
whether a failure should stop a pipeline.  For the checks that judge single
rows, ``df.where(unequal(...))`` and its siblings give the failing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _result(df: DataFrame, name: str, failures: Column) -> DataFrame:
    return df.agg(failures.cast("bigint").alias("failures")).select(
        F.lit(name).alias("check_name"), "failures", (F.col("failures") == 0).alias("passed")
    )


def _expr(e: str | Column) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def unequal(actual: str | Column, expected: str | Column) -> Column:
    """Whether a row fails ``assert_equal``."""
    return _expr(actual) != _expr(expected)


def is_empty_string(column: str) -> Column:
    """Whether a row fails ``not_empty_string``."""
    return F.col(column) == ""


def is_false(expression: str | Column) -> Column:
    """Whether a row fails ``expression_is_true``."""
    return ~_expr(expression)


def assert_equal(df: DataFrame, actual: str | Column, expected: str | Column, name: str = "assert_equal") -> DataFrame:
    """Rows where two expressions differ; a NULL on either side passes."""
    return _result(df, name, F.count_if(unequal(actual, expected)))


def not_empty_string(df: DataFrame, column: str, name: str = "not_empty_string") -> DataFrame:
    """Rows whose value is exactly ''; NULL and blank values pass."""
    return _result(df, name, F.count_if(is_empty_string(column)))


def not_constant(df: DataFrame, column: str, name: str = "not_constant") -> DataFrame:
    """1 when the column has exactly one distinct non-NULL value; all NULL or no rows passes."""
    c = F.col(column)
    return _result(df, name, F.when(F.min(c) == F.max(c), 1).otherwise(0))


def at_least_one(df: DataFrame, column: str, name: str = "at_least_one") -> DataFrame:
    """1 when the column holds no non-NULL value (also with no rows)."""
    return _result(df, name, F.when(F.count(column) == 0, 1).otherwise(0))


def expression_is_true(df: DataFrame, expression: str | Column, name: str = "expression_is_true") -> DataFrame:
    """Rows where the predicate is false; rows where it is NULL pass."""
    return _result(df, name, F.count_if(is_false(expression)))


def recency(
    df: DataFrame, field: str, datepart: str, interval: int, as_of: Column, name: str = "recency"
) -> DataFrame:
    """1 when the newest value is older than ``as_of`` minus the interval, or there is none."""
    newest = F.max(field)
    cutoff = F.timestamp_add(datepart.upper(), F.lit(-interval), as_of)
    return _result(df, name, F.when(newest.isNull() | (newest < cutoff), 1).otherwise(0))


def equal_rowcount(df: DataFrame, other: DataFrame, name: str = "equal_rowcount") -> DataFrame:
    """Absolute difference of two row counts, from one aggregate over both inputs."""
    signed = df.select(F.lit(1).alias("__s")).unionByName(other.select(F.lit(-1).alias("__s")))
    return _result(signed, name, F.abs(F.coalesce(F.sum("__s"), F.lit(0))))


def cardinality_equality(
    df: DataFrame, column: str, other: DataFrame, other_column: str, name: str = "cardinality_equality"
) -> DataFrame:
    """(value, count) pairs found on one side only, both directions added; NULL is a value.

    Each side is counted per value, then the pairs of both sides are grouped
    together: a pair on both sides forms a group of two, a pair on one side
    only a group of one.
    """
    left = df.groupBy(F.col(column).alias("__v")).count()
    right = other.groupBy(F.col(other_column).alias("__v")).count()
    pairs = left.unionByName(right).groupBy("__v", "count").agg(F.count(F.lit(1)).alias("__sides"))
    return _result(pairs, name, F.count_if(F.col("__sides") == 1))


def run_all(results: list[DataFrame]) -> DataFrame:
    """Stack several one-row check results."""
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
