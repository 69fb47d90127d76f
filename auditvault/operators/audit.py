"""Audits of built tables: row counts by run and column profiles.

An audited table is any DataFrame with an ``invocation_id`` column naming the
run that wrote each row.  Rows from the run being audited are its inserts;
all other rows, NULL ids included, were there before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditvault.schemas import EVENT_COLUMNS

RUN_COLUMN = "invocation_id"
#: Distinct-value sketches have 2 to this power registers, for a standard error of 0.8%.
SKETCH_SIZE = 14


def require_run_column(df: DataFrame, column: str = RUN_COLUMN) -> None:
    if column not in df.columns:
        raise ValueError(f"an audited table needs a {column!r} column naming the run that wrote each row")


def count_columns(run_id: str | Column, column: str = RUN_COLUMN, compat: bool = False) -> list[Column]:
    """The three audit counts as aggregate expressions, for one run id.

    ``initial_row_count`` counts rows from other runs (NULL ids included),
    ``invocation_row_count`` rows from this run, ``final_row_count`` all rows.
    An empty table gives 0, 0, 0; ``compat`` gives NULL, NULL, 0 as a sum would.
    """
    rid = run_id if isinstance(run_id, Column) else F.lit(run_id)
    mine = F.col(column).eqNullSafe(rid)
    if compat:
        initial = F.sum(F.when(mine, 0).otherwise(1)).cast("bigint")
        inserted = F.sum(F.when(mine, 1).otherwise(0)).cast("bigint")
    else:
        initial = F.count_if(~mine)
        inserted = F.count_if(mine)
    return [
        initial.alias("initial_row_count"),
        inserted.alias("invocation_row_count"),
        F.count(F.lit(1)).alias("final_row_count"),
    ]


def run_counts(df: DataFrame, run_id: str, column: str = RUN_COLUMN, compat: bool = False) -> DataFrame:
    """One row with the three audit counts of a table for run ``run_id`` (one scan, one column read)."""
    require_run_column(df, column)
    return df.agg(*count_columns(run_id, column, compat))


def run_counts_by(df: DataFrame, keys: Sequence[str], run_id: str, column: str = RUN_COLUMN) -> DataFrame:
    """The three audit counts per group ``keys`` (for example per model of a shared table)."""
    require_run_column(df, column)
    return df.groupBy(*keys).agg(*count_columns(run_id, column))


def counts_per_run(df: DataFrame, keys: Sequence[str], column: str = RUN_COLUMN) -> DataFrame:
    """Audit counts of every group for every run that wrote to it.

    One row per group and non-NULL run id R: rows from R, rows from other runs
    (NULL ids included) and all rows of the group.  Rows are first counted per
    (group, run), which Spark combines before the shuffle, so a hot group costs
    no more than any other; totals come from those partial counts.
    """
    require_run_column(df, column)
    per_run = df.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("rows"))
    return counts_from_groups(per_run, keys, column)


def counts_from_groups(per_run: DataFrame, keys: Sequence[str], column: str = RUN_COLUMN) -> DataFrame:
    """Audit counts per group and non-NULL run from row counts per (group, run) in column ``rows``.

    The NULL run's rows count toward every other run's ``initial_row_count``.
    """
    per_run = per_run.withColumnRenamed("rows", "invocation_row_count")
    totals = per_run.groupBy(*keys).agg(F.sum("invocation_row_count").alias("final_row_count"))
    key = F.struct(*keys)
    runs = per_run.where(F.col(column).isNotNull()).withColumn("__k", key)
    return (
        runs.join(totals.withColumn("__k", key).drop(*keys), "__k")
        .select(
            *keys,
            column,
            (F.col("final_row_count") - F.col("invocation_row_count")).cast("bigint").alias("initial_row_count"),
            F.col("invocation_row_count").cast("bigint"),
            F.col("final_row_count").cast("bigint"),
        )
    )


def _is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def profile_expressions(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    exprs = []
    for i, name in enumerate(columns):
        c = F.col(name)
        empty = c.isNull() | (c == "") if _is_text(df.schema[name].dataType) else c.isNull()
        exprs += [F.count_if(empty).alias(f"e{i}"), F.count_distinct(c).cast("bigint").alias(f"u{i}")]
    return exprs


def profile_rows(df: DataFrame, columns: Sequence[str]) -> Column:
    """The per-column aggregates of :func:`profile_expressions` turned into one struct per column."""
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.lit(df.schema[name].dataType.simpleString()).alias("data_type_name"),
                    F.col(f"e{i}").alias("empty_row_count"),
                    F.col(f"u{i}").alias("unique_value_count"),
                )
                for i, name in enumerate(columns)
            ]
        )
    )


def column_profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = (),
    approx: bool = False,
) -> DataFrame:
    """Profile columns: type, empty values and distinct values, optionally per group ``keys``.

    ``empty_row_count`` counts NULLs and, in text columns, values exactly ''
    (' ' is not empty).  ``unique_value_count`` counts distinct non-NULL
    values compared exactly; ``approx`` estimates them from one small sketch
    per column instead.  ``data_type_name`` is Spark's name of the column type.
    All columns are profiled in one aggregate.
    """
    if approx:
        return estimated(column_sketches(df, columns, keys)).drop("row_count")
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(*profile_expressions(df, cols))
    return agg.select(*keys, profile_rows(df, cols))


def column_sketches(df: DataFrame, columns: Sequence[str] | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Profiles that can be merged: per column its type, row count, empty values and a sketch of its distinct values.

    Profiles of parts of a table add up to that of the whole (see :func:`merged_sketches`), so a table that
    grows is profiled by reading its new rows only.  Values are compared as text; a sketch takes some
    kilobytes at most, whatever the number of values.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    aggregates = [F.count(F.lit(1)).alias("row_count")]
    for i, name in enumerate(cols):
        c = F.col(name)
        empty = c.isNull() | (c == "") if _is_text(df.schema[name].dataType) else c.isNull()
        # a sketch leaves out empty text, so every value gets a leading character
        sketch = F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string")), F.lit(SKETCH_SIZE))
        aggregates += [F.count_if(empty).alias(f"e{i}"), sketch.alias(f"s{i}")]
    found = df.groupBy(*keys).agg(*aggregates)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(df.schema[name].dataType.simpleString()).alias("data_type_name"),
            F.col("row_count"),
            F.col(f"e{i}").alias("empty_row_count"),
            F.col(f"s{i}").alias("sketch"),
        )
        for i, name in enumerate(cols)
    ]
    return found.select(*keys, F.inline(F.array(*rows)))


def merged_sketches(profiles: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per column (and ``keys``) from profiles of several parts, in any order; of two types the greater name wins."""
    return profiles.groupBy(*keys, "column_name").agg(
        F.max("data_type_name").alias("data_type_name"),
        F.sum("row_count").alias("row_count"),
        F.sum("empty_row_count").alias("empty_row_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )


def estimated(profiles: DataFrame) -> DataFrame:
    """Profiles with ``unique_value_count``, the estimated number of distinct values, in place of the sketch."""
    return profiles.withColumn("unique_value_count", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0))).drop("sketch")


def log_event(df: DataFrame, ctx, schema: str, name: str, column: str = RUN_COLUMN, compat: bool = False) -> DataFrame:
    """The invocation-stage row that logs one built table for run context ``ctx``.

    Columns are those of the invocation stage: the context's run id, versions,
    clock and Y/N flags, the table's schema and name, and its three counts.
    """
    require_run_column(df, column)
    counts = df.agg(*count_columns(ctx.invocation_id, column, compat))
    values = {**ctx.columns(), "model_schema": F.lit(schema), "model_name": F.lit(name)}
    return counts.select(*[values[c].alias(c) if c in values else F.col(c) for c in EVENT_COLUMNS])


def log_tables(tables: dict[tuple[str, str], DataFrame], ctx, skip_schema: str | None = None) -> DataFrame:
    """Log rows for several built tables, keyed by (schema, name), as one DataFrame.

    Tables in ``skip_schema`` (the audit's own schema) are not logged.  The rows
    are computed by a single action when the result is written.
    """
    rows = [log_event(df, ctx, s, n) for (s, n), df in tables.items() if s != skip_schema]
    if not rows:
        raise ValueError("no table left to log")
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
