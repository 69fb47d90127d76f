"""Check jobs: data assertions on the stage and the built rows, the seed load, the check suite."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditvault.context import ntz
from auditvault.operators import checks
from auditvault.plans.vault_jobs import store_for
from auditvault.sources import seed
from auditvault.sources.tables import read_table

AS_OF = dt.datetime(2026, 4, 1)
PEOPLE_TABLE = "data_people"
PEOPLE_QUARANTINE = "data_people_quarantine"


def _stage(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invocation_stage")


def check_assert_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Logged initial plus run row counts must add up to the final row count."""
    return checks.assert_equal(_stage(spark, folder), "initial_row_count + invocation_row_count", "final_row_count")


def check_not_empty_string(spark: SparkSession, folder: str) -> DataFrame:
    """Built rows must carry no empty status text."""
    return checks.not_empty_string(read_table(spark, folder, "model_rows"), "status")


def check_failing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that fail the row-level checks, traced to their model and run.

    Each check's failing rows go to a table of their own with all columns; the
    result lists what identifies them, NULL where a table has no such column.
    """
    failing = [
        ("assert_equal", "invocation_stage", checks.unequal("initial_row_count + invocation_row_count", "final_row_count"), None),
        ("not_empty_string", "model_rows", checks.is_empty_string("status"), "row_id"),
        ("expression_is_true", "assertion_rows", checks.is_false("col_a + col_b = 1"), "id"),
    ]
    store, listed = store_for(spark, "check_failing_rows"), []
    for check, table, fails, row_id in failing:
        store.overwrite(f"failed_{check}", read_table(spark, folder, table).where(fails))
        rows = store.read(f"failed_{check}")
        own = lambda c, kind: (F.col(c) if c in rows.columns else F.lit(None)).cast(kind)
        names = [own(c, "string").alias(c) for c in ("invocation_id", "model_schema", "model_name")]
        listed.append(rows.select(F.lit(check).alias("check_name"), own(row_id, "bigint").alias("row_id"), *names, own("event_timestamp", "timestamp_ntz").alias("event_timestamp")))
    return checks.run_all(listed)


def check_not_constant(spark: SparkSession, folder: str) -> DataFrame:
    """The strict-mode flag must not be constant across the stage."""
    return checks.not_constant(_stage(spark, folder), "flag_strict_mode")


def check_at_least_one(spark: SparkSession, folder: str) -> DataFrame:
    """Built rows must name at least one writing run."""
    return checks.at_least_one(read_table(spark, folder, "model_rows"), "invocation_id")


def check_expression_is_true(spark: SparkSession, folder: str) -> DataFrame:
    """No run may insert more rows than the table holds afterwards."""
    return checks.expression_is_true(_stage(spark, folder), "invocation_row_count <= final_row_count")


def check_recency(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The stage must have logged an event within a day of ``as_of``."""
    return checks.recency(_stage(spark, folder), "event_timestamp", "day", 1, ntz(as_of))


def check_equal_rowcount(spark: SparkSession, folder: str) -> DataFrame:
    """The stage must hold no repeated rows: its row count against its distinct rows."""
    st = _stage(spark, folder)
    return checks.equal_rowcount(st, st.distinct())


def check_cardinality_equality(spark: SparkSession, folder: str) -> DataFrame:
    """Both stages must log the same number of rows per project."""
    col_stage = read_table(spark, folder, "column_stage")
    return checks.cardinality_equality(_stage(spark, folder), "project_name", col_stage, "project_name")


def load_people(spark: SparkSession, lines: DataFrame, name: str = "seed_people_load"):
    """Parse people CSV lines; replace the typed table and the quarantine in a fresh store."""
    store = store_for(spark, name)
    parsed = seed.parse_people(lines)
    store.overwrite(PEOPLE_TABLE, seed.typed_people(parsed))
    store.overwrite(PEOPLE_QUARANTINE, seed.quarantined_lines(parsed))
    return store


def seed_people_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the people seed lines into a typed table and quarantine lines that do not parse."""
    store = load_people(spark, read_table(spark, folder, "people_csv_lines"))
    return store.read(PEOPLE_TABLE)


def checks_suite(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The six configured checks on their targets, one row per check."""
    rows = read_table(spark, folder, "assertion_rows")
    people = load_people(spark, read_table(spark, folder, "people_csv_lines"), "checks_suite").read(PEOPLE_TABLE)
    return checks.run_all(
        [
            checks.not_constant(rows, "field"),
            checks.at_least_one(rows, "field"),
            checks.expression_is_true(rows, "col_a + col_b = 1"),
            checks.recency(rows, "today", "day", 1, ntz(as_of)),
            checks.equal_rowcount(rows, rows),
            checks.cardinality_equality(people, "is_active", people, "is_active"),
        ]
    )
