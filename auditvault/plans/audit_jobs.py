"""Audit jobs over built models: counts per run, column profiles, staged audit rows."""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditvault.context import METRICS_SCHEMA, RunContext
from auditvault.operators import audit
from auditvault.plans import vault
from auditvault.plans.loading import VaultLoader
from auditvault.plans.vault_jobs import FIRST_LOAD, NEXT_LOAD, log_of, only_result, store_for
from auditvault.schemas import COLUMN_STAGE, COLUMN_STAGE_COLUMNS, EVENT_COLUMNS, INVOCATION_EVENT
from auditvault.sources.store import TableStore
from auditvault.sources.tables import read_table

MODEL_KEYS = ["model_schema", "model_name"]
PROFILED_COLUMNS = ["invocation_id", "record_key", "status", "amount", "updated_at", "note"]
LABELED_EVENT_COLUMNS = [
    "event_name",
    "event_schema",
    "event_model",
    "invocation_id",
    "project_version",
    "initial_row_count",
    "run_row_count",
    "final_row_count",
]
INVOCATION_STAGE_TABLE = "invocation_stage"
COLUMN_STAGE_TABLE = "column_stage"


def demo_context(run_id: str, non_destructive: bool = True, full_refresh: bool = False) -> RunContext:
    """The run context of the audit jobs: a fixed demo project auditing at 2026-04-01."""
    return RunContext(
        invocation_id=run_id,
        engine_version="1.8.1",
        project_name="audit_demo",
        project_version="1.0.0",
        package_name="audit_demo",
        package_version="1.0.0",
        event_timestamp=dt.datetime(2026, 4, 1),
        strict_mode=False,
        non_destructive=non_destructive,
        full_refresh=full_refresh,
    )


def latest_run_id(model_rows: DataFrame) -> str | None:
    """The greatest non-NULL run id of the built rows (text order): the run being audited."""
    return model_rows.agg(F.max("invocation_id")).first()[0]


def built_models(catalog: DataFrame) -> DataFrame:
    """Models to audit: every catalog model outside the audit's own schema."""
    return catalog.where(F.col("model_schema") != F.lit(METRICS_SCHEMA)).select(*MODEL_KEYS).distinct()


def audit_rows(catalog: DataFrame, model_rows: DataFrame, ctx: RunContext) -> DataFrame:
    """One invocation-stage row per built model: context values and the model's three counts.

    A model's rows are those of ``model_rows`` with exactly its schema and name;
    a model without rows gets 0, 0, 0.
    """
    counts = audit.run_counts_by(model_rows, MODEL_KEYS, ctx.invocation_id)
    joined = built_models(catalog).join(counts, MODEL_KEYS, "left")
    values = ctx.columns()
    cols = []
    for c in EVENT_COLUMNS:
        if c in MODEL_KEYS:
            cols.append(F.col(c))
        elif c.endswith("_row_count"):
            cols.append(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c))
        else:
            cols.append(values[c].alias(c))
    return joined.select(*cols)


def labeled_events(catalog: DataFrame, model_rows: DataFrame, ctx: RunContext) -> DataFrame:
    """Per built model, the run event labeled with the run's modes and its three counts."""
    rows = audit_rows(catalog, model_rows, ctx)
    return rows.select(
        F.lit(ctx.event_name).alias("event_name"),
        F.col("model_schema").alias("event_schema"),
        F.col("model_name").alias("event_model"),
        "invocation_id",
        "project_version",
        "initial_row_count",
        F.col("invocation_row_count").alias("run_row_count"),
        "final_row_count",
    )


def column_stage_rows(catalog: DataFrame, model_rows: DataFrame, ctx: RunContext, columns=PROFILED_COLUMNS) -> DataFrame:
    """One column-stage row per built model with rows and per profiled column."""
    profiled = audit.column_profile(model_rows, columns, keys=MODEL_KEYS)
    models = profiled.join(built_models(catalog), MODEL_KEYS, "left_semi")
    values = ctx.columns()
    cols = [F.col(c) if c in profiled.columns else values[c].alias(c) for c in COLUMN_STAGE_COLUMNS]
    return models.select(*cols)


def metrics_store(spark: SparkSession, name: str) -> TableStore:
    """The run's metrics schema with typed invocation and column stages, created when missing."""
    store = store_for(spark, name)
    store.create_if_missing(INVOCATION_STAGE_TABLE, INVOCATION_EVENT)
    store.create_if_missing(COLUMN_STAGE_TABLE, COLUMN_STAGE)
    return store


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, RunContext]:
    catalog = read_table(spark, folder, "model_catalog")
    rows = read_table(spark, folder, "model_rows")
    return catalog, rows, demo_context(latest_run_id(rows))


def audit_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each model for each run that wrote to it."""
    return audit.counts_per_run(read_table(spark, folder, "model_rows"), MODEL_KEYS)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact profile of every column of the built rows."""
    return audit.column_profile(read_table(spark, folder, "model_rows"))


def column_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column with approximate distinct counts, from one small sketch per column."""
    return audit.column_profile(read_table(spark, folder, "model_rows"), approx=True)


def audit_built_models(spark: SparkSession, folder: str) -> DataFrame:
    """Log one audit row per built model into the run's typed invocation stage, in one write."""
    catalog, rows, ctx = _inputs(spark, folder)
    store = metrics_store(spark, "audit_built_models")
    store.append(INVOCATION_STAGE_TABLE, audit_rows(catalog, rows, ctx))
    return store.read(INVOCATION_STAGE_TABLE)


def audit_column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of every built model into the run's typed column stage, in one write."""
    catalog, rows, ctx = _inputs(spark, folder)
    store = metrics_store(spark, "audit_column_profiles")
    store.append(COLUMN_STAGE_TABLE, column_stage_rows(catalog, rows, ctx))
    return store.read(COLUMN_STAGE_TABLE)


def audit_labeled_events(spark: SparkSession, folder: str) -> DataFrame:
    """Labeled run events (non-destructive and full refresh) with each model's counts."""
    catalog = read_table(spark, folder, "model_catalog")
    rows = read_table(spark, folder, "model_rows")
    ctx = demo_context(latest_run_id(rows), non_destructive=True, full_refresh=True)
    return labeled_events(catalog, rows, ctx)


def audit_and_historize(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the built models and load that run's audit rows into a vault holding the staged history.

    The vault is first rebuilt from the whole invocation stage.  The run's
    audit rows go to a per-run stage table, which is loaded as one batch under
    the incremental rules and dropped only after the load succeeded.  Returns
    the rows the batch appended per vault table.
    """
    catalog, rows, ctx = _inputs(spark, folder)
    store = store_for(spark, "audit_and_historize")
    loader = VaultLoader(store)
    loader.full_refresh(log_of(spark, folder), FIRST_LOAD)

    run_stage = "stage_" + re.sub(r"[^A-Za-z0-9_]", "_", ctx.invocation_id or "unknown")
    store.create_if_missing(run_stage, INVOCATION_EVENT)
    store.append(run_stage, audit_rows(catalog, rows, ctx))
    attempt = uuid.uuid4().hex
    loader.load_batch(vault.invocation_log(store.read(run_stage)), NEXT_LOAD, f"audit-{ctx.invocation_id}", attempt=attempt)
    store.drop(run_stage)
    return only_result(store, loader.appended_by_attempt(attempt))
