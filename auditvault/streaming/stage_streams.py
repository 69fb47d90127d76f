"""Streaming jobs over the invocation stage and the built rows.

Every job writes through ``foreachBatch`` with a checkpoint.  Each micro-batch
writes into its own partition (keyed by the batch id) with a partition
overwrite, so a micro-batch that is replayed after a failure replaces what it
wrote before: a stop and restart neither loses nor repeats rows.  Aggregating
jobs keep their running totals in Spark's state store and emit only changed
groups (update mode); readers take each group's latest value.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditvault.functions.rules import stage_reject_reason
from auditvault.operators.audit import counts_from_groups
from auditvault.plans.loading import VaultLoader
from auditvault.plans.vault_jobs import only_result, store_for
from auditvault.schemas import VAULT_TABLES
from auditvault.sources.store import TableStore
from auditvault.streaming.sources import read_stream

BATCH = "batch_id"
LANDED = "landed_stage"
# Files per micro-batch: bounds the rows one micro-batch holds, however much has landed.
FILES_PER_TRIGGER = 64


def _with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))


def _schema_with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_per_group(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The value each group had in the last micro-batch that emitted it."""
    return (
        changelog.groupBy(*keys)
        .agg(F.max_by(F.struct(*[c for c in changelog.columns if c not in keys and c != BATCH]), BATCH).alias("__v"))
        .select(*keys, "__v.*")
    )


# -- validation and routing ----------------------------------------------------------------------------


def route_stage_stream(stream: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Judge each arriving stage row on its own; accepted rows to ``stage_clean``, the rest to ``stage_quarantine``."""
    judged = stream.withColumn("reason", stage_reject_reason())
    schema = _schema_with_batch(judged.schema)
    store.create_if_missing("stage_clean", schema, partition_by=BATCH)
    store.create_if_missing("stage_quarantine", schema, partition_by=BATCH)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        store.overwrite_partition("stage_clean", batch.where(F.col("reason").isNull()), BATCH, str(batch_id))
        store.overwrite_partition("stage_quarantine", batch.where(F.col("reason").isNotNull()), BATCH, str(batch_id))
        batch.unpersist()

    _run(judged, handle, checkpoint)


def stream_stage_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate stage rows as they stream in; returns every routed row with its reason."""
    store = store_for(spark, "stream_stage_quarantine")
    stream = read_stream(spark, folder, "invocation_stage", FILES_PER_TRIGGER)
    route_stage_stream(stream, store, f"{store_location(store)}/_checkpoint")
    return store.read("stage_clean").unionByName(store.read("stage_quarantine")).drop(BATCH)


# -- running aggregates ------------------------------------------------------------------------------------


def emit_changes(aggregated: DataFrame, store: TableStore, table: str, checkpoint: str) -> None:
    """Run a streaming aggregate in update mode, appending each micro-batch's changed groups to a changelog."""
    schema = _schema_with_batch(aggregated.schema)
    store.create_if_missing(table, schema, partition_by=BATCH)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.overwrite_partition(table, batch, BATCH, str(batch_id))

    _run(aggregated, handle, checkpoint, mode="update")


def hourly_log_counts(stream: DataFrame) -> DataFrame:
    """Per project and tumbling UTC hour of event time: events and rows inserted.

    No watermark: every row counts however late it is staged.  The state holds
    one small row per project and hour, so it grows with the time span, not
    with the number of rows.
    """
    return stream.groupBy("project_name", F.window("event_timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("invocation_row_count"), F.lit(0)).cast("bigint").alias("rows_inserted"),
    ).select(
        "project_name",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "events",
        "rows_inserted",
    )


def stream_hourly_log_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly logged events and inserted rows per project, kept current while the stage streams in."""
    store = store_for(spark, "stream_hourly_log_counts")
    stream = read_stream(spark, folder, "invocation_stage", FILES_PER_TRIGGER)
    emit_changes(hourly_log_counts(stream), store, "hourly_counts", f"{store_location(store)}/_checkpoint")
    return latest_per_group(store.read("hourly_counts"), ["project_name", "window_start"]).select(
        "project_name", "window_start", "window_end", "events", "rows_inserted"
    )


def stream_audit_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run row counts of the audited models, kept current while their rows stream in."""
    store = store_for(spark, "stream_audit_row_counts")
    keys = ["model_schema", "model_name", "invocation_id"]
    per_run = read_stream(spark, folder, "model_rows", FILES_PER_TRIGGER).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    emit_changes(per_run, store, "rows_per_run", f"{store_location(store)}/_checkpoint")
    return counts_from_groups(latest_per_group(store.read("rows_per_run"), keys), ["model_schema", "model_name"])


# -- loading the vault from a stream ----------------------------------------------------------------------


def load_stream_into_vault(stream: DataFrame, loader: VaultLoader, checkpoint: str) -> None:
    """Load what a streamed stage holds by now into the vault, one UTC staging day at a time, in day order.

    A day's rows may be spread over files and micro-batches, so micro-batches
    only land their rows in the store, each in a partition of its own that a
    retry overwrites.  The landed days are then loaded from there; those that
    have grown since an earlier run are loaded again.
    """
    loader.store.create_if_missing(LANDED, _schema_with_batch(stream.schema), partition_by=BATCH)

    def land(batch: DataFrame, batch_id: int) -> None:
        loader.store.overwrite_partition(LANDED, batch, BATCH, str(batch_id))

    _run(stream, land, checkpoint)
    loader.load_days(loader.store.read(LANDED).drop(BATCH))


def vault_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the streamed stage into the vault one staged day at a time; returns row counts."""
    loader = VaultLoader(store_for(spark, "vault_stream_load"))
    stream = read_stream(spark, folder, "invocation_stage", FILES_PER_TRIGGER)
    load_stream_into_vault(stream, loader, f"{store_location(loader.store)}/_checkpoint")
    return only_result(loader.store, loader.store.row_counts(VAULT_TABLES))


def store_location(store: TableStore) -> str:
    """The folder of a store's schema."""
    return store.location
