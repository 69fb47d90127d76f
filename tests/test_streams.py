"""Streaming jobs stopped and restarted as files land: every row counted once."""

import duckdb
from pyspark.sql import functions as F

from auditvault.functions.rules import stage_reject_reason
from auditvault.operators.audit import counts_from_groups, counts_per_run
from auditvault.plans.vault_jobs import store_for
from auditvault.streaming import stage_streams
from auditvault.streaming.sources import read_stream
from tests.conftest import scale_folder

SPLIT = "TIMESTAMP '2026-02-01 00:00:00'"


def land(tmp_path, table, where_first, where_second):
    """Write a table's rows as two files of one landing folder, the second landing later."""
    source = f"read_parquet('{scale_folder('sf0.001')}/{table}.parquet')"
    folder = tmp_path / "landing"
    folder.mkdir()
    duckdb.sql(f"COPY (SELECT * FROM {source} WHERE {where_first}) TO '{folder}/{table}.parquet' (FORMAT parquet)")
    second = f"COPY (SELECT * FROM {source} WHERE {where_second}) TO '{folder}/{table}-0002.parquet' (FORMAT parquet)"
    return str(folder), lambda: duckdb.sql(second)


def rows_of(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_quarantine_stream_restart(spark, tmp_path):
    folder, land_second = land(tmp_path, "invocation_stage", f"staged_at < {SPLIT}", f"staged_at >= {SPLIT}")
    store = store_for(spark, "test_quarantine_stream")
    checkpoint = f"{store.location}/_checkpoint"
    stage_streams.route_stage_stream(read_stream(spark, folder, "invocation_stage"), store, checkpoint)
    land_second()
    stage_streams.route_stage_stream(read_stream(spark, folder, "invocation_stage"), store, checkpoint)
    stage_streams.route_stage_stream(read_stream(spark, folder, "invocation_stage"), store, checkpoint)
    routed = store.read("stage_clean").unionByName(store.read("stage_quarantine")).drop("batch_id")
    full = spark.read.parquet(f"{scale_folder('sf0.001')}/invocation_stage.parquet")
    expected = full.withColumn("reason", stage_reject_reason())
    assert rows_of(routed, expected.columns) == rows_of(expected, expected.columns)
    assert store.read("stage_clean").where(F.col("reason").isNotNull()).count() == 0


def test_hourly_counts_stream_restart(spark, tmp_path):
    folder, land_second = land(tmp_path, "invocation_stage", f"staged_at < {SPLIT}", f"staged_at >= {SPLIT}")
    store = store_for(spark, "test_hourly_stream")
    checkpoint = f"{store.location}/_checkpoint"
    for _ in range(2):
        stage_streams.emit_changes(
            stage_streams.hourly_log_counts(read_stream(spark, folder, "invocation_stage")), store, "hourly", checkpoint
        )
        land_second()
    got = stage_streams.latest_per_group(store.read("hourly"), ["project_name", "window_start"])
    full = spark.read.parquet(f"{scale_folder('sf0.001')}/invocation_stage.parquet")
    expected = full.groupBy("project_name", F.date_trunc("hour", "event_timestamp").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("invocation_row_count"), F.lit(0)).alias("rows_inserted")
    )
    cols = ["project_name", "window_start", "events", "rows_inserted"]
    assert rows_of(got, cols) == rows_of(expected, cols)


def test_row_counts_stream_restart(spark, tmp_path):
    folder, land_second = land(tmp_path, "model_rows", "row_id % 2 = 0", "row_id % 2 = 1")
    store = store_for(spark, "test_counts_stream")
    checkpoint = f"{store.location}/_checkpoint"
    keys = ["model_schema", "model_name", "invocation_id"]
    for _ in range(2):
        per_run = read_stream(spark, folder, "model_rows").groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        stage_streams.emit_changes(per_run, store, "rows_per_run", checkpoint)
        land_second()
    got = counts_from_groups(stage_streams.latest_per_group(store.read("rows_per_run"), keys), ["model_schema", "model_name"])
    expected = counts_per_run(spark.read.parquet(f"{scale_folder('sf0.001')}/model_rows.parquet"), ["model_schema", "model_name"])
    assert rows_of(got, expected.columns) == rows_of(expected, expected.columns)


def test_stream_reads_only_files_of_its_table(spark, tmp_path):
    folder, land_second = land(tmp_path, "model_rows", "row_id % 2 = 0", "row_id % 2 = 1")
    land_second()
    source = f"read_parquet('{scale_folder('sf0.001')}/model_rows.parquet')"
    # Another table whose name starts like this one must not be streamed.
    duckdb.sql(f"COPY (SELECT * FROM {source}) TO '{folder}/model_rows_archive.parquet' (FORMAT parquet)")
    store = store_for(spark, "test_stream_names")
    seen = []
    query = (
        read_stream(spark, folder, "model_rows")
        .writeStream.foreachBatch(lambda df, _: seen.append(df.count()))
        .option("checkpointLocation", f"{store.location}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert sum(seen) == spark.read.parquet(f"{scale_folder('sf0.001')}/model_rows.parquet").count()
