"""Streaming reads of the audit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditvault.sources.tables import table_path


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``folder``.

    The table's first file is ``<name>.parquet``; later files land as
    ``<name>-<anything>.parquet`` and are picked up as they arrive.  The schema
    is taken from the first file, so the stream never infers types from a
    partial batch.
    """
    schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet")
