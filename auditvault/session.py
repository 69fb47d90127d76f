"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "auditvault") -> SparkSession:
    """A local session with the settings the library expects (UTC clock, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("AUDITVAULT_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that write tables or cut lineage put their files below it.  When the
    setting is absent and Spark runs in local mode, a fresh local folder is
    created and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        return conf_dir.rstrip("/")
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="auditvault-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one job run below the shared folder."""
    return f"{shared_dir(spark)}/auditvault/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_tasks(spark: SparkSession) -> int:
    """The session's number of shuffle partitions.

    Given to ``repartition``, it keeps Spark from merging tasks by the bytes moved, which say little about the
    memory that sorted rows take where hashes and states repeat.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


#: Codec of the files that jobs write.  Hashes written as hex text take half the bytes that the default codec leaves.
FILE_CODEC = "zstd"


def saved(df: DataFrame, by: str | None = None) -> DataFrame:
    """The same rows, written once as Parquet below the shared folder and read back from there.

    Later steps then neither repeat the work nor lose it with an executor.  With ``by``, steps that need one
    value of this column read the files of that value only.
    """
    path = new_work_dir(df.sparkSession, "step")
    df.write.parquet(path, partitionBy=by, compression=FILE_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)
