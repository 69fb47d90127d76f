"""Tables that jobs create, replace and append to: managed Parquet tables in a schema.

A store is one catalog schema (database) whose files live below a folder that
all executors share.  Parquet has no transactions: one write is atomic (Spark's
output committer publishes a write's files only when it succeeds), but several
writes are not atomic together.  Loaders therefore write in a fixed order and
rely on idempotent deltas, so a retry after a failure is safe.
"""

from __future__ import annotations

import re
import uuid
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditvault.session import FILE_CODEC

_MODE_SETTING = "spark.sql.sources.partitionOverwriteMode"
#: Held while the setting is changed, as loads write tables from several threads.
_OVERWRITE_MODE = Lock()


def _ident(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


class TableStore:
    """Managed Parquet tables in catalog schema ``schema``, stored below ``location``."""

    def __init__(self, spark: SparkSession, schema: str, location: str | None = None):
        self.spark = spark
        self.schema = _ident(schema)
        self.location = location.rstrip("/") if location else None
        where = f" LOCATION '{self.location}'" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.schema}`{where}")

    def qualified(self, name: str) -> str:
        return f"`{self.schema}`.`{_ident(name)}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.schema}.{_ident(name)}")

    def read(self, name: str) -> DataFrame:
        """The table as it is now.

        The cached file listing is refreshed first: writes made from another
        session (such as a streaming micro-batch's) do not invalidate it.
        """
        self.spark.catalog.refreshTable(f"{self.schema}.{_ident(name)}")
        return self.spark.table(self.qualified(name))

    def read_if_exists(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def create_if_missing(self, name: str, schema: T.StructType, partition_by: str | None = None) -> None:
        """Create an empty typed table unless it exists."""
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        part = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({cols}) USING parquet OPTIONS (compression '{FILE_CODEC}'){part}")

    def overwrite(self, name: str, df: DataFrame) -> int:
        """Replace a table's contents (creating it if needed); returns the rows written."""
        return self._write(name, df, "overwrite")

    def replace(self, name: str, df: DataFrame) -> int:
        """Replace an existing table's contents in one step, also by rows read from it; returns the rows written.

        The rows are written to a new folder, and the catalog then points the table there.  So readers, later
        writers and a job that stops halfway find either all old rows or all new ones.  The old folder stays
        for readers that are still at it; it lies in the schema's folder and goes with the schema.
        """
        folder = f"{self.folder}/{_ident(name)}-{uuid.uuid4().hex}"
        obs = Observation(f"replace_{name}")
        df.select(*self.read(name).columns).observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(folder, compression=FILE_CODEC)
        self._point_to(name, folder)
        return int(obs.get["rows"])

    def _point_to(self, name: str, folder: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{folder}'")

    @property
    def folder(self) -> str:
        """The folder of the schema."""
        return self.spark.catalog.getDatabase(self.schema).locationUri.rstrip("/")

    def n_files(self, name: str) -> int:
        """How many data files a table has now."""
        return len(self.read(name).inputFiles())

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows by column name (creating the table if needed); returns the rows written.

        The count is taken while writing (``observe``), because a delta that
        anti-joins its own target would be empty if evaluated again afterwards.
        """
        return self._write(name, df, "append")

    def overwrite_partition(self, name: str, df: DataFrame, column: str, value: str) -> None:
        """Replace one partition of a partitioned table, so a re-run never duplicates it.

        Runs in ``df``'s own session, which inside ``foreachBatch`` is a clone
        of the session that started the stream.
        """
        cols = [f.name for f in self.read(name).schema.fields if f.name != column]
        view = f"__store_{_ident(name)}_{uuid.uuid4().hex}"
        session = df.sparkSession
        df.select(*cols).createOrReplaceTempView(view)
        literal = value.replace("'", "''")
        session.sql(
            f"INSERT OVERWRITE TABLE {self.qualified(name)} PARTITION (`{column}` = '{literal}') "
            f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}"
        )
        session.catalog.dropTempView(view)

    def overwrite_partitions(self, name: str, df: DataFrame, column: str, values: list[str]) -> None:
        """Replace the partitions ``values`` of a partitioned table by the rows of ``df``, of which some may have none."""
        held = {r[0] for r in self.read(name).select(column).where(F.col(column).isin(*values)).distinct().collect()}
        filled = {r[0] for r in df.select(column).distinct().collect()}
        for value in sorted(held - filled):
            self.overwrite_partition(name, df.limit(0), column, value)
        if filled:
            self.overwrite_own_partitions(name, df)

    def overwrite_own_partitions(self, name: str, df: DataFrame) -> None:
        """Replace the partitions that ``df`` has rows for, in one write; ``df`` may read the table itself.

        Inserts heed the session's setting only, not an option of the write; without it all partitions would go.
        """
        rows, conf = df.select(*self.read(name).columns), df.sparkSession.conf
        with _OVERWRITE_MODE:
            before = conf.get(_MODE_SETTING)
            conf.set(_MODE_SETTING, "dynamic")
            try:
                rows.write.mode("overwrite").insertInto(self.qualified(name))
            finally:
                conf.set(_MODE_SETTING, before)

    def partition_values(self, name: str) -> list[str]:
        """The values of a table's one partition column, in order; read from the catalog alone."""
        return sorted(r[0].partition("=")[2] for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect())

    def drop(self, name: str) -> None:
        """Drop a managed table and its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def _moved(self, name: str) -> bool:
        """Whether :meth:`replace` has pointed the table away from its first folder, which still holds old files."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'Location'").collect()
        return not rows[0].data_type.rstrip("/").endswith(f"/{name.lower()}")

    def drop_all(self) -> None:
        """Drop the schema with all tables and views, for stores that served one job."""
        self.spark.sql(f"DROP SCHEMA `{self.schema}` CASCADE")

    def _write(self, name: str, df: DataFrame, mode: str) -> int:
        if mode == "overwrite" and self.exists(name) and self.read(name).columns == df.columns and self._moved(name):
            return self.replace(name, df)
        obs = Observation(f"write_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).format("parquet").option("compression", FILE_CODEC).saveAsTable(
            self.qualified(name)
        )
        return int(obs.get["rows"])

    def row_counts(self, names: list[str] | tuple[str, ...]) -> DataFrame:
        """One row per table: ``table_name`` and its current ``row_count``."""
        parts = [
            self.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
            for n in names
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
