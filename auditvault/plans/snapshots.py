"""A stored point-in-time table that each delivery of log rows brings up to date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditvault.context import ntz
from auditvault.operators import satellites
from auditvault.plans import vault
from auditvault.plans.description import Satellite
from auditvault.schemas import typed
from auditvault.sources.store import TableStore

DAY = dt.timedelta(days=1)


class DailySnapshots:
    """For every key of a satellite and every midnight of a span, the state in force, kept in a :class:`TableStore`.

    The table has one partition per midnight.  A delivery replaces those after its earliest event only: the stored
    rows of the midnight before tell what was in force there, and the states since then, which are kept beside the
    table, tell what followed.  So late rows find their place.  Delivering rows again changes nothing.
    """

    def __init__(self, store: TableStore, first: dt.date, last: dt.date, satellite: Satellite = vault.PROJECT_DETAILS):
        self.store, self.first, self.last, self.satellite = store, first, last, satellite
        self.key, self.columns = satellite.hash, [satellite.hash, *satellite.payload, "diff_hsh", "load_dte"]
        self.states, self.table = f"{satellite.name}_states", f"{satellite.name}_daily"
        schema = typed(self.columns)
        store.create_if_missing(self.states, schema)
        store.create_if_missing(self.table, T.StructType([*schema.fields, T.StructField("day", T.DateType())]), partition_by="day")

    def read(self) -> DataFrame:
        """Key, ``as_of``, payload, fingerprint and time of the state in force."""
        return self.store.read(self.table).select(self.key, F.col("day").cast("timestamp_ntz").alias("as_of"), *self.columns[1:])

    def deliver(self, log: DataFrame, through: dt.date) -> tuple[int, int]:
        """Add log rows and extend the table to midnight of ``through``; returns the pairs of key and midnight added and changed."""
        held = self.store.partition_values(self.table)
        held = dt.date.fromisoformat(held[-1]) if held else None
        # kept as they come, in few files: one state per instant is chosen when they are read
        new, table = self.satellite.rows(log).select(*self.columns), self.store.read(self.table)
        seen, is_new = Observation("delivered"), F.lit(False)
        if held:
            # a known key has a row at every midnight, so the first one tells, also after a delivery that stopped halfway
            known = table.where(F.col("day") == F.lit(self.first)).select(self.key, F.lit(True).alias("known"))
            new, is_new = new.join(known, self.key, "left"), F.col("known").isNull()
        new = new.observe(seen, F.min("load_dte").alias("first"), F.coalesce(F.bool_or(is_new), F.lit(False)).alias("new_keys"))
        self.store.append(self.states, new.select(*self.columns))
        end = max(min(through, self.last), held or self.first - DAY)
        start = seen.get["first"]
        if end < self.first or start is None and end == held:
            return 0, 0
        # the last midnight that no delivered row can change
        before = held and (held if start is None else min(held, (start - dt.timedelta(microseconds=1)).date()))
        if before is None or before < self.first:
            before = self.first - DAY
        added = self._fill(before) if before >= self.first and seen.get["new_keys"] else 0
        if end == before:
            return added, 0

        was = self.store.read(self.table).where(F.col("day") > F.lit(before))
        was = was.select(self.key, "day", F.struct("diff_hsh", "load_dte").alias("was"))
        rows, counted = self._in_force(before, end).join(was, [self.key, "day"], "left"), Observation("snapshots")
        changed = F.col("was").isNotNull() & ~F.col("was").eqNullSafe(F.struct("diff_hsh", "load_dte"))
        rows = rows.observe(counted, F.count_if(F.col("was").isNull()).alias("added"), F.count_if(changed).alias("changed"))
        self.store.overwrite_own_partitions(self.table, rows.drop("was").hint("rebalance", "day"))
        return added + counted.get["added"], counted.get["changed"]

    def _since(self, before: dt.date) -> DataFrame:
        """The states delivered so far that began after midnight of ``before``, or all if that is not in the table."""
        states = self.store.read(self.states)
        return states.where(F.col("load_dte") > ntz(dt.datetime.combine(before, dt.time()))) if before >= self.first else states

    def _fill(self, through: dt.date) -> int:
        """Rows without a state for keys that are new, at the midnights before they appeared."""
        known = self.store.read(self.table).where(F.col("day") == F.lit(self.first))
        keys = self._since(through).select(self.key).distinct().join(known, self.key, "left_anti")
        rows = keys.select(self.key, F.explode(F.sequence(F.lit(self.first), F.lit(through))).alias("day"))
        empty = {f.name: F.lit(None).cast(f.dataType) for f in typed(self.columns[1:])}
        counted = Observation("filled")
        rows = rows.withColumns(empty).select(*self.columns, "day").observe(counted, F.count(F.lit(1)).alias("n"))
        rows.write.insertInto(self.store.qualified(self.table))
        return counted.get["n"]

    def _in_force(self, before: dt.date, end: dt.date) -> DataFrame:
        """Every key's state at the midnights after ``before`` up to ``end``; without one, the columns are NULL."""
        stored = self.store.read(self.table).where(F.col("day") == F.lit(before)).select(*self.columns)
        states = self._since(before).unionByName(stored.where("load_dte is not null"))
        states = satellites.one_state_per_time(states, self.key, "load_dte", "diff_hsh", self.satellite.payload)
        changes = satellites.condense(states, self.key, "load_dte", "diff_hsh").select(*self.columns)

        # a change counts from the next midnight on, and each key has a row at the first one
        first, state = F.lit(before + DAY), F.struct("load_dte", *self.columns[1:-1])
        midnight = F.date_add(F.to_date(F.col("load_dte") - F.expr("interval 1 microsecond")), 1)
        marks = F.array(
            F.struct(F.greatest(midnight, first).alias("day"), state.alias("state")),
            F.struct(first.alias("day"), F.lit(None).alias("state")),
        )
        marks = changes.unionByName(stored.where("load_dte is null")).select(self.key, F.inline(marks)).where(F.col("day") <= F.lit(end))
        last = marks.groupBy(self.key, "day").agg(F.max("state").alias("state"))
        following = F.lead("day", 1, end + DAY).over(Window.partitionBy(self.key).orderBy("day"))
        spans = last.withColumn("day", F.sequence("day", F.date_sub(following, 1)))
        return spans.select(self.key, F.explode("day").alias("day"), "state.*")
