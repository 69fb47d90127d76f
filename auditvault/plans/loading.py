"""Loading the run-history vault: full refresh, batch by batch, replay and restart.

A batch (one UTC staging day) is loaded by computing six deltas against the
stored tables and appending them.  Each batch has its own loading run id,
which every row it appends to the hubs (but the run hub), the link and the
satellites carries.

Loading a batch again appends nothing: hub and link deltas are anti-joins
against everything stored, and satellite deltas are computed against the state
the batch first met (rows of its own and later batches' loading runs left out)
and then stripped of rows already stored.  So a restarted load can simply
resume, and a replay of any batch is a no-op; loading run ids must be unique
per batch.  A ledger marks each batch before its first append and records, once
it is done, the rows appended and how much of the stage they came from.  A
restart skips finished work, and a day that has grown since is loaded again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditvault.context import ntz
from auditvault.operators import satellites
from auditvault.plans import vault
from auditvault.plans.description import Hub, Satellite, Vault
from auditvault.schemas import typed
from auditvault.session import saved
from auditvault.sources.store import TableStore

LEDGER = "load_ledger"
LATE_ROWS = "late_rows"
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_appended", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("stage_rows", T.LongType()),
        T.StructField("last_staged", T.TimestampNTZType()),
    ]
)


def late_schema(satellite: Satellite) -> T.StructType:
    """The report of a satellite's late rows: the row, the state stored for its time, and its batch."""
    return typed(["satellite", "key_hsh", *satellite.payload, "diff_hsh", "load_dte", "stored_diff_hsh", "batch_id"])


def day_run_id(day: dt.date) -> str:
    """Loading run id of a daily batch: 'load-' and the day as YYYYMMDD."""
    return f"load-{day:%Y%m%d}"


def staged_days(stage: DataFrame, column: str = "staged_at") -> list[dt.date]:
    """The distinct UTC staging dates of a stage, in order (one small value per day)."""
    rows = stage.select(F.to_date(column).alias("d")).distinct().orderBy("d").collect()
    return [r.d for r in rows if r.d is not None]


def day_bounds(stage: DataFrame, column: str = "staged_at", time_col: str = "event_timestamp") -> list[tuple]:
    """Per UTC staging day, in order: (day, least event time, greatest event time, rows, last staging time)."""
    rows = (
        stage.groupBy(F.to_date(column).alias("d"))
        .agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi"), F.count(F.lit(1)).alias("n"), F.max(column).alias("last"))
        .orderBy("d")
        .collect()
    )
    unstaged = sum(r.n for r in rows if r.d is None)
    if unstaged:
        raise ValueError(f"{unstaged} rows have no {column}, so no day to load them with")
    return [(r.d, r.lo, r.hi, r.n, r["last"]) for r in rows]


def rows_of_day(stage: DataFrame, day: dt.date, column: str = "staged_at") -> DataFrame:
    """Rows staged on one UTC day; a range predicate the Parquet scan can push down."""
    start = ntz(dt.datetime.combine(day, dt.time()))
    end = ntz(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
    return stage.where((F.col(column) >= start) & (F.col(column) < end))


class LoadHistory:
    """A snapshot of the load ledger: per batch and table, the loading run, when it began and what it has loaded.

    Batches are few (one per staging day), so the snapshot is a small driver-side map.
    """

    def __init__(self, entries: dict[tuple[str, str], tuple[str, dt.datetime, set[tuple]]]):
        self.entries = entries

    def has(self, batch_id: str, table: str, extent: tuple) -> bool:
        """Whether the table holds the batch as far as the stage goes: ``extent`` is its rows and last staging time."""
        return extent in self.entries.get((batch_id, table), ("", None, set()))[2]

    def begun(self, table: str) -> list[str]:
        """The loading runs begun on a table, in order."""
        return [run for _, _, run in sorted((at, b, run) for (b, t), (run, at, _) in self.entries.items() if t == table)]

    def runs_from(self, batch_id: str, table: str) -> frozenset[str]:
        """Loading runs of ``batch_id`` and of every batch begun on ``table`` after it.

        Empty when the batch was never begun (a first load).
        """
        if (batch_id, table) not in self.entries:
            return frozenset()
        first = (self.entries[(batch_id, table)][1], batch_id)
        return frozenset(run for (b, t), (run, begun, _) in self.entries.items() if t == table and (begun, b) >= first)


class VaultLoader:
    """Loads logs into the vault tables of a :class:`TableStore`, by default the six of the run history.

    ``described`` says which hubs, links and satellites there are and what they hold.  The legacy rules
    (``compat``) exist for the run history only.
    """

    def __init__(
        self, store: TableStore, compat: bool = False, report_late: bool = True, parallel: int = 7, described: Vault = vault.RUN_HISTORY
    ):
        self.store = store
        self.compat = compat
        self.described = described
        self.report_late = report_late and not compat and described.reported is not None
        self.parallel = max(1, parallel)
        self._prepared = False
        self._ledger_lock = Lock()

    def prepare(self) -> None:
        """Create the vault's tables, the ledger (and the late-row report) when missing."""
        if self._prepared:
            return
        for name in self.described.names:
            self.store.create_if_missing(name, self.described.schema(name))
        self.store.create_if_missing(LEDGER, LEDGER_SCHEMA)
        if self.report_late:
            self.store.create_if_missing(LATE_ROWS, late_schema(self._reported), partition_by="batch_id")
        self._prepared = True

    @property
    def _reported(self) -> Satellite:
        return self.described.by_name[self.described.reported]

    def _target(self, name: str) -> DataFrame | None:
        return self.store.read_if_exists(name)

    def full_refresh(self, log: DataFrame, run_id: str) -> dict[str, int]:
        """Rebuild all six tables from ``log`` alone, replacing what they held.

        The six tables are independent, so they are written by concurrent jobs.
        """
        tables = vault.build_vault(log, run_id, self.compat)
        with ThreadPoolExecutor(self.parallel) as pool:
            jobs = {name: pool.submit(self.store.overwrite, name, df) for name, df in tables.items()}
            return {name: job.result() for name, job in jobs.items()}

    def repair_histories(self, log: DataFrame, run_id: str) -> dict[str, int]:
        """Give satellite keys the history that the whole ``log`` tells where theirs differs; returns the keys repaired.

        Late rows and days that came in parts leave such keys.  Other keys keep their rows, and a table
        without differing keys is not written.  A table changes in one step, so a repair that stops halfway
        leaves whole tables, and running it again completes it.
        """
        repaired = dict.fromkeys(self.described.names, 0)
        for satellite in self.described.satellites:
            key, stored = satellite.hash, self.store.read(satellite.name)
            rebuilt = saved(vault.history(satellite, log, run_id))
            wrong = saved(satellites.differing_keys(stored, rebuilt, key, ["load_dte", "diff_hsh"]))
            repaired[satellite.name] = wrong.count()
            if repaired[satellite.name]:
                right = rebuilt.join(wrong, key, "left_semi")
                self.store.replace(satellite.name, stored.join(wrong, key, "left_anti").unionByName(right))
        return repaired

    def compact(self, file_bytes: int = 128 << 20) -> dict[str, tuple[int, int]]:
        """Merge small files of the vault's tables; returns the number of files before and after.

        A table is written anew only if files of about ``file_bytes`` would be fewer.  Its rows are then sorted
        by time, so that loads and reports that need some days read few files.  Run it between loads.
        """
        files = {}
        for name in self.described.names:
            stored, before = self.store.read(name), self.store.n_files(name)
            sizes = stored.select("_metadata.file_path", "_metadata.file_size").distinct()
            size = sizes.agg(F.coalesce(F.sum("file_size"), F.lit(0))).first()[0]
            wanted = max(1, -(-size // file_bytes))
            if wanted < before:
                order = ["load_dte", stored.columns[0]]
                self.store.replace(name, stored.repartitionByRange(wanted, *order).sortWithinPartitions(*order))
            files[name] = before, self.store.n_files(name)
        return files

    def load_batch(
        self,
        log: DataFrame,
        run_id: str,
        batch_id: str,
        tables: Iterable[str] | None = None,
        attempt: str | None = None,
        history: LoadHistory | None = None,
    ) -> dict[str, int]:
        """Append one batch's deltas to the given tables (all by default).

        Each table's delta depends only on the batch and that table, so the
        appends run as concurrent Spark jobs.  The late-row report reads the
        satellites without the rows of this batch's and later loading runs, so
        it is the same whether it runs before, during or after the satellite
        appends.  The ledger rows are written last, in one write.
        ``history`` is a ledger snapshot taken before the batch (read when
        not given).
        """
        wanted = set(self.described.names if tables is None else tables)
        tables = [t for t in self.described.names if t in wanted]
        self.prepare()
        link_range = vault.batch_time_range(log)
        history = history or self.history()
        self._write_ledger([self._entry(batch_id, run_id, name, None, attempt) for name in tables])

        def append(name: str) -> int:
            exclude = history.runs_from(batch_id, name) | {run_id}
            delta = vault.table_delta(name, log, self._target, run_id, self.compat, link_range, exclude, self.described)
            return self.store.append(name, delta)

        def report_late() -> None:
            self._report_late(log, batch_id, history.runs_from(batch_id, self.described.reported) | {run_id})

        with ThreadPoolExecutor(self.parallel) as pool:
            late_job = pool.submit(report_late) if self.report_late else None
            jobs = {name: pool.submit(append, name) for name in tables}
            appended = {name: job.result() for name, job in jobs.items()}
            if late_job is not None:
                late_job.result()
        self._write_ledger([self._entry(batch_id, run_id, name, n, attempt) for name, n in appended.items()])
        return appended

    def _report_late(self, log: DataFrame, batch_id: str, exclude: frozenset[str]) -> None:
        late = vault.late_satellite_rows(self._reported, log, self.store.read(self.described.reported), exclude)
        self.store.overwrite_partition(LATE_ROWS, late.withColumn("satellite", F.lit(self.described.reported)), "batch_id", batch_id)

    @staticmethod
    def _entry(
        batch_id: str, run_id: str, table: str, rows_appended: int | None, attempt: str | None, extent: tuple = (None, None)
    ) -> tuple:
        """A ledger row; one without ``rows_appended`` marks that the batch is about to be appended."""
        return (batch_id, run_id, table, rows_appended, attempt or "", dt.datetime.now(dt.timezone.utc), *extent)

    def _write_ledger(self, entries: list[tuple]) -> None:
        """Append ledger rows in one small write, one writer at a time."""
        with self._ledger_lock:
            if not entries:
                return
            self.store.append(LEDGER, self.store.spark.createDataFrame(entries, LEDGER_SCHEMA))

    def ledger(self) -> DataFrame | None:
        """All ledger rows, or None before the first load."""
        return self._target(LEDGER)

    def history(self) -> LoadHistory:
        """What the ledgers record now: per batch and table, the loading run and first load time."""
        ledger = self.ledger()
        if ledger is None:
            return LoadHistory({})
        done = F.when(F.col("rows_appended").isNotNull(), F.struct("stage_rows", "last_staged"))
        found = ledger.groupBy("batch_id", "table_name", "run_id").agg(F.min("loaded_at").alias("begun"), F.collect_set(done).alias("done"))
        return LoadHistory({(r.batch_id, r.table_name): (r.run_id, r.begun, {tuple(d) for d in r.done}) for r in found.collect()})

    def load_days(
        self,
        stage: DataFrame,
        run_id_for: Callable[[dt.date], str] = day_run_id,
        through: dt.date | None = None,
        replay: bool = False,
        attempt: str | None = None,
    ) -> str:
        """Load a stage in batches of one UTC staging day, in date order, into every table.

        The hubs are loaded first, so no row of the link or a satellite lacks
        its hub row.  Each table takes all missing days together and gets the
        rows that loading them one by one would append.  In a satellite each
        day is judged against the state that it first met: for a day begun
        before, rows of its own and later begun runs are left out, so a replay
        or a restart reproduces the original delta and appends only what is
        missing; a day that arrives late meets all that is stored.  Under the
        legacy rules every day meets all that is stored and the days before it.

        Days that a table has in full are skipped unless ``replay``; a day that
        has grown in the stage is loaded again.  ``through`` stops after that
        day.  Returns the attempt id recorded in the ledger.
        """
        attempt = attempt or uuid.uuid4().hex
        self.prepare()
        history = self.history()
        days = [d for d in day_bounds(stage) if through is None or d[0] <= through]
        missing = {t: [d for d in days if replay or not history.has(d[0].isoformat(), t, d[3:])] for t in self.described.names}
        entry = lambda table, day, n: self._entry(day[0].isoformat(), run_id_for(day[0]), table, n, attempt, day[3:])
        self._write_ledger([entry(t, d, None) for t in self.described.names for d in missing[t]])

        def load(table: str) -> list[tuple]:
            own = missing[table]
            if not own:
                return []
            runs = {day[0]: run_id_for(day[0]) for day in own}
            times = min(day[1] for day in own), max(day[2] for day in own)
            appended = self._load_backlog(table, stage, runs, history.begun(table), times)
            return [entry(table, day, appended[runs[day[0]]]) for day in own]

        first = [hub.name for hub in self.described.hubs]
        for group in (first, [t for t in self.described.names if t not in first]):
            with ThreadPoolExecutor(self.parallel) as pool:
                jobs = [pool.submit(load, t) for t in group]
            errors = [job.exception() for job in jobs if job.exception() is not None]
            self._write_ledger([e for job in jobs if job.exception() is None for e in job.result()])
            if errors:
                raise errors[0]
        return attempt

    def withdraw_day(self, stage: DataFrame, day: dt.date) -> None:
        """Take one staged day back out, leaving the vault as if that day had never arrived.

        The vault goes back to what it held before the day, and the days loaded after it are loaded again, as
        keys that the day brought first, links that repeat its own and states judged against its states all
        depend on it.  ``stage`` must still hold the other loaded days.  A day that is not loaded changes
        nothing.  The ledger forgets the days last of all, so a withdrawal that stops can be run again;
        once it has forgotten them, :meth:`load_days` brings back the later ones.
        """
        self.prepare()
        entries = self.history().entries
        runs = frozenset().union(*(self.history().runs_from(day.isoformat(), table) for table in self.described.names))
        if not runs:
            return
        undone = {batch for (batch, _), (run, *_) in entries.items() if run in runs}
        staged = F.to_date("staged_at").cast("string")
        earlier = vault.invocation_log(stage.where(staged.isin(*({batch for batch, _ in entries} - undone))))
        again = stage.where(staged.isin(*(undone - {day.isoformat()})))
        lost = undone - {day.isoformat()} - {d.isoformat() for d in staged_days(again)}
        if lost:
            raise ValueError(f"batches loaded after {day} are not in the stage: {', '.join(sorted(lost))}")
        for name, table in self.described.by_name.items():
            stored = self.store.read(name)
            if isinstance(table, Hub) and not table.stamped:
                # its rows do not name their loading run: those stay whose key an earlier day holds
                kept = stored.join(table.rows(earlier, "").select(table.hash), table.hash, "left_semi")
            else:
                kept = stored.where(~F.col("invocation_id").isin(*runs))
            self.store.replace(name, kept)
        if self.report_late:
            none = self.store.spark.createDataFrame([], late_schema(self._reported))
            self.store.overwrite_partitions(LATE_ROWS, none, "batch_id", sorted(undone))
        self.store.replace(LEDGER, self.ledger().where(~F.col("run_id").isin(*runs)))
        if len(undone) > 1:
            run_of = {batch: run for (batch, _), (run, *_) in entries.items()}
            self.load_days(again, run_id_for=lambda d: run_of[d.isoformat()])

    def _load_backlog(
        self, name: str, stage: DataFrame, runs: dict[dt.date, str], begun: list[str], times: tuple[dt.datetime, dt.datetime]
    ) -> dict[str, int]:
        """Append what the days of ``runs`` add to one table (and report late rows); returns the rows by loading run."""
        table = self.described.by_name[name]
        if isinstance(table, Satellite) and self.compat:
            delta = vault.satellite_backlog_compat(table, stage, runs, self.store.read(name))
        elif isinstance(table, Satellite):
            delta, late = vault.satellite_backlog(table, stage, runs, begun, self.store.read(name))
            if self.report_late and name == self.described.reported:
                # before the append, as both are judged against the table as it was
                late = saved(late.withColumn("satellite", F.lit(name)))
                self.store.overwrite_partitions(LATE_ROWS, late, "batch_id", [day.isoformat() for day in runs])
        else:
            delta = vault.backlog_delta(table, stage, runs, self.store.read(name), times, self.compat)
        counted, own = Observation(f"loaded_{name}"), list(runs.values())
        by_run = [F.count_if(F.col("loaded_by") == run).alias(f"n{i}") for i, run in enumerate(own)]
        self.store.append(name, delta.observe(counted, *by_run).drop("loaded_by"))
        return {run: int(counted.get[f"n{i}"]) for i, run in enumerate(own)}

    def appended_by_attempt(self, attempt: str) -> DataFrame:
        """Rows appended per table by one load attempt: ``table_name``, ``rows_appended``."""
        ledger = self.ledger().where(F.col("attempt") == attempt)
        names = self.store.spark.createDataFrame([(t,) for t in self.described.names], "table_name string")
        sums = ledger.groupBy("table_name").agg(F.sum("rows_appended").alias("rows_appended"))
        return names.join(sums, "table_name", "left").select(
            "table_name", F.coalesce("rows_appended", F.lit(0)).cast("bigint").alias("rows_appended")
        )
