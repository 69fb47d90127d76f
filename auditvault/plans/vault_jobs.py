"""Jobs over the invocation stage that build, load, check and read the vault.

Each job takes a SparkSession and the folder that holds ``invocation_stage``
(and, for some, other input tables) and returns a DataFrame.  Scenario
parameters (loading run ids, the stored/incoming split of a delta, the span
of a point-in-time table) are keyword arguments with the defaults shown.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditvault.context import ntz
from auditvault.functions.hashing import hash_key
from auditvault.operators import hubs, links, satellites, sequence
from auditvault.plans import vault
from auditvault.plans.loading import LATE_ROWS, VaultLoader, day_run_id, rows_of_day, staged_days
from auditvault.schemas import VAULT_TABLES
from auditvault.session import new_work_dir, saved
from auditvault.sources.store import TableStore
from auditvault.sources.tables import read_table

FIRST_LOAD = "load-0001"
NEXT_LOAD = "load-0002"
# Delta scenario: the vault holds rows staged before STORED_BEFORE; the batch is
# every row staged from BATCH_FROM on, so the two days between are replayed.
STORED_BEFORE = dt.datetime(2026, 2, 16)
BATCH_FROM = dt.datetime(2026, 2, 14)
# Hubs of the lookup scenario hold only rows staged before this time.
EARLY_HUBS_BEFORE = dt.datetime(2026, 1, 6)
PIT_FIRST = dt.datetime(2026, 1, 6)
PIT_LAST = dt.datetime(2026, 4, 1)


def stage(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invocation_stage")


def log_of(spark: SparkSession, folder: str) -> DataFrame:
    return vault.invocation_log(stage(spark, folder))


def staged_before(df: DataFrame, when: dt.datetime) -> DataFrame:
    return df.where(F.col("staged_at") < ntz(when))


def staged_from(df: DataFrame, when: dt.datetime) -> DataFrame:
    return df.where(F.col("staged_at") >= ntz(when))


def store_for(spark: SparkSession, name: str) -> TableStore:
    """A fresh store for one job run, below the session's shared folder."""
    location = new_work_dir(spark, name)
    return TableStore(spark, location.rsplit("/", 1)[-1].replace("-", "_"), location)


def only_result(store: TableStore, result: DataFrame) -> DataFrame:
    """A job's result, kept apart from the store that served the job, which is dropped."""
    result = saved(result)
    store.drop_all()
    return result


# -- the six tables and their source ---------------------------------------------------------


def invocation_log(spark: SparkSession, folder: str) -> DataFrame:
    """The staged log as the vault's source: every row, ``load_dte`` = event time."""
    return log_of(spark, folder)


def log_hash_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Hash keys and change fingerprints of every staged log row."""
    return vault.log_hash_keys(log_of(spark, folder))


def h_invocation(spark: SparkSession, folder: str) -> DataFrame:
    """Hub of runs over the whole stage."""
    return vault.h_invocation(log_of(spark, folder))


def h_model(spark: SparkSession, folder: str, run_id: str = FIRST_LOAD) -> DataFrame:
    """Hub of models over the whole stage."""
    return vault.h_model(log_of(spark, folder), run_id)


def h_project(spark: SparkSession, folder: str, run_id: str = FIRST_LOAD) -> DataFrame:
    """Hub of project and package names over the whole stage."""
    return vault.h_project(log_of(spark, folder), run_id)


def l_invocation_history(spark: SparkSession, folder: str, run_id: str = FIRST_LOAD) -> DataFrame:
    """The link: one row per staged log row."""
    return vault.l_invocation_history(log_of(spark, folder), run_id)


def s_invocation_details(spark: SparkSession, folder: str, run_id: str = FIRST_LOAD) -> DataFrame:
    """History of each run's flags and engine version."""
    return vault.s_invocation_details(log_of(spark, folder), run_id)


def s_project_details(spark: SparkSession, folder: str, run_id: str = FIRST_LOAD) -> DataFrame:
    """Version history of every project and package name, rollbacks kept."""
    return vault.s_project_details(log_of(spark, folder), run_id)


def s_project_details_compat(spark: SparkSession, folder: str, run_id: str = FIRST_LOAD) -> DataFrame:
    """Version history under the legacy rules (first sightings, so rollbacks vanish)."""
    return vault.s_project_details_compat(log_of(spark, folder), run_id)


# -- deltas of one incoming batch ----------------------------------------------------------------


def _split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    st = stage(spark, folder)
    stored = vault.invocation_log(staged_before(st, STORED_BEFORE))
    batch = vault.invocation_log(staged_from(st, BATCH_FROM))
    return stored, batch


def h_model_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Model hub keys an incoming batch appends to the stored hub."""
    stored, batch = _split(spark, folder)
    target = vault.h_model(stored, FIRST_LOAD)
    return hubs.new_keys(vault.h_model(batch, NEXT_LOAD), target, ["model_schema", "model_name"])


def link_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Link rows an incoming batch appends, replayed rows guarded out."""
    stored, batch = _split(spark, folder)
    return links.new_link_rows(vault.link_rows(batch, NEXT_LOAD), vault.link_rows(stored, FIRST_LOAD))


def sat_delta_project(spark: SparkSession, folder: str) -> DataFrame:
    """Project satellite rows an incoming batch appends (default rules)."""
    stored, batch = _split(spark, folder)
    target = vault.s_project_details(stored, FIRST_LOAD)
    d = satellites.delta(vault.project_states(batch), target, "project_hsh", "load_dte", "diff_hsh")
    return d.withColumn("invocation_id", F.lit(NEXT_LOAD)).select(*vault.VAULT_COLUMNS["s_project_details"])


def sat_delta_invocation(spark: SparkSession, folder: str) -> DataFrame:
    """Run satellite rows an incoming batch appends (default rules)."""
    stored, batch = _split(spark, folder)
    target = vault.s_invocation_details(stored, FIRST_LOAD)
    d = satellites.delta(vault.run_states(batch), target, "invocation_hsh", "load_dte", "diff_hsh")
    return d.withColumn("invocation_id", F.lit(NEXT_LOAD)).select(*vault.VAULT_COLUMNS["s_invocation_details"])


def sat_delta_project_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Project satellite rows an incoming batch appends under the legacy rules."""
    stored, batch = _split(spark, folder)
    target = vault.s_project_details_compat(stored, FIRST_LOAD)
    d = satellites.delta_compat(vault.project_first_sightings(batch), target, "project_hsh", "load_dte", "diff_hsh")
    return d.withColumn("invocation_id", F.lit(NEXT_LOAD)).select(*vault.VAULT_COLUMNS["s_project_details"])


def sat_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming project-satellite rows that arrive behind a later stored state and disagree with it."""
    stored, batch = _split(spark, folder)
    target = vault.s_project_details(stored, FIRST_LOAD)
    return satellites.late_rows(
        vault.project_states(batch), target, "project_hsh", "load_dte", "diff_hsh", ["project_version"]
    )


# -- reading the vault ---------------------------------------------------------------------------------


def _hub_lookups(h_inv: DataFrame, h_mod: DataFrame, h_proj: DataFrame) -> dict:
    return {
        "invocation_hsh": (h_inv, "invocation_hsh", ["invocation_id"], ["invocation_id"]),
        "model_hsh": (h_mod, "model_hsh", ["model_schema", "model_name"], ["model_schema", "model_name"]),
        "project_hsh": (h_proj, "project_hsh", ["project_name"], ["project_name"]),
        "package_hsh": (h_proj, "project_hsh", ["project_name"], ["package_name"]),
    }


def link_hub_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Link rows resolved to business keys through hubs built from early rows, with orphan flags."""
    log = log_of(spark, folder)
    early = vault.invocation_log(staged_before(stage(spark, folder), EARLY_HUBS_BEFORE))
    link = vault.l_invocation_history(log, FIRST_LOAD).drop("invocation_id")
    out = links.lookup_hubs(
        link, _hub_lookups(vault.h_invocation(early), vault.h_model(early, FIRST_LOAD), vault.h_project(early, FIRST_LOAD))
    )
    return out.select(
        "invocation_history_hsh",
        "invocation_hsh",
        "model_hsh",
        "project_hsh",
        "package_hsh",
        "load_dte",
        "invocation_id",
        "model_schema",
        "model_name",
        "project_name",
        "package_name",
        "invocation_orphan",
        "model_orphan",
        "project_orphan",
        "package_orphan",
    )


def project_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every project and package name."""
    log = log_of(spark, folder)
    sat = vault.s_project_details(log, FIRST_LOAD)
    cur = sequence.latest(sat, ["project_hsh"], ["load_dte", "diff_hsh"], ["project_version", "diff_hsh", "load_dte"])
    # min() would let Spark skip the hub's grouping and sort the names of all log rows instead
    names = vault.h_project(log, FIRST_LOAD).groupBy("project_hsh").agg(F.min_by("project_name", "project_name").alias("project_name"))
    return cur.join(names, "project_hsh", "left").select(
        "project_hsh", "project_name", "project_version", "diff_hsh", "load_dte"
    )


def pit_project_daily(
    spark: SparkSession, folder: str, first: dt.datetime = PIT_FIRST, last: dt.datetime = PIT_LAST
) -> DataFrame:
    """Version in force for every project or package name at each midnight of a span."""
    log = log_of(spark, folder)
    sat = vault.s_project_details(log, FIRST_LOAD)
    # names that hash alike, such as NULL and '', share a history
    spine = vault.h_project(log, FIRST_LOAD).select("project_hsh").distinct().select(
        "project_hsh", F.explode(F.sequence(ntz(first), ntz(last), F.expr("INTERVAL 1 DAY"))).alias("as_of")
    )
    return satellites.snapshot(spine, sat, "project_hsh", "as_of", ["project_version", "diff_hsh"])


def built_vault(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored tables of a vault fully loaded from the stage, each built once however often it is read."""
    loader = VaultLoader(store_for(spark, "built_vault"))
    loader.full_refresh(log_of(spark, folder), FIRST_LOAD)
    return {name: loader.store.read(name) for name in VAULT_TABLES}


def mart_from_vault(tables: dict[str, DataFrame]) -> DataFrame:
    """Readable run history: one row per link row with keys, versions, flags and counts.

    Business keys come from the hubs by hash; flags and engine version from the
    run satellite row in force at the link row's time; project and package
    versions from the project satellite rows in force for their hashes.
    """
    out = tables["l_invocation_history"].drop("invocation_id")
    run_payload = ["flag_strict_mode", "flag_non_destructive", "flag_full_refresh", "engine_version"]
    out = sequence.as_of(out, tables["s_invocation_details"], ["invocation_hsh"], "load_dte", "load_dte", run_payload, name="__run")
    sat = tables["s_project_details"]
    out = sequence.as_of(out, sat, ["project_hsh"], "load_dte", "load_dte", ["project_version"], name="__proj")
    out = sequence.as_of(
        out, sat, ["package_hsh"], "load_dte", "load_dte", ["project_version"], name="__pkg", history_keys=["project_hsh"]
    )
    # last, so that the lookups above move hashes and counts only
    out = links.lookup_hubs(out, _hub_lookups(tables["h_invocation"], tables["h_model"], tables["h_project"]))
    return out.select(
        "invocation_id",
        "model_schema",
        "model_name",
        "project_name",
        "package_name",
        "initial_row_count",
        "invocation_row_count",
        "final_row_count",
        "load_dte",
        *[F.col(f"__run.{c}").alias(c) for c in run_payload],
        F.col("__proj.project_version").alias("project_version"),
        F.col("__pkg.project_version").alias("package_version"),
    )


def mart_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Readable run history from a vault fully loaded from the stage."""
    return mart_from_vault(built_vault(spark, folder))


def vault_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Structural checks of a vault: one row per check with failures and passed."""
    hub_keys = {
        "h_invocation": ("invocation_hsh", ["invocation_id"]),
        "h_model": ("model_hsh", ["model_schema", "model_name"]),
        "h_project": ("project_hsh", ["project_name"]),
    }

    def dup_count(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.groupBy(*cols).count().where("count > 1").agg(F.count(F.lit(1)).alias("n"))

    def total(parts: list[DataFrame], name: str) -> DataFrame:
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p)
        return u.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failures")).select(
            F.lit(name).alias("check_name"), "failures"
        )

    key_dups = [dup_count(tables[h], keys) for h, (_, keys) in hub_keys.items()]
    hash_dups = [dup_count(tables[h], [hsh]) for h, (hsh, _) in hub_keys.items()]

    # all hashes of the link in one pass, each counted before it is looked up
    refers = {"invocation_hsh": "h_invocation", "model_hsh": "h_model", "project_hsh": "h_project", "package_hsh": "h_project"}
    used = F.explode(F.array(*(F.struct(F.lit(hub).alias("hub"), F.col(c).alias("hash")) for c, hub in refers.items()))).alias("used")
    used = tables["l_invocation_history"].select(used).groupBy("used.hub", "used.hash").agg(F.count(F.lit(1)).alias("n"))
    held = [tables[h].select(F.lit(h).alias("hub"), F.col(hsh).alias("hash")) for h, (hsh, _) in hub_keys.items()]
    orphan_parts = [used.join(held[0].unionByName(held[1]).unionByName(held[2]), ["hub", "hash"], "left_anti").select("n")]

    adjacent = []
    sat_orphans = []
    for sat_name, key, hub_name in (
        ("s_invocation_details", "invocation_hsh", "h_invocation"),
        ("s_project_details", "project_hsh", "h_project"),
    ):
        sat = tables[sat_name]
        marked = sequence.with_previous(sat, [key], "load_dte", ["diff_hsh"], tiebreak=["diff_hsh"], name="__p")
        adjacent.append(
            marked.where(F.col("__p").isNotNull() & (F.col("diff_hsh") == F.col("__p.diff_hsh"))).agg(
                F.count(F.lit(1)).alias("n")
            )
        )
        hub_hashes = tables[hub_name].select(F.col(key)).distinct()
        sat_orphans.append(sat.select(key).join(hub_hashes, key, "left_anti").agg(F.count(F.lit(1)).alias("n")))

    out = (
        total(key_dups, "hub_key_unique")
        .unionByName(total(hash_dups, "hub_hash_unique"))
        .unionByName(total(orphan_parts, "link_orphans"))
        .unionByName(total(adjacent, "sat_adjacent_equal"))
        .unionByName(total(sat_orphans, "sat_orphans"))
    )
    return out.withColumn("passed", F.col("failures") == 0)


def vault_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Structural laws of a vault fully loaded from the stage."""
    return vault_integrity(built_vault(spark, folder))


def hash_key_ambiguities(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct business keys that share a hash, per key kind."""
    log = log_of(spark, folder)
    models = log.select("model_schema", "model_name").distinct().select(
        F.lit("model").alias("hash_kind"),
        hash_key("model_schema", "model_name").alias("hash"),
        F.col("model_schema").alias("key_1"),
        F.col("model_name").alias("key_2"),
    )
    projects = vault.project_names(log).select("project_name").distinct().select(
        F.lit("project").alias("hash_kind"),
        hash_key("project_name").alias("hash"),
        F.col("project_name").alias("key_1"),
        F.lit(None).cast("string").alias("key_2"),
    )
    keys = models.unionByName(projects)
    shared = keys.groupBy("hash_kind", "hash").count().where("count > 1").select("hash_kind", "hash")
    return keys.join(shared, ["hash_kind", "hash"], "left_semi")


# -- loads that write tables --------------------------------------------------------------------------


def vault_full_refresh(spark: SparkSession, folder: str, run_id: str = FIRST_LOAD) -> DataFrame:
    """Rebuild the six tables from the whole stage, replacing them; returns row counts."""
    store = store_for(spark, "vault_full_refresh")
    VaultLoader(store).full_refresh(log_of(spark, folder), run_id)
    return only_result(store, store.row_counts(VAULT_TABLES))


def _incremental(spark: SparkSession, folder: str, name: str, compat: bool = False) -> tuple[VaultLoader, DataFrame]:
    loader = VaultLoader(store_for(spark, name), compat=compat)
    st = stage(spark, folder)
    loader.load_days(st)
    return loader, st


def vault_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stage one staged day at a time into an empty vault; returns row counts."""
    loader, _ = _incremental(spark, folder, "vault_incremental_load")
    return only_result(loader.store, loader.store.row_counts(VAULT_TABLES))


def vault_incremental_load_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Day-by-day load under the legacy rules (unguarded link, NULL keys never match)."""
    loader, _ = _incremental(spark, folder, "vault_incremental_load_compat", compat=True)
    return only_result(loader.store, loader.store.row_counts(VAULT_TABLES))


def vault_replay_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every staged day again into the loaded vault; returns rows appended per table."""
    loader, st = _incremental(spark, folder, "vault_replay_load")
    attempt = loader.load_days(st, replay=True)
    return only_result(loader.store, loader.appended_by_attempt(attempt))


def vault_restart_load(
    spark: SparkSession,
    folder: str,
    interrupted_tables: tuple[str, ...] = ("h_model", "l_invocation_history", "s_project_details"),
) -> DataFrame:
    """Resume a load that stopped partway through a batch; returns row counts.

    The interruption is reproduced by loading every day before the middle
    staged day, then that day into ``interrupted_tables`` only.  The restart is
    an ordinary :meth:`VaultLoader.load_days`, which resumes from the first day
    not appended to all six tables.
    """
    loader = VaultLoader(store_for(spark, "vault_restart_load"))
    st = stage(spark, folder)
    days = staged_days(st)
    stop = days[len(days) // 2]
    loader.load_days(st, through=stop - dt.timedelta(days=1))
    loader.load_batch(vault.invocation_log(rows_of_day(st, stop)), day_run_id(stop), stop.isoformat(), tables=interrupted_tables)
    loader.load_days(st)
    return only_result(loader.store, loader.store.row_counts(VAULT_TABLES))


def s_invocation_details_compat(spark: SparkSession, folder: str, run_id: str = FIRST_LOAD) -> DataFrame:
    """Run-detail history under the legacy rules: rows ordered by time then fingerprint, no per-instant choice."""
    return vault.s_invocation_details_compat(log_of(spark, folder), run_id)


def vault_late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late project-satellite rows that the day-by-day load reported, per staged day.

    Each row arrived behind a later stored state of its key and disagrees with
    the state stored for its time (``stored_diff_hsh`` NULL when none was in force).
    """
    loader, _ = _incremental(spark, folder, "vault_late_rows_report")
    late = loader.store.read(LATE_ROWS).withColumnRenamed("key_hsh", "project_hsh")
    columns = ["batch_id", "project_hsh", "project_version", "diff_hsh", "load_dte", "stored_diff_hsh"]
    return only_result(loader.store, late.select(*columns))
