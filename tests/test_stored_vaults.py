"""Vaults changed from their stored tables, withdrawn days and daily snapshots, on the given tables and made-up rows."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from auditvault.functions.hashing import hash_key, sha256
from auditvault.plans import stored_vaults, vault, vault_jobs
from auditvault.plans.loading import VaultLoader, rows_of_day, staged_days
from auditvault.plans.snapshots import DailySnapshots
from auditvault.plans.vault_jobs import store_for
from auditvault.schemas import VAULT_TABLES
from auditvault.sources.tables import read_table
from tests.conftest import scale_folder

CUTOFF = dt.datetime(2026, 3, 1)


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def stage(spark):
    return read_table(spark, scale_folder("sf0.001"), "invocation_stage")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(spark, request):
    """A store with the vault of a whole stage, and its log."""
    store = store_for(spark, "test_stored")
    log = vault.invocation_log(read_table(spark, scale_folder(request.param), "invocation_stage"))
    VaultLoader(store).full_refresh(log, "all")
    yield store, log
    store.drop_all()


def test_new_hashes_keep_every_join(loaded):
    store, log = loaded
    tables = {name: store.read(name) for name in VAULT_TABLES}
    new = stored_vaults.rekeyed(tables, sha256)
    for name, key in (("h_model", ["model_schema", "model_name"]), ("h_project", ["project_name"])):
        assert new[name].where(F.col(name[2:] + "_hsh") != hash_key(*key, digest=sha256)).isEmpty()
    assert {n: t.count() for n, t in new.items()} == {n: t.count() for n, t in tables.items()}
    assert rows(vault_jobs.mart_from_vault(new)) == rows(vault_jobs.mart_from_vault(tables))


def test_loaded_and_replaced_tables_are_written_densely(spark, stage):
    store = store_for(spark, "test_codec")
    loader = VaultLoader(store)
    loader.load_days(stage, through=dt.date(2026, 1, 8))
    files = lambda: [f for name in VAULT_TABLES for f in store.read(name).inputFiles()]
    for change in (lambda: None, lambda: loader.withdraw_day(stage, dt.date(2026, 1, 7)), lambda: loader.full_refresh(vault.invocation_log(stage), "all")):
        change()
        assert files() and all(f.endswith(".zstd.parquet") for f in files())
    store.drop_all()


def test_a_hash_without_a_hub_row_is_an_error(loaded):
    store, _ = loaded
    tables = {name: store.read(name) for name in VAULT_TABLES}
    tables["h_model"] = tables["h_model"].limit(0)
    with pytest.raises(Exception, match="no hub row for"):
        stored_vaults.rekeyed(tables, sha256)["l_invocation_history"].collect()


def test_merged_hubs_and_links_equal_those_of_both_logs(loaded):
    store, log = loaded
    parts = [vault.build_vault(log.where(own), "all") for own in ("load_dte < timestamp_ntz'2026-02-10' or model_name < 'm'", "not (load_dte < timestamp_ntz'2026-02-10' or model_name < 'm')")]
    for a, b in (parts, parts[::-1]):
        both = stored_vaults.merged(a, b)
        for name in VAULT_TABLES:
            if not name.startswith("s_"):
                assert rows(both[name]) == rows(store.read(name)), name


def test_states_of_merged_vaults_are_put_in_order(spark):
    # made-up versions: the second vault's state lies between two of the first
    columns = "project_hsh string, project_version string, diff_hsh string, load_dte timestamp_ntz, invocation_id string"
    make = lambda *states: spark.createDataFrame([("k", v, v, dt.datetime(2026, 1, d), r) for v, d, r in states], columns)
    empty = {name: spark.createDataFrame([], vault.RUN_HISTORY.schema(name)) for name in VAULT_TABLES}
    one = empty | {"s_project_details": make(("1", 1, "a"), ("2", 9, "a"))}
    other = empty | {"s_project_details": make(("1", 3, "b"), ("3", 5, "b"), ("1", 9, "b"))}
    for a, b in ((one, other), (other, one)):
        found = stored_vaults.merged(a, b)["s_project_details"].orderBy("load_dte").collect()
        assert [(r.project_version, r.load_dte.day, r.invocation_id) for r in found] == [("1", 1, "a"), ("3", 5, "b"), ("2", 9, "a")]


def test_recent_history_reads_the_same_after_archiving(spark, loaded, monkeypatch):
    source, log = loaded
    store, archived = store_for(spark, "test_archive_vault"), store_for(spark, "test_archive")
    VaultLoader(store).full_refresh(log, "all")
    before = {name: rows(store.read(name)) for name in VAULT_TABLES}
    recent = rows(vault_jobs.mart_from_vault({n: source.read(n) for n in VAULT_TABLES}).where(F.col("load_dte") >= F.lit(CUTOFF).cast("timestamp_ntz")))

    def stop(name, folder):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        # rows have reached the archive but not left the vault
        patch.setattr(store, "_point_to", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            stored_vaults.archive(store, archived, CUTOFF)
    for _ in range(2):
        stored_vaults.archive(store, archived, CUTOFF)
        kept, moved = ({name: rows(s.read(name)) for name in VAULT_TABLES} for s in (store, archived))
        assert all(kept[name] + moved[name] == before[name] for name in VAULT_TABLES)
        assert moved["l_invocation_history"] and moved["s_project_details"]
        assert rows(vault_jobs.mart_from_vault({n: store.read(n) for n in VAULT_TABLES})) == recent
    for s in (store, archived):
        s.drop_all()


def test_a_withdrawn_day_leaves_no_trace(spark, stage):
    day = dt.date(2026, 3, 2)
    loader, without = (VaultLoader(store_for(spark, f"test_withdraw_{i}")) for i in range(2))
    loader.load_days(stage)
    without.load_days(stage.where(F.to_date("staged_at") != F.lit(day)))
    for gone in (day, day, dt.date(2020, 1, 1)):
        loader.withdraw_day(stage, gone)
        for name in [*VAULT_TABLES, "late_rows"]:
            assert rows(loader.store.read(name)) == rows(without.store.read(name)), name
    for each in (loader, without):
        each.store.drop_all()


def test_snapshots_follow_every_delivery(spark, stage):
    first, last = dt.date(2026, 1, 6), dt.date(2026, 1, 14)
    store = store_for(spark, "test_snapshots")
    snapshots, held = DailySnapshots(store, first, last), Counter()
    days = [d for d in staged_days(stage) if d < dt.date(2026, 1, 18)]
    for day in [*days, days[-1]]:
        through = day + dt.timedelta(days=1)
        added, changed = snapshots.deliver(vault.invocation_log(rows_of_day(stage, day)), through)
        log = vault.invocation_log(stage.where(F.to_date("staged_at") <= F.lit(day)))
        end = min(through, last)
        now = Counter()
        if end >= first:
            spine = vault.h_project(log, "").select("project_hsh").distinct().crossJoin(
                spark.createDataFrame([(dt.datetime.combine(first + dt.timedelta(days=i), dt.time()),) for i in range((end - first).days + 1)], "as_of timestamp_ntz")
            )
            now = rows(vault_jobs.satellites.snapshot(spine, vault.s_project_details(log, ""), "project_hsh", "as_of", ["project_version", "diff_hsh"]))
        assert rows(snapshots.read()) == now
        pairs = {r[:2]: r[3:] for r in held}
        assert added == len(now) - len(held)
        assert changed == sum(r[:2] in pairs and pairs[r[:2]] != r[3:] for r in now)
        held = now
    assert (added, changed) == (0, 0)
    store.drop_all()


def test_a_delivery_adds_as_few_files_as_it_came_in(spark, stage):
    store = store_for(spark, "test_delivery_files")
    snapshots = DailySnapshots(store, dt.date(2026, 1, 6), dt.date(2026, 1, 14))
    for i, day in enumerate(staged_days(stage)[:2], 1):
        log = vault.invocation_log(rows_of_day(stage, day)).coalesce(1)
        snapshots.deliver(log, day + dt.timedelta(days=1))
        assert store.n_files(snapshots.states) == i
    store.drop_all()


def test_an_empty_archive_takes_rows_without_comparing_them(spark, stage, monkeypatch, capsys):
    store, archived = store_for(spark, "test_archive_from"), store_for(spark, "test_archive_to")
    VaultLoader(store).full_refresh(vault.invocation_log(stage), "all")
    append = archived.append
    monkeypatch.setattr(archived, "append", lambda name, df: (df.explain(), append(name, df)))
    for cutoff, compared in ((CUTOFF, False), (CUTOFF + dt.timedelta(days=7), True)):
        stored_vaults.archive(store, archived, cutoff)
        plans = capsys.readouterr().out
        assert "Scan parquet" in plans and ("Aggregate" in plans) == compared
    for s in (store, archived):
        s.drop_all()


def test_overwriting_some_partitions_keeps_the_others(spark):
    store = store_for(spark, "test_partitions")
    make = lambda *values: spark.createDataFrame(values, "a long, part string")
    store.create_if_missing("t", make((1, "x")).schema, partition_by="part")
    store.overwrite_partitions("t", make((1, "x"), (2, "y"), (3, "z")), "part", ["x", "y", "z"])
    store.overwrite_partitions("t", make((4, "y")), "part", ["y", "z"])
    assert rows(store.read("t")) == Counter([(1, "x"), (4, "y")])
    store.drop_all()


def test_current_versions_group_names_before_they_are_sorted(spark, capsys):
    vault_jobs.project_current_version(spark, scale_folder("sf0.001")).explain()
    assert "HashAggregate(keys=[project_name#" in capsys.readouterr().out
