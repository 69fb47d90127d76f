"""Repair, compaction, views, the column vault and deliveries; rows built here are made up for the tests."""

import datetime as dt
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from auditvault.operators import audit
from auditvault.plans import vault, vault_jobs, views
from auditvault.plans.loading import VaultLoader
from auditvault.plans.vault_jobs import store_for
from auditvault.schemas import INVOCATION_STAGE, VAULT_TABLES
from auditvault.sources.tables import read_table
from tests.conftest import scale_folder


def event(run: str, version: str, time: str, staged: str) -> dict:
    row = dict.fromkeys(INVOCATION_STAGE.fieldNames(), "x") | dict.fromkeys(["initial_row_count", "invocation_row_count", "final_row_count"], 1)
    times = {"event_timestamp": dt.datetime.fromisoformat(time), "staged_at": dt.datetime.fromisoformat(staged)}
    return row | {"invocation_id": run, "project_version": version, "package_name": None, "package_version": None} | times


def contents(store, tables=VAULT_TABLES):
    return {t: Counter(map(tuple, store.read(t).collect())) for t in tables}


@pytest.fixture
def late_vault(spark):
    """A vault in which version 2, staged late, is missing between two sightings of version 1."""
    rows = [event("a", "1", "2026-01-01", "2026-01-02"), event("b", "1", "2026-01-05", "2026-01-06"), event("c", "3", "2026-01-06", "2026-01-06"),
            event("d", "2", "2026-01-03", "2026-01-09")]
    stage = spark.createDataFrame([tuple(r[c] for c in INVOCATION_STAGE.fieldNames()) for r in rows], INVOCATION_STAGE)
    loader = VaultLoader(store_for(spark, "test_repair"))
    loader.load_days(stage)
    yield loader, stage
    loader.store.drop_all()


def test_repair_gives_the_history_of_a_full_rebuild(late_vault):
    loader, stage = late_vault
    log, kept = vault.invocation_log(stage), ["project_hsh", "project_version", "load_dte"]
    versions = lambda: [r.project_version for r in loader.store.read("s_project_details").where("project_version is not null").orderBy("load_dte").collect()]
    assert versions() == ["1", "3"]
    assert loader.repair_histories(log, "repair") == dict.fromkeys(VAULT_TABLES, 0) | {"s_project_details": 1}
    assert versions() == ["1", "2", "1", "3"]
    expected = vault.s_project_details(log, "").select(*kept).collect()
    assert sorted(map(repr, loader.store.read("s_project_details").select(*kept).collect())) == sorted(map(repr, expected))
    before = contents(loader.store)
    assert set(loader.repair_histories(log, "again").values()) == {0}
    loader.load_days(stage, replay=True)
    assert contents(loader.store) == before


def test_a_stopped_repair_or_compaction_leaves_whole_tables(late_vault, monkeypatch):
    loader, stage = late_vault
    before = contents(loader.store)

    def stop(name, folder):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        # the new files are written, but the table is never pointed to them
        patch.setattr(loader.store, "_point_to", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            loader.repair_histories(vault.invocation_log(stage), "repair")
    assert contents(loader.store) == before
    assert loader.repair_histories(vault.invocation_log(stage), "repair")["s_project_details"] == 1


def test_compaction_keeps_rows_and_later_loads(spark):
    stage = read_table(spark, scale_folder("sf0.001"), "invocation_stage").where("staged_at < timestamp_ntz'2026-01-20'")
    plain, merged = (VaultLoader(store_for(spark, f"test_compact_{i}")) for i in range(2))
    for through in (dt.date(2026, 1, 8), dt.date(2026, 1, 11), dt.date(2026, 1, 14)):
        for loader in (plain, merged):
            loader.load_days(stage, through=through)
    before, files = contents(merged.store), merged.compact()
    assert contents(merged.store) == before == contents(plain.store)
    assert all(after == 1 < old for t, (old, after) in files.items() if t != "h_project")
    assert merged.compact() == {t: (1, 1) for t in VAULT_TABLES}
    for loader in (plain, merged):
        loader.load_days(stage)
    assert contents(merged.store) == contents(plain.store)
    merged.full_refresh(vault.invocation_log(stage), "all")
    assert merged.store.read("l_invocation_history").count() == stage.count()
    for loader in (plain, merged):
        loader.store.drop_all()


def test_views_show_later_loads(spark):
    folder = scale_folder("sf0.001")
    store = store_for(spark, "test_views")
    log = vault_jobs.log_of(spark, folder)
    VaultLoader(store).full_refresh(log.where("load_dte < timestamp_ntz'2026-02-01'"), "load-0001")
    for name in views.publish(store, vault_jobs.PIT_FIRST, vault_jobs.PIT_LAST):
        assert store.read(name).count() > 0
    VaultLoader(store).full_refresh(log, "load-0001")
    for name in ("pit_project_daily", "mart_run_history"):
        expected = getattr(vault_jobs, name)(spark, folder)
        shown = store.read(name)
        assert shown.columns == expected.columns
        assert Counter(map(tuple, shown.collect())) == Counter(map(tuple, expected.collect()))
    store.drop_all()


def test_profiles_of_parts_can_be_merged_in_any_order(spark):
    rows = spark.range(3000).select((F.col("id") % 700).cast("string").alias("a"), F.when(F.col("id") > 5, F.lit("")).alias("b"))
    parts = [audit.column_sketches(rows.where(f"a % 3 = {i}")) for i in range(3)]
    for order in ((0, 1, 2), (2, 0, 1)):
        first, second, third = (parts[i] for i in order)
        whole = audit.merged_sketches(audit.merged_sketches(first.unionByName(second)).unionByName(third))
        found = {r.column_name: (r.row_count, r.empty_row_count, r.unique_value_count) for r in audit.estimated(whole).collect()}
        assert found["b"] == (3000, 3000, 1) and found["a"][:2] == (3000, 0) and abs(found["a"][2] - 700) < 35


def test_legacy_load_appends_repeated_links_and_null_keys_again(spark):
    rows = [event(None, "1", "2026-01-01", "2026-01-02")]
    stage = spark.createDataFrame([tuple(r[c] for c in INVOCATION_STAGE.fieldNames()) for r in rows], INVOCATION_STAGE)
    loader = VaultLoader(store_for(spark, "test_legacy"), compat=True)
    for _ in range(2):
        loader.load_days(stage, replay=True)
    counts = {t: loader.store.read(t).count() for t in VAULT_TABLES}
    # the model's key has no NULL; the run's and one of two project keys have
    assert counts == {"h_invocation": 2, "h_model": 1, "h_project": 3, "l_invocation_history": 2, "s_invocation_details": 1, "s_project_details": 2}
    loader.store.drop_all()
