"""Staging days that arrive in parts, late, or spread over files; all rows are made up for the test."""

import datetime as dt
import random

import pytest

from auditvault.plans import vault
from auditvault.plans.loading import LATE_ROWS, VaultLoader, day_run_id, rows_of_day, staged_days
from auditvault.plans.vault_jobs import store_for
from auditvault.schemas import INVOCATION_STAGE, VAULT_TABLES
from auditvault.session import saved
from auditvault.streaming.sources import read_stream
from auditvault.streaming.stage_streams import load_stream_into_vault


def event(run: str, version: str, time: str, staged: str, model: str = "orders") -> dict:
    row = dict.fromkeys(INVOCATION_STAGE.fieldNames())
    return row | {
        "invocation_id": run, "engine_version": "1.0", "project_name": "shop", "project_version": version, "package_name": "shop",
        "package_version": version, "event_timestamp": dt.datetime.fromisoformat(time), "model_schema": "core", "model_name": model,
        "flag_strict_mode": "N", "flag_non_destructive": "N", "flag_full_refresh": "N", "final_row_count": 1,
        "staged_at": dt.datetime.fromisoformat(staged),
    }


MORNING = [event("r1", "1", "2026-03-01 01:00", "2026-03-01 02:00"), event("r2", "2", "2026-03-01 03:00", "2026-03-01 04:00")]
EVENING = [event("r3", "3", "2026-03-01 13:00", "2026-03-01 14:00"), event("r4", "3", "2026-03-01 15:00", "2026-03-01 16:00", "items")]
NEXT_DAY = [event("r5", "4", "2026-03-02 01:00", "2026-03-02 02:00")]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame([tuple(r[c] for c in INVOCATION_STAGE.fieldNames()) for r in rows], INVOCATION_STAGE)


def contents(loader: VaultLoader) -> dict[str, list]:
    return {t: sorted(map(repr, loader.store.read(t).collect())) for t in VAULT_TABLES}


def loaded(spark, *stages) -> VaultLoader:
    loader = VaultLoader(store_for(spark, "parts"))
    for stage in stages:
        loader.load_days(stage)
    return loader


def test_a_day_that_grows_loses_no_event(spark, frame):
    whole = contents(loaded(spark, frame(MORNING + EVENING)))
    assert contents(loaded(spark, frame(MORNING), frame(MORNING + EVENING), frame(MORNING + EVENING))) == whole
    assert len(whole["l_invocation_history"]) == 4


@pytest.mark.parametrize("files_per_trigger", [1, 64])
def test_a_streamed_day_may_span_files(spark, frame, tmp_path, files_per_trigger):
    for i, rows in enumerate([EVENING, NEXT_DAY, MORNING]):
        target = "invocation_stage.parquet" if not i else f"invocation_stage-{i}.parquet"
        frame(rows).coalesce(1).write.parquet(str(tmp_path / target))
    loader = VaultLoader(store_for(spark, "streamed_parts"))
    load_stream_into_vault(read_stream(spark, str(tmp_path), "invocation_stage", files_per_trigger), loader, str(tmp_path / "checkpoint"))
    assert contents(loader) == contents(loaded(spark, frame(MORNING + EVENING + NEXT_DAY)))


def test_a_day_that_arrives_late_is_reported_not_stored(spark, frame):
    loader = loaded(spark, frame(NEXT_DAY), frame(MORNING + NEXT_DAY))
    assert [r.project_version for r in loader.store.read("s_project_details").collect()] == ["4"]
    assert loader.store.read(LATE_ROWS).where("batch_id = '2026-03-01'").count() == 2
    assert loader.store.read("l_invocation_history").count() == 3


def test_replayed_links_move_no_whole_rows(spark, frame, capsys):
    """Where all link rows are stored already, comparing their guards is enough."""
    rows = frame([event(f"r{i}", "1", "2026-03-01 01:00", "2026-03-01 02:00") for i in range(2000)])
    runs = {dt.date(2026, 3, 1): "load-1"}
    empty = spark.createDataFrame([], vault.RUN_HISTORY.schema("l_invocation_history"))
    stored = saved(vault.backlog_delta(vault.EVENTS, rows, runs, empty).drop("loaded_by"))
    assert stored.count() == 2000
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        replayed = vault.backlog_delta(vault.EVENTS, rows, runs, stored)
        replayed.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert replayed.count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_legacy_rules_take_all_days_in_one_append_with_the_rows_of_day_after_day(spark, frame, monkeypatch):
    rnd = random.Random(5)
    rows = []
    for i in range(160):
        day, hour = rnd.randrange(1, 9), rnd.randrange(24)
        seen = f"2026-03-{max(1, day - rnd.choice([0, 0, 0, 1, 2])):02d} {hour:02d}:00"
        row = event(rnd.choice(["r1", "r2", "r3", None]), rnd.choice("123"), seen, f"2026-03-{day:02d} 23:00", rnd.choice(["orders", "items", None]))
        rows.append(row | {"flag_strict_mode": rnd.choice("YN"), "package_name": rnd.choice(["shop", "tools", None]), "package_version": rnd.choice("12")})
    stage = frame(rows)
    one_by_one = VaultLoader(store_for(spark, "legacy_days"), compat=True)
    for day in staged_days(stage):
        one_by_one.load_batch(vault.invocation_log(rows_of_day(stage, day)), day_run_id(day), day.isoformat())

    together, appended = VaultLoader(store_for(spark, "legacy_backlog"), compat=True), []
    append = together.store.append
    monkeypatch.setattr(together.store, "append", lambda name, df: (appended.append(name), append(name, df))[1])
    together.load_days(stage)
    assert contents(together) == contents(one_by_one)
    assert sorted(t for t in appended if t in VAULT_TABLES) == sorted(VAULT_TABLES)
