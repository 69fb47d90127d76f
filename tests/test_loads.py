"""Day-by-day vault loads: against a plain-Python model, replayed, restarted and streamed."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from auditvault.plans import vault
from auditvault.plans.loading import VaultLoader, day_run_id, rows_of_day, staged_days
from auditvault.plans.vault_jobs import store_for
from auditvault.schemas import VAULT_COLUMNS, VAULT_TABLES
from auditvault.sources.tables import read_table
from auditvault.streaming.stage_streams import load_stream_into_vault
from auditvault.streaming.sources import read_stream
from tests import vault_model
from tests.conftest import scale_folder

# The first staging days of the smallest tables keep these load tests quick.
FEW_DAYS_BEFORE = dt.datetime(2026, 1, 15)


def stage_rows(folder, before=None):
    sql = f"SELECT * FROM read_parquet('{folder}/invocation_stage.parquet')"
    if before:
        sql += f" WHERE staged_at < TIMESTAMP '{before:%Y-%m-%d %H:%M:%S}'"
    rel = duckdb.sql(sql)
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def tables_of(store):
    return {t: sorted((tuple(r) for r in store.read(t).select(*VAULT_COLUMNS[t]).collect()), key=repr) for t in VAULT_TABLES}


def stage_of(spark, folder, before=None):
    st = read_table(spark, folder, "invocation_stage")
    return st.where(F.col("staged_at") < F.lit(before.isoformat(sep=" ")).cast("timestamp_ntz")) if before else st


@pytest.fixture(scope="module")
def full_load(spark):
    folder = scale_folder("sf0.001")
    loader = VaultLoader(store_for(spark, "test_full_load"))
    loader.load_days(stage_of(spark, folder))
    return loader, folder


def test_day_by_day_load_matches_model(full_load):
    loader, folder = full_load
    expected = vault_model.load_days(stage_rows(folder))
    got = tables_of(loader.store)
    for t in VAULT_TABLES:
        assert got[t] == sorted(expected[t], key=repr), t


def test_load_keeps_vault_laws(full_load):
    loader, _ = full_load
    h = loader.store.read("h_model")
    assert h.groupBy("model_schema", "model_name").count().where("count > 1").count() == 0
    for sat, key in (("s_project_details", "project_hsh"), ("s_invocation_details", "invocation_hsh")):
        assert loader.store.read(sat).groupBy(key, "load_dte").count().where("count > 1").count() == 0


def few_days(spark, name):
    folder = scale_folder("sf0.001")
    loader = VaultLoader(store_for(spark, name))
    return loader, stage_of(spark, folder, FEW_DAYS_BEFORE)


def test_replay_appends_nothing(spark):
    loader, st = few_days(spark, "test_replay")
    loader.load_days(st)
    before = tables_of(loader.store)
    attempt = loader.load_days(st, replay=True)
    assert {r.table_name: r.rows_appended for r in loader.appended_by_attempt(attempt).collect()} == {t: 0 for t in VAULT_TABLES}
    assert tables_of(loader.store) == before


def test_restart_after_partial_batch_equals_uninterrupted_load(spark):
    plain, st = few_days(spark, "test_restart_plain")
    plain.load_days(st)
    restarted, _ = few_days(spark, "test_restart")
    days = staged_days(st)
    stop = days[len(days) // 2]
    restarted.load_days(st, through=stop - dt.timedelta(days=1))
    restarted.load_batch(vault.invocation_log(rows_of_day(st, stop)), day_run_id(stop), stop.isoformat(), tables=["h_project", "s_invocation_details"])
    restarted.load_days(st)
    assert tables_of(restarted.store) == tables_of(plain.store)


def test_stream_load_equals_batch_load_and_resumes(spark, tmp_path):
    plain, st = few_days(spark, "test_stream_plain")
    plain.load_days(st)
    # The stream reads a folder holding the same rows, landed as one file.
    folder = tmp_path / "landing"
    st.coalesce(1).write.parquet(str(folder / "staged"))
    part = next(p for p in (folder / "staged").iterdir() if p.suffix == ".parquet")
    part.rename(folder / "invocation_stage.parquet")
    streamed, _ = few_days(spark, "test_stream")
    checkpoint = f"{streamed.store.location}/_checkpoint"
    load_stream_into_vault(read_stream(spark, str(folder), "invocation_stage"), streamed, checkpoint)
    # A restart from the same checkpoint finds nothing new and changes nothing.
    load_stream_into_vault(read_stream(spark, str(folder), "invocation_stage"), streamed, checkpoint)
    assert tables_of(streamed.store) == tables_of(plain.store)


def test_replaying_every_day_appends_nothing(full_load):
    loader, folder = full_load
    before = tables_of(loader.store)
    attempt = loader.load_days(stage_of(loader.store.spark, folder), replay=True)
    appended = {r.table_name: r.rows_appended for r in loader.appended_by_attempt(attempt).collect()}
    assert appended == {t: 0 for t in VAULT_TABLES}
    assert tables_of(loader.store) == before


def test_replay_after_out_of_order_change_appends_nothing(spark):
    # Made-up stage rows: one run logs states A, B, B on day one; a row staged on day two
    # reports state A at a time between the two B rows.
    base = dt.datetime(2026, 3, 1)
    cols = vault_model_columns()

    def row(hours, strict, staged_day):
        t = base + dt.timedelta(hours=hours)
        return ("run-1", "1.0", "p", "1", "p", "1", t, "s", "m", strict, "N", "N", 1, 1, 2, base + dt.timedelta(days=staged_day, hours=23))

    rows = [row(1, "N", 0), row(5, "Y", 0), row(9, "Y", 0), row(7, "N", 1)]
    st = spark.createDataFrame(rows, cols)
    loader = VaultLoader(store_for(spark, "test_out_of_order"))
    loader.load_days(st)
    expected = vault_model.load_days([dict(zip([c.split()[0] for c in cols.split(", ")], r)) for r in rows])
    first = tables_of(loader.store)
    assert first["s_invocation_details"] == sorted(expected["s_invocation_details"], key=repr)
    attempt = loader.load_days(st, replay=True)
    assert {r.table_name: r.rows_appended for r in loader.appended_by_attempt(attempt).collect()} == {t: 0 for t in VAULT_TABLES}
    assert tables_of(loader.store) == first
    first_day_only = st.where(F.col("staged_at") < F.lit("2026-03-02").cast("timestamp_ntz"))
    attempt = loader.load_days(first_day_only, replay=True)
    assert {r.table_name: r.rows_appended for r in loader.appended_by_attempt(attempt).collect()} == {t: 0 for t in VAULT_TABLES}
    assert tables_of(loader.store) == first


def vault_model_columns():
    return (
        "invocation_id string, engine_version string, project_name string, project_version string, "
        "package_name string, package_version string, event_timestamp timestamp_ntz, model_schema string, "
        "model_name string, flag_strict_mode string, flag_non_destructive string, flag_full_refresh string, "
        "initial_row_count bigint, invocation_row_count bigint, final_row_count bigint, staged_at timestamp_ntz"
    )


def test_late_rows_report_matches_model(full_load):
    loader, folder = full_load
    expected = []
    vault_model.load_days(stage_rows(folder), late=expected)
    got = [
        tuple(r)
        for r in loader.store.read("late_rows").select("batch_id", "key_hsh", "diff_hsh", "load_dte", "stored_diff_hsh").collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert expected


def test_replaying_one_early_day_alone_appends_nothing(spark):
    loader, st = few_days(spark, "test_replay_one_day")
    loader.load_days(st)
    before = tables_of(loader.store)
    first_day = staged_days(st)[0]
    attempt = loader.load_days(rows_of_day(st, first_day), replay=True)
    assert {r.table_name: r.rows_appended for r in loader.appended_by_attempt(attempt).collect()} == {t: 0 for t in VAULT_TABLES}
    assert tables_of(loader.store) == before


def test_restart_after_a_failed_append_equals_uninterrupted_load(spark):
    plain, st = few_days(spark, "test_failure_plain")
    plain.load_days(st)
    failing, _ = few_days(spark, "test_failure")
    days = staged_days(st)
    failing.load_days(st, through=days[len(days) // 2])
    real_append = failing.store.append

    def append(name, df):
        if name == "s_project_details":
            raise RuntimeError("simulated failure")
        return real_append(name, df)

    failing.store.append = append
    with pytest.raises(RuntimeError, match="simulated failure"):
        failing.load_days(st)
    failing.store.append = real_append
    failing.load_days(st)
    assert tables_of(failing.store) == tables_of(plain.store)
    attempt = failing.load_days(st, replay=True)
    assert {r.table_name: r.rows_appended for r in failing.appended_by_attempt(attempt).collect()} == {t: 0 for t in VAULT_TABLES}


def test_day_by_day_vault_passes_integrity_checks(full_load):
    from auditvault.plans.vault_jobs import vault_integrity

    loader, _ = full_load
    tables = {t: loader.store.read(t) for t in VAULT_TABLES}
    results = {r.check_name: (r.failures, r.passed) for r in vault_integrity(tables).collect()}
    assert results == {
        "hub_key_unique": (0, True),
        "hub_hash_unique": (0, True),
        "link_orphans": (0, True),
        "sat_adjacent_equal": (0, True),
        "sat_orphans": (0, True),
    }


def test_full_refresh_twice_leaves_the_same_tables(spark):
    loader, st = few_days(spark, "test_full_refresh_twice")
    log = vault.invocation_log(st)
    first = loader.full_refresh(log, "load-0001")
    once = tables_of(loader.store)
    second = loader.full_refresh(log, "load-0001")
    assert first == second
    assert tables_of(loader.store) == once
