"""Reports whose right answer is usually empty find what they look for; all rows are made up for the test."""

import datetime as dt

from auditvault.plans import reports, vault_jobs
from auditvault.schemas import INVOCATION_STAGE

AT = dt.datetime(2026, 3, 1, 1)


def stage(spark, folder, *models):
    """A stage with one event of run r1 for each (schema, model, project)."""
    empty = dict.fromkeys(INVOCATION_STAGE.fieldNames())
    rows = [
        empty | {"invocation_id": "r1", "model_schema": s, "model_name": m, "project_name": p, "package_name": p, "event_timestamp": AT, "staged_at": AT}
        for s, m, p in models
    ]
    spark.createDataFrame([tuple(r.values()) for r in rows], INVOCATION_STAGE).write.parquet(f"{folder}/invocation_stage.parquet")


def test_keys_that_share_a_hash_are_found(spark, tmp_path):
    stage(spark, tmp_path, ("a-b", "c", None), ("a", "b-c", ""), ("x", "y", "shop"))
    found = {(r.hash_kind, r.key_1, r.key_2) for r in vault_jobs.hash_key_ambiguities(spark, str(tmp_path)).collect()}
    assert found == {("model", "a-b", "c"), ("model", "a", "b-c"), ("project", None, None), ("project", "", None)}


def test_runs_without_audit_are_found(spark, tmp_path):
    stage(spark, tmp_path, ("core", "orders", "shop"))
    rows = [(1, "core", "orders", "r1"), (2, "core", "orders", "r2"), (3, "core", "orders", "r2"), (4, "core", "items", None)]
    spark.createDataFrame(rows, "row_id long, model_schema string, model_name string, invocation_id string").write.parquet(f"{tmp_path}/model_rows.parquet")
    assert [tuple(r) for r in reports.unaudited_runs(spark, str(tmp_path)).collect()] == [("r2", "core", "orders", 2)]


def test_orphans_are_counted(spark, tmp_path):
    stage(spark, tmp_path, ("core", "orders", "shop"), ("core", "items", "shop"))
    tables = vault_jobs.built_vault(spark, str(tmp_path))
    tables["h_model"] = tables["h_model"].where("model_name = 'orders'")
    failures = {r.check_name: r.failures for r in vault_jobs.vault_integrity(tables).collect()}
    assert failures.pop("link_orphans") == 1 and not any(failures.values())
