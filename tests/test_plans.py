"""Physical plans of the read jobs: no Python UDFs, no cross joins, no unpartitioned windows."""

import contextlib
import io
import re

import pytest

from auditvault.plans import audit_jobs, check_jobs, reports, vault_jobs
from tests.conftest import scale_folder

READ_JOBS = {
    **{n: getattr(vault_jobs, n) for n in [
        "invocation_log", "log_hash_keys", "h_invocation", "h_model", "h_project", "l_invocation_history",
        "s_invocation_details", "s_project_details", "s_project_details_compat", "h_model_delta", "link_delta",
        "sat_delta_project", "sat_delta_project_compat", "sat_delta_invocation", "sat_late_rows", "link_hub_lookup",
        "project_current_version", "pit_project_daily", "mart_run_history", "vault_integrity_checks",
        "hash_key_ambiguities", "s_invocation_details_compat",
    ]},
    **{n: getattr(audit_jobs, n) for n in ["audit_row_counts", "column_profile", "column_profile_approx", "audit_labeled_events"]},
    **{n: getattr(check_jobs, n) for n in [
        "check_assert_equal", "check_not_empty_string", "check_not_constant", "check_at_least_one",
        "check_expression_is_true", "check_recency", "check_equal_rowcount", "check_cardinality_equality",
    ]},
    **{n: getattr(reports, n) for n in [
        "run_summary", "row_count_drops", "stale_models", "version_rollout", "package_version_history",
        "engine_version_timeline", "column_type_history", "current_column_profiles", "daily_flag_usage",
        "distinct_models_daily_approx", "largest_models", "duplicate_stage_rows", "stage_arrival_lag",
        "run_duration_percentiles", "model_growth_trend", "project_version_first_seen", "s_column_profile",
        "unaudited_runs", "column_profile_drift", "run_model_coverage",
    ]},
}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(READ_JOBS))
def test_plan_stays_in_spark(spark, name):
    plan = physical_plan(READ_JOBS[name](spark, scale_folder("sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES), plan
    assert not any(n in plan for n in CROSS_NODES), plan
    unpartitioned = re.findall(r"Window \[[^\n]*\], \[\], \[", plan)
    if unpartitioned:
        assert "TakeOrderedAndProject" in plan, plan


def test_scans_read_only_needed_columns(spark):
    plan = physical_plan(vault_jobs.h_invocation(spark, scale_folder("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<invocation_id:string,event_timestamp:timestamp_ntz>" for s in schemas), schemas
