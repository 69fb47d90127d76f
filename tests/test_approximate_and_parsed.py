"""Jobs without exact SQL: CSV seed parsing, approximate counts, percentiles, audit then load."""

import csv
import datetime as dt
import math
import re
from collections import defaultdict

import duckdb
import pytest

from auditvault.plans import audit_jobs, check_jobs, reports
from auditvault.plans.sql import reference_sql
from auditvault.schemas import VAULT_TABLES
from tests import vault_model
from tests.conftest import TABLES, scale_folder

FOLDERS = ["sf0.01", "odd"]


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    out = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    con.close()
    return out


def parse_person(line):
    if line.endswith("\r"):
        line = line[:-1]
    fields = next(csv.reader([line])) if line else [""]
    if len(fields) != 7:
        return None
    fid, first, last, email, ip, created, active = fields
    if not re.fullmatch(r"[+-]?[0-9]+", fid) or not -(2**63) <= int(fid) < 2**63:
        return None
    when = None
    if created != "":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", created):
            return None
        try:
            when = dt.datetime.strptime(created, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    if active != "" and active.lower() not in ("true", "false"):
        return None
    flag = None if active == "" else active.lower() == "true"
    return (int(fid), first or None, last or None, email or None, ip or None, when, flag)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_seed_load_matches_python_csv(spark, folder_name):
    folder = scale_folder(folder_name)
    lines = duck(folder, "SELECT * FROM people_csv_lines")
    expected = []
    for r in lines:
        if r["line_no"] == 1:
            continue
        parsed = parse_person(r["line"])
        if parsed is not None:
            expected.append((*parsed, r["file_name"], r["line_no"]))
    got = [tuple(r) for r in check_jobs.seed_people_load(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert len(expected) < len(lines) - 1


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approximate_profile_within_five_percent(spark, folder_name):
    folder = scale_folder(folder_name)
    exact = {r.column_name: r for r in audit_jobs.column_profile(spark, folder).collect()}
    for r in audit_jobs.column_profile_approx(spark, folder).collect():
        e = exact[r.column_name]
        assert (r.data_type_name, r.empty_row_count) == (e.data_type_name, e.empty_row_count)
        assert abs(r.unique_value_count - e.unique_value_count) <= 0.05 * e.unique_value_count


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_distinct_models_daily_within_five_percent(spark, folder_name):
    folder = scale_folder(folder_name)
    exact = {
        r["day"]: r
        for r in duck(
            folder,
            "SELECT CAST(event_timestamp AS DATE) AS day, count(*) AS events, "
            "count(DISTINCT (coalesce(model_schema, chr(0)), model_schema IS NULL, model_name)) AS models "
            "FROM invocation_stage GROUP BY 1",
        )
    }
    got = reports.distinct_models_daily_approx(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.day]
        assert r.events == e["events"]
        assert abs(r.models_approx - e["models"]) <= 0.05 * e["models"]


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_run_duration_percentiles_within_rank_tolerance(spark, folder_name):
    folder = scale_folder(folder_name)
    runs = duck(
        folder,
        "SELECT min(project_name) AS p, (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1e6 AS s "
        "FROM invocation_stage WHERE invocation_id IS NOT NULL GROUP BY invocation_id",
    )
    per_project = defaultdict(list)
    for r in runs:
        per_project[r["p"]].append(r["s"])
    got = reports.run_duration_percentiles(spark, folder).collect()
    assert {r.project_name for r in got} == set(per_project)
    for r in got:
        values = sorted(per_project[r.project_name])
        n = len(values)
        assert r.runs == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-9, abs_tol=1e-6)]
            assert any(abs(k - target) <= slack for k in ranks), (r.project_name, q, v)


def test_audit_then_load_matches_model(spark):
    folder = scale_folder("sf0.01")
    stage = duck(folder, "SELECT * FROM invocation_stage")
    tables = {n: [] for n in VAULT_TABLES}
    vault_model.load_batch(tables, stage, "load-0001")
    before = {n: len(rows) for n, rows in tables.items()}
    audit_rows = duck(folder, reference_sql("audit_built_models"))
    vault_model.load_batch(tables, audit_rows, "load-0002")
    expected = {n: len(tables[n]) - before[n] for n in VAULT_TABLES}
    got = {r.table_name: r.rows_appended for r in audit_jobs.audit_and_historize(spark, folder).collect()}
    assert got == expected


def test_seed_files_load_into_a_typed_table_replacing_it(spark, tmp_path):
    from auditvault.plans.vault_jobs import store_for
    from auditvault.sources.seed import PEOPLE_SCHEMA, load_seed

    # Made-up people rows for the test.
    (tmp_path / "a.csv").write_text(
        "id,first_name,last_name,email,ip_address,created_at,is_active\n"
        '1,Ana,"Ray, Jr",ana@example.test,192.0.2.1,2020-01-02 03:04:05,true\n'
        "2,Bo,O'Neil,bo@example.test,192.0.2.2,2021-05-06 07:08:09,false\n"
    )
    store = store_for(spark, "test_seed_files")
    assert load_seed(spark, str(tmp_path / "a.csv"), store, "people", PEOPLE_SCHEMA) == 2
    assert load_seed(spark, str(tmp_path / "a.csv"), store, "people", PEOPLE_SCHEMA) == 2
    rows = sorted(store.read("people").collect())
    assert len(rows) == 2
    assert rows[0].last_name == "Ray, Jr" and rows[0].created_at == dt.datetime(2020, 1, 2, 3, 4, 5)
    assert rows[1].is_active is False and rows[1].last_name == "O'Neil"
