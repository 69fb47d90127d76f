"""Audit counts, hashes, hubs, links and data checks on small built rows, NULLs included."""

import datetime as dt

import pytest

from auditvault.context import ntz
from auditvault.functions.hashing import hash_key
from auditvault.operators import audit, checks, hubs, links


def counts(spark, ids, run="r2", compat=False):
    df = spark.createDataFrame([(i,) for i in ids], "invocation_id string")
    r = audit.run_counts(df, run, compat=compat).first()
    return (r.initial_row_count, r.invocation_row_count, r.final_row_count)


def test_row_counts(spark):
    assert counts(spark, ["r1", "r1", "r2"]) == (2, 1, 3)
    assert counts(spark, ["r1", None, "r2"]) == (2, 1, 3)
    assert counts(spark, []) == (0, 0, 0)
    assert counts(spark, [], compat=True) == (None, None, 0)


def test_audited_table_needs_run_column(spark):
    with pytest.raises(ValueError):
        audit.run_counts(spark.createDataFrame([(1,)], "x int"), "r")


@pytest.mark.parametrize(
    "values,expected",
    [
        (("run-1",), "5b7469680d9900159c653ddb9ff22ae7"),
        (("core", "orders"), "8d649d856392ceb47ba1d939ef999d2b"),
        (("N", "N", "N", "0.0.0"), "7a5eac33675b6f1a45c2301ce9ae9bd8"),
        ((None,), "d41d8cd98f00b204e9800998ecf8427e"),
        (("",), "d41d8cd98f00b204e9800998ecf8427e"),
        (("a-b", "c"), "7b193b3d33184464106f41ddf733783b"),
        (("a", "b-c"), "7b193b3d33184464106f41ddf733783b"),
    ],
)
def test_hash_keys(spark, values, expected):
    cols = [f"c{i}" for i in range(len(values))]
    df = spark.createDataFrame([values], ", ".join(f"{c} string" for c in cols))
    assert df.select(hash_key(*cols).alias("h")).first().h == expected


def test_hub_takes_earliest_sighting_in_any_role(spark):
    df = spark.createDataFrame(
        [("p", "x", dt.datetime(2026, 1, 2)), ("q", "p", dt.datetime(2026, 1, 1))],
        "project_name string, package_name string, load_dte timestamp_ntz",
    )
    roles = hubs.role_rows(df, [["project_name"], ["package_name"]], ["name"], extra=["load_dte"])
    got = {r.name: r.load_dte for r in hubs.hub(roles, ["name"], "h").collect()}
    assert got["p"] == dt.datetime(2026, 1, 1)


def test_hub_delta_null_key_and_earlier_time(spark):
    stored = spark.createDataFrame([(None, dt.datetime(2026, 1, 5)), ("a", dt.datetime(2026, 1, 5))], "k string, load_dte timestamp_ntz")
    cand = hubs.hub(
        spark.createDataFrame([(None, dt.datetime(2026, 1, 1)), ("a", dt.datetime(2026, 1, 1))], "k string, load_dte timestamp_ntz"),
        ["k"],
        "h",
    )
    assert hubs.new_keys(cand, stored, ["k"]).count() == 0
    assert hubs.new_keys(cand, stored, ["k"], null_safe=False).count() == 1


def test_link_guard(spark):
    t = dt.datetime(2026, 1, 1)
    stored = spark.createDataFrame([("h1", t)], "invocation_history_hsh string, load_dte timestamp_ntz")
    cand = spark.createDataFrame([("h1", t), ("h1", t + dt.timedelta(1)), ("h1", t + dt.timedelta(1))], "invocation_history_hsh string, load_dte timestamp_ntz")
    assert links.new_link_rows(cand, stored).count() == 2


def one(df):
    r = df.first()
    return r.failures, r.passed


def test_checks(spark):
    pairs = lambda rows: spark.createDataFrame(rows, "a int, b int")
    assert one(checks.assert_equal(pairs([(1, 1), (1, None)]), "a", "b")) == (0, True)
    assert one(checks.assert_equal(pairs([(1, 2)]), "a", "b")) == (1, False)

    text = lambda vals: spark.createDataFrame([(v,) for v in vals], "s string")
    assert one(checks.not_empty_string(text(["a", " ", None]), "s")) == (0, True)
    assert one(checks.not_empty_string(text(["", "a"]), "s")) == (1, False)

    ints = lambda vals: spark.createDataFrame([(v,) for v in vals], "v int")
    assert one(checks.not_constant(ints([1, 2]), "v")) == (0, True)
    assert one(checks.not_constant(ints([None, None]), "v")) == (0, True)
    assert one(checks.not_constant(ints([]), "v")) == (0, True)
    assert one(checks.not_constant(ints([1, 1, None]), "v")) == (1, False)
    assert one(checks.at_least_one(ints([None, 1]), "v")) == (0, True)
    assert one(checks.at_least_one(ints([None]), "v")) == (1, False)
    assert one(checks.at_least_one(ints([]), "v")) == (1, False)

    assert one(checks.expression_is_true(pairs([(0, 1), (None, 1)]), "a + b = 1")) == (0, True)
    assert one(checks.expression_is_true(pairs([(1, 1), (0, 0)]), "a + b = 1")) == (2, False)

    times = lambda vals: spark.createDataFrame([(v,) for v in vals], "t timestamp_ntz")
    as_of = ntz(dt.datetime(2024, 1, 31))
    assert one(checks.recency(times([dt.datetime(2024, 1, 30)]), "t", "day", 1, as_of)) == (0, True)
    assert one(checks.recency(times([dt.datetime(2024, 1, 29, 23, 59)]), "t", "day", 1, as_of)) == (1, False)
    assert one(checks.recency(times([]), "t", "day", 1, as_of)) == (1, False)

    assert one(checks.equal_rowcount(ints([1, 2, 3]), ints([4, 5, 6]))) == (0, True)
    assert one(checks.equal_rowcount(ints([1, 2, 3]), ints([1, 2, 3, 4, 5]))) == (2, False)

    assert one(checks.cardinality_equality(text(["a", "a", None]), "s", text([None, "a", "a"]), "s")) == (0, True)
    assert one(checks.cardinality_equality(text(["a", "a", "b"]), "s", text(["a", "b", "b"]), "s")) == (4, False)


def test_column_profile_counts_empty_text_and_distinct_values(spark):
    df = spark.createDataFrame([("", 1), (" ", None), (None, 1), ("A", 2), ("a", 2)], "s string, n int")
    got = {r.column_name: (r.data_type_name, r.empty_row_count, r.unique_value_count) for r in audit.column_profile(df).collect()}
    assert got == {"s": ("string", 2, 4), "n": ("int", 1, 2)}


def test_log_tables_skips_the_audit_schema(spark):
    from auditvault import RunContext

    ctx = RunContext("r2", "1.0", "p", "1", "p", "1", dt.datetime(2026, 1, 1), non_destructive=True)
    built = spark.createDataFrame([("r1",), ("r2",), (None,)], "invocation_id string")
    rows = audit.log_tables({("core", "orders"): built, ("metrics", "log"): built}, ctx, skip_schema="metrics").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.model_schema, r.model_name, r.initial_row_count, r.invocation_row_count, r.final_row_count) == ("core", "orders", 2, 1, 3)
    assert (r.flag_strict_mode, r.flag_non_destructive, r.flag_full_refresh, r.invocation_id) == ("N", "Y", "N", "r2")
    assert ctx.event_name == "model run:NON_DESTRUCTIVE"


def test_hash_key_separator_and_null_token_remove_ambiguities(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c"), (None, "x"), ("", "x")], "k1 string, k2 string")
    default = {r.h for r in df.select(hash_key("k1", "k2").alias("h")).collect()}
    chosen = {r.h for r in df.select(hash_key("k1", "k2", sep="\u001f", null_token="\u0000").alias("h")).collect()}
    assert len(default) == 2
    assert len(chosen) == 4


@pytest.mark.parametrize(
    "run,schema,flags,counts,reason",
    [
        ("r", "s", ("Y", "N", "N"), (1, 2, 3), None),
        ("r", "s", ("Y", "N", "N"), (None, None, 0), None),
        (None, "s", (None, "N", "N"), (1, 2, 9), "missing_key"),
        ("r", None, ("Y", "N", "N"), (1, 2, 3), "missing_key"),
        ("r", "s", (None, "N", "N"), (1, 2, 3), "bad_flag"),
        ("r", "s", ("y", "N", "N"), (1, 2, 3), "bad_flag"),
        ("r", "s", (" Y", "N", "N"), (1, 2, 3), "bad_flag"),
        ("r", "s", ("Y", "N", "N"), (1, 2, 4), "bad_counts"),
        ("r", "s", ("Y", "N", "N"), (None, None, 5), "bad_counts"),
        ("r", "s", ("Y", "N", "N"), (None, 2, 2), "bad_counts"),
        ("r", "s", ("Y", "N", "N"), (-1, 2, 1), "bad_counts"),
        ("r", "s", ("Y", "N", "N"), (0, 0, None), "bad_counts"),
    ],
)
def test_stage_reject_reason(spark, run, schema, flags, counts, reason):
    from auditvault.functions.rules import stage_reject_reason

    row = (run, schema, "m", *flags, *counts)
    df = spark.createDataFrame(
        [row],
        "invocation_id string, model_schema string, model_name string, flag_strict_mode string, "
        "flag_non_destructive string, flag_full_refresh string, initial_row_count bigint, "
        "invocation_row_count bigint, final_row_count bigint",
    )
    assert df.select(stage_reject_reason().alias("r")).first().r == reason
