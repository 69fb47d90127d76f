"""Skew-safe sequence operators against plain Python on built rows, hot keys and NULL keys included."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from auditvault.operators import satellites, sequence


def rows(n_hot=3000, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    out = []
    for i in range(n_hot):
        out.append(("hot", base + dt.timedelta(minutes=7 * i), rnd.choice("AB")))
    for k in ["cold", None]:
        for i in range(40):
            out.append((k, base + dt.timedelta(minutes=97 * i), rnd.choice("ABC")))
    rnd.shuffle(out)
    return out


def test_changes_match_python(spark):
    data = rows()
    df = spark.createDataFrame(data, "k string, t timestamp_ntz, s string")
    got = sorted(
        (r.k or "", r.t, r.s) for r in sequence.changes(df, ["k"], "t", "s", unit="day").collect()
    )
    expected = []
    for key in {d[0] for d in data}:
        prev = object()
        for _, t, s in sorted((d for d in data if d[0] == key), key=lambda d: d[1]):
            if s != prev:
                expected.append((key or "", t, s))
            prev = s
    assert got == sorted(expected)


def test_with_previous_uses_seed_for_first_row(spark):
    df = spark.createDataFrame([("a", dt.datetime(2026, 1, 2), "X")], "k string, t timestamp_ntz, s string")
    seed = spark.createDataFrame([("a", "Y")], "k string, s string")
    out = sequence.with_previous(df, ["k"], "t", ["s"], seed=seed).first()
    assert out.prev.s == "Y"


def test_as_of_matches_python(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    hist = [(k, base + dt.timedelta(minutes=rnd.randrange(0, 5000)), rnd.choice(["v1", "v2", None])) for k in ["a", "b"] for _ in range(60)]
    hist = list({(h[0], h[1]): h for h in hist}.values())
    probes = [(k, base + dt.timedelta(minutes=rnd.randrange(-100, 5100))) for k in ["a", "b", "c"] for _ in range(80)]
    probes += [(h[0], h[1]) for h in hist[:20]]
    h_df = spark.createDataFrame(hist, "k string, t timestamp_ntz, v string")
    p_df = spark.createDataFrame(probes, "k string, at timestamp_ntz")
    got = sorted(
        (r.k, r.at, None if r.in_force is None else (r.in_force.v, r.in_force.t))
        for r in sequence.as_of(p_df, h_df, ["k"], "at", "t", ["v", "t"], unit="hour").collect()
    )
    expected = []
    for k, at in probes:
        cands = [h for h in hist if h[0] == k and h[1] <= at]
        best = max(cands, key=lambda h: h[1]) if cands else None
        expected.append((k, at, None if best is None else (best[2], best[1])))
    assert got == sorted(expected, key=lambda r: (r[0], r[1], repr(r[2])))


def test_latest_keeps_one_row_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), (None, 2, "w")], "k string, o int, v string"
    )
    got = {r.k: r.v for r in sequence.latest(df, ["k"], ["o", "v"], ["v"]).collect()}
    assert got == {"a": "z", None: "w"}
    assert df.where(F.col("k").isNull()).count() == 1


def test_bucket_setting_does_not_change_results(spark):
    data = rows(n_hot=500)
    df = spark.createDataFrame(data, "k string, t timestamp_ntz, s string")
    results = []
    for unit in ["minute", "hour", "day"]:
        spark.conf.set(sequence.BUCKET_SETTING, unit)
        results.append(sorted((r.k or "", r.t, r.s) for r in sequence.changes(df, ["k"], "t", "s").collect()))
    spark.conf.unset(sequence.BUCKET_SETTING)
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("unit", ["hour", "minute"])
def test_changes_do_not_depend_on_a_clock_change_of_the_session_zone(spark, unit):
    # On this day New York's clocks go from 02:00 to 03:00; zoneless times between them are ordinary times.
    rows = [("k", dt.datetime(2026, 3, 8, h, m), s) for h, m, s in [(2, 30, "a"), (2, 45, "a"), (3, 10, "b"), (3, 30, "b"), (3, 40, "b")]]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, s string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = [(r.t.hour, r.s) for r in sequence.changes(df, ["k"], "t", "s", unit=unit).orderBy("t").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [(2, "a"), (3, "b")]


def test_condensing_sorts_whole_rows_once(spark, capsys):
    """Rows are sorted whole in one place only, so a task holds them in memory once."""
    rows = spark.createDataFrame([("a", dt.datetime(2026, 1, 1), "x", "1")], "k string, t timestamp_ntz, d string, p string")
    states = satellites.one_state_per_time(rows.union(rows), "k", "t", "d", ["p"])
    satellites.condense(states, "k", "t", "d").explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("Sort [") == 2  # whole rows, and those that begin a run of equal states


def test_tasks_are_not_merged_by_the_few_bytes_that_repeated_states_take(spark):
    base = dt.datetime(2026, 1, 1)
    data = [(f"k{i % 50}", base + dt.timedelta(minutes=i), "A") for i in range(2000)]
    df = spark.createDataFrame(data, "k string, t timestamp_ntz, s string")
    one = sequence.one_per_instant(df, ["k"], "t", ["s"])
    found = {
        "one_per_instant": one,
        "with_previous": sequence.with_previous(df, ["k"], "t", ["s"]),
        "as_of": sequence.as_of(df, df, ["k"], "t", "t", ["s"]),
    }
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {name: rows.select(F.spark_partition_id()).distinct().count() for name, rows in found.items()} == dict.fromkeys(found, wanted)
