"""Properties of the satellite rules on generated histories."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from auditvault.operators import satellites

BASE = dt.datetime(2026, 1, 1)
SCHEMA = "k string, d string, t timestamp_ntz"

histories = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 400), st.sampled_from("XYZ")),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


def rows_of(df):
    return sorted(((r.k, r.d, r.t) for r in df.collect()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=histories, cuts=st.lists(st.integers(1, 399), max_size=3))
def test_time_ordered_batches_equal_one_full_load(spark, history, cuts):
    rows = [(k, d, BASE + dt.timedelta(hours=h)) for k, h, d in history]
    full = satellites.condense(spark.createDataFrame(rows, SCHEMA), "k", "t", "d")
    bounds = [BASE] + sorted(BASE + dt.timedelta(hours=c, minutes=30) for c in set(cuts)) + [BASE + dt.timedelta(days=30)]
    stored = None
    for lo, hi in zip(bounds, bounds[1:]):
        batch = [r for r in rows if lo <= r[2] < hi]
        if not batch:
            continue
        delta = satellites.delta(spark.createDataFrame(batch, SCHEMA), stored, "k", "t", "d").select("k", "d", "t")
        appended = spark.createDataFrame(delta.collect(), SCHEMA)
        stored = appended if stored is None else stored.unionByName(appended)
        again = satellites.delta(spark.createDataFrame(batch, SCHEMA), stored, "k", "t", "d")
        assert again.count() == 0
    assert rows_of(stored) == rows_of(full.select("k", "d", "t"))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=histories, parts=st.integers(1, 7))
def test_condense_does_not_depend_on_partitioning(spark, history, parts):
    rows = [(k, d, BASE + dt.timedelta(hours=h)) for k, h, d in history]
    df = spark.createDataFrame(rows, SCHEMA)
    one = satellites.condense(df.coalesce(1), "k", "t", "d")
    many = satellites.condense(df.repartition(parts), "k", "t", "d")
    assert rows_of(one) == rows_of(many)
    got = rows_of(one)
    for key in {r[0] for r in rows}:
        states = [r[1] for r in sorted((r for r in rows if r[0] == key), key=lambda r: r[2])]
        expected = [s for i, s in enumerate(states) if i == 0 or states[i - 1] != s]
        assert [r[1] for r in sorted((r for r in got if r[0] == key), key=lambda r: r[2])] == expected
