"""Incremental satellite rules on one key, default and legacy (compat)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from auditvault.operators import satellites

SCHEMA = "k string, d string, t timestamp_ntz"


def at(i: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=i)


def frame(spark, states: str):
    rows = [("k", s[0], at(int(s[1:]))) for s in states.split()] if states else []
    return spark.createDataFrame(rows, SCHEMA)


def result(df) -> str:
    return " ".join(f"{r.d}{int((r.t - dt.datetime(2026, 1, 1)).total_seconds() // 3600)}" for r in df.orderBy("t", "d").collect())


CASES = [
    # stored, incoming, legacy (compat), default
    ("", "A1 A2 B3 B4 A5", "A1 B3 A5", "A1 B3 A5"),
    ("A1", "A2 A3", "", ""),
    ("A1", "A2 B3", "B3", "B3"),
    ("A1", "B2 A3", "B2", "B2 A3"),
    ("A1", "B2 A3 B4", "B2 B4", "B2 A3 B4"),
    ("A1 B2", "A3", "A3", "A3"),
    ("A1 B3", "A1 A2 B3", "A2", ""),
    ("A1 B5", "C3", "C3", ""),
]


@pytest.mark.parametrize("stored,incoming,compat,default", CASES)
def test_default_rules(spark, stored, incoming, compat, default):
    target = frame(spark, stored) if stored else None
    states = satellites.one_state_per_time(frame(spark, incoming), "k", "t", "d", [])
    assert result(satellites.delta(states, target, "k", "t", "d")) == default


@pytest.mark.parametrize("stored,incoming,compat,default", CASES)
def test_legacy_rules(spark, stored, incoming, compat, default):
    target = frame(spark, stored) if stored else None
    assert result(satellites.delta_compat(frame(spark, incoming), target, "k", "t", "d")) == compat


def test_rollback_kept_by_default_lost_by_first_sightings(spark):
    rows = frame(spark, "A1 B2 A3").select(F.col("k").alias("name"), F.col("d").alias("version"), "t")
    seen = satellites.first_sightings(rows, [["name", "version"]], ["k", "d"], "t")
    assert result(satellites.condense_compat(seen, "k", "t", "d")) == "A1 B2"
    states = satellites.one_state_per_time(frame(spark, "A1 B2 A3"), "k", "t", "d", [])
    assert result(satellites.condense(states, "k", "t", "d")) == "A1 B2 A3"


def test_late_row_is_reported(spark):
    states = satellites.one_state_per_time(frame(spark, "C3"), "k", "t", "d", [])
    late = satellites.late_rows(states, frame(spark, "A1 B5"), "k", "t", "d", []).collect()
    assert [(r.d, r.stored_diff_hsh) for r in late] == [("C", "A")]


def test_conflicting_states_at_one_instant_resolve_to_the_greatest(spark):
    states = satellites.one_state_per_time(frame(spark, "A1 B1 A2"), "k", "t", "d", [])
    assert result(satellites.condense(states, "k", "t", "d")) == "B1 A2"


def test_condense_is_the_same_for_any_partitioning(spark):
    incoming = frame(spark, " ".join(("A" if (i // 3) % 2 else "B") + str(i) for i in range(1, 200)))
    states = satellites.one_state_per_time(incoming, "k", "t", "d", [])
    one = result(satellites.condense(states.repartition(1), "k", "t", "d"))
    many = result(satellites.condense(states.repartition(7), "k", "t", "d"))
    assert one == many
    assert len(one.split()) == 67
