"""Loading many days together gives the rows of loading them in order, and moves few of those that change nothing."""

import datetime as dt

from auditvault.operators import satellites, sequence
from auditvault.plans import vault

START = dt.datetime(2026, 1, 5)
MINUTE = dt.timedelta(minutes=1)


def test_states_that_repeat_are_not_moved_again(spark, monkeypatch):
    # the second batch repeats one state, from before the first batch's last change until hours after it
    rows = [("a", 0, 0, "x"), ("a", 0, 10, "y"), *(("a", 1, minute, "x") for minute in range(5, 600))]
    rows = [((key, turn), START + minute * MINUTE, state) for key, turn, minute, state in rows]
    schema = "own struct<key string, turn int>, load_dte timestamp_ntz, diff_hsh string"
    states = sequence.mark_starts(spark.createDataFrame(rows, schema), ["own"], "load_dte", "diff_hsh", "starts")
    judged, delta = [], satellites.delta

    def counting(states, *others):
        judged.append(states.count())
        return delta(states, *others)

    monkeypatch.setattr(satellites, "delta", counting)
    found, met = satellites.delta_by_turn(satellites.saved(states), spark.createDataFrame([], schema), "load_dte", "diff_hsh")
    assert sorted((r.own.turn, (r.load_dte - START) // MINUTE, r.diff_hsh) for r in found.collect()) == [(0, 0, "x"), (0, 10, "y"), (1, 11, "x")]
    assert [(r.own.turn, (r.load_dte - START) // MINUTE) for r in met.collect()] == [(1, 10)]
    assert max(judged) < 70


def test_only_link_rows_that_may_repeat_are_compared_in_full(spark, monkeypatch):
    day = lambda n: dt.date(2026, 1, n)
    rows = [("repeated", day(5)), ("repeated", day(6)), ("twice", day(6)), ("twice", day(6)), ("stored", day(6)), *((f"new {i}", day(5)) for i in range(20))]
    rows = spark.createDataFrame([(hash_, START, d) for hash_, d in rows], "hash string, load_dte timestamp_ntz, __day date")
    stored = spark.createDataFrame([("stored", START), ("other", START)], "hash string, load_dte timestamp_ntz")
    kept, saved = [], vault.saved
    monkeypatch.setattr(vault, "saved", lambda df: kept.append(saved(df)) or kept[-1])
    new = vault._new_links(rows, stored, ["hash", "load_dte"])
    expected = [("repeated", day(5)), ("twice", day(6)), ("twice", day(6)), *((f"new {i}", day(5)) for i in range(20))]
    assert sorted((r.hash, r["__day"]) for r in new.collect()) == sorted(expected)
    assert [df.count() for df in kept] == [2, 3]
    assert vault._new_links(rows, rows.select("hash", "load_dte"), ["hash", "load_dte"]).isEmpty()
