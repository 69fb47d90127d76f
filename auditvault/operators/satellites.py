"""Satellites: the history of a key's attributes, one row per change.

A satellite row records a state (its payload and ``diff_hsh``, a hash of the
payload) and the time it began (``load_dte``).  Two rule sets are offered:

* the default keeps one state per (key, time), compares each row with its
  predecessor (the stored current row for a key's first incoming row) and
  ignores incoming rows at or before the key's latest stored time, so a replay
  adds nothing and a state that returns is recorded again;
* ``compat`` reproduces the legacy incremental rules, kept for parity with
  vaults loaded by them: drop incoming rows whose (key, time) is stored,
  condense runs of equal states, then drop every run whose state equals the
  key's stored current state (so a revert to the stored state is lost).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditvault.operators import sequence
from auditvault.session import saved


def one_state_per_time(df: DataFrame, key: str, time_col: str, diff: str, payload: Sequence[str]) -> DataFrame:
    """Keep, per (key, time), the row with the greatest ``diff`` (then payload).

    Repeated rows collapse; rows with conflicting states at one instant resolve
    to one deterministic state.
    """
    picked = sequence.one_per_instant(df, [key], time_col, [diff, *payload])
    return picked.select(*[c for c in picked.columns if c.startswith("__seq_")], key, *payload, diff, time_col)


def condense(
    states: DataFrame,
    key: str,
    time_col: str,
    diff: str,
    tiebreak: Sequence[str] = (),
    seed: DataFrame | None = None,
) -> DataFrame:
    """Keep each key's first state and every state that differs from the previous one."""
    return sequence.changes(states, [key], time_col, diff, tiebreak=tiebreak, seed=seed)


def current(sat: DataFrame, key: str, time_col: str, cols: Sequence[str]) -> DataFrame:
    """The latest stored row per key (greatest time, then greatest state)."""
    return sequence.latest(sat, [key], [time_col, *cols], [time_col, *cols])


def delta(
    states: DataFrame,
    target: DataFrame | None,
    key: str,
    time_col: str,
    diff: str,
) -> DataFrame:
    """Rows to append to a stored satellite for a batch, under the default rules.

    ``states`` must hold one row per (key, time) (see :func:`one_state_per_time`).
    Rows at or before the key's latest stored time are dropped (see
    :func:`late_rows` for reporting them).  The rest are condensed in time
    order, a key's first incoming row being compared with its stored current
    state; keys not stored always start with a row.
    """
    if target is None:
        return condense(states, key, time_col, diff)
    stored = current(target, key, time_col, [diff]).select(
        key, F.col(time_col).alias("__high_water"), F.col(diff).alias("__stored_diff")
    )
    marked = sequence.with_previous(states, [key], time_col, [diff, time_col], name="__p", context=stored)
    high, prev = F.col("__high_water"), F.col("__p")
    # The predecessor counts only when it is itself a fresh row; otherwise the stored state does.
    prev_is_fresh = prev.isNotNull() & (high.isNull() | (prev[time_col] > high))
    prev_state = F.when(prev_is_fresh, prev[diff]).otherwise(F.col("__stored_diff"))
    fresh = high.isNull() | (F.col(time_col) > high)
    changed = prev_state.isNull() | ~F.col(diff).eqNullSafe(prev_state)
    return marked.where(fresh & changed).drop("__p", "__high_water", "__stored_diff")


def stored_before(turns: DataFrame, rows: DataFrame, time_col: str, diff: str) -> DataFrame:
    """Per ``own`` (key and turn) of ``turns``, the key's latest row of an earlier turn; none for a key's first turn.

    Rows are reduced to one per key and turn before a key's turns meet.
    """
    last = rows.groupBy("own").agg(F.max(F.struct(time_col, diff)).alias("last"))
    marks = turns.select("own", F.lit(True).alias("asked")).unionByName(last, allowMissingColumns=True)
    earlier = Window.partitionBy("own.key").orderBy("own.turn").rangeBetween(Window.unboundedPreceding, -1)
    return marks.withColumn("last", F.max("last").over(earlier)).where("asked and last is not null").select("own", "last.*")


def delta_by_turn(states: DataFrame, stored: DataFrame, time_col: str, diff: str) -> tuple[DataFrame, DataFrame]:
    """The rows that :func:`delta` would append for batches loaded one after the other, for all batches together.

    ``own`` is a struct of a key and the turn (a number) of its batch; ``states`` holds one row per ``own`` and
    time, marked in ``starts`` by :func:`auditvault.operators.sequence.mark_starts`, ``stored`` the rows stored
    already.  What a batch appends depends on the key's latest row of earlier turns, which is first taken from
    ``stored`` alone.  Batches that turn out to have met another row are judged again, until none has.  As the
    first turn is right at once and each further one as soon as those before it are, the end result is that of
    loading in order.  Keys without such batches are settled and take no part in what follows.  Returns the rows
    and, per ``own``, the latest row it met.
    """

    def judged(met: DataFrame, how: str) -> DataFrame:
        """What batches append that met these rows; ``how`` tells whether ("left") those that met none count too."""
        rows = states.join(met.select("own", F.col(time_col).alias("__met")), "own", how)
        return delta(sequence.telling(rows, time_col, "starts", "__met").drop("starts", "__met"), met, "own", time_col, diff)

    turns = saved(states.select("own").distinct())
    met = saved(stored_before(turns, stored, time_col, diff))
    found = saved(judged(met, "left"))
    left, known, settled = turns, stored, []
    while True:
        now = saved(stored_before(left, known.unionByName(found.select(*stored.columns)), time_col, diff))
        other = saved(now.join(met, ["own", time_col, diff], "left_anti"))
        if other.isEmpty():
            settled.append((found, now))
            return tuple(reduce(DataFrame.unionByName, parts) for parts in zip(*settled, strict=True))
        keys = other.select("own.key")
        of_keys = lambda rows, how="left_semi", keys=keys: rows.join(keys, rows["own.key"].eqNullSafe(keys["key"]), how)
        settled.append((of_keys(found, "left_anti"), of_keys(now, "left_anti")))
        again = judged(other, "inner")
        found = saved(of_keys(found).join(other.select("own"), "own", "left_anti").unionByName(again))
        left, known, met = of_keys(turns), of_keys(stored), of_keys(now)


def late_rows(
    states: DataFrame,
    target: DataFrame,
    key: str,
    time_col: str,
    diff: str,
    payload: Sequence[str],
) -> DataFrame:
    """Incoming rows that arrive after a later state was stored and disagree with it.

    A row is late when its time is at or before the key's latest stored time
    and its ``diff`` differs from the stored row in force at its time (or no
    stored row is in force).  Adds ``stored_diff_hsh``.  These rows are the
    ones :func:`delta` ignores; a full rebuild from the whole log places them.
    """
    stored = target
    high = stored.groupBy(key).agg(F.max(time_col).alias("__high_water"))
    candidates = states.join(high, key, "inner").where(F.col(time_col) <= F.col("__high_water")).drop("__high_water")
    looked_up = sequence.as_of(candidates, stored, [key], time_col, time_col, [diff], name="__stored")
    stored_diff = F.col("__stored")[diff]
    return looked_up.where(stored_diff.isNull() | (stored_diff != F.col(diff))).select(
        key, *payload, diff, time_col, stored_diff.alias("stored_diff_hsh")
    )


def first_sightings(
    df: DataFrame,
    roles: Sequence[Sequence[str]],
    names: Sequence[str],
    time_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Per role, each distinct (name, version) with its least time, for each value of ``within``; roles merged as a set."""
    per_role = [
        df.groupBy(*within, *[F.col(c).alias(n) for c, n in zip(group, names)]).agg(F.min(time_col).alias(time_col))
        for group in roles
    ]
    out = per_role[0]
    for other in per_role[1:]:
        out = out.unionByName(other)
    return out.distinct()


def condense_compat(states: DataFrame, key: str, time_col: str, diff: str) -> DataFrame:
    """Legacy condensing: order by time then state, keep where each run of equal states begins.

    No per-time deduplication is done, so a key may get two rows at one time.
    """
    return sequence.changes(states, [key], time_col, diff, tiebreak=[diff])


def replay_guard(rows: DataFrame, target: DataFrame, key: str, time_col: str) -> DataFrame:
    """Incoming rows whose (key, time) is not stored yet."""
    return rows.join(target.select(key, time_col), [key, time_col], "left_anti")


def delta_compat(states: DataFrame, target: DataFrame | None, key: str, time_col: str, diff: str) -> DataFrame:
    """Rows to append under the legacy rules (reverts to the stored state are lost)."""
    if target is None:
        return condense_compat(states, key, time_col, diff)
    guarded = replay_guard(states, target, key, time_col)
    runs = condense_compat(guarded, key, time_col, diff)
    newest = target.groupBy(key).agg(F.max(time_col).alias(time_col))
    current_states = target.join(newest, [key, time_col], "left_semi").select(key, diff).distinct()
    return runs.join(current_states, [key, diff], "left_anti")


def delta_compat_by_turn(states: DataFrame, stored: DataFrame, time_col: str, diff: str) -> DataFrame:
    """The rows that :func:`delta_compat` would append for batches loaded one after the other, for all batches together.

    ``own`` is a struct of a key and the turn (a number) of its batch, below all others for ``stored``.  A batch
    depends on earlier turns in two ways: by the key's current states and by the times that they stored already.
    Both are first taken from ``stored`` alone, and batches that turn out to have met others are judged again, as
    in :func:`delta_by_turn`.
    """
    at = [F.col("own.key").alias("key"), F.col(time_col)]
    states = saved(states.withColumn("key", at[0]).join(stored.select(*at), ["key", time_col], "left_anti").drop("key"))
    turns = saved(states.select("own").distinct())
    several = states.groupBy(*at).agg(F.min("own.turn").alias("lo"), F.max("own.turn").alias("hi")).where("lo < hi")
    again = states.select("own", *at).distinct().join(several.select("key", time_col), ["key", time_col], "left_semi")
    again = saved(again.select("own", "key", time_col))

    def met_by(found: DataFrame) -> DataFrame:
        rows = stored.select("own", time_col, diff).unionByName(found.select("own", time_col, diff))
        current = rows.groupBy("own", time_col).agg(F.array_sort(F.collect_set(diff)).alias("__current"))
        current = stored_before(turns, current, time_col, "__current").select("own", "__current")
        by = found.select(*at, F.col("own.turn").alias("by"))
        taken = again.join(by, ["key", time_col]).where("by < own.turn").groupBy("own").agg(F.array_sort(F.collect_set(time_col)).alias("__taken"))
        return saved(current.join(taken, "own", "full"))

    def judged(rows: DataFrame, met: DataFrame) -> DataFrame:
        rows = rows.join(met, "own", "left").where(F.col("__taken").isNull() | ~F.array_contains("__taken", F.col(time_col)))
        runs = condense_compat(rows.drop("__taken"), "own", time_col, diff)
        return runs.where(F.col("__current").isNull() | ~F.array_contains("__current", F.col(diff))).drop("__current")

    met = met_by(states.limit(0))
    found = saved(judged(states, met))
    while True:
        now = met_by(found)
        other = saved(now.exceptAll(met).unionByName(met.exceptAll(now)).select("own").distinct())
        if other.isEmpty():
            return found
        once_more = judged(states.join(other, "own", "left_semi"), now)
        found, met = saved(found.join(other, "own", "left_anti").unionByName(once_more)), now


def snapshot(
    spine: DataFrame,
    sat: DataFrame,
    key: str,
    as_of: str,
    payload: Sequence[str],
    time_col: str = "load_dte",
    spine_key: str | None = None,
) -> DataFrame:
    """Point in time: for each (key, as_of) of the spine, the satellite row in force.

    Adds the ``payload`` columns (and the row's time as ``time_col``) from the
    row with the greatest time not after ``as_of``; NULL when none is in force.
    """
    probe_key = spine_key or key
    found = sequence.as_of(
        spine, sat, [probe_key], as_of, time_col, [*payload, time_col], name="__pit", history_keys=[key]
    )
    return found.select(*spine.columns, *[F.col(f"__pit.{c}").alias(c) for c in [*payload, time_col] if c not in spine.columns])


def differing_keys(one: DataFrame, other: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Keys whose rows differ between two satellites in ``cols``, repeated rows counted.

    Rows cancel out one by one before their keys meet, so a key with a long history is spread over many tasks.
    """
    both = one.select(key, *cols, F.lit(1).alias("n")).unionByName(other.select(key, *cols, F.lit(-1).alias("n")))
    return both.groupBy(key, *cols).agg(F.sum("n").alias("n")).where("n <> 0").select(key).distinct()
