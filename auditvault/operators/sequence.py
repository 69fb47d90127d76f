"""Order-dependent operators that stay balanced when one key is hot.

A window partitioned by key alone sends all rows of a key to one task, so a
key holding a third of the data would sort in a single task.  These operators
partition by (key, time bucket) instead: each bucket is small, and the state a
bucket starts from is carried from earlier buckets through a compact summary
with one row per (key, bucket).  The summary is joined back on the same
(key, bucket) partitioning as the window, so the large side is not shuffled
again.  Sorted rows are dealt over as many tasks as the session has shuffle
partitions: hashes and states that repeat take few bytes while they are moved
but many once they are sorted, so tasks merged by moved bytes would not fit in
memory.

Keys are packed into one struct column, which compares NULL fields as equal,
so NULL is an ordinary key value throughout.

The bucket width is the session setting ``auditvault.sequence.bucket`` (a
``date_trunc`` unit, default 'hour'); choose 'minute' when a single key can
hold billions of rows within an hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from auditvault.session import shuffle_tasks

DEFAULT_BUCKET = "hour"
BUCKET_SETTING = "auditvault.sequence.bucket"

_KEY = "__seq_key"
_BUCKET = "__seq_bucket"


def bucket_unit(df: DataFrame, unit: str | None = None) -> str:
    """The time-bucket unit: the argument, else the session setting, else 'hour'."""
    return unit or df.sparkSession.conf.get(BUCKET_SETTING, DEFAULT_BUCKET)


def _bucket(df: DataFrame, t: Column, unit: str) -> Column:
    """The time bucket of ``t``, in the order of time.

    ``date_trunc`` reads a zoneless time in the session's zone, where a clock change makes two times one;
    hours and minutes of zoneless times are therefore counted from their parts.
    """
    if unit in ("hour", "minute") and isinstance(df.select(t).schema[0].dataType, TimestampNTZType):
        hours = F.unix_date(F.to_date(t)).cast("long") * 24 + F.hour(t)
        return hours if unit == "hour" else hours * 60 + F.minute(t)
    return F.date_trunc(unit, t)


def _packed(df: DataFrame, keys: Sequence[str], time_col: str | Column, unit: str | None) -> DataFrame:
    """Add the packed key and time bucket, reusing them when ``df`` was packed for the same keys."""
    if _KEY in df.columns and _BUCKET in df.columns:
        packed_keys = [f.name for f in df.schema[_KEY].dataType.fields]
        if packed_keys == list(keys):
            return df
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys])).withColumn(_BUCKET, _bucket(df, t, bucket_unit(df, unit)))


def _dealt(df: DataFrame) -> DataFrame:
    """Packed rows, hash-partitioned by (key, time bucket) into a number of tasks that Spark does not lower."""
    return df.repartition(shuffle_tasks(df.sparkSession), _KEY, _BUCKET)


def one_per_instant(df: DataFrame, keys: Sequence[str], time_col: str, order: Sequence[str], unit: str | None = None) -> DataFrame:
    """Of each key's rows at one instant the one with the greatest ``order``, laid out for the sequence operators.

    The rows are hash-partitioned and sorted once by (key, time bucket) and time; a following
    :func:`with_previous` or :func:`changes` on the same keys and time reuses both.  The key travels in its
    packed form only, which keeps the sorted rows small.
    """
    packed = _dealt(_packed(df.select(*keys, time_col, *order), keys, time_col, unit).drop(*keys))
    in_bucket = Window.partitionBy(_KEY, _BUCKET).orderBy(time_col, *order)
    following = packed.withColumn("__seq_next", F.lead(F.struct(time_col)).over(in_bucket))
    last = following.where(F.col("__seq_next").isNull() | ~F.col("__seq_next")[time_col].eqNullSafe(F.col(time_col)))
    return last.select(_KEY, _BUCKET, *[F.col(_KEY)[k].alias(k) for k in keys], time_col, *order)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    cols: Sequence[str],
    tiebreak: Sequence[str] = (),
    seed: DataFrame | None = None,
    name: str = "prev",
    unit: str | None = None,
    context: DataFrame | None = None,
) -> DataFrame:
    """Attach each row's predecessor within its key.

    Rows are ordered by ``time_col`` and then ``tiebreak`` (ascending, NULLs
    first); the order should be unique within a key.  Adds a struct column
    ``name`` holding the predecessor's ``cols``, NULL for a key's first row.
    ``seed`` (columns ``keys + cols``, one row per key) supplies the
    predecessor of each key's first row, such as a stored current state.
    ``context`` (columns ``keys`` and others, one row per key) adds its other
    columns to every row of the key; it is joined to the small per-bucket
    summary, not to the rows.
    """
    order = [time_col, *tiebreak]
    state = F.struct(*[F.col(c) for c in cols])
    base = _packed(df, keys, time_col, unit)

    in_bucket = Window.partitionBy(_KEY, _BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    windowed = (base if base is df else _dealt(base)).withColumn("__seq_lag", F.lag(state).over(in_bucket))

    last_of_bucket = base.groupBy(_KEY, _BUCKET).agg(F.max_by(state, F.struct(*order)).alias("__seq_last"))
    entry = last_of_bucket.withColumn(
        "__seq_entry", F.lag("__seq_last").over(Window.partitionBy(_KEY).orderBy(_BUCKET))
    )
    if seed is not None:
        seeded = seed.select(F.struct(*[F.col(k) for k in keys]).alias(_KEY), state.alias("__seq_seed"))
        entry = entry.join(seeded, _KEY, "left").withColumn(
            "__seq_entry", F.coalesce("__seq_entry", "__seq_seed")
        )
    entry = entry.select(_KEY, _BUCKET, "__seq_entry")
    if context is not None:
        extra = [c for c in context.columns if c not in keys]
        entry = entry.join(context.select(F.struct(*[F.col(k) for k in keys]).alias(_KEY), *extra), _KEY, "left")

    return (
        windowed.join(entry, [_KEY, _BUCKET], "left")
        .withColumn(name, F.coalesce("__seq_lag", "__seq_entry"))
        .drop(_KEY, _BUCKET, "__seq_lag", "__seq_entry")
    )


def changes(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    tiebreak: Sequence[str] = (),
    seed: DataFrame | None = None,
    unit: str | None = None,
) -> DataFrame:
    """Keep each key's first row and every row whose state differs from its predecessor's.

    This is gaps-and-islands condensing: consecutive equal states collapse to
    the row where they began.  States are compared null-safely.  With ``seed``
    (columns ``keys + [state_col]``), a key's first row is kept only when it
    differs from the seeded state.
    """
    # Within a bucket only rows that begin a run of equal states go on, so what follows handles few rows.
    state = F.struct(state_col)
    in_bucket = Window.partitionBy(_KEY, _BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in (time_col, *tiebreak)])
    differs = lambda name: F.col(name).isNull() | ~F.col(name)[state_col].eqNullSafe(F.col(state_col))
    packed = _packed(df, keys, time_col, unit)
    runs = (packed if packed is df else _dealt(packed)).withColumn("__chg_prev", F.lag(state).over(in_bucket)).where(differs("__chg_prev"))
    if seed is not None:
        marked = with_previous(runs.drop("__chg_prev"), keys, time_col, [state_col], tiebreak, seed, "__chg_prev", unit)
        return marked.where(differs("__chg_prev")).drop("__chg_prev")

    # A bucket's first row also takes along the bucket's last state, and meets only the first rows of the key's other buckets.
    is_first = F.col("__chg_prev").isNull()
    whole = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = runs.withColumn("__chg_last", F.when(is_first, F.last(state).over(whole)))
    runs = runs.withColumn("__chg_own", F.when(~is_first, F.col(_BUCKET)))
    firsts = Window.partitionBy(_KEY, "__chg_own").orderBy(_BUCKET)
    runs = runs.withColumn("__chg_entry", F.lag("__chg_last").over(firsts))
    return runs.where(~is_first | differs("__chg_entry")).drop(_KEY, _BUCKET, *(f"__chg_{c}" for c in ("prev", "last", "own", "entry")))


def mark_starts(df: DataFrame, keys: Sequence[str], time_col: str, state_col: str, name: str, unit: str | None = None) -> DataFrame:
    """Add whether each row's state differs from that of the row before it in its time bucket; a bucket's first row does.

    With these marks :func:`telling` leaves out most rows of a long history before they are moved again.
    """
    packed = _packed(df, keys, time_col, unit)
    before = F.lag(F.struct(state_col)).over(Window.partitionBy(_KEY, _BUCKET).orderBy(time_col))
    marked = (packed if packed is df else _dealt(packed)).withColumn(name, before.isNull() | ~before[state_col].eqNullSafe(F.col(state_col)))
    return marked.drop(_KEY, _BUCKET)


def telling(df: DataFrame, time_col: str, starts: str, after: str, unit: str | None = None) -> DataFrame:
    """The rows later than ``after`` (NULL: all) that can differ in state from the one before them among these.

    ``starts`` holds the marks of :func:`mark_starts`.  A row without one repeats the row before it, so it tells
    something only if that one is not later than ``after``, which then lies in the same time bucket.
    """
    unit = bucket_unit(df, unit)
    same_bucket = _bucket(df, F.col(time_col), unit) == _bucket(df, F.col(after), unit)
    later = F.col(after).isNull() | (F.col(time_col) > F.col(after))
    return df.where(later & (F.col(starts) | F.coalesce(same_bucket, F.lit(False))))


def as_of(
    probe: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    history_time: str,
    payload: Sequence[str],
    name: str = "in_force",
    history_keys: Sequence[str] | None = None,
    unit: str | None = None,
) -> DataFrame:
    """Point-in-time lookup: for each probe row, the history row in force at its time.

    The row in force is the key's history row with the greatest time not after
    the probe's time (a history row at the probe's exact time counts).  Adds a
    struct column ``name`` with the history row's ``payload`` columns, NULL
    when none is in force.  The payload travels as one struct, so a NULL
    attribute of the row in force is never filled from an older row.  At equal
    times the greatest payload wins.
    """
    hkeys = list(history_keys or keys)
    unit = bucket_unit(probe, unit)
    p = F.struct(*[F.col(c) for c in payload])
    probe_rows = _packed(probe, keys, probe_time, unit).withColumns(
        {"__asof_t": F.col(probe_time), "__asof_probe": F.lit(True)}
    )
    hist_rows = _packed(
        history.select(*[F.col(a).alias(b) for a, b in zip(hkeys, keys)], F.col(history_time).alias("__asof_t"), p.alias("__asof_p")),
        keys,
        "__asof_t",
        unit,
    ).select(_KEY, _BUCKET, "__asof_t", "__asof_p", F.lit(False).alias("__asof_probe"))
    both = probe_rows.unionByName(hist_rows, allowMissingColumns=True)

    running = (
        Window.partitionBy(_KEY, _BUCKET)
        .orderBy("__asof_t", "__asof_probe", F.col("__asof_p").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    windowed = _dealt(both).withColumn("__asof_run", F.last("__asof_p", ignorenulls=True).over(running))

    summary = both.groupBy(_KEY, _BUCKET).agg(
        F.max_by("__asof_p", F.struct(~F.col("__asof_probe"), F.col("__asof_t"), F.col("__asof_p"))).alias("__asof_last")
    )
    earlier = Window.partitionBy(_KEY).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    entry = summary.select(
        _KEY, _BUCKET, F.last("__asof_last", ignorenulls=True).over(earlier).alias("__asof_entry")
    )
    return (
        windowed.where("__asof_probe")
        .join(entry, [_KEY, _BUCKET], "left")
        .withColumn(name, F.coalesce("__asof_run", "__asof_entry"))
        .drop(_KEY, _BUCKET, "__asof_t", "__asof_probe", "__asof_p", "__asof_run", "__asof_entry")
    )


def latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    cols: Sequence[str],
    name: str | None = None,
) -> DataFrame:
    """One row per key: the values of ``cols`` from the row with the greatest ``order``.

    ``order`` is compared as a struct, NULL lowest.  Built as an aggregate, so
    Spark combines partial results before the shuffle and a hot key costs no
    more than any other.
    """
    o = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), o).alias(name or "__latest")
    out = df.groupBy(*keys).agg(picked)
    if name:
        return out
    return out.select(*keys, "__latest.*")
