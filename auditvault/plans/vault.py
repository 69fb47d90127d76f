"""The run-history vault: six tables built from the logged audit events.

* ``h_invocation`` - hub of runs, keyed by run id;
* ``h_model`` - hub of models, keyed by schema and model name;
* ``h_project`` - hub of projects and packages, one key set for both roles;
* ``l_invocation_history`` - non-historized link, one row per logged event;
* ``s_invocation_details`` - satellite of each run's flags and engine version;
* ``s_project_details`` - satellite of each project's or package's version.

``invocation_id`` is the business key of ``h_invocation``; in the other five
tables it holds the id of the run that loaded the row.  ``load_dte`` is the
event time of the logged row, not the time of loading.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from auditvault.context import ntz
from auditvault.functions.hashing import hash_key
from auditvault.operators import hubs, links, satellites, sequence
from auditvault.plans.description import Hub, Link, Satellite, Vault
from auditvault.schemas import COUNT_COLUMNS, EVENT_COLUMNS, FLAG_COLUMNS, VAULT_COLUMNS
from auditvault.session import saved

# Business-key and payload columns of every hash, in hashing order.
HASH_INPUTS: dict[str, list[str]] = {
    "invocation_history_hsh": ["invocation_id", "model_schema", "model_name", "project_name", "package_name"],
    "invocation_hsh": ["invocation_id"],
    "model_hsh": ["model_schema", "model_name"],
    "project_hsh": ["project_name"],
    "package_hsh": ["package_name"],
    "run_diff_hsh": [*FLAG_COLUMNS, "engine_version"],
    "project_diff_hsh": ["project_version"],
    "package_diff_hsh": ["package_version"],
}
RUN_PAYLOAD = [*FLAG_COLUMNS, "engine_version"]
PROJECT_ROLES = [["project_name", "project_version"], ["package_name", "package_version"]]


def invocation_log(stage: DataFrame) -> DataFrame:
    """The vault's source: the stage's logged events with ``load_dte`` = event time."""
    cols: list[str | Column] = []
    for c in EVENT_COLUMNS:
        cols.append(c)
        if c == "event_timestamp":
            cols.append(F.col("event_timestamp").alias("load_dte"))
    return stage.select(*cols)


def hashes(name: str) -> Column:
    return hash_key(*HASH_INPUTS[name]).alias(name)


def log_hash_keys(log: DataFrame) -> DataFrame:
    """Every hash key and change fingerprint of each log row, with its ``load_dte``."""
    return log.select(*[hashes(n) for n in HASH_INPUTS], "load_dte")


RUNS = Hub("h_invocation", "invocation_hsh", ("invocation_id",), stamped=False)
MODELS = Hub("h_model", "model_hsh", ("model_schema", "model_name"))
PROJECTS = Hub("h_project", "project_hsh", ("project_name",), roles=(("project_name",), ("package_name",)))
EVENTS = Link(
    "l_invocation_history",
    {name: HASH_INPUTS[name] for name in ("invocation_history_hsh", "invocation_hsh", "model_hsh", "project_hsh", "package_hsh")},
    tuple(COUNT_COLUMNS),
)
RUN_DETAILS = Satellite("s_invocation_details", "invocation_hsh", tuple(RUN_PAYLOAD), ((("invocation_id",), tuple(RUN_PAYLOAD)),))
PROJECT_DETAILS = Satellite(
    "s_project_details",
    "project_hsh",
    ("project_version",),
    ((("project_name",), ("project_version",)), (("package_name",), ("package_version",))),
)
#: The vault of the invocation stage.
RUN_HISTORY = Vault((RUNS, MODELS, PROJECTS), (EVENTS,), (RUN_DETAILS, PROJECT_DETAILS), reported="s_project_details")

_COLUMN_KEY = ("model_schema", "model_name", "column_name")
#: The vault of the column stage: every audited column, its profiles and the history of its type.
COLUMN_HISTORY = Vault(
    (Hub("h_column", "column_hsh", _COLUMN_KEY),),
    (
        Link(
            "l_column_history",
            {
                "column_history_hsh": ("invocation_id", *_COLUMN_KEY, "project_name", "package_name"),
                "invocation_hsh": ("invocation_id",),
                "column_hsh": _COLUMN_KEY,
                "project_hsh": ("project_name",),
                "package_hsh": ("package_name",),
            },
            ("empty_row_count", "unique_value_count"),
        ),
    ),
    (Satellite("s_column_details", "column_hsh", ("data_type_name",), ((_COLUMN_KEY, ("data_type_name",)),)),),
)


def h_invocation(log: DataFrame) -> DataFrame:
    return RUNS.rows(log, "")


def h_model(log: DataFrame, run_id: str) -> DataFrame:
    return MODELS.rows(log, run_id)


def project_names(log: DataFrame) -> DataFrame:
    """Names seen as project or as package, one row per log row and role."""
    return hubs.role_rows(log, [["project_name"], ["package_name"]], ["project_name"], extra=["load_dte"])


def h_project(log: DataFrame, run_id: str) -> DataFrame:
    return PROJECTS.rows(log, run_id)


def link_rows(log: DataFrame, run_id: str) -> DataFrame:
    return EVENTS.rows(log, run_id)


def l_invocation_history(log: DataFrame, run_id: str) -> DataFrame:
    return link_rows(log, run_id)


def run_rows(log: DataFrame) -> DataFrame:
    """Run-detail rows: key, payload and fingerprint per log row."""
    return RUN_DETAILS.rows(log)


def states(satellite: Satellite, log: DataFrame) -> DataFrame:
    """A satellite's rows with one state per key and time."""
    return satellites.one_state_per_time(satellite.rows(log), satellite.hash, "load_dte", "diff_hsh", satellite.payload)


def run_states(log: DataFrame) -> DataFrame:
    return states(RUN_DETAILS, log)


def project_states(log: DataFrame) -> DataFrame:
    return states(PROJECT_DETAILS, log)


def _stamp(df: DataFrame, table: str, run_id: str) -> DataFrame:
    return df.withColumn("invocation_id", F.lit(run_id)).select(*VAULT_COLUMNS[table])


def history(satellite: Satellite, log: DataFrame, run_id: str) -> DataFrame:
    """A satellite as built from a whole log: every change of each key."""
    changes = satellites.condense(states(satellite, log), satellite.hash, "load_dte", "diff_hsh")
    return changes.withColumn("invocation_id", F.lit(run_id)).select(*satellite.columns)


def s_invocation_details(log: DataFrame, run_id: str) -> DataFrame:
    return history(RUN_DETAILS, log, run_id)


def s_project_details(log: DataFrame, run_id: str) -> DataFrame:
    return history(PROJECT_DETAILS, log, run_id)


def project_first_sightings(log: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Legacy project satellite input: first sighting of each (name, version) per role, for each value of ``within``."""
    seen = satellites.first_sightings(log, PROJECT_ROLES, ["name", "version"], "load_dte", within)
    return seen.select(
        *within,
        hash_key("name").alias("project_hsh"),
        F.col("version").alias("project_version"),
        hash_key("version").alias("diff_hsh"),
        "load_dte",
    )


def s_project_details_compat(log: DataFrame, run_id: str) -> DataFrame:
    sat = satellites.condense_compat(project_first_sightings(log), "project_hsh", "load_dte", "diff_hsh")
    return _stamp(sat, "s_project_details", run_id)


def s_invocation_details_compat(log: DataFrame, run_id: str) -> DataFrame:
    sat = satellites.condense_compat(run_rows(log), "invocation_hsh", "load_dte", "diff_hsh")
    return _stamp(sat, "s_invocation_details", run_id)


def build_vault(log: DataFrame, run_id: str, compat: bool = False) -> dict[str, DataFrame]:
    """All six tables from one log, as a first (full) load computes them."""
    return {
        "h_invocation": h_invocation(log),
        "h_model": h_model(log, run_id),
        "h_project": h_project(log, run_id),
        "l_invocation_history": l_invocation_history(log, run_id),
        "s_invocation_details": (s_invocation_details_compat if compat else s_invocation_details)(log, run_id),
        "s_project_details": (s_project_details_compat if compat else s_project_details)(log, run_id),
    }


Target = Callable[[str], DataFrame | None]


def batch_time_range(log: DataFrame) -> tuple[Column, Column] | None:
    """The batch's least and greatest ``load_dte`` as literals, or None for an empty batch.

    Literals (rather than subqueries) reach the Parquet scan of the stored
    link as pushed filters, so row groups and files outside the batch's time
    range are skipped; the two values come from one small aggregate.
    """
    bounds = log.agg(F.min("load_dte").alias("lo"), F.max("load_dte").alias("hi")).first()
    if bounds.lo is None:
        return None
    return ntz(bounds.lo), ntz(bounds.hi)


def table_delta(
    name: str,
    log: DataFrame,
    target: Target,
    run_id: str,
    compat: bool = False,
    link_range: tuple[Column, Column] | None = None,
    exclude_runs: frozenset[str] = frozenset(),
    described: Vault = RUN_HISTORY,
) -> DataFrame:
    """Rows table ``name`` must append for one batch, given the stored tables.

    ``target(name)`` returns a stored table or None when it does not exist.
    Default rules: hubs append keys not stored (NULL equal to NULL); the link
    appends rows whose (link hash, ``load_dte``) is not stored; satellites use
    :func:`auditvault.operators.satellites.delta`.  ``compat`` applies the
    legacy rules: NULL keys never match, the link is unguarded, satellites
    use :func:`auditvault.operators.satellites.delta_compat`.  ``link_range``
    bounds the stored link rows read by the guard to the batch's time range.

    ``exclude_runs`` names the loading runs of this batch and of batches loaded
    after it (when the batch is loaded again).  Satellite deltas are computed
    against the stored rows without those runs, which is the state the batch
    first met, and then stripped of rows already stored.  A first load is not
    affected; a replay or a restart reproduces the batch's original delta and
    appends only what is missing.
    """
    table, stored = described.by_name[name], target(name)
    if isinstance(table, Hub):
        return hubs.new_keys(table.rows(log, run_id), stored, table.keys, null_safe=not compat)
    if isinstance(table, Link):
        if compat or stored is None:
            return table.rows(log, run_id)
        if link_range is not None:
            stored = stored.where(F.col("load_dte").between(*link_range))
        return links.new_link_rows(table.rows(log, run_id), stored, table.guard)
    if compat:
        rows = project_first_sightings(log) if table is PROJECT_DETAILS else table.rows(log)
        found = satellites.delta_compat(rows, stored, table.hash, "load_dte", "diff_hsh")
    else:
        found = _replay_safe_delta(states(table, log), stored, table.hash, exclude_runs)
    return found.withColumn("invocation_id", F.lit(run_id)).select(*table.columns)


def _replay_safe_delta(states: DataFrame, stored: DataFrame | None, key: str, exclude_runs: frozenset[str]) -> DataFrame:
    if stored is None:
        return satellites.delta(states, None, key, "load_dte", "diff_hsh")
    prior = stored.where(~F.col("invocation_id").isin(*sorted(exclude_runs))) if exclude_runs else stored
    d = satellites.delta(states, prior, key, "load_dte", "diff_hsh")
    if not exclude_runs:
        return d
    return d.join(stored.select(key, "load_dte"), [key, "load_dte"], "left_anti")


def _backlog(stage: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """The log rows of some staged days, with (day, event time) as ``load_dte``: the least is that of the earliest day."""
    day = F.to_date("staged_at")
    stage = stage.where((F.col("staged_at") >= ntz(dt.datetime.combine(min(days), dt.time()))) & day.isin(*days))
    other = [c for c in stage.columns if c not in ("staged_at", "event_timestamp")]
    return stage.select(*other, F.struct(day.alias("day"), F.col("event_timestamp").alias("time")).alias("load_dte"))


def _lookup(values: dict) -> Column:
    return F.create_map(*(F.lit(x) for pair in values.items() for x in pair))


def backlog_delta(
    table: Hub | Link,
    stage: DataFrame,
    runs: dict[dt.date, str],
    stored: DataFrame,
    times: tuple[dt.datetime, dt.datetime] | None = None,
    compat: bool = False,
) -> DataFrame:
    """The rows that loading the days of ``runs`` one by one would append to a hub or a link, in one pass.

    A key's hub row comes from the earliest day that holds it, at its least time there; of link rows with
    one hash and time, those of the earliest day are kept.  ``times``, the least and greatest event time of
    these days, bounds what is read of the stored link.  A column ``loaded_by`` names each row's loading run.
    Under the legacy rules (``compat``) each day adds its own row for a key with a NULL, and all its link rows.
    """
    log = _backlog(stage, runs)
    if compat and isinstance(table, Hub):
        has_null = F.greatest(F.lit(False), *(F.col(k).isNull() for k in table.keys))
        rows = table.rows(log, "", apart=F.when(has_null, F.col("load_dte.day")))
    else:
        rows = table.rows(log, "")
    rows = rows.withColumn("__day", F.col("load_dte.day"))
    rows = rows.withColumns({"load_dte": F.col("load_dte.time"), "loaded_by": _lookup(runs)[F.col("__day")]})
    if isinstance(table, Hub):
        found = hubs.new_keys(rows, stored, table.keys, null_safe=not compat)
    elif compat:
        found = rows
    else:
        if times is not None:
            stored = stored.where(F.col("load_dte").between(*map(ntz, times)))
        found = _new_links(rows, stored, table.guard)
    own = {"invocation_id": F.col("loaded_by")} if isinstance(table, Link) or table.stamped else {}
    return found.withColumns(own).select(*table.columns, "loaded_by")


def _new_links(rows: DataFrame, stored: DataFrame, guard: list[str]) -> DataFrame:
    """Link rows that are not stored, each guard from its earliest ``__day`` only.

    Guards first meet as 64-bit numbers, which take few bytes to move.  Only rows whose number is stored or comes
    on several days are then compared by the guards themselves; all others are new as they are.
    """
    number = F.xxhash64(*guard).alias("__number")
    met = rows.select(number, "__day").unionByName(stored.select(number, F.lit("0001-01-01").cast("date").alias("__day")))
    counted = Observation("guards")
    met = met.groupBy("__number").agg(F.min("__day").alias("__first"), F.max("__day").alias("__last"))
    met = met.observe(counted, F.count(F.lit(1)).alias("n"))
    again = saved(met.where("__first < __last").select("__number"))
    if 2 * again.count() > counted.get["n"]:
        # most rows are stored, so the few new guards pick theirs
        days = rows.groupBy(*guard).agg(F.min("__day").alias("__day"))
        return rows.join(saved(links.new_link_rows(days, stored, guard)), [*guard, "__day"], "left_semi")

    numbered = rows.withColumn("__number", number)
    some = saved(numbered.join(again, "__number", "left_semi").drop("__number"))
    first = some.groupBy(*guard).agg(F.min("__day").alias("__first")).select(*(F.col(c).alias(f"__{c}") for c in guard), "__first")
    same = [F.col(c) == F.col(f"__{c}") for c in guard]
    some = links.new_link_rows(some.join(first, [*same, F.col("__day") > F.col("__first")], "left_anti"), stored, guard)
    return numbered.join(again, "__number", "left_anti").drop("__number").unionByName(some)


def satellite_backlog(
    table: Satellite, stage: DataFrame, runs: dict[dt.date, str], begun: list[str], stored: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """What loading the days of ``runs`` one by one would append to a satellite, and the rows it would report as late.

    ``begun`` lists the loading runs that have begun on the table, in order.  A day begun before is judged
    against the rows of earlier runs, as when it was first loaded; other days follow in order of date.  Rows
    stored by runs unknown to the list count as there from the start.  Late rows have ``batch_id``, ``key_hsh``,
    the payload, ``diff_hsh``, ``load_dte`` and ``stored_diff_hsh``.  A column ``loaded_by`` names each row's loading run.
    """
    key, payload = table.hash, table.payload
    order = {run: i for i, run in enumerate(dict.fromkeys([*begun, *(runs[day] for day in sorted(runs))]))}
    turn_of, run_of, day_of = _lookup(order), _lookup({i: r for r, i in order.items()}), _lookup({order[r]: d for d, r in runs.items()})
    own = lambda turn: F.struct(F.col(key).alias("key"), turn.alias("turn")).alias("own")
    found = table.rows(_backlog(stage, runs)).select(
        own(_lookup({d: order[r] for d, r in runs.items()})[F.col("load_dte.day")]), *payload, "diff_hsh", F.col("load_dte.time").alias("load_dte")
    )
    found = satellites.one_state_per_time(found, "own", "load_dte", "diff_hsh", payload)
    found = sequence.mark_starts(found, ["own"], "load_dte", "diff_hsh", "starts")
    incoming = saved(found.select("own", *payload, "diff_hsh", "load_dte", "starts"))
    known = stored.select(own(F.coalesce(turn_of[F.col("invocation_id")], F.lit(-1))), "load_dte", "diff_hsh")
    found, met = satellites.delta_by_turn(incoming, known, "load_dte", "diff_hsh")

    delta = found.withColumns({key: F.col("own.key"), "invocation_id": run_of[F.col("own.turn")]})
    delta = delta.join(stored.select(key, "load_dte"), [key, "load_dte"], "left_anti").select(*table.columns, F.col("invocation_id").alias("loaded_by"))
    # a key's rows grow later from turn to turn, so those up to the time met are those of earlier turns
    behind = incoming.join(met.select("own", F.col("load_dte").alias("high")), "own").where("load_dte <= high")
    behind = behind.select(F.col("own.key").alias("key"), day_of[F.col("own.turn")].cast("string").alias("batch_id"), *payload, "diff_hsh", "load_dte")
    history = known.unionByName(found.select(*known.columns)).select("own.key", "load_dte", "diff_hsh")
    late = sequence.as_of(behind, history, ["key"], "load_dte", "load_dte", ["diff_hsh"]).withColumn("stored_diff_hsh", F.col("in_force.diff_hsh"))
    late = late.where("stored_diff_hsh is null or stored_diff_hsh <> diff_hsh")
    return delta, late.select("batch_id", F.col("key").alias("key_hsh"), *payload, "diff_hsh", "load_dte", "stored_diff_hsh")


def satellite_backlog_compat(table: Satellite, stage: DataFrame, runs: dict[dt.date, str], stored: DataFrame) -> DataFrame:
    """What loading the days of ``runs`` one by one would append to a satellite under the legacy rules, with ``loaded_by``."""
    log = _backlog(stage, runs)
    if table is PROJECT_DETAILS:
        log = log.withColumns({"day": F.col("load_dte.day"), "load_dte": F.col("load_dte.time")})
        rows = project_first_sightings(log, ["day"])
    else:
        rows = table.rows(log).withColumns({"day": F.col("load_dte.day"), "load_dte": F.col("load_dte.time")})
    days = sorted(runs)
    own = lambda turn: F.struct(F.col(table.hash).alias("key"), turn.alias("turn")).alias("own")
    rows = rows.select(own(_lookup({day: i for i, day in enumerate(days)})[F.col("day")]), *table.payload, "diff_hsh", "load_dte")
    found = satellites.delta_compat_by_turn(rows, stored.select(own(F.lit(-1)), "load_dte", "diff_hsh"), "load_dte", "diff_hsh")
    run = _lookup({i: runs[day] for i, day in enumerate(days)})[F.col("own.turn")]
    found = found.withColumns({table.hash: F.col("own.key"), "invocation_id": run})
    return found.select(*table.columns, F.col("invocation_id").alias("loaded_by"))


def late_satellite_rows(table: Satellite, log: DataFrame, stored: DataFrame, exclude_runs: frozenset[str] = frozenset()) -> DataFrame:
    """A batch's rows that arrive behind a later stored state of a satellite and disagree with it.

    Columns: key_hsh, the payload, diff_hsh, load_dte, stored_diff_hsh.  Stored rows loaded by ``exclude_runs``
    are ignored, so the report for a batch is the same whether or not that batch (or later ones) was already appended.
    """
    if exclude_runs:
        stored = stored.where(~F.col("invocation_id").isin(*sorted(exclude_runs)))
    late = satellites.late_rows(states(table, log), stored, table.hash, "load_dte", "diff_hsh", table.payload)
    return late.withColumnRenamed(table.hash, "key_hsh")
