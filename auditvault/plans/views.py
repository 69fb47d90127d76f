"""Views over a stored vault: the point-in-time table of project versions and the readable run history.

A view is worked out whenever it is read, so it shows what the vault holds then.  Views are kept in the
catalog as SQL.  A lookup of the state in force deals rows by key and hour, as
:func:`auditvault.operators.sequence.as_of` does, so a key with very many rows is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from auditvault.sources.store import TableStore

_HOUR = "struct(to_date(t) AS day, hour(t) AS hour)"


def as_of(name: str, probe: str, key: str, time: str, history: str, history_key: str, payload: list[str]) -> str:
    """Named subqueries that end with ``name``: the rows of ``probe`` and a struct ``name`` with the state in force at ``time``."""
    state = "struct({})".format(", ".join([*payload, "load_dte"]))
    return f"""{name}_all AS (
  SELECT {key} AS k, {time} AS t, true AS asked, struct(x.*) AS r, NULL AS p FROM {probe} x
  UNION ALL
  SELECT {history_key}, load_dte, false, NULL, {state} FROM {history}
), {name}_hours AS (
  SELECT k, h, last_value(p) IGNORE NULLS OVER (PARTITION BY k ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM (SELECT k, {_HOUR} AS h, max_by(p, struct(t, p)) FILTER (WHERE NOT asked) AS p FROM {name}_all GROUP BY k, {_HOUR})
), {name}_within AS (
  SELECT k, {_HOUR} AS h, asked, r, last_value(p) IGNORE NULLS OVER (PARTITION BY k, {_HOUR} ORDER BY t, asked, p ROWS UNBOUNDED PRECEDING) AS p
  FROM {name}_all
), {name} AS (
  SELECT r.*, coalesce(p, earlier) AS {name}_state FROM {name}_within JOIN {name}_hours USING (k, h) WHERE asked
)"""


def pit_project_daily(store: TableStore, first: dt.datetime, last: dt.datetime) -> str:
    """The version in force for every project and package name at each midnight of a span."""
    return f"""WITH spine AS (
  SELECT project_hsh, explode(sequence(TIMESTAMP_NTZ '{first}', TIMESTAMP_NTZ '{last}', INTERVAL 1 DAY)) AS as_of
  FROM (SELECT DISTINCT project_hsh FROM {store.qualified("h_project")})
), {as_of("found", "spine", "project_hsh", "as_of", store.qualified("s_project_details"), "project_hsh", ["project_version", "diff_hsh"])}
SELECT project_hsh, as_of, found_state.project_version, found_state.diff_hsh, found_state.load_dte FROM found"""


def mart_run_history(store: TableStore) -> str:
    """One row per logged event with its run, model, project and package, their versions, the flags and the counts."""
    flags = ["flag_strict_mode", "flag_non_destructive", "flag_full_refresh", "engine_version"]
    versions = store.qualified("s_project_details")
    # names that hash alike share a hash, and must not double a row
    hub = lambda name, hash_, *keys: f"(SELECT {hash_}, min(struct({', '.join(keys)})) AS key FROM {store.qualified(name)} GROUP BY {hash_})"
    return f"""WITH events AS (
  SELECT * EXCEPT (invocation_id) FROM {store.qualified("l_invocation_history")}
), {as_of("run", "events", "invocation_hsh", "load_dte", store.qualified("s_invocation_details"), "invocation_hsh", flags)
}, {as_of("project", "run", "project_hsh", "load_dte", versions, "project_hsh", ["project_version"])
}, {as_of("package", "project", "package_hsh", "load_dte", versions, "project_hsh", ["project_version"])}
SELECT i.key.invocation_id, m.key.model_schema, m.key.model_name, p.key.project_name, q.key.project_name AS package_name,
  initial_row_count, invocation_row_count, final_row_count, load_dte, {", ".join(f"run_state.{c}" for c in flags)},
  project_state.project_version, package_state.project_version AS package_version
FROM package e
LEFT JOIN {hub("h_invocation", "invocation_hsh", "invocation_id")} i ON i.invocation_hsh = e.invocation_hsh
LEFT JOIN {hub("h_model", "model_hsh", "model_schema", "model_name")} m ON m.model_hsh = e.model_hsh
LEFT JOIN {hub("h_project", "project_hsh", "project_name")} p ON p.project_hsh = e.project_hsh
LEFT JOIN {hub("h_project", "project_hsh", "project_name")} q ON q.project_hsh = e.package_hsh"""


def publish(store: TableStore, first: dt.datetime, last: dt.datetime) -> list[str]:
    """Create or replace both views in the store's schema; returns their names."""
    views = {"pit_project_daily": pit_project_daily(store, first, last), "mart_run_history": mart_run_history(store)}
    for name, query in views.items():
        store.spark.sql(f"CREATE OR REPLACE VIEW {store.qualified(name)} AS {query}")
    return list(views)
