"""A plain-Python model of the day-by-day vault load, used to check the Spark loader.

It follows the rules row by row with dictionaries and sorting, so it shares no
code with the library.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

FLAGS = ["flag_strict_mode", "flag_non_destructive", "flag_full_refresh"]


def h(*values) -> str:
    return hashlib.md5("-".join("" if v is None else str(v) for v in values).encode()).hexdigest()


def load_days(rows: list[dict], late: list | None = None) -> dict[str, list[tuple]]:
    """Load stage rows one UTC staging day at a time into empty tables.

    With ``late`` a list, the project-satellite rows reported late are added to
    it as (day, key, diff, time, stored diff).
    """
    tables = {n: [] for n in ["h_invocation", "h_model", "h_project", "l_invocation_history", "s_invocation_details", "s_project_details"]}
    by_day = defaultdict(list)
    for r in rows:
        by_day[r["staged_at"].date()].append(r)
    for day in sorted(by_day):
        if late is not None:
            late.extend((day.isoformat(), *row) for row in late_rows(tables["s_project_details"], by_day[day]))
        load_batch(tables, by_day[day], f"load-{day:%Y%m%d}")
    return tables


def project_states(batch):
    states = {}
    for r in batch:
        for name, version in ((r["project_name"], r["project_version"]), (r["package_name"], r["package_version"])):
            key = (h(name), r["event_timestamp"])
            cand = (h(version), "" if version is None else version, version)
            if key not in states or cand[:2] > states[key][:2]:
                states[key] = cand
    return states


def late_rows(stored, batch):
    """Batch states at or before the key's latest stored time that disagree with the state in force."""
    history = defaultdict(list)
    for k, _, d, t, _ in stored:
        history[k].append((t, d))
    out = []
    for (k, t), (d, _, _) in project_states(batch).items():
        if k not in history or t > max(x[0] for x in history[k]):
            continue
        before = [x for x in history[k] if x[0] <= t]
        in_force = max(before)[1] if before else None
        if in_force != d:
            out.append((k, d, t, in_force))
    return out


def _hub(stored, batch, key_of, make):
    known = {key_of(r) for r in stored}
    first = {}
    for k, t in batch:
        if k not in known and (k not in first or t < first[k]):
            first[k] = t
    stored.extend(make(k, t) for k, t in first.items())


def _sat(stored, states, make):
    """states: {(key, t): (diff, payload)} of one batch."""
    high, cur = {}, {}
    for row in stored:
        k, d, t = row[0], row[-3], row[-2]
        if k not in high or t > high[k]:
            high[k], cur[k] = t, d
    per_key = defaultdict(list)
    for (k, t), (d, payload) in states.items():
        if k not in high or t > high[k]:
            per_key[k].append((t, d, payload))
    for k, items in per_key.items():
        prev = cur.get(k)
        for t, d, payload in sorted(items):
            if d != prev:
                stored.append(make(k, payload, d, t))
            prev = d


def load_batch(tables, batch, run_id):
    _hub(tables["h_invocation"], [(r["invocation_id"], r["event_timestamp"]) for r in batch],
         lambda row: row[1], lambda k, t: (h(k), k, t))
    _hub(tables["h_model"], [((r["model_schema"], r["model_name"]), r["event_timestamp"]) for r in batch],
         lambda row: (row[1], row[2]), lambda k, t: (h(*k), k[0], k[1], t, run_id))
    _hub(tables["h_project"],
         [(r[c], r["event_timestamp"]) for r in batch for c in ("project_name", "package_name")],
         lambda row: row[1], lambda k, t: (h(k), k, t, run_id))

    pairs = {(row[0], row[8]) for row in tables["l_invocation_history"]}
    for r in batch:
        link = (
            h(r["invocation_id"], r["model_schema"], r["model_name"], r["project_name"], r["package_name"]),
            h(r["invocation_id"]), h(r["model_schema"], r["model_name"]), h(r["project_name"]), h(r["package_name"]),
            r["initial_row_count"], r["invocation_row_count"], r["final_row_count"], r["event_timestamp"], run_id,
        )
        if (link[0], link[8]) not in pairs:
            tables["l_invocation_history"].append(link)

    runs = {}
    for r in batch:
        payload = tuple(r[c] for c in FLAGS) + (r["engine_version"],)
        cand = (h(*payload), tuple("" if v is None else v for v in payload), payload)
        key = (h(r["invocation_id"]), r["event_timestamp"])
        if key not in runs or cand[:2] > runs[key][:2]:
            runs[key] = cand
    _sat(tables["s_invocation_details"], {k: (v[0], v[2]) for k, v in runs.items()},
         lambda k, p, d, t: (k, *p, d, t, run_id))

    projects = {}
    for r in batch:
        for name, version in ((r["project_name"], r["project_version"]), (r["package_name"], r["package_version"])):
            key = (h(name), r["event_timestamp"])
            cand = (h(version), "" if version is None else version, version)
            if key not in projects or cand[:2] > projects[key][:2]:
                projects[key] = cand
    _sat(tables["s_project_details"], {k: (v[0], (v[2],)) for k, v in projects.items()},
         lambda k, p, d, t: (k, p[0], d, t, run_id))
