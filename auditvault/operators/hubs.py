"""Hubs: one row per business key with the time it was first seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditvault.functions.hashing import hash_key


def role_rows(df: DataFrame, roles: Sequence[Sequence[str]], names: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Unpivot several column groups that play one role into rows, in one scan.

    ``roles`` lists the column groups (for example project and package
    columns); each becomes one output row named ``names``; ``extra`` columns
    are carried along unchanged.
    """
    structs = [F.struct(*[F.col(c).alias(n) for c, n in zip(group, names)]) for group in roles]
    return df.select(*extra, F.explode(F.array(*structs)).alias("__role")).select(*extra, "__role.*")


def hub(
    df: DataFrame,
    keys: Sequence[str],
    hash_name: str,
    time_col: str = "load_dte",
    run_id: str | None = None,
    apart: Column | None = None,
) -> DataFrame:
    """One row per distinct business key (NULL a key of its own) at its least time.

    Grouping uses the business key, not its hash, so two keys that hash alike
    stay two rows.  With ``run_id`` the loading run is stamped into
    ``invocation_id``.  Sightings of a key that differ in ``apart`` stay separate rows.
    """
    out = df.groupBy(*keys, *([] if apart is None else [apart.alias("__apart")])).agg(F.min(time_col).alias("load_dte"))
    cols = [hash_key(*keys).alias(hash_name), *keys, "load_dte"]
    if run_id is not None:
        cols.append(F.lit(run_id).alias("invocation_id"))
    return out.select(*cols)


def new_keys(candidates: DataFrame, target: DataFrame | None, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Candidate hub rows whose business key the stored hub lacks.

    Stored rows never change, so a stored key that arrives with an earlier
    time appends nothing.  ``null_safe=False`` compares with plain equality,
    under which a NULL key never matches and is appended by every load.
    """
    if target is None:
        return candidates
    t = target.select(*[F.col(k).alias(f"__t_{k}") for k in keys])
    if null_safe:
        cond = [candidates[k].eqNullSafe(t[f"__t_{k}"]) for k in keys]
    else:
        cond = [candidates[k] == t[f"__t_{k}"] for k in keys]
    return candidates.join(t, cond, "left_anti")
