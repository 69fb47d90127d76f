"""Links: one row per logged relationship, keyed by the hashes of its hubs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditvault.session import shuffle_tasks

LINK_GUARD = ("invocation_history_hsh", "load_dte")


def new_link_rows(candidates: DataFrame, target: DataFrame | None, guard: Sequence[str] = LINK_GUARD) -> DataFrame:
    """Candidate link rows whose guard columns (link hash and time) are not stored.

    Rows repeated within the candidates are all kept; a replayed batch finds
    its rows stored and appends nothing.  Only the target's guard columns are
    read, and only within the candidates' time range when ``target`` has been
    pruned by the caller.
    """
    if target is None:
        return candidates
    return candidates.join(target.select(*guard), list(guard), "left_anti").select(*candidates.columns)


def lookup_hubs(
    link: DataFrame,
    lookups: Mapping[str, tuple[DataFrame, str, Sequence[str], Sequence[str]]],
) -> DataFrame:
    """Resolve a link's hash columns to business keys through the hubs.

    ``lookups`` maps a link hash column to (hub, hub hash column, hub key
    columns, output names).  One hub may serve several roles.  Each lookup is a
    left join, so link rows are kept; ``<role>_orphan`` is true where no hub row
    matches.  Hubs are deduplicated by hash first, so a hash shared by two keys
    cannot multiply link rows.
    """
    out = link
    for link_col, (hub_df, hub_hash, hub_keys, names) in lookups.items():
        role = link_col.removesuffix("_hsh")
        found = f"__found_{role}"
        h = (
            hub_df.repartition(shuffle_tasks(hub_df.sparkSession), hub_hash)
            .groupBy(hub_hash)
            .agg(F.min(F.struct(*[F.col(k) for k in hub_keys])).alias("__keys"))
            .select(
                F.col(hub_hash).alias(f"__h_{role}"),
                *[F.col("__keys")[k].alias(n) for k, n in zip(hub_keys, names)],
                F.lit(True).alias(found),
            )
        )
        out = out.join(h, out[link_col] == h[f"__h_{role}"], "left").drop(f"__h_{role}")
        out = out.withColumn(f"{role}_orphan", F.col(found).isNull()).drop(found)
    return out
