"""Stored vaults changed as a whole, from their tables alone: new hashes, two vaults in one, old history archived."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditvault.context import ntz
from auditvault.functions.hashing import hash_key
from auditvault.operators import links, satellites
from auditvault.plans import vault
from auditvault.plans.description import RUN_COLUMN, Hub, Link, Satellite, Vault
from auditvault.session import saved
from auditvault.sources.store import TableStore

Tables = Mapping[str, DataFrame]


def rekeyed(tables: Tables, digest: Callable[[Column], Column], described: Vault = vault.RUN_HISTORY) -> dict[str, DataFrame]:
    """All tables with every hash, keys and fingerprints alike, made by ``digest`` from the text it was made from before.

    The hubs tell the business keys behind the other tables' hashes.  Keys that shared a hash have the same
    text, so they share one again and double no row.  A hash without a hub row is an error.
    """
    found, link_hubs = {}, described.hubs
    unknown = lambda column: F.raise_error(F.concat(F.lit(f"no hub row for {column} "), F.coalesce(column, F.lit("NULL"))))
    for hub in described.hubs:
        found[hub.name] = tables[hub.name].withColumn(hub.hash, hash_key(*hub.keys, digest=digest))
    for satellite in described.satellites:
        hub = next(h for h in described.hubs if h.hash == satellite.hash)
        keys = tables[hub.name].groupBy(hub.hash).agg(F.min(hash_key(*hub.keys, digest=digest)).alias("__new"))
        new = {satellite.hash: F.coalesce("__new", unknown(hub.hash)), "diff_hsh": hash_key(*satellite.payload, digest=digest)}
        found[satellite.name] = tables[satellite.name].join(keys, hub.hash, "left").withColumns(new)
    for link in described.links:
        named = {c: (hub, inputs) for hub in link_hubs for c, inputs in link.roles_of(hub).items()}
        inner = lambda names: [f"__key_{n}" for n in names]
        lookups = {c: (tables[hub.name], hub.hash, hub.keys, inner(inputs)) for c, (hub, inputs) in named.items()}
        rows = links.lookup_hubs(tables[link.name], lookups)
        known = ~F.greatest(F.lit(False), *(F.col(f"{c.removesuffix('_hsh')}_orphan") for c in named))
        own = next(iter(link.hashes))
        new = {c: F.when(known, hash_key(*inner(inputs), digest=digest)).otherwise(unknown(own)) for c, inputs in link.hashes.items()}
        found[link.name] = rows.withColumns(new)
    return {name: rows.select(*described.by_name[name].columns) for name, rows in found.items()}


def merged(one: Tables, other: Tables, described: Vault = vault.RUN_HISTORY) -> dict[str, DataFrame]:
    """The tables of two vaults in one; the order of the two makes no difference.

    A business key of both keeps the row with the lesser time.  Link rows are all kept.  A satellite key's
    states are put in order of time again, one per instant, and those that change nothing are left out.
    """
    found = {}
    for name, table in described.by_name.items():
        rows = one[name].unionByName(other[name])
        if isinstance(table, Hub):
            keys = [table.hash, *table.keys]
            first = F.min(F.struct("load_dte", *(c for c in table.columns if c not in [*keys, "load_dte"])))
            rows = rows.groupBy(*keys).agg(first.alias("first")).select(*keys, "first.*")
        elif isinstance(table, Satellite):
            states = satellites.one_state_per_time(rows, table.hash, "load_dte", "diff_hsh", [*table.payload, RUN_COLUMN])
            rows = satellites.condense(states, table.hash, "load_dte", "diff_hsh")
        found[name] = rows.select(*table.columns)
    return found


def outdated(tables: Tables, cutoff: dt.datetime, described: Vault = vault.RUN_HISTORY) -> dict[str, DataFrame]:
    """All rows with ``outdated``: whether history from ``cutoff`` on reads the same without them.

    Those are link rows before the cutoff, hub rows that no other link row refers to, with their satellite
    rows, and satellite rows that another state had followed by the cutoff.
    """
    old = F.coalesce(F.col("load_dte") < ntz(cutoff), F.lit(False))
    found = {link.name: tables[link.name].withColumn("outdated", old) for link in described.links}
    for hub in described.hubs:
        columns = [(link, c) for link in described.links for c in link.roles_of(hub)]
        used = [tables[link.name].where(~old).select(F.col(c).alias(hub.hash)) for link, c in columns]
        for more in used[1:]:
            used[0] = used[0].unionByName(more)
        used = used[0].distinct().withColumn("__used", F.lit(True))
        found[hub.name] = tables[hub.name].join(used, hub.hash, "left").withColumn("outdated", F.col("__used").isNull())
        for satellite in (s for s in described.satellites if s.hash == hub.hash):
            rows = tables[satellite.name]
            in_force = rows.where(F.col("load_dte") <= ntz(cutoff)).groupBy(hub.hash).agg(F.max("load_dte").alias("__in_force"))
            followed = F.coalesce(F.col("load_dte") < F.col("__in_force"), F.lit(False))
            rows = rows.join(used, hub.hash, "left").join(in_force, hub.hash, "left")
            found[satellite.name] = rows.withColumn("outdated", F.col("__used").isNull() | followed)
    return {name: rows.select(*described.by_name[name].columns, "outdated") for name, rows in found.items()}


def archive(store: TableStore, archived: TableStore, cutoff: dt.datetime, described: Vault = vault.RUN_HISTORY) -> None:
    """Move outdated rows from a vault to the tables of the same names in another store.

    Rows reach the archive before they leave the vault.  If the move stops in between, running it again
    finds them there and does not add them twice.
    """
    for name in described.names:
        archived.create_if_missing(name, described.schema(name))
    for name, rows in outdated({name: store.read(name) for name in described.names}, cutoff, described).items():
        rows = saved(rows)
        moved = rows.where("outdated").drop("outdated")
        if not moved.isEmpty():
            held = archived.read(name)
            archived.append(name, moved if held.isEmpty() else moved.exceptAll(held))
            store.replace(name, rows.where("not outdated"))
