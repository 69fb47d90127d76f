"""Vault tables described as data: which columns of a log make up each hub, link and satellite.

A description says how a table's rows come from a log whose rows have an event time ``load_dte``.
Columns that play one role, such as the names of a project and of a package, are listed as roles of one
table and become one row each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditvault.functions.hashing import hash_key
from auditvault.operators import hubs
from auditvault.schemas import typed

RUN_COLUMN = "invocation_id"


def _by_role(log: DataFrame, roles: Sequence[Sequence[str]], names: Sequence[str]) -> DataFrame:
    """One row per log row and role with columns ``names`` and ``load_dte``."""
    if len(roles) == 1:
        return log.select(*(F.col(c).alias(n) for c, n in zip(roles[0], names, strict=True)), "load_dte")
    return hubs.role_rows(log, roles, names, extra=["load_dte"])


@dataclass(frozen=True)
class Hub:
    """Business keys ``keys`` with their hash; ``roles`` lists the log columns that hold them, by default of the same names.

    ``stamped`` tables name the loading run in ``invocation_id``; the hub of runs has its key there instead.
    """

    name: str
    hash: str
    keys: tuple[str, ...]
    roles: tuple[tuple[str, ...], ...] = ()
    stamped: bool = True

    @property
    def columns(self) -> list[str]:
        return [self.hash, *self.keys, "load_dte", *([RUN_COLUMN] if self.stamped else [])]

    def rows(self, log: DataFrame, run_id: str, apart: Column | None = None) -> DataFrame:
        named = _by_role(log, self.roles or (self.keys,), self.keys)
        return hubs.hub(named, self.keys, self.hash, run_id=run_id if self.stamped else None, apart=apart)


@dataclass(frozen=True)
class Link:
    """One row per log row: ``hashes`` maps hash columns, the link's own first, to what they cover; ``measures`` are kept."""

    name: str
    hashes: Mapping[str, Sequence[str]]
    measures: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [*self.hashes, *self.measures, "load_dte", RUN_COLUMN]

    @property
    def guard(self) -> list[str]:
        """What tells a stored row from a new one."""
        return [next(iter(self.hashes)), "load_dte"]

    def roles_of(self, hub: Hub) -> dict[str, Sequence[str]]:
        """The link's hash columns that refer to a hub, with the log columns that each covers."""
        return {name: inputs for name, inputs in self.hashes.items() if tuple(inputs) in (hub.roles or (hub.keys,))}

    def rows(self, log: DataFrame, run_id: str) -> DataFrame:
        hashes = [hash_key(*inputs).alias(name) for name, inputs in self.hashes.items()]
        return log.select(*hashes, *self.measures, "load_dte", F.lit(run_id).alias(RUN_COLUMN))


@dataclass(frozen=True)
class Satellite:
    """The history of ``payload`` per key; each role is the log's key columns and its payload columns."""

    name: str
    hash: str
    payload: tuple[str, ...]
    roles: tuple[tuple[tuple[str, ...], tuple[str, ...]], ...]

    @property
    def columns(self) -> list[str]:
        return [self.hash, *self.payload, "diff_hsh", "load_dte", RUN_COLUMN]

    def rows(self, log: DataFrame) -> DataFrame:
        """Key hash, payload and fingerprint per log row and role."""
        keys = [f"__key_{i}" for i in range(len(self.roles[0][0]))]
        named = _by_role(log, [[*key, *payload] for key, payload in self.roles], [*keys, *self.payload])
        return named.select(hash_key(*keys).alias(self.hash), *self.payload, hash_key(*self.payload).alias("diff_hsh"), "load_dte")


@dataclass(frozen=True)
class Vault:
    """Tables that are loaded together; late rows of the satellite ``reported`` are listed by each load."""

    hubs: tuple[Hub, ...]
    links: tuple[Link, ...]
    satellites: tuple[Satellite, ...]
    reported: str | None = None
    by_name: dict[str, Hub | Link | Satellite] = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "by_name", {t.name: t for t in (*self.hubs, *self.links, *self.satellites)})

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(self.by_name)

    def schema(self, name: str) -> T.StructType:
        return typed(self.by_name[name].columns)
