"""Near-duplicate vectors by a pivot-permutation index.

Reference points (pivots) are vectors of the table itself, chosen so far apart that no vector could be
linked to two of them; so a dense group has few pivots, and its members share them.  Each vector is described by the pivots nearest
to it, in order, and stands in the inverted list of each of them.  Two vectors are compared if they share
enough of these pivots, within the list of the least one they share, and linked if their cosine, in double
precision, reaches the threshold.  Long lists are cut into blocks, and blocks are compared two by two as
matrix products, so no task holds a whole list.  Equal vectors are compared once and counted as often as
they occur.

Defined results: vectors that are NULL, zero, or hold NULL or non-finite components link with nothing, nor
do vectors of other lengths with each other; repeated rows count as copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditvault.llm.components import components
from auditvault.session import saved

#: Each vector is described by this many pivots; a pair must share `SHARED` of them to be compared.
NEAREST, SHARED = 8, 2
#: Pivots grow with the table between these bounds, so that lists keep about `LIST` vectors.
FEWEST, MOST, LIST = 64, 8192, 400
#: Vectors of one list compared at a time.
BLOCK = 512
#: Lists of many such blocks are dealt out in larger ones, as every block travels once for each other block of its list.
FEW_BLOCKS, LARGE_BLOCK = 8, 4096


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one per row."""
    rows = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def thinned(found: np.ndarray, most: int, threshold: float) -> np.ndarray:
    """Up to `most` of these unit vectors, in order, no two of which are within twice the angle of a link."""
    apart = 2 * threshold**2 - 1 if threshold > 0 else -1.0
    kept = found[:0]
    for start in range(0, len(found), BLOCK):
        part = found[start : start + BLOCK]
        part = part[(part @ kept.T < apart).all(axis=1)]
        close, free, own = part @ part.T >= apart, np.ones(len(part), bool), []
        for i in range(len(part)):
            if free[i]:
                own.append(i)
                free &= ~close[i]
        kept = np.concatenate([kept, part[own]])[:most]
        if len(kept) == most:
            break
    return kept


def describe(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add `near`, the numbers of the nearest pivots, nearest first."""
    known = vectors.sparkSession.sparkContext.broadcast(pivots)  # at most MOST pivots
    schema = vectors.withColumn("near", F.array(F.lit(0))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                close = _matrix(part.column("v")) @ known.value.T
                k = min(NEAREST, close.shape[1])
                near = np.argpartition(-close, k - 1, axis=1)[:, :k]
                near = np.take_along_axis(near, np.argsort(-np.take_along_axis(close, near, 1), axis=1), 1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(near), pa.list_(pa.int32()))], names=[*part.schema.names, "near"])

    return vectors.mapInArrow(run, schema)


def _linked_pairs(a: np.ndarray, b: np.ndarray, near: list[np.ndarray], pivot: int, threshold: float, x: int, y: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of a tile that share enough pivots, `pivot` being the least of them."""
    i, j = np.nonzero(a[x : x + BLOCK] @ b[y : y + BLOCK].T >= threshold)
    i, j = i + x, j + y
    mine, other = near[0].T[:, i], near[1].T[:, j]
    shared, least = np.zeros(len(i), np.int8), np.full(len(i), -1)
    for row in mine[::-1]:
        both = (other == row).any(axis=0)
        shared += both
        least = np.where(both, row, least)
    good = (shared >= min(SHARED, len(mine))) & (least == pivot)
    return i[good].astype(np.int32), j[good].astype(np.int32)


def compare(group: pd.DataFrame, pivot: int, threshold: float) -> pd.DataFrame:
    """Links within a block or between two: per vector, its links counted with copies, and the least vector it hangs on to."""
    left, right = group[group.side != 1].reset_index(drop=True), group[group.side != 0].reset_index(drop=True)
    a, b = (_matrix(pa.array(x.v)) if len(x) else np.empty((0, 1)) for x in (left, right))
    if not len(a) or not len(b):
        return pd.DataFrame({"id": [], "links": [], "root": []})
    near = [np.sort(np.stack(x.near.to_numpy()), axis=1) for x in (left, right)]
    within = (group.side == 2).all()
    tiles = [
        _linked_pairs(a, b, near, pivot, threshold, x, y) for x in range(0, len(a), BLOCK) for y in range(x if within else 0, len(b), BLOCK)
    ]
    i, j = (np.concatenate(side) for side in zip(*tiles, strict=True))
    if within:
        i, j = i[i < j], j[i < j]
    ids, copies = (np.concatenate([left[c].to_numpy(), right[c].to_numpy()]) for c in ("id", "copies"))
    names, place = np.unique(ids, return_inverse=True)
    x, y = place[i], place[len(left) + j]
    number = np.zeros(len(names), np.int64)
    number[place] = copies
    links = np.bincount(x, number[y], len(names)) + np.bincount(y, number[x], len(names))
    root = np.arange(len(names))
    while True:
        before = root.copy()
        np.minimum.at(root, x, root[y])
        np.minimum.at(root, y, root[x])
        if (root == before).all():
            break
    linked = links > 0
    return pd.DataFrame({"id": names[linked], "links": links[linked].astype(np.int64), "root": names[root[linked]]})


def linked(vectors: DataFrame, threshold: float = 0.95, vector: str = "embedding", id_column: str = "vec_id") -> DataFrame:
    """All rows with n_links, component_id (the least id reachable) and kept."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    valid = F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_column).alias("id"), F.when(valid, F.col(vector)).alias("v"))
    found = rows.where("v is not null").groupBy("v").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"))
    distinct = saved(found.withColumn("id", F.monotonically_increasing_id()))
    parts = []
    for (size,) in distinct.select(F.size("v")).distinct().collect():
        same = distinct.where(F.size("v") == size)
        most = int(np.clip(same.count() * NEAREST // LIST, FEWEST, MOST))
        found = same.orderBy(F.xxhash64("v"), "id").select("v").limit(2 * most).toArrow()  # dense groups lose most of theirs
        pivots = thinned(_matrix(found.column("v").combine_chunks()), most, threshold)
        parts.append(saved(_links(same, pivots, threshold)))
    links = parts[0] if parts else distinct.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("root"))
    for part in parts[1:]:
        links = links.unionByName(part)
    groups = components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    placed = distinct.join(counts, "id", "left").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = placed.join(least, "component").select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.join(placed, "v", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("v").isNull(), F.col("id")).otherwise(F.col("component_id")).cast("long").alias("component_id"),
    )
    return out.withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def _links(vectors: DataFrame, pivots: np.ndarray, threshold: float) -> DataFrame:
    """Rows of id, links and root from every pair of blocks of every pivot's list."""
    # the least pivot that a pair shares is never among the last SHARED - 1 of either vector
    listed = F.slice(F.sort_array("near"), 1, max(1, min(NEAREST, len(pivots)) - SHARED + 1))
    lists = saved(describe(vectors.select("id", "copies", "v"), pivots)).withColumn("pivot", F.explode(listed))
    n = F.count(F.lit(1))
    size = F.greatest(F.least(F.ceil(n / BLOCK), F.lit(FEW_BLOCKS)), F.ceil(n / LARGE_BLOCK))
    blocks = lists.groupBy("pivot").agg(size.cast("int").alias("blocks"))
    lists = lists.join(F.broadcast(blocks), "pivot")  # one row per pivot
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    lists = lists.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    lists = lists.select("id", "copies", "v", "near", "pivot", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), side.alias("side"))

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return compare(group, int(key[0]), threshold)

    return lists.groupBy("pivot", "x", "y").applyInPandas(run, "id long, links long, root long")
