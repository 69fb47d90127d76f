"""Spreading rows over a fixed number of shards with almost equal bytes, equal texts staying together.

Karmarkar-Karp differencing: every item starts as a partial partition that holds it in one part and
nothing in the others; the two partial partitions with the largest spread are merged again and again,
the fullest part of one with the emptiest of the other.  Texts above a small share of the total are items
of their own; the rest are dealt by hash into a fixed number of bundles.  Both numbers are bounded by the
number of shards, not by the data, so the differencing itself is a small step on the driver.

Defined results: a NULL text counts no bytes and stays with the empty texts; a text that outweighs a fair
share fills a shard of its own, as it can't be divided.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from auditvault.session import saved

#: Bundles of light groups, and at most as many heavy groups, per shard.
ITEMS_PER_SHARD = 100
#: Rows numbered together within a shard.
RUN_ROWS = 100_000


def difference(sizes: list[int], parts: int) -> list[int]:
    """The part of each item, by Karmarkar-Karp differencing."""
    empty = [[] for _ in range(parts - 1)]
    heap = [(-size, i, np.array([0] * (parts - 1) + [size], np.float64), [*empty, [i]]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a, own = heapq.heappop(heap)
        _, _, b, other = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(sums, kind="stable")
        members = [x + y if x and y else x or y for x, y in zip(own, reversed(other), strict=True)]
        sums = sums[order]
        heapq.heappush(heap, (sums[0] - sums[-1], i, sums - sums[0], [members[j] for j in order]))
    out = [0] * len(sizes)
    for part, items in enumerate(heap[0][3] if heap else []):
        for i in items:
            out[i] = part
    return out


def shard(rows: DataFrame, group: Column, size: Column, shards: int) -> DataFrame:
    """Add `shard`, equal for equal `group` (a long), and `slot`, which counts a shard's rows from 0."""
    spark = rows.sparkSession
    names = rows.columns
    rows = saved(rows.select("*", group.alias("__group"), size.alias("__size")))
    groups = rows.groupBy("__group").agg(F.sum("__size").alias("__size"))
    total, n_rows = rows.agg(F.coalesce(F.sum("__size"), F.lit(0)), F.count(F.lit(1))).first()
    heavy = groups.where(F.col("__size") * (shards * ITEMS_PER_SHARD) > total)
    light = F.pmod("__group", F.lit(shards * ITEMS_PER_SHARD))
    # at most shards * ITEMS_PER_SHARD rows each, as so many shares make up the whole
    alone = [tuple(r) for r in heavy.collect()]
    known = F.broadcast(spark.createDataFrame([(g,) for g, _ in alone], "__group long").withColumn("__alone", F.lit(True)))
    rows = rows.join(known, "__group", "left").withColumn("__bundle", F.when(F.col("__alone"), F.lit(None)).otherwise(light))
    bundles = [tuple(r) for r in rows.where("__bundle is not null").groupBy("__bundle").agg(F.sum("__size")).collect()]
    parts = difference([s for _, s in alone + bundles], shards)
    plan = [(g, None, p) for (g, _), p in zip(alone, parts, strict=False)]
    plan += [(None, b, p) for (b, _), p in zip(bundles, parts[len(alone) :], strict=True)]
    plan = spark.createDataFrame(plan, "__g long, __b long, shard int")
    item = lambda g, b: F.struct(F.col(b).isNull(), F.coalesce(b, g))
    placed = rows.join(F.broadcast(plan), item("__group", "__bundle") == item("__g", "__b")).select(*names, "shard", "__group", "__size")
    return numbered(placed, names, max(64, n_rows // RUN_ROWS)).select(*names, "shard", "slot")


def numbered(rows: DataFrame, names: list[str], runs: int) -> DataFrame:
    """Number each shard's rows from 0 without gaps: within runs first, then by the rows of the runs before."""
    simple = [c for c in names if not isinstance(rows.schema[c].dataType, (T.MapType, T.VariantType))]
    rows = rows.withColumn("__run", F.pmod(F.xxhash64(*simple), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "__run").agg(F.count(F.lit(1)).alias("__n"))
    starts = starts.select("shard", "__run", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = F.row_number().over(Window.partitionBy("shard", "__run").orderBy(*simple)) - 1
    rows = rows.withColumn("__within", within).join(starts, ["shard", "__run"])
    return rows.withColumn("slot", (F.col("__start") + F.col("__within")).cast("long"))
