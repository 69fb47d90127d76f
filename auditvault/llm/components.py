"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditvault.session import saved


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the least node they share: the larger neighbours of each node, or the smaller ones and itself."""
    to_smaller = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    near = to_smaller.unionByName(to_smaller.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else to_smaller
    least = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = near.join(least, "u")
    moved = moved.where("v > u") if larger else moved.unionByName(least.select("u", F.col("u").alias("v"), "m"))
    return moved.where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Node and component, the least node reachable, for every node with a link; `links` has long columns a and b.

    Alternating star operations: each round links nodes closer to the least node around, until nothing moves.
    No node's links are gathered in one place.
    """
    links, before = links.where("a <> b").select("a", "b"), None
    while True:
        links = saved(_star(_star(links, larger=True), larger=False))
        now = tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
