"""Packing tokenised documents into training sequences of fixed length, wasting as little as possible.

Pieces are first packed group by group: best fit, longest first.  Sequences that come out nearly full are
done.  The others go on as single items, several groups merged into one, and are packed again, until one
group is left.  A group hands on only as many sequences as its share of the next one, the emptiest first,
so a group is a bounded number of items at every stage; what stays behind is mostly more than half full,
as best fit leaves at most one sequence per group that is not, and could hardly be joined.

Defined results: a NULL or empty document is its end marker alone; repeated documents are packed each on
its own; an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditvault.session import saved

#: Items packed together by one task.
GROUP_ITEMS = 20_000
#: Groups merged into one after each round.
FAN_IN = 16


def pieces(docs: DataFrame, packed_ids: Column, length: int, end_id: int, *keep: str) -> DataFrame:
    """Cut each document's ids, end marker included, into pieces of at most `length`; only the first may be shorter.

    `packed_ids` holds little-endian 32-bit ids.  Adds piece, start, length and the crc32 of the piece's ids.
    """
    end = F.lit(bytearray(end_id.to_bytes(4, "little")))
    ids = F.concat(F.coalesce(packed_ids, F.lit(bytearray())), end)
    cut = docs.select(*keep, ids.alias("__ids")).withColumn("__n", (F.octet_length("__ids") / 4).cast("long"))
    whole = F.ceil(F.col("__n") / length).cast("int")
    rest = F.col("__n") - (whole - 1) * length
    cut = cut.withColumn("__rest", rest).withColumn("piece", F.explode(F.sequence(F.lit(0), whole - 1)))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("__rest") + (F.col("piece") - 1) * length).cast("long")
    size = F.when(F.col("piece") == 0, F.col("__rest")).otherwise(length).cast("long")
    cut = cut.withColumn("start", start).withColumn("length", size)
    own = F.substring(F.col("__ids"), (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return cut.select(*keep, "piece", "start", "length", F.crc32(own).alias("ids_crc32"))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that still takes it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, own, used = capacity, used, used + 1
        bins[item], offsets[item] = own, capacity - room
        left = room - size
        if left:
            with_room[left].append(own)
            rooms |= 1 << left
    return bins, offsets


def pack(items: DataFrame, capacity: int, group_items: int = GROUP_ITEMS, slack: float = 0.002) -> DataFrame:
    """Add sequence_id and offset to rows that have a unique long `item` and a `length` of at most `capacity`.

    A sequence with at most `slack` of its capacity free is done; others are offered to further rounds.
    """
    nearly = math.ceil(capacity * (1 - slack))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "item"], ascending=[False, True])
        bins, offsets = best_fit(group["length"].to_numpy(), capacity)
        # a sequence is named after its first item, so names stay unique across groups and rounds
        first = np.empty(int(bins.max()) + 1, np.int64)
        first[bins[::-1]] = group["item"].to_numpy()[::-1]
        filled = np.bincount(bins, group["length"]).astype(np.int64)
        emptiest = np.argsort(filled, kind="stable")[: max(1, group_items // FAN_IN)]
        goes_on = np.zeros(len(filled), bool)
        goes_on[emptiest] = filled[emptiest] < nearly
        return pd.DataFrame({"item": group["item"], "into": first[bins], "at": offsets, "filled": filled[bins], "goes_on": goes_on[bins]})

    n = items.where(F.col("length") < nearly).count()
    groups = max(1, math.ceil(n / group_items))
    placed = items.select("*", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    waiting = items.where(F.col("length") < nearly).select("item", "length", F.pmod(F.xxhash64("item"), F.lit(groups)).alias("g"))
    while n:
        moved = saved(waiting.groupBy("g").applyInPandas(_with_group(fit), "item long, into long, at long, filled long, goes_on boolean, g long"))
        step = moved.select(F.col("item").alias("sequence_id"), "into", "at")
        placed = placed.join(step, "sequence_id", "left").select(
            *items.columns,
            F.coalesce("into", "sequence_id").alias("sequence_id"),
            (F.col("offset") + F.coalesce("at", F.lit(0))).alias("offset"),
        )
        if groups == 1:
            break
        groups = math.ceil(groups / FAN_IN)
        under = moved.where(F.col("goes_on") & (F.col("item") == F.col("into")))
        waiting = under.select("item", F.col("filled").alias("length"), F.floor(F.col("g") / FAN_IN).alias("g"))
    return placed


def _with_group(fit):
    """Keep the group's number beside what `fit` returns for it."""
    return lambda key, group: fit(group).assign(g=key[0])
