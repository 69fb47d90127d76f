"""Near-duplicate texts by ProbMinHash signatures, banding and exact verification.

A text is the set of its runs of five words, weighted by how often they occur (damped by a logarithm).
Every weighted run sends arrivals of a Poisson process to the registers of a signature; each register
keeps the earliest, and a run stops once its arrivals come later than all of them.  Two signatures then agree in a
register with a probability equal to the probability Jaccard similarity.  A second signature gives all runs
equal weights, so that it follows the similarity that decides links, also where one text repeats a line often;
the two are the same for texts that repeat no run.  Texts that agree in a whole band of either become candidates, and a pair is linked if its sets of runs have a Jaccard similarity of at least 0.8.

Defined results: texts of fewer than five words are one run; equal texts always belong together, also
empty ones; a NULL text belongs to no group but its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditvault.llm import textbytes
from auditvault.llm.components import components
from auditvault.session import saved

WORDS = 5
SIMILAR = 0.8
BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS
#: Up to this size all members of a bucket are compared with each other, beyond it first with its representatives.
SMALL_BUCKET = 12
#: Signatures with equal weights of similar texts agree in 100 of 125 registers on average, and in fewer than this about once in 200,000 pairs.
LIKELY = 80
#: About how many texts, and bytes of their sets, are compared with as many others at a time.
BLOCK, BLOCK_BYTES = 256, 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct run of words, in order of text and hash."""
    start, stop, text = textbytes.words(data, offsets)
    if not len(start):
        return text, np.empty(0, np.uint64), text
    word = textbytes.span_hash(textbytes.prefix_hash(data), start, stop)
    first = np.searchsorted(text, text)  # of each word, the first word of its text
    last = np.searchsorted(text, text, side="right")
    at = np.flatnonzero((np.arange(len(word)) + WORDS <= last) | ((first == np.arange(len(word))) & (last - first < WORDS)))
    runs = np.zeros(len(at), np.uint64)
    for i in range(WORDS):
        inside = at + i < last[at]
        runs = (runs + np.where(inside, word[np.minimum(at + i, len(word) - 1)], np.uint64(i))) * _STEP
    runs, text = textbytes.mix(runs), text[at]
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    new = np.flatnonzero(new)
    return text[new], runs[new], np.diff(np.append(new, len(runs)))


def signatures(text: np.ndarray, runs: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """An n x REGISTERS table of 32-bit values; rows of texts without runs are meaningless."""
    earliest = np.full(n * REGISTERS, np.inf)
    holder = np.zeros(n * REGISTERS, np.uint64)
    per_text = np.bincount(text, minlength=n)
    # texts of few runs need many arrivals of each to reach every register
    burst = np.maximum(1, 4 * REGISTERS // np.maximum(per_text, 1))[text]
    now, done = np.zeros(len(runs)), np.zeros(len(runs), np.int64)
    active = np.arange(len(runs))
    while len(active):
        b = burst[active]
        own = np.repeat(active, b)
        nth = np.arange(len(own)) - np.repeat(np.cumsum(b) - b, b) + done[own]
        seed = textbytes.mix(runs[own] + (nth.astype(np.uint64) + np.uint64(1)) * _STEP)
        wait = -np.log(((seed >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / weights[own]
        total = np.cumsum(wait)
        ends = np.cumsum(b) - 1
        arrival = total - np.repeat(total[ends - b + 1] - wait[ends - b + 1] - now[active], b)
        slot = text[own] * REGISTERS + (textbytes.mix(seed + _STEP) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, slot, arrival)
        won = arrival == earliest[slot]
        holder[slot[won]] = runs[own[won]]
        now[active], done[active] = arrival[ends], done[active] + b
        latest = earliest.reshape(n, REGISTERS).max(axis=1)
        active = active[now[active] < latest[text[active]]]
    return (holder.reshape(n, REGISTERS) >> np.uint64(32)).astype("<u4")


@F.arrow_udf(T.BinaryType())
def signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A text's signature with equal weights, then the weighted one if some run repeats, packed; NULL without words."""
    for column in batches:
        out = []
        for rows in textbytes.slices(pa.record_batch([column], ["text"])):
            text, runs, counts = shingles(*textbytes.utf8(rows.column(0)))
            found = signatures(text, runs, np.ones(len(runs)), rows.num_rows)
            has = np.bincount(text, minlength=rows.num_rows) > 0
            repeats = np.bincount(text, counts > 1, rows.num_rows) > 0
            own = repeats[text]
            weighted = signatures((np.cumsum(repeats) - 1)[text[own]], runs[own], 1 + np.log(counts[own]), int(repeats.sum())) if own.any() else []
            more = iter(weighted)
            out += [s.tobytes() + (next(more).tobytes() if w else b"") if h else None for s, h, w in zip(found, has.tolist(), repeats.tolist(), strict=True)]
        yield pa.array(out, pa.binary())


@F.arrow_udf(T.BinaryType())
def run_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The sorted hashes of a text's distinct runs of words, packed."""
    for column in batches:
        out = []
        for rows in textbytes.slices(pa.record_batch([column], ["text"])):
            text, runs, _ = shingles(*textbytes.utf8(rows.column(0)))
            cuts = np.searchsorted(text, np.arange(rows.num_rows + 1))
            out += [runs[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
        yield pa.array(out, pa.binary())


def similarity(x: np.ndarray, y: np.ndarray) -> float:
    """Exact Jaccard similarity of two sorted sets."""
    both = np.concatenate([x, y])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(both) - shared)


@F.arrow_udf(T.BooleanType())
def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Whether two packed sets are similar enough for a link."""
    for a, b in batches:
        sets = lambda column: (np.frombuffer(x.as_buffer(), np.uint64) for x in column)
        yield pa.array([similarity(x, y) >= SIMILAR for x, y in zip(sets(a), sets(b), strict=True)], pa.bool_())


def buckets(classes: DataFrame) -> DataFrame:
    """Every class that shares a band with another, once per such band, with the bucket's size and three representatives."""
    part = lambda i: F.substring("signature", i * ROWS * 4 + 1, ROWS * 4)
    band = lambda i: F.struct(F.lit(i % BANDS).alias("band"), F.xxhash64(F.lit(i % BANDS), part(i)).alias("bucket"))
    bands = lambda start: F.array(*(band(i) for i in range(start, start + BANDS)))
    both = F.when(F.octet_length("signature") > REGISTERS * 4, F.array_union(bands(0), bands(BANDS))).otherwise(bands(0))
    members = classes.where("signature is not null").select("class", F.explode(both).alias("at")).select("class", "at.*")
    pick = lambda i: F.min(F.struct(F.xxhash64("class", "bucket", F.lit(i)), "class"))["class"]
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), *(pick(i).alias(f"pick{i}") for i in range(3))).where("n > 1")
    return members.join(shared, "bucket")


def _pairs(found: DataFrame) -> DataFrame:
    return found.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def candidates(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes that share a band: all pairs of small buckets, links to representatives in large ones."""
    large = members.where(F.col("n") > SMALL_BUCKET).select(F.col("class").alias("a"), F.explode(F.array("pick0", "pick1", "pick2")).alias("b"))
    small = members.where(F.col("n") <= SMALL_BUCKET).groupBy("bucket").agg(F.collect_list("class").alias("all"))
    small = small.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b"))
    return _pairs(large.unionByName(small))


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])))
def block_links(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Links between two blocks of (class, component, signature, runs) that join different components.

    Only pairs that agree in LIKELY registers with equal weights are compared exactly, and not again once they share such a band.
    """
    for bands, left, right in batches:
        out = []
        for band, x, y in zip(bands.to_pylist(), left, right, strict=True):
            (i, c, s, r), (j, d, t, q) = ([v.values.field(n) for n in ("class", "component", "signature", "runs")] for v in (x, y))
            s, t = (np.frombuffer(b"".join(v.to_pylist()), "<u4").reshape(-1, REGISTERS) for v in (s, t))
            i, c, j, d = (v.to_numpy() for v in (i, c, j, d))
            r, q = ([np.frombuffer(v.as_buffer(), np.uint64) for v in sets] for sets in (r, q))
            links = []
            for k in range(len(i)):
                same = s[k] == t
                shared = same.reshape(-1, BANDS, ROWS).all(axis=2)
                likely = (c[k] != d) & (same.sum(axis=1) >= LIKELY) & ~shared[:, :band].any(axis=1)
                links += [{"a": int(i[k]), "b": int(j[m])} for m in np.flatnonzero(likely) if similarity(r[k], q[m]) >= SIMILAR]
            out.append(links)
        yield pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def left_over(classes: DataFrame, members: DataFrame, sets: DataFrame, found: DataFrame) -> DataFrame:
    """Links (a, b) within large buckets between components that the representatives did not join.

    Most members of a large bucket are in one component by now.  The others are compared with all members, block by
    block, and only links become rows.
    """
    large = members.where(F.col("n") > SMALL_BUCKET).select("bucket", "band", "class", "pick0")
    large = large.join(found.select(F.col("node").alias("class"), "component"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    large = saved(large.join(sets.select("class", F.octet_length("runs").alias("size")), "class"))
    inner = F.max(F.when(F.col("class") == F.col("pick0"), F.col("component"))).alias("inner")
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_BYTES)).alias("parts")
    mixed = large.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), inner, parts).where("low < high")
    large = large.select("bucket", "band", "class", "component").join(mixed.select("bucket", "inner", "parts"), "bucket")
    part = F.pmod(F.xxhash64("class", F.lit("part")), "parts").alias("part")
    whole = classes.select("class", F.substring("signature", 1, REGISTERS * 4).alias("signature")).join(sets, "class")
    blocks = lambda rows, name: (
        rows.join(whole, "class").groupBy("bucket", "band", part)
        .agg(F.collect_list(F.struct("class", "component", "signature", "runs")).alias(name)).drop("part")
    )
    near = blocks(large.where("component <> inner"), "outer").join(blocks(large, "all"), ["bucket", "band"])
    return near.select(F.explode(block_links("band", "outer", "all")).alias("link")).select("link.*")


def groups(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """Key and group of every distinct text: `text_key` (its md5), `first` (least id with it) and `group` (least id of its group)."""
    docs = docs.where(F.col(text).isNotNull()).select(F.md5(F.col(text).cast("binary")).alias("text_key"), F.col(text).alias("text"), F.col(order).alias("id"))
    classes = docs.select("text_key", "id", signature("text").alias("signature")).groupBy("text_key").agg(F.min("id").alias("first"), F.first("signature").alias("signature"))
    classes = saved(classes.withColumn("class", F.monotonically_increasing_id()))
    members = saved(buckets(classes))
    wanted = classes.select("class", "text_key", F.col("first").alias("id")).join(members.select("class").distinct(), "class")
    # one text per class: that of its least id
    sets = saved(docs.join(wanted, ["text_key", "id"]).dropDuplicates(["class"]).select("class", run_set("text").alias("runs")))
    side = lambda c: sets.select(F.col("class").alias(c), F.col("runs").alias(f"runs_{c}"))
    pairs = candidates(members).join(side("a"), "a").join(side("b"), "b")
    found = components(saved(pairs.where(similar("runs_a", "runs_b")).select("a", "b")))
    more = saved(left_over(classes, members, sets, found))
    if not more.isEmpty():
        found = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    placed = classes.select("text_key", "first", "class").join(found.withColumnRenamed("node", "class"), "class", "left")
    placed = placed.withColumn("component", F.coalesce("component", "class"))
    least = placed.groupBy("component").agg(F.min("first").alias("group"))
    return placed.join(least, "component").select("text_key", "first", "group")


def grouped(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """All rows with `text_key`, `group_id` (the least id of the group of near duplicates) and `kept` (that row stays)."""
    found = saved(groups(docs, text, order)).select("text_key", F.col("group").alias("group_id"))
    docs = docs.withColumn("text_key", F.md5(F.col(text).cast("binary"))).join(found, "text_key", "left")
    docs = docs.withColumn("group_id", F.when(F.col(text).isNull(), F.col(order)).otherwise(F.col("group_id")))
    return docs.withColumn("kept", F.col("group_id").eqNullSafe(F.col(order)))


def deduplicated(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """One row of each group of near duplicates, with the columns of `docs`; a repeated row stays once."""
    rest = F.struct(*(c for c in docs.columns if c not in (text, order)), F.lit(0).alias("__")).alias("__rest")
    kept = grouped(docs.select(F.col(order).alias("id"), F.col(text).alias("text"), rest), "text", "id").where("kept")
    kept = kept.dropDuplicates(["text_key", "id"])
    return kept.select(*(F.col({order: "id", text: "text"}.get(c, f"__rest.`{c}`")).alias(c) for c in docs.columns))
