"""Document fingerprints that stay close when texts do (SimHash), and a search for close ones.

Every distinct word of a text votes on each of 128 bits with its hash, longer words with more weight; a
bit is set if most of the weight is for it.  Texts that share most of their words therefore differ in few
bits.  To find fingerprints that differ in at most `radius` bits, they are cut into eight blocks: however
the differences fall, some choice of blocks is free of them.  For each choice there is a table whose key
puts these blocks in front, and only fingerprints with equal keys are compared.

Everything is built-in functions; a fingerprint is a column of two longs, made without a shuffle.  Defined
results: NULL, empty and blank texts have the fingerprint 0; equal texts have equal fingerprints; repeated
fingerprints are compared once and counted as often as they occur.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditvault.llm.columns import let

SPACE = r"[\x20\x09-\x0D]+"
#: Weight of the longest words; shorter ones have less.
HEAVIEST = 3
BLOCKS = 8
_BLOCK_BITS = 128 // BLOCKS
#: Eight counters, one per byte, are added up at once; so many words at most, or a counter would reach its sign bit.
_TOGETHER = 127 // HEAVIEST
_ONES = 0x0101010101010101


def _shifted(value: Column, bits: Column | int) -> Column:
    return F.call_function("shiftrightunsigned", value, bits if isinstance(bits, Column) else F.lit(bits))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, an array of two longs."""
    words = F.array_distinct(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), ""))
    weight = lambda word: F.least(F.lit(HEAVIEST), F.floor(F.length(word) / 4) + 1).cast("long")
    terms = F.transform(words, lambda w: F.struct(F.xxhash64(w).alias("h0"), F.xxhash64(w, F.lit(1)).alias("h1"), weight(w).alias("weight")))

    def votes(part: Column) -> Column:
        """Weight for each bit; number 8 * half + i counts bits i, 8 + i, 16 + i, ... of that half."""
        count = lambda half, i: F.aggregate(part, F.lit(0).cast("long"), lambda n, t: n + _shifted(t[half], i).bitwiseAND(F.lit(_ONES)) * t["weight"])
        return F.array(*(count(half, i) for half in ("h0", "h1") for i in range(8)))

    def most(terms: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(terms) / _TOGETHER).cast("int")), lambda i: F.slice(terms, i * _TOGETHER + 1, _TOGETHER))
        whole = F.aggregate(terms, F.lit(0).cast("long"), lambda n, t: n + t["weight"])
        return let(F.transform(parts, votes), lambda counts: let(whole, lambda total: F.array(*(half(counts, total, h) for h in (0, 1)))))

    def half(counts: Column, total: Column, h: int) -> Column:
        own = lambda bit: lambda n, c: n + _shifted(F.get(c, bit % 8 + 8 * h), bit - bit % 8).bitwiseAND(F.lit(255))
        ahead = lambda bit: F.aggregate(counts, F.lit(0).cast("long"), own(bit)) * 2 > total
        add = lambda print_, bit: F.when(ahead(bit), print_.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(print_)
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)

    return let(terms, most)


def written(print_: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(F.get(print_, F.lit(h))), 16, "0") for h in (0, 1))))


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(F.get(a, F.lit(0)).bitwiseXOR(F.get(b, F.lit(0)))) + F.bit_count(F.get(a, F.lit(1)).bitwiseXOR(F.get(b, F.lit(1))))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - distance(a, b) / 128


def _block(print_: Column, i: int) -> Column:
    per_half = BLOCKS // 2
    return _shifted(F.get(print_, F.lit(i // per_half)), i % per_half * _BLOCK_BITS).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))


def tables(prints: DataFrame, radius: int) -> DataFrame:
    """Each row of `prints` once for each table, with `blocks` (the table, one bit per block in front) and its `key` there."""
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"the radius must be below {BLOCKS}")
    rows = [
        F.struct(F.lit(sum(1 << i for i in front)).alias("blocks"), F.xxhash64(*(_block(F.col("fingerprint"), i) for i in front)).alias("key"))
        for front in combinations(range(BLOCKS), BLOCKS - radius)
    ]
    return prints.select("*", F.explode(F.array(*rows)).alias("__t")).select(*prints.columns, "__t.*")


def within(queries: DataFrame, stored: DataFrame, radius: int = 6) -> DataFrame:
    """Pairs of distinct fingerprints (`query`, `found`) that differ in at most `radius` bits, with their `distance`.

    Both tables have a column `fingerprint`.  `copies` says how many stored rows have the one found.
    """
    asked = tables(queries.select("fingerprint").distinct(), radius).withColumnRenamed("fingerprint", "query")
    held = tables(stored.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies")), radius).withColumnRenamed("fingerprint", "found")
    a, b = F.col("query"), F.col("found")
    equal = sum((F.when(_block(a, i) == _block(b, i), 1 << i).otherwise(0) for i in range(BLOCKS)), F.lit(0))
    # a pair may meet in several tables; it counts in the one whose blocks are the first that agree
    last = lambda front: (1 << front.bit_length()) - 1
    fronts = [sum(1 << i for i in front) for front in combinations(range(BLOCKS), BLOCKS - radius)]
    up_to = F.create_map(*(F.lit(x) for front in fronts for x in (front, last(front))))
    pairs = asked.join(held.withColumnRenamed("blocks", "__b").withColumnRenamed("key", "__k"),
                       (F.col("blocks") == F.col("__b")) & (F.col("key") == F.col("__k")) & (distance(a, b) <= radius)
                       & (equal.bitwiseAND(up_to[F.col("blocks")]) == F.col("blocks")))
    return pairs.select("query", "found", distance(a, b).alias("distance"), "copies")
