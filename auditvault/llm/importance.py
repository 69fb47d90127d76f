"""Drawing the documents that look most like a target corpus, by importance resampling.

A text's features are its runs of one and two words, hashed into a fixed number of buckets.  A bucket
that is commoner in the target than in the corpus adds to a document's weight, a rarer one takes away.
Weights plus random noise of the right kind (Gumbel) are ranked; the highest make up the sample.

Words stand between single spaces before they are scanned, so one pattern for each length finds all
runs where they overlap, without building a list of words.  The corpus is scanned once: its buckets are
written and then both counted and weighed.

Defined results: NULL, empty and wordless texts have no features and weight 0; rows without an id share
one noise value; repeated rows are ranked each by itself; an empty target only favours rare features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditvault.llm import textbytes
from auditvault.llm.ranks import numbered
from auditvault.session import saved

BUCKETS = 10_000
#: Words of a feature, at most.
LONGEST = 2
#: Scale of weights and noise, which are whole numbers.
SCALE = 1000
#: A to Z in lower case; digits, letters and all bytes of other characters stay, the rest separates words.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def run_pattern(words: int):
    """Matches `words` neighbouring words between spaces; the space before them is not part of the match."""
    return regex.compile(rb" \K[^ ]++" + rb" [^ ]++" * (words - 1) + rb"(?= )")


def feature_buckets(text: bytes, patterns: list, buckets: int = BUCKETS) -> list[np.ndarray]:
    """For each pattern, the bucket of every run it finds, overlapping ones included."""
    spaced = b" %s " % b" ".join(text.translate(_PLAIN).split())
    runs = (map(itemgetter(0), pattern.finditer(spaced, overlapped=True)) for pattern in patterns)
    return [(np.fromiter(map(zlib.crc32, found), np.uint32) % buckets).astype(np.int32) for found in runs]


def scanned(docs: DataFrame, text: str = "text", keep: tuple[str, ...] | None = None, buckets: int = BUCKETS) -> DataFrame:
    """`row` (the columns `keep`, or all) with n_words and `buckets`, the bucket of each feature."""
    row = F.struct(*(F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)))
    rows = docs.select(row.alias("row"), F.col(f"`{text}`").alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("n_words", T.LongType()), T.StructField("buckets", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [run_pattern(n) for n in range(1, LONGEST + 1)]
        for batch in batches:
            for part in textbytes.slices(batch):
                data, offsets = textbytes.utf8(part.column("text"))
                found = [feature_buckets(data[a:b].tobytes(), patterns, buckets) for a, b in zip(offsets, offsets[1:], strict=False)]
                ends = np.cumsum([0, *(sum(map(len, runs)) for runs in found)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([x for runs in found for x in runs])))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array([len(runs[0]) for runs in found], pa.int64()), lists], names=schema.names)

    return rows.mapInArrow(run, schema)


def _counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; `buckets` rows at most reach the driver."""
    counts = np.zeros(buckets, np.int64)
    for bucket, n in features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: the logarithm of how much commoner the target has it."""
    s, t, n = corpus.astype(np.float64), target.astype(np.float64), len(corpus)
    return np.floor(SCALE * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def weight(known: np.ndarray):
    """A column function from a text's buckets to the floored mean of their gains, 0 for none."""

    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            offsets = column.offsets.to_numpy()
            sums = np.concatenate([[0], np.cumsum(known[column.values.to_numpy()[: offsets[-1]]])])
            n = np.diff(offsets)
            yield pa.array((sums[offsets[1:]] - sums[offsets[:-1]]) // np.maximum(n, 1), pa.int64())

    return run


def noise(id_column: str | Column, seed: int) -> Column:
    """Gumbel noise drawn from a hash of seed and id, so a document has the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def resampled(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
    id_column: str = "doc_id",
    text: str = "text",
    keep: tuple[str, ...] | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """All documents as `row` with n_features, weight, score and rank; undrawn ones have no rank.

    `percent` of the documents with at least `least_words` words are drawn, best first, ties to the smaller id.
    `keep` names the columns that `row` holds, all by default.
    """
    own = docs.columns if keep is None else keep
    known = saved(scanned(docs, text, tuple(dict.fromkeys([*own, id_column])), buckets))
    gain = gains(_counts(known, buckets), _counts(scanned(target, text, (), buckets), buckets))
    scored = known.select(
        "row",
        F.col(f"row.`{id_column}`").alias("id"),
        (F.col("n_words") >= least_words).alias("eligible"),
        F.size("buckets").cast("long").alias("n_features"),
        weight(gain)("buckets").alias("weight"),
    )
    scored = saved(scored.withColumn("score", (F.col("weight") + noise("id", seed)).cast("long")))
    drawn = scored.where("eligible").count() * percent // 100
    ranked = numbered(scored, F.col("eligible").desc(), F.col("score").desc(), F.col("id").asc())
    row = F.struct(*(F.col(f"row.`{c}`") for c in own)).alias("row")
    return ranked.select(row, "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
