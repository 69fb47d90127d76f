"""A quality classifier on averaged vectors of words, neighbouring words and subwords.

Every word, every two or three neighbouring words and every run of three to five bytes within a word have a
learned vector, found by hash.  A
document is the mean of its vectors; a softmax over two classes reads its quality from that.  Training is
plain stochastic gradient descent on a bounded number of labelled documents.  As the output layer is
linear, a trained model is one number per hash bucket, so scoring a document is a mean of looked-up
numbers, whatever its length.

Defined results: NULL and empty texts get the share of good documents seen in training; without labels,
or with one class alone, so does every text (one half without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditvault.llm import textbytes

BUCKETS = 1 << 18
RUNS = (3, 4, 5)
#: Neighbouring words that also count as features, so that a text that repeats an ordinary word differs from one that uses it.
NEIGHBOURS = (2, 3)
DIMENSIONS = 8
#: Labelled documents that training uses at most; more change the model little.
TRAINING_DOCUMENTS = 4_000


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words, of neighbouring words, then of the runs of each length, each with the number of the text they are in."""
    start, stop, text = textbytes.words(data, offsets)
    prefix = textbytes.prefix_hash(data)
    bucket = lambda a, b, n: ((textbytes.span_hash(prefix, a, b) + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int32)
    yield bucket(start, stop, 0), text
    word = textbytes.span_hash(prefix, start, stop)
    for n in NEIGHBOURS:
        at = np.flatnonzero(text[n - 1 :] == text[: max(0, len(text) - n + 1)])
        joined = np.full(len(at), n, np.uint64)
        for i in range(n):
            joined = textbytes.mix(joined + word[at + i])
        yield (joined % np.uint64(BUCKETS)).astype(np.int32), text[at]
        # a word that follows itself counts whatever the word, as most repeated words are unknown from training
        at = at[np.all([word[at] == word[at + i] for i in range(1, n)], axis=0)]
        yield np.full(len(at), n, np.int32), text[at]
    for n in RUNS:
        count = np.maximum(stop - start - n + 1, 0)
        word = np.repeat(np.arange(len(start)), count)
        at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + start[word]
        yield bucket(at, at + n, n * 7919), text[word]


@dataclass
class Model:
    """`weights` holds each bucket's part in the log odds of being good; `prior` is the share of good documents."""

    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n = len(offsets) - 1
        total, count = np.zeros(n), np.zeros(n)
        for buckets, text in features(data, offsets):
            total += np.bincount(text, self.weights[buckets], n)
            count += np.bincount(text, minlength=n)
        odds = total / np.maximum(count, 1) + self.bias
        return np.where(count > 0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))), self.prior)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 8, rate: float = 0.5, seed: int = 7) -> Model:
    """Learn from (distinct buckets, their counts, label 0 or 1) per document."""
    labels = np.array([label for *_, label in examples])
    prior = float(labels.mean()) if len(labels) else 0.5
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(BUCKETS), 30.0 * (2 * prior - 1), prior)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((2, DIMENSIONS))
    bias = np.log([1 - prior, prior])
    examples = [(b, c / c.sum(), y) for b, c, y in examples if len(b)]
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            buckets, share, label = examples[i]
            step = rate * (1 - done / steps)
            own = vectors[buckets]
            mean = share @ own
            odds = output @ mean + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[label] -= 1
            back = error @ output
            output -= step * np.outer(error, mean)
            # each vector moves in proportion to its share, scaled so that common ones move by a full step
            vectors[buckets] = own - step * np.outer(share / share.max(), back)
            bias -= 0.1 * step * error
            done += 1
    return Model(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]), prior)


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the model learned from all rows of the partition."""
    found = []
    for batch in batches:
        for i in range(batch.num_rows):
            every = np.concatenate([b for b, _ in features(*textbytes.utf8(batch.column("text").slice(i, 1)))])
            buckets, counts = np.unique(every, return_counts=True)
            found.append((buckets, counts.astype(np.int32), batch.column("label")[i].as_py()))
    model = train(sorted(found, key=lambda e: (e[2], len(e[0]), e[0].tobytes())))
    yield pa.RecordBatch.from_pydict({"weights": [model.weights.astype("<f4").tobytes()], "bias": [model.bias], "prior": [model.prior]})


def fit(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Train in one task on rows of text and label (0 or 1), of which at most `most` are used."""
    rows = labelled.select("text", F.col("label").cast("int")).where("label is not null").limit(most).coalesce(1)
    found = rows.mapInArrow(_trained, "weights binary, bias double, prior double").first()
    if found is None:
        return train([])
    return Model(np.frombuffer(found.weights, "<f4").astype(np.float64), found.bias, found.prior)


def scorer(spark: SparkSession, model: Model):
    """A column function from a text to its probability of being good."""
    known = spark.sparkContext.broadcast(model)  # one number per bucket

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [known.value.scores(*textbytes.utf8(rows.column(0))) for rows in textbytes.slices(pa.record_batch([column], ["text"]))]
            yield pa.array(np.concatenate(parts) if parts else np.empty(0))

    return score


def held_out(id_column: str) -> Column:
    """True for the third of the ids that is kept from training."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = TRAINING_DOCUMENTS) -> Model:
    """Train on documents whose labels are not held out, chosen by a hash of their ids."""
    known = labels.where(~held_out("doc_id") & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return fit(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), most)
