"""Importance resampling, clustering and fingerprints against plain Python, on rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditvault.llm import centroids, fingerprints, importance
from auditvault.llm.ranks import numbered

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeéß9Z") for _ in range(rng.randint(1, 7))) for _ in range(n)]


def lower_words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def features(text: str | None) -> list[int]:
    found = lower_words(text)
    return [zlib.crc32(" ".join(found[i : i + n]).encode()) % 10_000 for n in (1, 2) for i in range(len(found) - n + 1)]


def test_importance_sample_matches_plain_python(spark):
    rng, common = random.Random(1), words(0, 60)
    texts = ["".join(rng.choice(common) + rng.choice([" ", "  ", "-", "\n", "_", "\x7f"]) for _ in range(rng.randint(0, 90))) for _ in range(120)]
    texts += [None, "", " .. ", "É É Éa", texts[5], texts[5]]
    target = [" ".join(rng.choice(common[:20]) for _ in range(40)) for _ in range(10)] + [None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, weight string")
    found = importance.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()

    s, t = (Counter(b for text in side for b in features(text)) for side in (texts, target))
    S, T = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in s}
    expected = {}
    for i, text in enumerate(texts):
        own = features(text)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        expected[i] = (len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    assert {r.row.doc_id: (r.n_features, r.weight, r.score) for r in found} == expected
    assert {r.row.doc_id: r.row.weight for r in found} == dict.fromkeys(range(len(texts)), "x")
    able = sorted((-expected[i][2], i) for i, text in enumerate(texts) if len(lower_words(text)) >= 20)
    drawn = {i: rank for rank, (_, i) in enumerate(able[: len(able) * 25 // 100], 1)}
    assert {r.row.doc_id: r["rank"] for r in found if r["rank"]} == drawn


def test_importance_sample_of_nothing_is_empty(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resampled(none, none).count() == 0


def test_rows_are_numbered_without_gaps(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 1000).alias("a"), "id").repartition(7)
    found = numbered(rows, F.col("a").desc(), "id").orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, 5001))
    assert [(-r.a, r.id) for r in found] == sorted((-r.a, r.id) for r in found)


def plain_clusters(vectors: dict[int, list[float]], clusters: int, rounds: int) -> dict[int, tuple[int, int]]:
    own = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    chosen = sorted(own, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centres = [own[i] for i in chosen]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        members = {}
        for v in own.values():
            members.setdefault(near(v)[1], []).append(v)
        centres = [[sum(x) // len(members[k]) for x in zip(*members[k], strict=True)] if k in members else c for k, c in enumerate(centres)]
    return {i: near(v)[::-1] for i, v in own.items()}


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_clusters_match_plain_python(spark, spread):
    rng = np.random.default_rng(3)
    middle = rng.normal(size=(6, 8))
    vectors = {i: (middle[i % 6] + rng.normal(size=8) * spread).tolist() for i in range(400)}
    vectors |= {i: vectors[0] for i in range(400, 450)} | {450: [0.0] * 8, 451: [1e5] * 8}
    odd = {500: None, 501: [1.0] * 7, 502: [float("nan")] * 8, 503: [1.0] * 7 + [None], 504: [float("inf")] * 8, 505: [1e9] * 8}
    rows = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<double>").repartition(5)
    placed, found = centroids.clustered(rows, clusters=10, rounds=3, width=8)
    assert {r.id: (r.cluster, r.distance) for r in placed.collect()} == plain_clusters(vectors, 10, 3)
    assert found.count() == 10


def test_most_centroids_are_ruled_out_by_their_short_form():
    rng = np.random.default_rng(5)
    # a few directions hold most of the spread
    vectors = (rng.normal(size=(2000, 64)) * np.r_[np.full(6, 300.0), np.full(58, 10.0)]).astype(np.int64)
    _, basis = np.linalg.eigh(np.cov(vectors.T))
    axes = centroids.Axes(vectors.mean(axis=0), basis[:, ::-1][:, : centroids.LEADING])
    best, distance, compared = centroids.nearest(vectors, *axes.short(vectors), vectors[:50], axes)
    exact = ((vectors[:, None] - vectors[:50]) ** 2).sum(axis=2)
    assert (best == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert compared < 2000 * 50 / 10


def test_clusters_of_nothing_are_empty(spark):
    placed, found = centroids.clustered(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert placed.count() == found.count() == 0


def test_fingerprints_are_majority_votes_of_word_hashes(spark):
    texts = [" ".join(words(9, 700)), "\n a  bb\tccccc  a", "word", "", " ", None]
    own = F.col("text")
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", fingerprints.fingerprint(own).alias("f")).collect()
    every = spark.createDataFrame([(w,) for t in texts for w in set((t or "").split())], "w string")
    hashes = {r.w: (r.a, r.b) for r in every.selectExpr("w", "xxhash64(w) a", "xxhash64(w, 1) b").collect()}
    for r in rows:
        votes = [0] * 128
        for w in set((r.text or "").split()):
            for i in range(128):
                votes[i] += min(3, 1 + len(w) // 4) * (1 if hashes[w][i // 64] >> i % 64 & 1 else -1)
        assert [f % 2**64 for f in r.f] == [sum((votes[h + i] > 0) << i for i in range(64)) for h in (0, 64)]


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_all_close_fingerprints_are_found(spark, radius):
    rng = random.Random(radius)
    whole = [rng.getrandbits(128) for _ in range(40)]
    for base in whole[:20]:
        whole += [base ^ sum(1 << b for b in rng.sample(range(128), rng.randint(0, 9))) for _ in range(8)]
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    rows = spark.createDataFrame([([signed(x % 2**64), signed(x >> 64)],) for x in whole], "fingerprint array<long>")
    found = fingerprints.within(rows, rows, radius).collect()
    of = lambda f: f[0] % 2**64 + (f[1] % 2**64 << 64)
    copies = Counter(whole)
    expected = {(a, b): ((a ^ b).bit_count(), copies[b]) for a in copies for b in copies if (a ^ b).bit_count() <= radius}
    assert len(found) == len(expected)
    assert {(of(r.query), of(r.found)): (r.distance, r.copies) for r in found} == expected


def test_similar_texts_have_similar_fingerprints(spark):
    texts = [(words(i, 200), words(1000 + i, 200)) for i in range(30)]
    rows = spark.createDataFrame([(" ".join(a), " ".join(a[:150] + b[:50]), " ".join(b)) for a, b in texts], "a string, edited string, other string")
    own, edited, other = (fingerprints.fingerprint(F.col(c)) for c in ("a", "edited", "other"))
    for r in rows.select(fingerprints.likeness(own, edited).alias("near"), fingerprints.likeness(own, other).alias("far")).collect():
        assert r.near > 0.65 > r.far
