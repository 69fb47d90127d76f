"""The text operators against plain Python, on small rows made up for the tests (credentials included)."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditvault.llm import archives, bpe, classifier, near_text, near_vectors, packing, quality_rules, repeats, secrets, sharding

SCHEMA = "doc_id long, text string, kept string"


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeginorstuéß") for _ in range(rng.randint(2, 9))) for _ in range(words))


BASE, PASSAGE = prose(1), prose(2, 50)
NEAR = BASE.rsplit(" ", 1)[0] + " changed"
# null and repeated rows, empty, blank and long texts, copies, and a column named like one of the results
ROWS = [
    (1, BASE, "a"), (2, BASE, "b"), (3, NEAR, None), (4, None, "d"), (5, "", "e"), (6, " \n\t", "f"), (7, f"{prose(3)} {PASSAGE} {prose(4)}", "g"),
    (8, f"{prose(5)}\n{PASSAGE}\n{prose(6)}", "h"), (None, prose(7), "i"), (10, prose(8, 3000), "j"), (10, prose(8, 3000), "j"), (11, "short text", "k"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_texts_keep_one_row_of_each_group(docs, empty):
    kept = near_text.deduplicated(docs).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 1, 4, 5, 6, 7, 8, 10, 11]
    assert next(r.kept for r in kept if r.doc_id == 1) == "a"
    assert near_text.deduplicated(empty).count() == 0


def test_large_groups_of_near_texts_match_brute_force(spark):
    rng, words = random.Random(9), prose(20, 150).split()
    texts = [" ".join(f"new{rng.random()}" if rng.random() < share else w for w in words) for share in [0.01, 0.02, 0.03, 0.04] * 30]
    runs = [{tuple(t.split()[i : i + 5]) for i in range(146)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(runs):
        for j, b in enumerate(runs[:i]):
            if len(a & b) >= 0.8 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 3 < len(set(group)) < 100
    found = near_text.grouped(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.group_id for r in sorted(found, key=lambda r: r.doc_id)] == group


def test_near_texts_are_found_where_one_repeats_a_line_often(spark):
    texts = [prose(1000 + i, 104) for i in range(120)]
    line = lambda i: " " + " ".join(f"new{i}x{k}" for k in range(12))
    rows = [(2 * i, t) for i, t in enumerate(texts)] + [(2 * i + 1, t + line(i) * 50) for i, t in enumerate(texts)]
    found = near_text.grouped(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.group_id == r.doc_id // 2 * 2 for r in found)


def bytes_in_repeats(texts: list[bytes]) -> list[tuple[int, int]]:
    starts = [t[i : i + repeats.LENGTH] for t in texts for i in range(len(t) - repeats.LENGTH + 1)]
    seen, often = set(), set()
    for s in starts:
        (often if s in seen else seen).add(s)
    expected = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - repeats.LENGTH + 1):
            if t[i : i + repeats.LENGTH] in often:
                gone[i : i + repeats.LENGTH] = True
        expected.append((len(t), int(gone.sum())))
    return expected


def test_repeats_match_brute_force(docs, empty):
    found = repeats.without_repeats(docs).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in found) == sorted(bytes_in_repeats([(t or "").encode() for _, t, _ in ROWS]))
    assert PASSAGE[5:-5] not in next(r.left for r in found if r.row.doc_id == 7)
    assert repeats.without_repeats(empty).count() == 0


@pytest.mark.parametrize("most", [0, 20, 2000])
def test_repeats_around_common_passages_match_brute_force(spark, monkeypatch, most):
    # passages shorter and longer than a repeat stand in many texts, some with the same neighbours on one side or both
    monkeypatch.setattr(repeats, "CONTEXTS", most)
    rng = random.Random(most)
    common = [prose(50, 300)[:size] for size in (60, 150, 190, 199, 200, 230, 420)]
    sides = [prose(60 + i, 40)[:rng.randint(0, 200)] for i in range(12)]
    texts = [f"{prose(i, 20)}{rng.choice(sides)}{rng.choice(common)}{rng.choice(sides)}{prose(9000 + i, 20)}" for i in range(300)]
    found = repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.row.doc_id: (r.n_bytes, r.n_removed) for r in found}
    assert [found[i] for i in range(300)] == bytes_in_repeats([t.encode() for t in texts])


def test_tokens_equal_the_library(spark, docs):
    from tokenizers import Tokenizer

    path = bpe.tokenizer_file()
    library, own = Tokenizer.from_file(path), bpe.codec(open(path, encoding="utf-8").read())
    rng = random.Random(3)
    parts = ["a", " ", "  ", "\n", "'", "s", "'ll", "é", " ", "7", "#", "<|endoftext|>", "日本", "😀", "qz"]
    for text in ["".join(rng.choice(parts) for _ in range(rng.randint(0, 15))) for _ in range(3000)]:
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = own.encode(data, np.array([0, len(data)]))
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)
    ids = docs.select("text", bpe.encoder(spark, path)("text").alias("ids"))
    assert ids.where(bpe.decoder(spark, path)("ids") != F.coalesce("text", F.lit(""))).count() == 0


def test_packing_places_every_item_once(spark):
    lengths = [random.Random(i).randint(1, 100) for i in range(3000)]
    items = spark.createDataFrame(list(enumerate(lengths)), "item long, length long")
    placed = packing.pack(items, 100, group_items=200).toPandas().sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id").length.cumsum() - placed.length
    assert (before == placed.offset).all() and len(placed) == 3000
    assert placed.groupby("sequence_id").length.sum().max() <= 100
    together = packing.best_fit(np.array(lengths), 100)[0].max() + 1
    assert placed.sequence_id.nunique() <= 1.03 * together
    assert packing.pack(items.where("item < 0"), 100).count() == 0


def test_packing_hands_on_few_sequences_that_are_more_than_half_full(spark):
    lengths = [random.Random(i).randint(55, 95) for i in range(4000)] + [3] * 400
    items = spark.createDataFrame(list(enumerate(lengths)), "item long, length long")
    placed = packing.pack(items, 100, group_items=160).toPandas()
    assert placed.groupby("sequence_id").length.sum().max() <= 100 and len(placed) == 4400
    assert placed.sequence_id.nunique() <= 4020


def test_shards_are_balanced_and_whole(spark):
    rows = spark.createDataFrame([(i, i % 300, (i % 300) ** 2 + 1) for i in range(3000)], "id long, g long, size long")
    placed = sharding.shard(rows, F.col("g"), F.col("size"), 5).toPandas()
    sums = placed.groupby("shard")["size"].sum()
    assert len(sums) == 5 and sums.max() <= 1.02 * sums.min()
    assert (placed.groupby("g").shard.nunique() == 1).all()
    for _, slots in placed.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.shard(rows.where("id < 0"), F.col("g"), F.col("size"), 5).count() == 0


def test_secrets_link_weak_parts_only_in_one_scope(spark, empty):
    # made-up credentials
    weak, far = "Zk3" + "aB7x" * 9, " word" * 200
    texts = [f"é token = abcdef1 x {weak} at https://db.example.org/x", f"{weak}{far} https://db.example.org/x", "AKIA" + "Q" * 16, "secret=abc", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: r.s for r in secrets.scan(rows, "id").select("id", secrets.listed(F.col("spans")).alias("s")).collect()}
    assert found[0] == f"assign:2:17,secret:20:{20 + len(weak)},endpoint:{24 + len(weak)}:{24 + len(weak) + 24}"
    assert (found[1], found[2], found[3], found[4]) == ("", "access:0:20", "", "")
    masked = secrets.scan(rows, "id", "text").select(secrets.masked(F.col("text"), F.col("spans")).alias("m")).collect()
    assert "é [SECRET] x [SECRET] at [SECRET]" in {r.m for r in masked}
    assert secrets.scan(empty, "doc_id").count() == 0


def test_quality_counts_match_plain_python(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randint(0, 60))) + rng.choice(["", "\nx\nx\n \n", "#$ "]) for _ in range(200)] + [None]
    rows = quality_rules.measured(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id").collect()
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.id] or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [x for x in (texts[r.id] or "").split("\n") if x.strip()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(twice), len(lines) - len(set(lines)))


def test_cutoffs_need_enough_good_documents(spark):
    good = spark.range(4000).selectExpr("if(id < 3900, 'en', 'de') lang", "100L n_words", "500L word_chars", "0L n_symbols", "0L n_capitals", "5L n_lines", "0L n_dup_lines", "0L n_repeat_words")
    limits = {r.lang: r for r in quality_rules.cutoffs(good, "lang", 0.02, 0.05).collect()}
    assert limits["en"].symbols_cutoff == 0.1 and limits["de"].symbols_cutoff is None


def test_a_few_hundred_good_documents_are_enough_for_cutoffs(spark):
    row = "'de' lang", "100L n_words", "500L word_chars", "if(id < 9, 40L, 0L) n_symbols", "0L n_capitals", "5L n_lines", "0L n_dup_lines", "0L n_repeat_words"
    limits = [quality_rules.cutoffs(spark.range(n).selectExpr(*row), "lang", 0.02, 0.05).first().symbols_cutoff for n in (100, 500, 900)]
    assert limits == [None, 0.5, 0.1]


def test_classifier_tells_held_out_texts_apart(spark, empty):
    good, bad = [(prose(i), 1) for i in range(80)], [(prose(i).upper() + "!!", 0) for i in range(80)]
    model = classifier.fit(spark.createDataFrame(good[:50] + bad[:50], "text string, label int"))
    rest = spark.createDataFrame([*good[50:], *bad[50:], ("", 1), (None, 1)], "text string, label int")
    scored = rest.select("label", classifier.scorer(spark, model)("text").alias("p")).collect()
    assert sum((r.p >= 0.5) == r.label for r in scored) >= len(scored) - 1
    assert classifier.fit(empty.selectExpr("text", "1 label")).prior == 0.5


def test_classifier_finds_repeated_ordinary_words():
    # made-up texts: bad ones repeat words that good ones use once
    bad = lambda seed: " ".join(" ".join([w] * 8) for w in prose(seed, 12).split())
    packed = lambda text: (np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))
    counted = lambda text: np.unique(np.concatenate([b for b, _ in classifier.features(*packed(text))]), return_counts=True)
    model = classifier.train([(*counted(make(i)), label) for i in range(60) for make, label in ((prose, 1), (bad, 0))])
    assert all(model.scores(*packed(prose(i)))[0] > 0.5 > model.scores(*packed(bad(i)))[0] for i in range(100, 130))


def test_archives_hold_each_payload_once(spark):
    pages = [(3, "u", "<p>é\r\n\r\nWARC/1.1</p>"), (1, None, "<p>é\r\n\r\nWARC/1.1</p>"), (2, "a b", None), (5, "u", ""), (9, "u", "x" * 100_000)]
    found = archives.rewritten(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.id, r.payload_bytes, r.record_type, r.refers_to) for r in found) == [
        (1, 21, "response", None), (2, 0, "response", None), (3, 21, "revisit", 1), (5, 0, "revisit", 2), (9, 100_000, "response", None),
    ]


def test_every_record_is_compressed_by_itself(spark, tmp_path):
    sizes = [10, 9_000_000, 40, 0, 20_000_000, 60]
    pages = spark.createDataFrame([(i, "u", chr(97 + i) * n) for i, n in enumerate(sizes)], "page_id long, url string, html string").coalesce(1)
    archives.write(pages, str(tmp_path / "a"), archive_bytes=20_000)
    files, starts = [p.read_bytes() for p in (tmp_path / "a").glob("part-*")], 0
    for content in files:
        while content:
            member = zlib.decompressobj(wbits=31)
            starts += member.decompress(content).startswith(b"WARC/1.1\r\n")
            assert member.eof
            content = member.unused_data
    assert starts == len(sizes) and 1 < len(files) < len(sizes)
    assert sorted(r.payload_bytes for r in archives.read(spark, str(tmp_path / "a")).collect()) == sorted(sizes)
    archives.write(pages.limit(0), str(tmp_path / "b"))
    assert archives.read(spark, str(tmp_path / "b")).count() == 0


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = [(centres[i % 30] + rng.normal(size=16) * 0.05).tolist() for i in range(150)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, vectors[0]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    unit = np.array([*vectors, vectors[0]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = {r.vec_id: r for r in near_vectors.linked(rows).collect()}
    assert [found[i].n_links for i in [*range(150), 153]] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in (150, 151, 152)) and found[153].component_id == 0


def test_near_vectors_keep_the_links_of_a_large_dense_group(spark):
    rng = np.random.default_rng(4)
    group = rng.normal(size=64) + rng.normal(size=(2000, 64)) * 0.22
    unit = np.concatenate([group, rng.normal(size=(4000, 64))])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert links.sum() > 1_000_000
    rows = spark.createDataFrame(list(enumerate(unit.tolist())), "vec_id long, embedding array<double>")
    found = near_vectors.linked(rows).toPandas().sort_values("vec_id").n_links.to_numpy()
    assert (found <= links).all() and found.sum() >= 0.995 * links.sum()


def test_forgotten_fragments_leave_tokens_unchanged(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(bpe, "REMEMBERED", 300)
    path = bpe.tokenizer_file()
    library, own = Tokenizer.from_file(path), bpe.Codec(open(path, encoding="utf-8").read())
    for i in range(40):
        text = prose(i % 17, 50)
        ids, _ = own.encode(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(own.known) == own.n_spans < 600


def test_round_trip_digests(spark, docs):
    from hashlib import sha256

    from tokenizers import Tokenizer

    path = bpe.tokenizer_file()
    library = Tokenizer.from_file(path)
    for r in docs.select("text", bpe.round_trip(spark, path)("text").alias("trip")).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        digests = (sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256((r.text or "").encode()).hexdigest())
        assert tuple(r.trip) == (len(ids), *digests)
