"""Byte-pair encoding and decoding of whole texts, split first where no token can reach across.

Two bytes that stand side by side in no vocabulary token can never be merged, so a text may be cut
between them and its fragments encoded one by one.  Fragments repeat far more often than texts do:
each task encodes a fragment once and looks it up from then on.  Cuts that would change how the
tokenizer's own pattern splits a text (after white space, before an apostrophe, inside a character)
are left out, so the joined ids equal those of the whole text.

Defined results: NULL and empty texts encode to no ids; special tokens written out in a text are
encoded as the tokenizers library does by default.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from auditvault.llm import textbytes

#: Distinct fragments a task remembers; each takes some 200 bytes.  Beyond this the half that was used least is forgotten.
REMEMBERED = 200_000


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for 256, 257, ... in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes and decodes with one byte-level BPE tokenizer, given as the text of its JSON file."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        special = {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
        alphabet = byte_alphabet()
        tokens = {i: bytes(alphabet[c] for c in t) for t, i in parts["model"]["vocab"].items() if i not in special} | special
        self.token_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.separator_id, separator = next(iter(special.items()), (-1, b""))
        self.separator = separator.decode()
        self.cuts = self._cuts()
        self.known: dict[bytes, int] = {}
        self.ids, self.n_ids = np.empty(1 << 16, np.uint32), 0
        self.spans, self.n_spans = np.empty((1 << 14, 2), np.int64), 0
        self.uses = np.zeros(1 << 14, np.int64)

    def _cuts(self) -> np.ndarray:
        """True at [a * 256 + b] if a text may be cut between bytes a and b."""
        cuts = np.ones((256, 256), bool)
        for token in self.token_bytes:
            cuts[list(token[:-1]), list(token[1:])] = False
        space = [9, 10, 11, 12, 13, 32]
        others = np.setdiff1d(np.arange(256), space)
        cuts[np.ix_([*space, 28, 29, 30, 31], others)] = False
        cuts[np.ix_(np.arange(128, 256), others)] = False  # the character before may be white space
        cuts[:, ord("'")] = False
        cuts[:, 128:192] = False
        return cuts.ravel()

    def _forget(self) -> None:
        """Keep the half of the fragments that was used most; what is kept counts half from now on."""
        uses = self.uses[: self.n_spans]
        kept = np.sort(np.argsort(-uses, kind="stable")[: REMEMBERED // 2])
        first, sizes = self.spans[kept].T
        starts = np.cumsum(sizes) - sizes
        ids = self.ids[np.arange(sizes.sum()) + np.repeat(first - starts, sizes)]
        number = np.full(self.n_spans, -1)
        number[kept] = np.arange(len(kept))
        number = number.tolist()
        self.known = {fragment: number[i] for fragment, i in self.known.items() if number[i] >= 0}
        self.ids[: len(ids)], self.n_ids = ids, len(ids)
        self.spans[: len(kept)], self.n_spans = np.stack([starts, sizes], axis=1), len(kept)
        self.uses[: len(kept)], self.uses[len(kept) :] = uses[kept] // 2, 0

    def _encode_new(self, fragments: list[bytes]) -> None:
        """Encode fragments and store their ids; fragment i gets number n_spans + i."""
        # the separator token splits a text before anything else does, so its neighbours stay independent
        together = self.separator.join(f.decode() for f in fragments)
        if self.separator and together.count(self.separator) == len(fragments) - 1:
            ids = np.array(self.tokenizer.encode_batch_fast([together], add_special_tokens=False)[0].ids, np.uint32)
            at = np.flatnonzero(ids == self.separator_id)
            sizes = np.diff(np.concatenate([[-1], at, [len(ids)]])) - 1
            ids = ids[ids != self.separator_id]
        else:
            each = [e.ids for e in self.tokenizer.encode_batch_fast([f.decode() for f in fragments], add_special_tokens=False)]
            sizes = np.array([len(e) for e in each])
            ids = np.array([i for e in each for i in e], np.uint32)
        while self.n_ids + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, self.ids])
        while self.n_spans + len(sizes) > len(self.spans):
            self.spans = np.concatenate([self.spans, self.spans])
            self.uses = np.concatenate([self.uses, np.zeros_like(self.uses)])
        new = self.spans[self.n_spans : self.n_spans + len(sizes)]
        new[:, 1] = sizes
        new[:, 0] = self.n_ids + np.cumsum(sizes) - sizes
        self.ids[self.n_ids : self.n_ids + len(ids)] = ids
        self.n_ids += len(ids)
        self.n_spans += len(sizes)

    def _spans(self, fragments: list[bytes]) -> np.ndarray:
        """For each fragment, where its ids start in `ids` and how many they are."""
        if self.n_spans > REMEMBERED:
            self._forget()
        codes = list(map(self.known.get, fragments))
        new = [i for i, code in enumerate(codes) if code is None]
        if new:
            distinct = list({fragments[i] for i in new})
            self.known.update(zip(distinct, range(self.n_spans, self.n_spans + len(distinct)), strict=True))
            self._encode_new(distinct)
            for i in new:
                codes[i] = self.known[fragments[i]]
        self.uses[: self.n_spans] += np.bincount(codes, minlength=self.n_spans)
        return self.spans[codes]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the n + 1 offsets of the texts in them."""
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            cut[1:-1] = self.cuts[data[:-1].astype(np.int64) * 256 + data[1:]]
        cut[offsets] = True
        ends = np.flatnonzero(cut)
        raw, at = data.tobytes(), ends.tolist()
        fragments = [raw[a:b] for a, b in zip(at, at[1:], strict=False)]
        if not fragments:
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        first, size = self._spans(fragments).T
        done = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(done[-1]) + np.repeat(first - done[:-1], size)]
        return ids, done[np.searchsorted(ends, offsets)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    return Codec(definition)


def binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary column from its bytes and n + 1 offsets."""
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())]
    )


def encoder(spark: SparkSession, path: str):
    """A column function from a text to its ids, packed as little-endian unsigned 32-bit integers.

    The tokenizer file is read once, where the job is planned, and sent to the executors: its size does
    not depend on the data.
    """
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(definition.value)
        for column in batches:
            parts = []
            for rows in textbytes.slices(pa.record_batch([column], ["text"])):
                ids, offsets = own.encode(*textbytes.utf8(rows.column(0)))
                parts.append(binary(ids.astype("<u4"), offsets * 4))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return encode


def decoder(spark: SparkSession, path: str):
    """A column function from packed ids back to the text."""
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(definition.value)
        for column in batches:
            yield pa.array([own.decode(np.frombuffer(x.as_buffer(), "<u4")) if x.is_valid else None for x in column], pa.string())

    return decode


def round_trip(spark: SparkSession, path: str):
    """A column function from a text to n_tokens and the digests of its packed ids and of the text decoded from them.

    Encoding and decoding share one task process, so the tokenizer is held once.
    """
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(definition.value)
        for column in batches:
            rows = []
            for part in textbytes.slices(pa.record_batch([column], ["text"])):
                ids, offsets = own.encode(*textbytes.utf8(part.column(0)))
                for a, b in zip(offsets, offsets[1:], strict=False):
                    packed, decoded = ids[a:b].astype("<u4").tobytes(), own.decode(ids[a:b]).encode()
                    rows.append((int(b - a), *(hashlib.sha256(x).hexdigest() for x in (packed, decoded))))
            n, ids_digests, text_digests = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [pa.array(n, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return run
