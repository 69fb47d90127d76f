"""Vectorised byte arithmetic on batches of texts, for code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked through in slices of about this many bytes, so temporaries stay small.
SLICE_BYTES = 1 << 19

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_powers: dict[int, np.ndarray] = {}


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows whose texts hold about `limit` bytes; a longer text comes alone."""
    ends = np.cumsum(utf8(batch.column(column))[1][1:] - utf8(batch.column(column))[1][:-1])
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, for work that needs many times the room of its input."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one text after the other, and the n + 1 offsets; NULL is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(n: int, which: int = 0, inverse: bool = False) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, or the powers of the base's inverse."""
    key = 2 * which + inverse
    have = _powers.get(key)
    if have is None or len(have) < n:
        base = pow(_BASES[which], -1, 1 << 64) if inverse else _BASES[which]
        have = np.full(max(n, SLICE_BYTES + 4096), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _powers[key] = have
    return have[:n]


def prefix_hash(values: np.ndarray, which: int = 0) -> np.ndarray:
    """Running polynomial hash of a sequence; `span_hash` reads the hash of any span from it."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(len(values), which), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, stop: np.ndarray, which: int = 0) -> np.ndarray:
    """64-bit hashes of the spans [start, stop), equal for equal content wherever it stands."""
    return mix((prefix[stop] - prefix[start]) * powers(len(prefix), which, inverse=True)[start])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and text number of every run of bytes other than space, tab and line breaks."""
    inner = np.zeros(len(data) + 2, bool)
    inner[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    # a text's first byte starts a word even where the text before it ends in one
    starts = inner[1:-1] & ~inner[:-2]
    stops = inner[1:-1] & ~inner[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] |= inner[1:-1][cuts]
    stops[cuts - 1] |= inner[1:-1][cuts - 1]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(stops) + 1, np.searchsorted(offsets, start, side="right") - 1
