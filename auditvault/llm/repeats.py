"""Removing passages that occur elsewhere, byte-exact, by a distributed sort of suffixes.

A byte goes if some string of `LENGTH` bytes that covers it also starts anywhere else.  Sorting every suffix
would move each text hundreds of times, so suffixes are taken at anchors: of the 32-byte tokens within each
stretch of `LENGTH` bytes, the one with the least hash.  Equal stretches choose the same anchor, so

1. the suffixes at anchors are dealt by sampled splitters into ranges of their leading token, sorted in each
   range and compared with their neighbours; those that reach across a boundary are compared together;
2. where the whole context of an anchor repeats, every stretch in it does;
3. where only the leading token repeats, the contexts are fetched and their stretches sorted against each
   other, token by token;
4. contexts of an anchor that very many share are compared by ranges of stretches, told by their distance from the
   anchor: a range is done if all its bytes repeat, or if those that its stretches have in common don't; the rest is
   cut into smaller ranges.  So a context takes part with a few ranges, not with each of its stretches.

Defined results: NULL and short texts lose nothing; equal texts of at least `LENGTH` bytes lose everything;
repeated rows count as copies; matches never cross texts.  Texts are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditvault.llm import textbytes
from auditvault.session import saved

LENGTH = 200
TOKEN = 32
#: Contexts of one anchor that are compared in one place; more are dealt out by ranges of stretches.
CONTEXTS = 2_000
#: Stretches of a range, from one pass to the next.
RANGES = (43, 11, 3, 1)
_SPAN = "key long, start int, n int"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of `width` neighbours."""
    n, size, out = len(values) - width + 1, 1, values
    while size * 2 <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    return np.minimum(out[:n], out[width - size : width - size + n])


def anchored(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring stretches with one anchor: text number, first start, how many, token hash, hash of all their bytes."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 5
    prefix = textbytes.prefix_hash(data)
    at = np.arange(len(data) - TOKEN + 1)
    tokens = textbytes.span_hash(prefix, at, at + TOKEN)
    low = np.uint64((1 << max(1, len(data).bit_length())) - 1)
    # ties go to the leftmost token
    anchor = (_least((tokens & ~low) | at.astype(np.uint64), LENGTH - TOKEN + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= offsets[text + 1]
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    counted = np.concatenate([[0], np.cumsum(inside)])
    n = counted[np.append(start[1:], len(anchor))] - counted[start] if len(start) else start
    return text[start], start - offsets[text[start]], n, tokens[anchor[start]], textbytes.span_hash(prefix, start, start + n - 1 + LENGTH)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in textbytes.slices(batch):
            text, start, n, token, context = anchored(*textbytes.utf8(rows.column("text")))
            key = rows.column("key").to_numpy()[text] if len(text) else text
            yield pa.RecordBatch.from_pydict(
                {"token": token.view(np.int64), "context": context.view(np.int64), "key": key, "start": start.astype(np.int32), "n": n.astype(np.int32)}
            )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a range of sorted suffixes, those whose token repeats, with a state.

    0: the token reaches the range's edge, so other ranges matter; 1: the context repeats; 2: it does and the token has other
    contexts (one row of each context); 3: the context is alone but the token is not; 4: the context repeats and the token
    reaches the edge (one row of each context, so a common one is not compared with other ranges row by row).
    """
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    token, context = table["token"].to_numpy(), table["context"].to_numpy()
    order = np.lexsort((context, token))
    token, context = token[order], context[order]
    new_token = np.append(True, token[1:] != token[:-1])
    new_context = new_token | np.append(True, context[1:] != context[:-1])
    size = lambda new: np.diff(np.append(np.flatnonzero(new), len(new)))[np.cumsum(new) - 1]
    kinds = np.add.reduceat(new_context.astype(np.int64), np.flatnonzero(new_token))[np.cumsum(new_token) - 1]
    copies = size(new_context)
    edge, again = (token == token[0]) | (token == token[-1]), copies > 1
    state = np.select([edge & ~again, edge & new_context, again & (kinds > 1) & new_context & ~edge, again, kinds > 1], [0, 4, 2, 1, 3], -1)
    out = table.take(pa.array(order[state >= 0])).append_column("state", pa.array(state[state >= 0].astype(np.int32)))
    out = out.append_column("kinds", pa.array(kinds[state >= 0]))
    yield from out.combine_chunks().to_batches(max_chunksize=100_000)


def compared(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeated contexts (key, start, n) everywhere they occur, and contexts (also token, copies, kinds) still to compare."""
    suffixes = docs.mapInArrow(_suffixes, "token long, context long, key long, start int, n int")
    rows = suffixes.repartitionByRange("token", "context", "key", "start").mapInArrow(
        _neighbours, "token long, context long, key long, start int, n int, state int, kinds long"
    )
    rows = saved(rows)
    copies = F.sum(F.when(F.col("state") == 4, 2).otherwise(1)).alias("copies")
    each = rows.where("state in (0, 4)").groupBy("token", "context").agg(copies, F.min(F.struct("key", "start", "n")).alias("at"))
    each = saved(each)
    kinds = each.groupBy("token").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    again = each.where("copies > 1").select("token", "context")
    alone = rows.where("state = 0").join(again, ["token", "context"], "left_semi")
    repeated = rows.where("state in (1, 2, 4)").unionByName(alone).select("key", "start", "n")
    inner = rows.where("state in (2, 3)").select("token", "key", "start", "n", F.when(F.col("state") == 2, 2).otherwise(1).alias("copies"), "kinds")
    outer = each.join(kinds, "token").select("token", "at.*", F.least("copies", F.lit(2)).cast("int").alias("copies"), "kinds")
    return repeated, inner.unionByName(outer)


@F.arrow_udf(T.BinaryType())
def _squeezed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compressed texts, which are cheaper to shuffle."""
    codec = pa.Codec("zstd", compression_level=1)
    for column in texts:
        yield pa.array([len(b := (x or "").encode()).to_bytes(8, "little") + codec.compress(b, asbytes=True) for x in column.to_pylist()], pa.binary())


def _text(squeezed: memoryview) -> bytes:
    size = int.from_bytes(squeezed[:8], "little")
    return pa.Codec("zstd").decompress(squeezed[8:], decompressed_size=size, asbytes=True)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the listed contexts out of each text."""
    for batch in textbytes.parts(batches):
        texts, spans = batch.column("squeezed"), batch.column("spans").to_pylist()
        for i in range(batch.num_rows):
            text, key = _text(memoryview(texts[i].as_buffer())), batch.column("key")[i].as_py()
            rows = [(s["token"], key, s["start"], s["n"], s["copies"], s["kinds"], text[s["start"] : s["start"] + s["n"] - 1 + LENGTH]) for s in spans[i]]
            names = ["token", "key", "start", "n", "copies", "kinds", "bytes"]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _stretches(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, list[Callable[[np.ndarray], np.ndarray]]]:
    """Row and place of every stretch in a batch of contexts, and its sort keys: 8 leading bytes, then hashes of the rest."""
    data, offsets = textbytes.utf8(pa.concat_arrays(batch.column("bytes").chunks) if isinstance(batch, pa.Table) else batch.column("bytes"))
    n = batch.column("n").to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    prefix = textbytes.prefix_hash(data)
    lead = np.lib.stride_tricks.sliding_window_view(data, 8)
    place = offsets[row] + at
    keys = [
        lambda i: np.ascontiguousarray(lead[place[i]]).view(">u8").ravel().astype(np.uint64),
        lambda i: textbytes.span_hash(prefix, place[i] + 8, place[i] + 72),
        lambda i: textbytes.span_hash(prefix, place[i] + 72, place[i] + LENGTH),
    ]
    return row, at, keys


def repeated_stretches(group: np.ndarray, copies: np.ndarray, keys: list[Callable[[np.ndarray], np.ndarray]]) -> np.ndarray:
    """Indices of stretches equal to another of their group, or with copies: a multikey sort that drops what stands alone."""
    left, group = np.arange(len(group)), group.copy()
    for key in keys:
        own = key(left)
        order = np.lexsort((own, group))
        left, own, group = left[order], own[order], group[order]
        new = np.append(True, (own[1:] != own[:-1]) | (group[1:] != group[:-1])) if len(left) else np.empty(0, bool)
        group = np.cumsum(new)
        total = np.bincount(group, copies[left]) if len(left) else np.empty(0)
        stay = total[group] > 1 if len(left) else new
        left, group = left[stay], group[stay]
    return left


def _spans(batch: pa.Table | pa.RecordBatch, row: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Neighbouring stretches as spans of key, start and n."""
    order = np.lexsort((at, row))
    row, at = row[order], at[order]
    new = np.append(True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)) if len(row) else np.empty(0, bool)
    first = np.flatnonzero(new)
    start = batch.column("start").to_numpy()[row[first]] + at[first]
    n = np.diff(np.append(first, len(row)))
    return pa.RecordBatch.from_pydict({"key": batch.column("key").to_numpy()[row[first]], "start": start.astype(np.int32), "n": n.astype(np.int32)})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the contexts of each token; all those of a token are in one partition."""
    held: list[pa.RecordBatch] = []

    def done() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        row, at, keys = _stretches(table)
        found = repeated_stretches(np.unique(table["token"].to_numpy(), return_inverse=True)[1][row], table["copies"].to_numpy()[row], keys)
        return _spans(table, row[found], at[found])

    # sorted by token; a token's contexts stay together
    for batch in textbytes.parts(batches):
        token = batch.column("token").to_numpy()
        if sum(b.num_rows for b in held) >= CONTEXTS:
            cut = int(np.argmax(token != token[0])) if token[-1] != token[0] else len(token)
            held.append(batch.slice(0, cut))
            if cut == len(token):
                continue
            yield done()
            held.clear()
            batch = batch.slice(cut)
        held.append(batch)
    if sum(b.num_rows for b in held):
        yield done()


def _anchor_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add `at`, where the anchor stands in its context."""
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            part = batch.slice(i, 1000)
            data, offsets = textbytes.utf8(part.column("bytes"))
            place = np.arange(len(data) - TOKEN + 1)
            tokens = textbytes.span_hash(textbytes.prefix_hash(data), place, place + TOKEN).view(np.int64)
            found = np.flatnonzero(tokens == np.repeat(part.column("token").to_numpy(), np.diff(offsets))[: len(tokens)])
            at = found[np.searchsorted(found, offsets[:-1])] - offsets[:-1]
            kept = [part.column(c) for c in ("key", "start", "n", "copies", "bytes")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(at.astype(np.int32))], names=["key", "start", "n", "copies", "bytes", "at"])


def _ranges(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut contexts into ranges of `width` stretches by their distance from the anchor.

    Adds `common`, a hash of the bytes that all stretches of a range share, and `whole`, one of all its bytes, or 0
    where the context holds only a part of the range.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                data, offsets = textbytes.utf8(part.column("bytes"))
                at, n, start = (part.column(c).to_numpy().astype(np.int64) for c in ("at", "n", "start"))
                first = (at - n + 1) // width
                ranges = at // width - first + 1
                row = np.repeat(np.arange(len(n)), ranges)
                number = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
                low, high = number * width, np.minimum(number * width + width - 1, LENGTH - TOKEN)
                far, near = np.minimum(at[row], high), np.maximum(at[row] - n[row] + 1, low)
                prefix, anchor = textbytes.prefix_hash(data), offsets[row] + at[row]
                common = textbytes.mix(textbytes.span_hash(prefix, anchor - low, anchor - high + LENGTH) + number.astype(np.uint64))
                full, whole = (far == high) & (near == low), np.zeros(len(row), np.uint64)
                whole[full] = textbytes.span_hash(prefix, (anchor - high)[full], (anchor - low)[full] + LENGTH) | np.uint64(1)
                text, cuts = data.tobytes(), zip((anchor - far).tolist(), (anchor - near + LENGTH).tolist(), strict=True)
                yield pa.RecordBatch.from_pydict({
                    "common": common.view(np.int64), "whole": whole.view(np.int64), "key": part.column("key").to_numpy()[row],
                    "start": (start[row] + at[row] - far).astype(np.int32), "n": (far - near + 1).astype(np.int32),
                    "copies": part.column("copies").to_numpy()[row], "bytes": pa.array([text[a:b] for a, b in cuts], pa.binary()), "at": far.astype(np.int32),
                })

    return run


def _compared_by_ranges(contexts: DataFrame) -> DataFrame:
    """Spans of repeated stretches in contexts whose anchors very many others share."""
    left = saved(contexts.mapInArrow(_anchor_places, "key long, start int, n int, copies int, bytes binary, at int"))
    done, contexts_left = left.select("key", "start", "n").limit(0), left.columns
    for width in RANGES:
        if left.isEmpty():
            break
        rows = saved(left.mapInArrow(_ranges(width), "common long, whole long, key long, start int, n int, copies int, bytes binary, at int"))
        own = F.struct("key", "start")
        each = rows.groupBy("common", "whole").agg(F.sum("copies").alias("all"), F.min(own).alias("first"))
        shared = each.groupBy("common").agg(F.sum("all").alias("among"), F.count(F.lit(1)).alias("kinds")).where("among > 1")
        state = each.join(shared, "common").select("common", "whole", "first", "kinds", ((F.col("whole") != 0) & (F.col("all") > 1)).alias("repeats"))
        rows = saved(rows.join(state, ["common", "whole"]))
        done = done.unionByName(rows.where("repeats").select("key", "start", "n"))
        # one of the ranges that repeat goes on, counted twice, as others may repeat a part of it
        left = rows.where(~F.col("repeats") | ((F.col("kinds") > 1) & (own == F.col("first"))))
        left = left.withColumn("copies", F.when(F.col("repeats"), 2).otherwise(F.col("copies"))).select(*contexts_left)
    return done


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (key, start, n) of neighbouring starts of repeated stretches, for rows of key and text."""
    repeated, open_ = compared(docs)
    wanted = open_.groupBy("key").agg(F.collect_list(F.struct("token", "start", "n", "copies", "kinds")).alias("spans"))
    # copies of a text would repeat its contexts
    texts = docs.select("key", _squeezed("text").alias("squeezed")).join(wanted, "key").dropDuplicates(["key"])
    contexts = saved(texts.mapInArrow(_contexts, "token long, key long, start int, n int, copies int, kinds long, bytes binary"))
    few = contexts.where(F.col("kinds") <= CONTEXTS).repartition("token").sortWithinPartitions("token").mapInArrow(_compare, _SPAN)
    many = _compared_by_ranges(contexts.where(F.col("kinds") > CONTEXTS))
    return repeated.unionByName(few).unionByName(many)


def _whole(gone: np.ndarray, text: bytes) -> np.ndarray:
    """The removed bytes without those of characters that are removed in part."""
    first = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    if not len(first):
        return gone
    return np.logical_and.reduceat(gone, np.flatnonzero(first))[np.cumsum(first) - 1]


def _removal(with_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbytes.parts(batches):
            out = []
            for squeezed, spans in zip(batch.column("__squeezed"), batch.column("__spans"), strict=True):
                text = _text(memoryview(squeezed.as_buffer()))
                edge = np.zeros(len(text) + 1, np.int64)
                if spans.is_valid:
                    starts, n = spans.values.field("start").to_numpy(), spans.values.field("n").to_numpy()
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + n - 1 + LENGTH, -1)
                gone = np.cumsum(edge[:-1]) > 0
                data = np.frombuffer(text, np.uint8)
                left = data[~_whole(gone, text)].tobytes().decode() if with_text else None
                runs = int((gone & ~np.append(False, gone[:-1])).sum())
                out.append((len(text), int(gone.sum()), runs, hashlib.sha256(data[~gone].tobytes()).hexdigest(), left))
            if out:
                types = [pa.int64()] * 3 + [pa.string()] * 2
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("__row"), *columns], names=["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "left"])

    return run


def without_repeats(docs: DataFrame, text: str = "text", with_text: bool = True) -> DataFrame:
    """`row` (the other columns) with n_bytes, n_removed, n_spans, kept_sha256 and `left`, the remaining text.

    `left` keeps characters that are only removed in part; the digest is that of the exact bytes.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.xxhash64(whole).alias("key"), whole.alias("text"))
    spans = repeated_spans(keyed).distinct().groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("__spans"))
    rows = docs.select(F.struct(*(c for c in docs.columns if c != text)).alias("__row"), F.xxhash64(whole).alias("key"), _squeezed(whole).alias("__squeezed"))
    result = T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string, left string").fields
    schema = T.StructType([T.StructField("row", rows.schema["__row"].dataType), *result])
    return rows.join(spans, "key", "left").mapInArrow(_removal(with_text), schema)
