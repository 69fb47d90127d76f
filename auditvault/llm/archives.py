"""Web archives (WARC) without repeated payloads.

Payload digests are brought together, the first page of each payload keeps it as a response record, and
every other page becomes a short revisit record that refers to it.  Every record is compressed by itself, so
readers can start at any of them.  Spark's own writer stores and commits the archives, so any file system and
any retry is safe; they are gzip files, although their names end in .txt.

Defined results: a NULL payload is an empty one; a NULL id counts as larger than any other; rows that
repeat both id and payload of a response are responses themselves; an empty table gives an empty archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditvault.session import new_work_dir

#: An archive is closed once it has this size; readers hold a compressed archive in memory.
ARCHIVE_BYTES = 64 << 20
#: Longer records are compressed in parts of this size, which gzip readers join.
PART_BYTES = 8 << 20
READ_SCHEMA = "source_id string, record_type string, payload_digest string, payload_bytes long, target_uri string"
_EOL = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """The payload's SHA-1 in upper-case base32, as archives write it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """The revisits among rows of id, digest and bytes: id, digest and `refers_to`, the id that keeps the payload."""
    headers = headers.where(F.col("bytes") >= least_bytes).select("id", "digest")
    first = headers.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = headers.join(first.drop("n"), "digest").where(~F.col("id").eqNullSafe(F.col("refers_to")))
    return found.select("id", "digest", "refers_to").distinct()


def write(pages: DataFrame, path: str, least_bytes: int = 0, id_column: str = "page_id", url: str = "url", payload: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per page below `path`, each payload of at least `least_bytes` once."""
    body = F.coalesce(payload, F.lit(""))
    pages = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url).alias("url"), body.alias("body"))
    pages = pages.withColumns({"digest": base32_sha1(F.col("body").cast("binary")), "bytes": F.octet_length("body")})
    revisits = resolve(pages.select("id", "digest", "bytes"), least_bytes).select(
        F.col("id").alias("r_id"), F.col("digest").alias("r_digest"), "refers_to"
    )
    pages = pages.join(revisits, F.col("id").eqNullSafe(F.col("r_id")) & (F.col("digest") == F.col("r_digest")), "left")
    whole = pages.select(record().cast("binary").alias("record")).mapInArrow(_compressed(archive_bytes), "archive binary")
    # one row is one file; the text writer ends it with the zero byte that the row lacks
    whole.select(F.col("archive").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def _compressed(archive_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins records into archives of about `archive_bytes`, without their last byte.

    That byte is always zero: gzip ends with the length of what it holds, least byte first, and parts are short.
    """

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = bytearray()
        closed = lambda: pa.RecordBatch.from_arrays([pa.array([bytes(out[:-1])], pa.binary())], ["archive"])
        for batch in batches:
            for value in batch.column(0):
                content = memoryview(value.as_buffer())
                for at in range(0, len(content), PART_BYTES):
                    out += gzip.compress(content[at : at + PART_BYTES], 6, mtime=0)
                if len(out) >= archive_bytes:
                    yield closed()
                    out.clear()
        if out:
            yield closed()

    return archives


def record() -> Column:
    """A record from the columns id, url, body, digest, bytes, r_digest and refers_to (NULL for responses)."""
    revisit = F.col("r_digest").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_EOL}Content-Type: text/html; charset=utf-8{_EOL}Content-Length: "), F.col("bytes"), F.lit(_EOL * 2)
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("body")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    urn = lambda c: F.concat(F.lit("<urn:page:"), c, F.lit(">"))
    header = F.concat_ws(
        _EOL,
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(urn(F.col("id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, line("WARC-Refers-To", urn(F.col("refers_to")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length(block).cast("string")),
    )
    return F.concat(header, F.lit(_EOL * 2), block, F.lit(_EOL * 2))


def records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an open archive, by the lengths that the headers give."""
    while line := archive.readline():
        if line.strip():
            fields = {}
            while (line := archive.readline().strip()):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            yield fields, archive.read(int(fields["Content-Length"]))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (x.split() for x in READ_SCHEMA.split(", "))])
    for batch in batches:
        for content in batch.column(0):
            rows = []
            with gzip.open(io.BytesIO(content.as_buffer())) as archive:
                for fields, block in records(archive):
                    source = fields["WARC-Record-ID"].removeprefix("<urn:page:").removesuffix(">")
                    payload = block.partition(b"\r\n\r\n")[2]
                    full = fields["WARC-Type"] == "response"
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if full else fields["WARC-Payload-Digest"][5:]
                    rows.append((None if source.startswith("<") else source, fields["WARC-Type"], digest, len(payload) if full else None, fields.get("WARC-Target-URI")))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)] if rows else [pa.array([], t) for t in schema.types], schema=schema)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives below `path`, revisits resolved: their payload's size and the id that keeps it."""
    files = spark.read.format("binaryFile").load(path).select("content")
    found = files.mapInArrow(_parsed, READ_SCHEMA)
    kept = found.where("record_type = 'response'").groupBy("payload_digest").agg(
        F.min(F.col("source_id").cast("long")).alias("refers_to"), F.max("payload_bytes").alias("full_bytes")
    )
    revisits = found.where("record_type = 'revisit'").join(kept, "payload_digest", "left")
    responses = found.where("record_type = 'response'").withColumns({"refers_to": F.lit(None).cast("long"), "full_bytes": F.col("payload_bytes")})
    return responses.unionByName(revisits).select(
        F.col("source_id").cast("long").alias("id"), F.col("full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to", "target_uri"
    )


def rewritten(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive the pages in a new folder below the shared one, and read the archives back."""
    path = new_work_dir(pages.sparkSession, "warc")
    write(pages, path, least_bytes)
    return read(pages.sparkSession, path)
