"""Web archives (WARC 1.1) with repeated payloads stored once.

Of all records with one payload, that with the largest id keeps it as a
response; the others become revisit records that refer to it. Only headers
(id, digest, length) are grouped by digest. Each record then gets its own
headers, and Spark's text writer stores the records byte for byte, so archives
can go to any storage that Spark writes to. A file is one gzip stream; unpack it for
tools that seek to single records.

A null payload is an empty one. A null URL is left out of the headers, and
line breaks in it are percent-encoded. Every row becomes one record, also if it
repeats another one or has no id; such a record's id ends in ``none``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.llm.common import read_table
from quillstack.sources.catalog import new_folder

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ID = "urn:record:"

RECORD_SCHEMA = (
    "record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long"
)


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1, as archives write it: each 40 bits of the hash give 8 characters."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """(id, digest, bytes, original) for each distinct id and payload: ``original`` is
    the id of the record that keeps the payload, or null for that record itself.

    Payloads under ``smallest`` bytes are never shared. The largest id of each
    digest comes from an aggregation, so a payload with very many copies is
    reduced before it is shuffled.
    """
    headers = pages.select("id", payload_digest(F.col("payload")).alias("digest"), F.octet_length("payload").cast("long").alias("bytes")).distinct()
    firsts = headers.where(F.col("bytes") >= smallest).groupBy("digest").agg(F.max("id").alias("original"))
    return headers.join(firsts, "digest", "left").select(
        "id", "digest", "bytes", F.when((F.col("bytes") >= smallest) & ~F.col("original").eqNullSafe(F.col("id")), F.col("original")).alias("original")
    )


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archives(
    pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", smallest: int = 0, compression: str = "gzip"
) -> None:
    """Write (id, uri, payload) rows as deduplicated archives; ``compression`` is ``gzip`` or ``none``.

    Revisit records carry the headers of the visit and no payload."""
    pages = pages.select("id", "uri", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    marked = mark_revisits(pages, smallest).withColumnRenamed("id", "marked_id")
    keyed = pages.withColumn("own_digest", payload_digest(F.col("payload")))
    same = F.col("id").eqNullSafe(F.col("marked_id")) & (F.col("own_digest") == F.col("digest"))
    revisits = F.col("original").isNotNull()
    uri = F.replace(F.replace("uri", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    block = F.length(F.lit(_HTTP)) + F.when(revisits, 0).otherwise(F.col("bytes"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col("id").cast("string"), F.lit("none")), F.lit(">"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", uri),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Refers-To", F.concat(F.lit(f"<{_ID}"), F.col("original").cast("string"), F.lit(">"))),
        _header("WARC-Profile", F.when(revisits, IDENTICAL_PAYLOAD)),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", block.cast("string")),
        F.lit("\r\n" + _HTTP),
    )
    body = F.when(revisits, F.lit(b"")).otherwise(F.col("payload"))
    records = keyed.join(marked, same).select(
        F.concat(head.cast("binary"), body, F.lit(b"\r\n")).cast("string").alias("record")
    )
    records.write.option("lineSep", "\r\n").option("compression", compression).text(path)


def _parse(data: bytes) -> Iterator[tuple]:
    """The records of one archive, found by their Content-Length."""
    at = 0
    while at < len(data):
        blank = data.index(b"\r\n\r\n", at)
        lines = data[at:blank].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        block, at = blank + 4, blank + 4 + int(fields["Content-Length"])
        payload = memoryview(data)[data.index(b"\r\n\r\n", block) + 4:at]
        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
        at += 4
        yield (
            kind, fields["WARC-Record-ID"].strip("<>"), fields.get("WARC-Target-URI"),
            fields.get("WARC-Refers-To", "").strip("<>") or None, digest, len(payload) if kind == "response" else None,
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, checked against their digests.
    A task holds one archive at a time; a revisit's payload length is null."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        types = [pa.string()] * 5 + [pa.int64()]
        for batch in batches:
            for file in batch.column("content"):
                data = file.as_py()
                rows = list(_parse(gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data))
                columns = list(zip(*rows, strict=True)) or [()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with each revisit's payload length taken from the response it refers to."""
    originals = records.where(F.col("record_type") == "response").groupBy(
        F.col("record_id").alias("refers_to"), "payload_digest"
    ).agg(F.max("payload_bytes").alias("original_bytes"))
    return records.join(originals, ["refers_to", "payload_digest"], "left").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "original_bytes")
    ).select(records.columns)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with repeated ones stored once, and list what the archives hold."""
    pages = read_table(spark, data_dir, "pages").select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    path = new_folder(spark, "archives")
    write_archives(pages, path)

    def number(urn: str) -> Column:
        return F.substring(urn, len(_ID) + 1, 20).try_cast("long")

    return resolve_revisits(read_archives(spark, path)).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "target_uri",
    )
