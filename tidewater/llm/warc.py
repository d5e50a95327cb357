"""WARC archives as chunked record tables.

Records are written as rows of at most ``SEGMENT_BYTES``: a larger payload becomes a first
segment and numbered ``continuation`` records, as the format provides.  Rows end in the
format's own record separator, so Spark's text writer makes valid (gzipped) archives on any
storage Spark can write to.  Reading streams each archive through one small parser that
yields (record, chunk number) rows with the SHA-1 digest of the payload so far; neither
side holds more of a payload than one chunk beyond the row it came in.

Of records with equal payloads the one with the largest page id is stored as ``response``;
the others become ``revisit`` records that refer to it and carry no payload.

Defined results: a null text is an empty payload; empty payloads count as equal ones; pages
repeated with the same id and payload are all responses; a null url is left out of the
header, and control characters in one are dropped; an empty table makes an empty archive.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_dir, ship_package

SEGMENT_BYTES = 1 << 20
LINE = "\r\n"
BREAK = LINE * 2
HTTP_HEADER = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{BREAK}"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest of a binary column in upper-case base32."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_roles(pages: DataFrame) -> DataFrame:
    """Add ``payload``, ``digest`` and ``refers_to`` (null for a response) to pages.

    Only ids and digests are grouped; payloads are shuffled once, by page id, so a payload
    shared by a third of all pages stays spread out.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    keys = pages.select("page_id", base32_sha1(payload).alias("digest"))
    newest = keys.groupBy("digest").agg(F.max("page_id").alias("newest"))
    older = (keys.join(newest, "digest").where(F.col("page_id") < F.col("newest"))
             .select("page_id", "digest", F.col("newest").alias("refers_to")).distinct())
    return (pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
            .join(older, ["page_id", "digest"], "left"))


def header(*fields: tuple[str, Column]) -> Column:
    """A record header; fields with a null value are left out."""
    return F.concat(F.lit(f"WARC/1.1{LINE}"), *(F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE)), F.lit("")) for name, value in fields), F.lit(LINE))


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record per row of (page_id, url, html) as gzipped WARC files in ``folder``."""
    size, revisit = F.length("payload"), F.col("refers_to").isNotNull()
    parts = F.when(revisit, 1).otherwise(F.greatest(F.lit(1), F.ceil(size / segment_bytes))).cast("int")
    rows = (with_roles(pages).withColumn("parts", parts)
            .withColumn("part", F.explode(F.sequence(F.lit(1), F.col("parts"))))
            .withColumn("block", F.when(revisit, F.lit(b"")).otherwise(
                F.substring("payload", (F.col("part") - 1) * segment_bytes + 1, F.lit(segment_bytes)))))
    first, split = F.col("part") == 1, F.col("parts") > 1
    name = F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))
    http = F.when(first & ~revisit, F.lit(HTTP_HEADER)).otherwise("")
    only = lambda condition, value: F.when(condition, value)
    record = F.concat(
        header(
            ("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
            ("WARC-Record-ID", F.when(first, name).otherwise(F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(":"), F.col("part"), F.lit(">")))),
            ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            ("WARC-Target-URI", F.regexp_replace("url", r"\p{Cntrl}", "")),
            ("WARC-Payload-Digest", only(first, F.concat(F.lit("sha1:"), F.col("digest")))),
            ("WARC-Profile", only(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
            ("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
            ("WARC-Segment-Number", only(split, F.col("part"))),
            ("WARC-Segment-Origin-ID", only(split & ~first, name)),
            ("WARC-Segment-Total-Length", only(split & (F.col("part") == F.col("parts")), size + len(HTTP_HEADER))),
            # An extension field: a revisit has no payload to measure.
            ("Payload-Length", only(first, size)),
            ("Content-Type", F.when(first, "application/http;msgtype=response")),
            ("Content-Length", F.octet_length(http) + F.octet_length("block")),
        ).cast("binary"), http.cast("binary"), "block")
    rows.select(record.cast("string").alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").text(folder)


@dataclass
class Record:
    """A record being read: its header fields and what is known of its payload so far."""

    fields: dict[str, str]
    chunk: int = 0
    length: int = 0
    digest: object = field(default_factory=hashlib.sha1)

    def row(self, data: bytes, last: bool) -> tuple:
        self.digest.update(data)
        self.length += len(data)
        self.chunk += 1
        so_far = base64.b32encode(self.digest.digest()).decode()
        return self.fields, self.chunk - 1, data, self.length, so_far, last


def parse(pieces: Iterable[bytes]) -> Iterator[tuple]:
    """Rows (fields, chunk number, data, payload length so far, digest so far, last chunk) of one stream of records.

    ``pieces`` are the parts of the archive between blank lines, in order.  Continuation
    records add chunks to the record before them.
    """
    end, head, left, skip, http, record = BREAK.encode(), b"", 0, 0, False, None
    waiting: tuple | None = None
    for piece in pieces:
        data = piece + end
        while data:
            if skip:
                skip, data = skip - min(skip, len(data)), data[skip:]
            elif left:
                part, data = data[:left], data[left:]
                left -= len(part)
                if http:  # the header of the stored response ends at its blank line
                    http = end not in part
                    part = part.partition(end)[2]
                if part:
                    if waiting:
                        yield waiting
                    waiting = record.row(part, False)
                skip = 0 if left else len(end)
            else:
                head += data
                data = b""
                if end in head.lstrip():
                    text, _, data = head.lstrip().partition(end)
                    head = b""
                    fields = dict(x.split(": ", 1) for x in text.decode().split(LINE)[1:])
                    left = int(fields["Content-Length"])
                    skip = 0 if left else len(end)
                    if fields["WARC-Type"] != "continuation":
                        if record:
                            yield (*(waiting or record.row(b"", True))[:-1], True)
                        record, waiting = Record(fields), None
                        http = fields["WARC-Type"] == "response"
    if record:
        yield (*(waiting or record.row(b"", True))[:-1], True)


CHUNKS = ("page_id long, record_type string, refers_to long, chunk int, data binary, payload_bytes long, "
          "payload_digest string, stored_bytes long, stored_digest string, last boolean")


def read_chunks(spark: SparkSession, folder: str, with_data: bool = True) -> DataFrame:
    """The chunked record table of the archives in ``folder``.

    ``payload_bytes`` and ``payload_digest`` are those the record declares; ``stored_bytes``
    and ``stored_digest`` are measured over the chunks read so far, complete on the last.
    """
    ship_package(spark)

    def number(name: str | None) -> int | None:
        return int(name.rstrip(">").rpartition(":")[2]) if name and not name.endswith(":>") else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (x.as_py() for batch in batches for x in batch.column(0).cast(pa.binary()))
        rows, size = [], 0
        names = [x.split()[0] for x in CHUNKS.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.bool_()]

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for f, chunk, data, length, digest, last in parse(pieces):
            rows.append((number(f.get("WARC-Record-ID")), f["WARC-Type"], number(f.get("WARC-Refers-To")), chunk, data if with_data else None,
                         int(f["Payload-Length"]), f["WARC-Payload-Digest"].removeprefix("sha1:"), length, digest, last))
            size += len(data)
            if len(rows) >= 5000 or size > 4 * SEGMENT_BYTES:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    lines = spark.read.option("lineSep", BREAK).schema("value string").text(folder).select(F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(run, CHUNKS)


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and return one row per record.

    Columns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.  A response's
    size and digest are those measured while reading; a revisit's are those it declares.
    """
    folder = run_dir(spark, "page_archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet").select(F.col("page_id").cast("long").alias("page_id"), "url", "html"), folder)
    stored = F.col("record_type") == "response"
    return read_chunks(spark, folder, with_data=False).where("last").select(
        "page_id", F.when(stored, F.col("stored_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.col("stored_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")
