"""Archives read back byte for byte, with payloads cut into chunks and equal ones stored once."""

import base64
import hashlib

from tidewater.llm.warc import page_archive_records, read_chunks, write_archives
from tidewater.session import run_dir

# Made-up page sources, some with the archive format's own separators in them.
PAGES = [
    (1, "http://a/1", "<p>one</p>"), (2, "http://a/2", None), (3, None, ""), (4, "http://a/\r\n4", "<p>one</p>"),
    (5, "u", "\r\n\r\n\r\nWARC/1.1\r\n\r\n"), (6, "u", "x\r\n"), (7, "u", "\r\r\n\r\n" * 5), (8, "u", "é" * 5000),
    (9, "u", "<p>one</p>"), (10, "u", "\n"), (11, "u", "ab\r\n\r\n" * 400),
]


def test_round_trip(spark):
    folder = run_dir(spark, "test")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2), folder, segment_bytes=1001)
    rows = sorted(read_chunks(spark, folder).collect(), key=lambda r: (r.page_id, r.chunk))
    payload = {i: (html or "").encode() for i, _, html in PAGES}
    newest = {p: max(i for i in payload if payload[i] == p) for p in payload.values()}
    assert {r.page_id for r in rows} == set(payload)
    assert max(len(r.data) for r in rows) <= 1001
    for i, p in payload.items():
        own = [r for r in rows if r.page_id == i]
        assert [r.chunk for r in own] == list(range(len(own))) and [r.last for r in own] == [False] * (len(own) - 1) + [True]
        kept = newest[p] == i
        assert b"".join(r.data for r in own) == (p if kept else b"")
        assert own[-1].record_type == ("response" if kept else "revisit")
        assert own[-1].refers_to == (None if kept else newest[p])
        assert own[-1].payload_bytes == len(p)
        digest = base64.b32encode(hashlib.sha1(p).digest()).decode()
        assert own[-1].payload_digest == digest and (not kept or own[-1].stored_digest == digest)


def test_every_page_has_one_record(spark, data_root):
    rows = page_archive_records(spark, f"{data_root}/sf0.001").collect()
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").collect()}
    assert {r.page_id: r.payload_bytes for r in rows} == {i: len(p) for i, p in pages.items()} and len(rows) == len(pages)


def test_empty_table(spark):
    folder = run_dir(spark, "test")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_chunks(spark, folder).count() == 0
