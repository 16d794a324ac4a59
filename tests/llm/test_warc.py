import base64
import gzip
import hashlib
import io

from pyspark.sql import functions as F

from postlake.config import new_work_dir
from postlake.llm.warc import read_archives, read_chunks, write_archives

# Made-up pages; one payload holds text that looks like a record.
PAGES = [
    (1, "http://a.example/", "same"), (5, "http://b.example/", "same"), (3, None, "same"), (2, "http://c.example/é\r\nX: y", "é" * 5000),
    (4, "u", None), (6, "u", ""), (7, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"), (8, "u", "x\r\n\r\n"), (None, "u", "same"), (9, "u", "short"), (10, "u", "short"),
]


def sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def archive(spark, rows, **options):
    folder = new_work_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), folder, **options)
    return folder


def test_round_trip_in_chunks(spark):
    table = read_archives(spark, archive(spark, PAGES), chunk_bytes=999)
    records = {}
    for row in table.orderBy("record_id", "chunk_no").collect():
        records.setdefault(row.record_id, []).append(row)
    assert len(records) == len(PAGES)
    last_of = {}
    for page_id, _, html in PAGES:
        last_of[html or ""] = max(page_id or 0, last_of.get(html or "", 0))
    for page_id, url, html in PAGES:
        rows = records[f"<urn:page:{'' if page_id is None else page_id}>"]
        text, last = html or "", rows[-1]
        first = last_of[text]
        assert last.complete and not any(r.complete for r in rows[:-1]) and last.declared_bytes == len(text.encode()) and last.declared_digest == sha1(text)
        if page_id == first:
            assert last.record_type == "response" and last.refers_to is None
            assert b"".join(r.chunk for r in rows).decode() == text and last.digest == sha1(text)
            assert [r.digest for r in rows] == [base64.b32encode(hashlib.sha1(text.encode()[: r.payload_bytes]).digest()).decode() for r in rows]
            assert all(len(r.chunk) <= 999 for r in rows)
        else:
            assert last.record_type == "revisit" and last.refers_to == f"<urn:page:{first}>" and last.payload_bytes == 0


def test_short_payloads_are_stored_each_time(spark):
    got = read_archives(spark, archive(spark, PAGES, revisit_from=5), payload=False)
    assert {r.record_id for r in got.where("record_type = 'revisit'").collect()} == {"<urn:page:9>"}
    assert got.where(F.col("chunk").isNotNull()).count() == 0


def test_cut_off_and_joined_archives():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 10\r\n\r\n0123456789\r\n\r\n"
    two = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(record) + gzip.compress(record))))
    assert [(r["chunk"], r["complete"]) for r in read_chunks("a", two, 8)] == [(b"01234567", False), (b"89", True)] * 2
    assert [(r["chunk"], r["complete"]) for r in read_chunks("a", io.BufferedReader(io.BytesIO(record[:-8])), 8)] == [(b"012345", False)]


def test_empty_table(spark):
    assert read_archives(spark, archive(spark, [])).count() == 0
