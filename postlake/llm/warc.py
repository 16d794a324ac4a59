"""Web archives (WARC) written from a table of pages and read back in chunks.

Spark writes the archives as text whose line separator is the blank lines that end a
record, so its output committer makes retries safe.  A payload is stored once; the
other records with equal payloads are revisits that refer to it.

Reading streams each archive and yields a table of (record, chunk number) rows.  A row
holds at most one chunk of the payload and the digest of all chunks so far, so no
record is ever held in memory as a whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.config import cut_lineage, new_work_dir, read_table
from postlake.sinks.files import filesystem

CHUNK_BYTES = 1 << 20
#: Chunks of this many bytes in all are handed to Spark at once.
BATCH_BYTES = 4 << 20
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

CHUNKS = """archive string, record_id string, record_type string, target_uri string, refers_to string, declared_digest string,
    declared_bytes long, chunk_no long, chunk binary, payload_bytes long, digest string, complete boolean"""


def sha1_base32(value: Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in upper-case base32, as archives state it."""
    digest = F.sha1(value)
    letters = []
    for part in range(8):  # 5 hexadecimal digits are 4 letters
        bits = F.conv(F.substring(digest, 5 * part + 1, 5), 16, 10).cast("int")
        letters += [F.substr(F.lit(_BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", revisit_from: int = 0) -> None:
    """Write one record for every row of ``pages`` to gzipped archives in ``folder``.

    Among rows with equal payloads of at least ``revisit_from`` bytes the one with the
    largest id is the response and the others are revisits; shorter payloads are all
    responses.  A null payload is empty, a null URL is left out.  A row without an id is
    a revisit if another row has its payload.
    """
    payload = F.coalesce(pages[payload_col].cast("string"), F.lit(""))
    rows = pages.select(pages[id_col].cast("long").alias("id"), pages[url_col].cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    shared = rows.where(F.octet_length("payload") >= revisit_from).groupBy("sha1").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n"))
    shared = cut_lineage(shared.where("n > 1").select("sha1", "first"))

    rows = rows.join(shared, "sha1", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    optional = lambda name, value: F.coalesce(line(name, value), F.lit(""))
    urn = lambda value: F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.octet_length("payload").cast("string")), F.lit("\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("id"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        optional("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
        optional("WARC-Refers-To", F.when(revisit, urn(F.col("first")))),
        optional("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1_base32(F.col("payload")))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block,
    )
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _header(stream: BinaryIO) -> dict[str, str] | None:
    """Fields up to the next blank line, by lower-case name; None at the end of the archive."""
    first = stream.readline()
    while first in (b"\r\n", b"\n"):
        first = stream.readline()
    fields = {}
    while first and (line := stream.readline().strip()):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields if first else None


def read_chunks(archive: str, stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Rows of the chunk table from one archive; a cut-off record ends with an incomplete chunk."""
    while (fields := _header(stream)) is not None:
        left = int(fields.get("content-length", 0))
        row = {
            "archive": archive, "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "declared_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        }
        if fields.get("content-type", "").startswith("application/http"):
            head = b""
            while left and not head.endswith(b"\r\n\r\n") and (line := stream.readline(left)):
                head += line
                left -= len(line)
            lengths = [int(x.partition(b":")[2]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            row["declared_bytes"] = lengths[0] if lengths else None
        digest, done, number = hashlib.sha1(), 0, 0
        while True:
            chunk = stream.read(min(chunk_bytes, left))
            cut_off = len(chunk) < min(chunk_bytes, left)
            left -= len(chunk)
            done += len(chunk)
            digest.update(chunk)
            yield row | {"chunk_no": number, "chunk": chunk, "payload_bytes": done, "digest": base64.b32encode(digest.digest()).decode(), "complete": not left}
            number += 1
            if not left or cut_off:
                break


def read_archives(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES, payload: bool = True) -> DataFrame:
    """The chunk table of all archives in ``folder``, one task for each archive.

    Every record has one row at least; its last row has ``complete`` true, all its bytes
    counted in ``payload_bytes`` and the payload's ``digest``.  ``payload=False`` leaves
    ``chunk`` null, for checks that need no content.
    """
    archives = spark.read.format("binaryFile").load(folder).select("path")
    schema = spark.createDataFrame([], CHUNKS).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                files, path = filesystem(archive)
                rows, held = [], 0
                with files.open_input_stream(path, compression=None) as raw:
                    stream = io.BufferedReader(raw, 1 << 16)
                    if stream.peek(2)[:2] == b"\x1f\x8b":
                        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
                    for row in read_chunks(archive, stream, chunk_bytes):
                        held += len(row["chunk"]) + 500
                        rows.append(row if payload else row | {"chunk": None})
                        if held >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    # A fixed number of partitions, as the paths are too few bytes for Spark to keep them apart.
    return archives.repartition(max(1, archives.count())).mapInArrow(run, CHUNKS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report each page's record."""
    folder = new_work_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(.+)>$", 1).try_cast("long")
    whole = F.col("record_type") == "response"
    return read_archives(spark, folder, payload=False).where("complete").select(
        page("record_id").alias("page_id"),
        F.when(whole, F.col("payload_bytes")).otherwise(F.col("declared_bytes")).alias("payload_bytes"),
        F.when(whole, F.col("digest")).otherwise(F.col("declared_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
