"""Writers for files whose names carry meaning (one batch, one snapshot, one poll).

Spark's own writers choose part-file names.  The landing layout of the feed
instead names every batch file (``<topic>/<batch>.json``), so these writers
let each task write its rows' bodies straight to the shared store through
``pyarrow.fs`` (local, HDFS, S3, GCS...).  Writes are idempotent: a retried
task rewrites the same bytes to the same names.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

WRITE_RESULT_SCHEMA = "path string, bytes bigint"

# Reader options that let the local file system open names holding ':'
# (the landing layout has times like 10:00:00 in file names).
COLON_SAFE_READ = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def filesystem(root: str):
    """``(pyarrow file system, path)`` for a folder URI or plain path."""
    import pyarrow.fs as pafs

    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)


def write_named_files(
    df: DataFrame, root: str, path_col: str = "path", body_col: str = "body", mtime_col: str | None = None
) -> DataFrame:
    """Write each row's ``body`` (text) to ``<root>/<path>``; returns one row per file.

    ``mtime_col`` (a timestamp) stamps local files with their landing time, so
    a file-stream reader meets them in landing order; object stores record
    their own upload time instead.  Lazy: the files are written when the
    returned DataFrame is evaluated (``.count()`` or a join that consumes it).

    Rows reach the writer in batches of a few megabytes, however large the
    bodies are, so a task's memory does not grow with the number of its files.
    """
    root = root.rstrip("/")

    def write(rows: Iterator[Row]) -> Iterator[tuple[str, int]]:
        import os

        import pyarrow.fs as pafs

        fs, base = filesystem(root)
        local = isinstance(fs, pafs.LocalFileSystem)
        made: set[str] = set()
        attempt = TaskContext.get().taskAttemptId()
        for rel, body, stamp in rows:
            full = posixpath.join(base, rel)
            parent = posixpath.dirname(full)
            if parent not in made:
                fs.create_dir(parent, recursive=True)
                made.add(parent)
            data = (body or "").encode("utf-8")
            # Readers skip hidden files, so they never see a file half written.
            hidden = posixpath.join(parent, f".{posixpath.basename(full)}.{attempt}")
            with fs.open_output_stream(hidden) as out:
                out.write(data)
            if local and stamp is not None:
                os.utime(hidden, ns=(stamp * 1000, stamp * 1000))
            fs.move(hidden, full)
            yield rel, len(data)

    stamp = F.unix_micros(F.col(mtime_col).cast("timestamp")) if mtime_col else F.lit(None).cast("bigint")
    rows = df.select(F.col(path_col).alias("path"), F.col(body_col).alias("body"), stamp.alias("mtime"))
    return df.sparkSession.createDataFrame(rows.rdd.mapPartitions(write), WRITE_RESULT_SCHEMA)


def json_array(objects_json, order) -> "F.Column":
    """A JSON array text from a group's object texts, in ``order``.

    Use inside ``groupBy(...).agg``: the group's objects are sorted by
    ``order`` and joined with commas.  Groups here are batches (one poll's
    rows), which the listing limit keeps small.
    """
    packed = F.array_sort(F.collect_list(F.struct(order.alias("k"), objects_json.alias("j"))))
    return F.concat(F.lit("["), F.array_join(F.transform(packed, lambda s: s["j"]), ","), F.lit("]"))


def relative_path(file_path_col, root: str):
    """Path of a read file relative to ``root`` (decoded from the file URI)."""
    decoded = F.url_decode(F.replace(file_path_col, F.lit("+"), F.lit("%2B")))
    marker = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    return F.regexp_extract(decoded, "^.*?" + _regex_escape(marker) + "/(.*)$", 1)


def _regex_escape(text: str) -> str:
    import re

    return re.escape(text)


def path_text_write(path: str, text: str) -> None:
    """Write a small text file (a run report) from the driver to the shared store."""
    import posixpath

    fs, full = filesystem(path)
    fs.create_dir(posixpath.dirname(full), recursive=True)
    with fs.open_output_stream(full) as out:
        out.write(text.encode("utf-8"))


def exists(path: str) -> bool:
    """Whether a file or folder exists on the shared store."""
    import pyarrow.fs as pafs

    fs, full = filesystem(path)
    return fs.get_file_info(full).type != pafs.FileType.NotFound


def read_back(spark, path: str, schema, read):
    """``read(path)`` when something was written there, else no rows with ``schema``.

    A job whose input held nothing writes no files; reading its output then
    gives an empty result rather than an error.
    """
    if not exists(path):
        return spark.createDataFrame([], schema)
    return read(path)
