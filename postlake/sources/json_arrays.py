"""Files that hold one JSON array each, read element by element.

Spark's own readers take such a file as one value, so its size is bounded by what fits in a
row.  This source reads a file in pieces and returns its elements as rows of their own; only
the element at hand is in memory.
"""

from __future__ import annotations

import codecs
import posixpath
from collections.abc import Callable, Iterator
from json import JSONDecodeError, JSONDecoder
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from postlake.sinks.files import filesystem

PIECE_BYTES = 4 << 20
#: Small files are read together up to this many bytes in a task.
TASK_BYTES = 64 << 20
#: Elements of a file up to this size are kept until its end shows that it is valid; a larger file is read twice.
KEEP_BYTES = 16 << 20
SCHEMA = "path string, element_index bigint, text string"
_SPACE = " \t\n\r"


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def array_elements(stream: IO[bytes], piece_bytes: int = PIECE_BYTES) -> Iterator[str]:
    """The texts of the elements of a JSON array; raises ValueError unless ``stream`` holds exactly one valid array."""
    # Values are only checked, so numbers need no conversion.
    decode = JSONDecoder(parse_constant=_refuse, parse_int=len, parse_float=len).raw_decode
    text_of = codecs.getincrementaldecoder("utf-8")("replace").decode
    text, at, ended = "", 0, False

    def more(least: int = 0) -> None:
        nonlocal text, at, ended
        data = stream.read(max(piece_bytes, least))
        ended = not data
        text, at = text[at:] + text_of(data, ended), 0

    def next_sign() -> str:
        nonlocal at
        while True:
            while at < len(text) and text[at] in _SPACE:
                at += 1
            if at < len(text) or ended:
                return text[at : at + 1]
            more()

    if next_sign() != "[":
        raise ValueError("not an array")
    at += 1
    if next_sign() == "]":
        at += 1
    else:
        while True:
            next_sign()
            while True:
                try:
                    end = decode(text, at)[1]
                    # A value at the end of what was read may go on, as may a number before a sign like a point.
                    whole = end < len(text) and text[end] not in ".eE+-0123456789"
                except JSONDecodeError as error:
                    # Far from the end, more text mends nothing but a string that is still open.
                    whole = False
                    if ended or (error.pos < len(text) - 12 and not error.msg.startswith("Unterminated string")):
                        raise ValueError("broken array") from None
                except RecursionError:
                    raise ValueError("nested too deeply") from None
                if whole or ended:
                    break
                more(2 * (len(text) - at))
            yield text[at:end]
            at = end
            sign = next_sign()
            at += 1
            if sign == "]":
                break
            if sign != ",":
                raise ValueError("broken array")
    if next_sign():
        raise ValueError("more than one value")


def checked_elements(open_file: Callable[[], IO[bytes]], size: int, keep_bytes: int = KEEP_BYTES) -> Iterator[str] | None:
    """The elements of a file, or None if it is not one valid array."""
    try:
        with open_file() as stream:
            if size <= keep_bytes:
                return iter(list(array_elements(stream)))
            for _ in array_elements(stream):
                pass
    except ValueError:
        return None

    def again() -> Iterator[str]:
        with open_file() as stream:
            yield from array_elements(stream)

    return again()


class _Files(InputPartition):
    """Files (path below the root, size) that one task reads."""


class JsonArraySource(DataSource):
    """``spark.read.format("json_array").load(folder)``: all files below a folder, hidden ones left out."""

    @classmethod
    def name(cls) -> str:
        return "json_array"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options["path"])


class _Reader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def partitions(self) -> list[InputPartition]:
        import pyarrow.fs as pafs

        fs, base = filesystem(self.root)
        found = fs.get_file_info(pafs.FileSelector(base, recursive=True, allow_not_found=True))
        parts: list[list[tuple[str, int]]] = [[]]
        room = TASK_BYTES
        for info in sorted(found, key=lambda f: f.path):
            path = posixpath.relpath(info.path, base)
            if info.type != pafs.FileType.File or any(part[0] in "._" for part in path.split("/")):
                continue
            if parts[-1] and info.size > room:
                parts.append([])
                room = TASK_BYTES
            parts[-1].append((path, info.size))
            room -= info.size
        return [_Files(part) for part in parts]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(self.root)
        rows: list[tuple[str, int | None, str | None]] = []
        letters = 0

        def batch() -> pa.RecordBatch:
            types = (pa.string(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], ["path", "element_index", "text"])

        for path, size in partition.value:
            elements = checked_elements(lambda: fs.open_input_stream(posixpath.join(base, path)), size)
            for row in [(path, None, None)] if elements is None else ((path, k, text) for k, text in enumerate(elements)):
                rows.append(row)
                letters += len(row[2] or "")
                if letters > PIECE_BYTES or len(rows) >= 10_000:
                    yield batch()
                    rows, letters = [], 0
        if rows:
            yield batch()


def read_json_arrays(spark: SparkSession, root: str) -> DataFrame:
    """One row per array element of every file below ``root``: its ``path``, ``element_index`` and ``text``.

    A file that is not exactly one valid JSON array gives one row without index and text; an
    empty array and a missing folder give none.
    """
    spark.dataSource.register(JsonArraySource)
    return spark.read.format(JsonArraySource.name()).load(root)
