"""A table of JSON lines whose files can be packed or replaced while it keeps its name.

Every rewrite puts its files into a folder of its own, a version.  What SQL reads under the
table's name is a view that says which files of which versions count.  One statement replaces
that view, so a job that stops earlier leaves the table as it was, and readers never see a row
twice.  Files that no longer count stay until the storage's own retention rule takes them.

One job at a time may write to a table; any number may read.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from postlake.sinks.curated import write_curated_json
from postlake.sinks.files import filesystem
from postlake.sources import catalog

MB = 1 << 20
ANY_SIZE = (0, (1 << 63) - 1)
VERSIONS = "postlake.versions"
_CHUNK = 8 * MB
_PACK = "target string, parts array<struct<path: string, start: bigint, end: bigint>>"


@dataclass
class VersionedTable:
    """The table ``name`` (``database.table``) with the columns ``ddl`` and its files below ``path``.

    Packing aims at files of ``smallest`` to ``largest`` bytes; ``largest`` is at least four times ``smallest``.
    """

    spark: SparkSession
    name: str
    path: str
    ddl: str
    smallest: int = 64 * MB
    largest: int = 256 * MB

    def __post_init__(self) -> None:
        self.files_table = catalog.register_folder(
            self.spark, f"{self.name}_files", self.path, "json", self.ddl, {"recursiveFileLookup": "true"}
        )

    def versions(self) -> dict[str, tuple[int, int]]:
        """The versions that count, oldest first, each with the least and greatest size of its files that do."""
        if not self.spark.catalog.tableExists(self.name):
            return {}
        kept = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
        return {version: tuple(sizes) for version, sizes in json.loads(kept[VERSIONS]).items()}

    def _switch(self, versions: dict[str, tuple[int, int]]) -> None:
        """Let exactly the files of these versions count, all at once."""
        self.spark.catalog.refreshTable(self.files_table)
        counts = " OR ".join(
            f"(contains(_metadata.file_path, '/version={version}/') AND _metadata.file_size BETWEEN {least} AND {greatest})"
            for version, (least, greatest) in versions.items()
        )
        columns = ", ".join(catalog.quoted(c) for c in self.spark.table(self.files_table).columns)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ({catalog.literal(VERSIONS)} = {catalog.literal(json.dumps(versions))}) "
            f"AS SELECT {columns} FROM {self.files_table} WHERE {counts}"
        )

    def files(self) -> dict[str, int]:
        """Path and size of every file that counts."""
        import pyarrow.fs as pafs

        fs, base = filesystem(self.path)
        found = {}
        for version, (least, greatest) in self.versions().items():
            folder = f"{base}/version={version}"
            for info in fs.get_file_info(pafs.FileSelector(folder, recursive=True, allow_not_found=True)):
                hidden = any(map(_is_hidden, posixpath.relpath(info.path, folder).split("/")))
                if info.type == pafs.FileType.File and not hidden and least <= info.size <= greatest:
                    found[info.path] = info.size
        return found

    def replace(self, rows: DataFrame, file_per: str | None = None) -> None:
        """Make ``rows`` the whole table; they may come from the table itself.

        ``file_per`` names a further column of ``rows``: each of its values gets one file.
        """
        version = uuid.uuid4().hex
        if file_per:
            # Rows of one value meet in one task, which writes one file for each value it has.
            rows.repartition(file_per).write.partitionBy(file_per).json(self._folder(version), timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        else:
            write_curated_json(rows, self._folder(version))
        self._switch({version: ANY_SIZE})

    def append(self, rows: DataFrame) -> None:
        """Add rows to a table that has been filled before."""
        write_curated_json(rows, self._folder(list(self.versions())[-1]))
        self.spark.catalog.refreshTable(self.files_table)

    def _folder(self, version: str) -> str:
        return f"{self.path}/version={version}"

    def compact(self) -> int:
        """Pack small files into larger ones and cut very large ones; returns how many files were written.

        Files of a fitting size are left alone.  Lines are copied as they are, so no value changes.
        At most one small file remains, and only if there is nothing to pack it with.
        """
        files = self.files()
        packs = pack_files(files, self.smallest, self.largest)
        if not packs:
            return 0
        version = uuid.uuid4().hex
        rows = [(f"version={version}/{version[:8]}-{k:06d}.json", parts) for k, parts in enumerate(packs)]
        plan = self.spark.createDataFrame(rows, _PACK).repartition(len(rows))
        plan.mapInPandas(_copier(self.path), "target string").write.format("noop").mode("overwrite").save()
        fitting = {path for path, size in files.items() if self.smallest <= size <= self.largest}
        kept = {
            v: (max(least, self.smallest), min(greatest, self.largest))
            for v, (least, greatest) in self.versions().items()
            if any(f"/version={v}/" in path for path in fitting)
        }
        self._switch(kept | {version: ANY_SIZE})
        return len(packs)


def _is_hidden(name: str) -> bool:
    """Whether readers skip a file or folder; ``_column=value`` is a folder of data."""
    return name.startswith(".") or name.startswith("_") and "=" not in name


def pack_files(files: dict[str, int], smallest: int, largest: int) -> list[list[tuple[str, int, int]]]:
    """Which byte ranges of ill-sized files make up each new file; empty if nothing can be gained."""
    packs = []
    for path, size in sorted(files.items()):
        if size > largest:
            pieces = size // (2 * smallest)
            cuts = [size * k // pieces for k in range(pieces + 1)]
            packs += [[(path, start, end)] for start, end in zip(cuts, cuts[1:])]
    small = [(path, 0, size) for path, size in sorted(files.items()) if size < smallest]
    if len(small) == 1 and not packs:
        return []
    pack, filled = [], 0
    for part in small:
        pack.append(part)
        filled += part[2]
        if filled >= smallest:
            packs.append(pack)
            pack, filled = [], 0
    if pack and packs:
        packs[-1] = packs[-1] + pack
    elif pack:
        packs.append(pack)
    return packs


def _line_start(file, at: int, size: int) -> int:
    """Where the first line begins that starts at ``at`` or later."""
    if at == 0:
        return 0
    at -= 1
    file.seek(at)
    while at < size:
        chunk = file.read(64 << 10)
        if (found := chunk.find(b"\n")) >= 0:
            return at + found + 1
        at += len(chunk)
    return size


def copy_lines(source, size: int, start: int, end: int, out) -> None:
    """Copy the lines that start in ``start`` to ``end - 1``, each with a line end."""
    at, stop = _line_start(source, start, size), _line_start(source, end, size)
    source.seek(at)
    chunk = b"\n"
    while at < stop:
        chunk = source.read(min(_CHUNK, stop - at))
        out.write(chunk)
        at += len(chunk)
    if not chunk.endswith(b"\n"):
        out.write(b"\n")


def _copier(root: str):
    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = filesystem(root)
        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            for target, parts in zip(batch["target"], batch["parts"]):
                folder, name = posixpath.split(f"{base}/{target}")
                fs.create_dir(folder, recursive=True)
                hidden = f"{folder}/.{name}.{attempt}"
                with fs.open_output_stream(hidden) as out:
                    for part in parts:
                        with fs.open_input_file(part["path"]) as source:
                            copy_lines(source, source.size(), part["start"], part["end"], out)
                fs.move(hidden, f"{folder}/{name}")
            yield batch[["target"]]

    return copy
