"""Find and remove benchmark passages in training documents.

The test items are cut into windows of consecutive normalised words, and the
hashes of all windows are broadcast.  Each task slides over the words of its
documents, looks every window up, and compares the words themselves before it
counts a hit, so a hash collision never marks a clean document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.config import read_table
from postlake.llm.words import Block, blocks, plain_words, runs_of

WINDOW = 10
#: Windows broadcast at once, some 100 MB in a task; a larger benchmark takes one pass for each such part.
MAX_WINDOWS = 400_000

_HITS = "array<struct<first: long, words: long, item: string>>"


def _spelled(block: Block, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(block.data[a:b].tobytes() for a, b in zip(starts, ends))


class WindowSet:
    """The windows of some test items, by the hash of their words."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.items: dict[int, dict[int, dict[bytes, set[str | None]]]] = {}  # length -> hash -> words -> items
        self.size = 0

    def add(self, item: str | None, text: str | None) -> None:
        for block in blocks(pa.array([text], pa.string())):
            folded, starts, ends = plain_words(block)
            length = min(self.window, len(starts))
            if length:
                for i, h in enumerate(runs_of(folded.span_hashes(starts, ends), length).tolist()):
                    words = _spelled(folded, starts[i : i + length], ends[i : i + length])
                    self.items.setdefault(length, {}).setdefault(h, {}).setdefault(words, set()).add(item)
                    self.size += 1

    @cached_property
    def lookup(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """For each window length a first sieve on 20 bits of the hash, and the sorted hashes."""
        out = {}
        for length, known in self.items.items():
            hashes = np.sort(np.fromiter(known, np.uint64, len(known)))
            sieve = np.zeros(1 << 20, bool)
            sieve[(hashes >> np.uint64(44)).astype(np.int64)] = True
            out[length] = sieve, hashes
        return out

    def hits(self, texts: pa.Array) -> Iterator[tuple[Block, np.ndarray, list[list[tuple[int, int, str | None]]]]]:
        """For each block, the words of each text and its hits as (first word, words, item)."""
        for block in blocks(texts):
            folded, starts, ends = plain_words(block)
            text = block.text_of(starts)
            hashes = folded.span_hashes(starts, ends)
            first_word = np.searchsorted(text, np.arange(len(block) + 1))
            found: list[list[tuple[int, int, str | None]]] = [[] for _ in range(len(block))]
            for length, (sieve, known) in self.lookup.items():
                windows = runs_of(hashes, length)
                at = np.flatnonzero(sieve[(windows >> np.uint64(44)).astype(np.int64)])
                at = at[(text[at] == text[at + length - 1]) & np.isin(windows[at], known)]
                for i in at.tolist():
                    words = _spelled(folded, starts[i : i + length], ends[i : i + length])
                    for item in self.items[length][int(windows[i])].get(words, ()):
                        found[text[i]].append((i - int(first_word[text[i]]), length, item))
            yield block, np.diff(first_word), found


def window_sets(items: DataFrame, id_col: str, text_col: str, window: int, max_windows: int) -> Iterator[WindowSet]:
    """The test items in parts of about ``max_windows`` windows; at least one, maybe empty."""
    part = WindowSet(window)
    for item, text in items.select(items[id_col].cast("string"), items[text_col].cast("string")).toLocalIterator():
        part.add(item, text)
        if part.size >= max_windows:
            yield part
            part = WindowSet(window)
    yield part


def _summary(n_words: int, hits: list[tuple[int, int, str | None]]) -> tuple[int, int, str, bool]:
    hit = set(chain.from_iterable(range(first, first + words) for first, words, _ in hits))
    items = sorted({item for *_, item in hits if item is not None})
    return len(hit), len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), bool(hit)


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, max_windows: int = MAX_WINDOWS,
) -> DataFrame:
    """How much of every document is copied from which test items.

    One row per row of ``docs``, repeated rows and null ids included.  A null or empty
    text has no words.  An item shorter than the window counts as one window, an item
    without words never matches, and one without an id marks words but is not listed.
    Without items every document is clean.
    """
    sc = docs.sparkSession.sparkContext
    found = docs.select(
        docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.array().cast(_HITS).alias("hits"),
    )
    for part in window_sets(items, item_id_col, item_text_col, window, max_windows):
        shared = sc.broadcast(part)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, n_words, hits in shared.value.hits(batch.column(1)):
                    rows = batch.slice(block.first, len(block))
                    hits = [[*before, *({"first": a, "words": n, "item": i} for a, n, i in new)] for before, new in zip(rows.column(3).to_pylist(), hits)]
                    yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(n_words, pa.int64()), pa.array(hits, rows.schema.field(3).type)], rows.schema.names)

        last = found
        found = found.mapInArrow(scan, found.schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, n_words, hits in shared.value.hits(batch.column(1)):
                rows = batch.slice(block.first, len(block))
                before = [[(h["first"], h["words"], h["item"]) for h in hs] for hs in rows.column(3).to_pylist()]
                made = [_summary(n, [*a, *b]) for n, a, b in zip(n_words, before, hits)]
                columns = zip(*made)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(n_words, pa.int64()), *map(pa.array, columns)], ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    # The last part's pass also sums up, so the texts are not passed on once more.
    return last.mapInArrow(finish, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def without_contaminated(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
    window: int = WINDOW, max_windows: int = MAX_WINDOWS,
) -> DataFrame:
    """The rows of ``docs`` that hold no window of any item, with all their columns."""
    at = docs.columns.index(text_col)
    for part in window_sets(items, item_id_col, item_text_col, window, max_windows):
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = [not hits for _, _, found in shared.value.hits(batch.column(at)) for hits in found]
                yield batch.filter(pa.array(keep, pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words stand in passages of the benchmark."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
