"""Remove passages that stand in several documents.

From every sentence a run goes on until it has enough sentences and words, and is hashed
by its words.  Of runs that occur more than once in the whole corpus the first is kept, in
order of document id and position; the sentences of all others are removed.  Runs overlap,
so a longer passage is covered run by run.

A shared passage can lack whole sentences, so windows of a fixed number of words are compared
too.  Of all windows that start at neighbouring words the one with the least hash is taken,
wherever it stands: every passage of ``PASSAGE_WORDS`` words holds a window that is taken in
all its copies.  Windows that an earlier document has are removed word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.config import cut_lineage, read_table
from postlake.llm.words import SPACED_WORDS, Block, blocks, byte_set, stretches_of

#: Fewest sentences in a run, and the fewest words that make it a passage and no mere phrase.
RUN_SENTENCES = 2
RUN_WORDS = 10
#: Words of a passage that is found wherever it starts and ends, and of the windows compared for
#: it.  Windows taken from one passage leave no gap, as they start at most their own length apart.
PASSAGE_WORDS = 50
WINDOW_WORDS = 26
_CLOSING = byte_set(b".!?")


def sentences(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of the block, and the number of the first word of every sentence.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, or at a line break.
    """
    starts, ends = block.spans(SPACED_WORDS[block.data])
    if not len(starts):
        return starts, ends, starts
    lines = np.cumsum(block.data == ord("\n"))
    text = block.text_of(starts)
    closes = _CLOSING[block.data[ends - 1]]
    closes[:-1] |= (lines[starts[1:]] != lines[starts[:-1]]) | (text[1:] != text[:-1])
    return starts, ends, np.append(0, np.flatnonzero(closes[:-1]) + 1)


def sentence_runs(first: np.ndarray, text: np.ndarray, run_sentences: int, run_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the shortest run from each sentence that is long enough and stays in its text."""
    edges = np.append(first, len(text))
    to = np.maximum(np.arange(len(first)) + run_sentences, np.searchsorted(edges, first + run_words))
    fits = np.flatnonzero(to < len(edges))
    start, end = first[fits], edges[to[fits]]
    whole = text[start] == text[end - 1]
    return start[whole], end[whole]


def _over_runs(pick: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """``pick``, a minimum or maximum, of every run of ``length`` consecutive values."""
    size = 1
    while 2 * size <= length:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (length - size)], values[length - size :])


def windows(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """First words of the windows taken, given the hash and the text of every word."""
    if len(words) < PASSAGE_WORDS:
        return np.empty(0, np.int64)
    at = np.arange(len(words) - WINDOW_WORDS + 1)
    hashes = stretches_of(words, at, at + WINDOW_WORDS)
    near = PASSAGE_WORDS - WINDOW_WORDS + 1
    least = _over_runs(np.minimum, hashes, near)
    least[text[: len(least)] != text[PASSAGE_WORDS - 1 :]] = 0
    return np.flatnonzero(_over_runs(np.maximum, np.pad(least, near - 1), near) == hashes)


def passages(docs: DataFrame, run_sentences: int, run_words: int) -> DataFrame:
    """(hash, doc_id, row_key, span) of every run and window; hashes of runs are even, those of windows odd.

    The span is the first word, counted from 0, times 2**32, plus the number of words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                starts, ends, first = sentences(block)
                text = block.text_of(starts)
                start, end = sentence_runs(first, text, run_sentences, run_words)
                words = block.span_hashes(starts, ends)
                taken = windows(words, text)
                is_window = np.repeat(np.array([0, 1], np.uint64), [len(start), len(taken)])
                start, end = np.append(start, taken), np.append(end, taken + WINDOW_WORDS)
                hashes = stretches_of(words, start, end) & ~np.uint64(1) | is_window
                own = start - np.searchsorted(text, text[start])
                rows = pa.array(text[start] + block.first)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows), pa.array((own << 32) + end - start)], ["hash", "doc_id", "row_key", "span"])

    return docs.mapInArrow(run, "hash long, doc_id long, row_key long, span long")


def without_words(text: bytes, starts: np.ndarray, spans: np.ndarray) -> tuple[bytes, np.ndarray]:
    """``text`` without the words of the spans and the white space after them, and which words are gone."""
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, spans >> 32, 1)
    np.add.at(change, (spans >> 32) + (spans & 0xFFFFFFFF), -1)
    gone = np.cumsum(change[:-1]) > 0
    flips = np.flatnonzero(np.diff(gone, prepend=False))
    cuts = [0, *starts[flips].tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])), gone


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_sentences: int = RUN_SENTENCES, run_words: int = RUN_WORDS
) -> DataFrame:
    """(doc_id, n_sentences, n_removed, text) for every row of ``docs``.

    ``n_removed`` counts the sentences that are removed as a whole or in part.
    A text without sentences stays as it is, null included.  Rows equal in id and text
    count as one and are treated alike; rows without an id come first in order.
    """
    ids, text = docs[id_col].cast("long"), docs[text_col].cast("string")
    rows = docs.select(ids.alias("doc_id"), F.xxhash64(ids, text).alias("row_key"), text.alias("text"))
    runs = passages(rows, run_sentences, run_words)
    place = F.struct("doc_id", "row_key", "span")
    # A window that repeats within one document only is no passage of another.
    differ = lambda a, b: F.when(F.col("hash") % 2 == 0, ~a.eqNullSafe(b)).otherwise(a["row_key"] != b["row_key"])
    ends = runs.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = cut_lineage(ends.where(differ(F.col("first"), F.col("last"))).select("hash", "first"))
    later = runs.join(repeated, "hash").where(differ(place, F.col("first")))
    covered = later.groupBy(F.col("row_key").alias("covered_key")).agg(F.collect_set("span").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(1), batch.column(2)
            for block in blocks(texts):
                starts, _, first = sentences(block)
                limits = np.arange(len(block) + 1)
                word, sentence = (np.searchsorted(block.text_of(at), limits) for at in (starts, starts[first]))
                removed, out = np.zeros(len(block), np.int64), texts[block.first : block.last].to_pylist()
                for i in range(len(block)):
                    if (found := spans[block.first + i]).is_valid:
                        lo, hi = block.offsets[i : i + 2]
                        left, gone = without_words(block.data[lo:hi].tobytes(), starts[word[i] : word[i + 1]] - lo, found.values.to_numpy())
                        removed[i] = np.logical_or.reduceat(gone, first[sentence[i] : sentence[i + 1]] - word[i]).sum()
                        out[i] = left.decode()
                yield pa.RecordBatch.from_arrays([batch.column(0)[block.first : block.last], pa.array(np.diff(sentence), pa.int64()), pa.array(removed), pa.array(out, pa.string())], ["doc_id", "n_sentences", "n_removed", "text"])

    found = rows.join(covered, F.col("row_key") == F.col("covered_key"), "left")
    return found.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_sentences long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has already."""
    return without_repeated_passages(read_table(spark, data_dir, "documents"))
