"""Language-model scores of documents by stupid backoff.

A word is scored by how often it follows the two words before it, relative to how often
those occur; if the triple is unknown, by a discounted score after one word, and then by a
share of the word alone.  Counts come from all other documents, so no text vouches for itself.

The counts are relational: documents are grouped into blocks, each block sends every
different n-gram once, with its count, to the table part that the n-gram's hash names;
the parts add up and answer with the totals, which are joined to the n-grams of the
block and summed for each document.  A frequent n-gram costs one entry for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import compress, decompress

from postlake.config import new_work_dir, read_table
from postlake.llm.words import blocks, plain_words, runs_of
from postlake.sinks.files import filesystem

ORDER = 3
BACKOFF = 0.4
#: Text in a block of documents, and different n-grams in a part of the count table.
TEXT_BYTES = 4 << 20
PART_NGRAMS = 2_000_000
#: Bits of an n-gram's hash beyond those that number all n-grams: two of 16 million may be taken for one.
SPARE_BITS = 24


def _packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes with all first bytes together, then all second ones: the leading bytes hardly change."""
    return compress(np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T))


def _unpacked(packed: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(decompress(packed), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def word_blocks(docs: DataFrame) -> DataFrame:
    """One row for some documents each: ids, words in each, different words, and the words by number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in blocks(batch.column(1), TEXT_BYTES):
                folded, starts, ends = plain_words(block)
                vocabulary, words = np.unique(folded.span_hashes(starts, ends), return_inverse=True)
                lengths = np.bincount(block.text_of(starts), minlength=len(block))
                ids = batch.column(0)[block.first : block.last].to_pylist()
                yield pa.RecordBatch.from_pylist([{
                    "block": number, "ids": ids, "n_words": len(words), "lengths": lengths.astype(np.uint32).tobytes(),
                    "vocabulary": vocabulary.tobytes(), "words": compress(words.astype(np.uint32)),
                }], pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("n_words", pa.int64()), ("lengths", pa.binary()), ("vocabulary", pa.binary()), ("words", pa.binary())]))
                number += 1

    return docs.mapInArrow(run, "block long, ids array<long>, n_words long, lengths binary, vocabulary binary, words binary")


def _ngrams(lengths: bytes, vocabulary: bytes, words: bytes, order: int, hash_bits: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """For each word its document, and for each n up to ``order`` the n-grams and where each ends.

    Hashes keep their first ``hash_bits`` bits: the others, all zero, take no room when packed.
    """
    kept = np.uint64((1 << 64) - (1 << (64 - hash_bits)))
    doc = np.repeat(np.arange(len(lengths) // 4), np.frombuffer(lengths, np.uint32))
    hashes = np.frombuffer(vocabulary, np.uint64)[np.frombuffer(decompress(words), np.uint32)]
    grams, ends = [], []
    for n in range(1, order + 1):
        runs = runs_of(hashes, n)
        at = np.flatnonzero(doc[: len(runs)] == doc[n - 1 :]) if len(runs) else np.empty(0, int)
        grams.append((runs[at] + np.uint64(n * 0x9E3779B97F4A7C15 % (1 << 64))) & kept)
        ends.append(at + n - 1)
    return doc, grams, ends


def _score_block(row: dict, totals: np.ndarray, corpus_words: int, order: int, hash_bits: int, backoff: float) -> tuple[np.ndarray, np.ndarray]:
    """Sum of log10 scores and number of unknown words of each document of a block."""
    doc, grams, ends = _ngrams(row["lengths"], row["vocabulary"], row["words"], order, hash_bits)
    known = np.unique(np.concatenate(grams))
    elsewhere = np.zeros((order + 1, len(doc)))  # count in other documents of the n-gram that ends at each word
    for n, (gram, end) in enumerate(zip(grams, ends), 1):
        at = np.searchsorted(known, gram)
        _, own, times = np.unique(doc[end] * len(known) + at, return_inverse=True, return_counts=True)
        elsewhere[n, end] = totals[at] - times[own]
    others = np.maximum(1, corpus_words - np.bincount(doc, minlength=len(row["ids"])))[doc]
    score, discount = np.zeros(len(doc)), np.ones(len(doc))
    position = np.arange(len(doc)) - np.searchsorted(doc, doc)
    for n in range(order, 0, -1):
        context = others if n == 1 else np.append(0, elsewhere[n - 1, :-1])
        found = (score == 0) & (elsewhere[n] > 0)
        score[found] = discount[found] * elsewhere[n, found] / context[found]
        discount[(score == 0) & (position >= n - 1)] *= backoff
    unknown = score == 0
    score[unknown] = discount[unknown] / others[unknown]
    per_doc = lambda weights: np.bincount(doc, weights, len(row["ids"]))
    return per_doc(np.log10(score)), per_doc(unknown).astype(np.int64)


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """(doc_id, n_words, n_unknown, score) for every row of ``docs``.

    ``score`` is the mean log10 score of the words; null for a text without words.  Every
    row is a document of its own, so repeated rows know each other's words.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "word-blocks")
    # One block is one row group, so that a single block can be read back later.
    writer = word_blocks(docs.select(docs[id_col].cast("long"), docs[text_col].cast("string"))).write
    writer.options(**{"compression": "zstd", "parquet.block.row.count.limit": "1"}).parquet(folder)
    table = spark.read.parquet(folder)
    corpus_words = table.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    part_bits = max(1, (order * corpus_words // PART_NGRAMS).bit_length())
    hash_bits = min(64, (order * corpus_words).bit_length() + SPARE_BITS)
    limits = np.arange(1 << part_bits, dtype=np.uint64) << np.uint64(64 - part_bits)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams, counts = np.unique(np.concatenate(_ngrams(row["lengths"], row["vocabulary"], row["words"], order, hash_bits)[1]), return_counts=True)
                cuts = np.searchsorted(grams, limits).tolist() + [len(grams)]
                for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b or (part == 0 and not len(grams)):  # a block without words asks for nothing, once
                        yield pa.RecordBatch.from_pydict({"part": [part], "block": [row["block"]], "file": [row["file"]], "grams": [_packed(grams[a:b])], "counts": [counts[a:b].astype(np.uint32).tobytes()]}, pa.schema([("part", pa.int32()), ("block", pa.int64()), ("file", pa.string()), ("grams", pa.binary()), ("counts", pa.binary())]))

    def count(rows: pa.Table) -> pa.Table:
        grams = [_unpacked(x.as_buffer()) for x in rows.column("grams")]
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in rows.column("counts")])
        _, at = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(at, counts).astype(np.int64)[at]
        answers = np.split(totals, np.cumsum([len(x) for x in grams])[:-1])
        return pa.table({"block": rows.column("block"), "file": rows.column("file"), "part": rows.column("part"), "totals": pa.array(map(compress, answers), pa.binary())})

    def add_up(answers: pa.Table) -> pa.Table:
        number, (fs, path) = answers.column("block")[0].as_py(), filesystem(unquote(answers.column("file")[0].as_py()))
        row = pq.read_table(path, filesystem=fs, filters=[("block", "=", number)]).to_pylist()[0]
        parts = answers.sort_by("part").column("totals")
        totals = np.concatenate([np.frombuffer(decompress(x.as_buffer()), np.int64) for x in parts])
        lengths = np.frombuffer(row["lengths"], np.uint32).astype(np.int64)
        scores, unknown = _score_block(row, totals, corpus_words, order, hash_bits, backoff)
        means = pa.array(scores / np.maximum(lengths, 1), mask=lengths == 0)
        return pa.table({"doc_id": pa.array(row["ids"], pa.int64()), "n_words": lengths, "n_unknown": unknown, "score": means})

    asked = table.select("block", F.col("_metadata.file_path").alias("file"), "lengths", "vocabulary", "words").mapInArrow(ask, "part int, block long, file string, grams binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(count, "block long, file string, part int, totals binary")
    # Only the answers are shuffled back; a block's words are read where they lie.
    return answered.groupBy("block").applyInArrow(add_up, "doc_id long, n_words long, n_unknown long, score double")


def document_backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How expected each document's wording is, given all other documents."""
    return backoff_scores(read_table(spark, data_dir, "documents"))
