"""A text quality classifier on learned subword vectors.

Every word and every run of 3 to 5 characters hashes to a row of a table of learned
vectors.  A document is the average of its rows; a softmax layer on top gives the
class probabilities.  Both are trained together by stochastic gradient descent.

Because the layer is linear, the average of each row's class scores equals the score
of the average vector, so scoring needs one small table look-up for each feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.config import read_table
from postlake.llm.words import SPACED_WORDS, Block, blocks

BUCKETS = 1 << 17
CHARACTER_RUNS = (3, 4, 5)
#: Labelled documents used for training, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 3_000
KEEP_FROM = 0.7


def features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of (text of the block, row of the table), one array for the words and one for each run length.

    A run of characters may begin with the white space before a word but holds no other.
    """
    in_word = SPACED_WORDS[block.data]
    starts, ends = block.spans(in_word)
    row = lambda h: (h >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)
    yield block.text_of(starts), row(block.span_hashes(starts, ends))
    spaced = Block(block.first, block.last, np.where(in_word, block.data, np.uint8(32)), block.offsets)
    characters = np.flatnonzero((block.data & 0xC0) != 0x80)
    text = block.text_of(characters)
    breaks = np.zeros(len(characters) + 1, np.int32)
    np.cumsum(~in_word[characters], out=breaks[1:])
    edges = np.append(characters, len(block.data))
    for n in CHARACTER_RUNS:
        at = np.arange(max(0, len(characters) - n + 1))
        at = at[(breaks[at + n] == breaks[at + 1]) & (text[at] == text[at + n - 1])]
        yield text[at], row(spaced.span_hashes(edges[at], edges[at + n]))


@dataclass
class SubwordModel:
    """Class scores of every table row, and of a text without features."""

    rows: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Softmax over the classes, one row for each text; null texts have no features."""
        out = [np.empty((0, len(self.bias)))]
        for block in blocks(texts):
            total, n = np.zeros((len(block), len(self.bias))), np.zeros(len(block))
            for text, row in features(block):
                n += np.bincount(text, minlength=len(block))
                for k in range(len(self.bias)):
                    total[:, k] += np.bincount(text, self.rows[k][row], len(block))
            scores = total / np.maximum(n, 1)[:, None] + self.bias
            scores = np.exp(scores - scores.max(1, keepdims=True))
            out.append(scores / scores.sum(1, keepdims=True))
        return np.concatenate(out)


def train(bags: list[tuple[np.ndarray, np.ndarray, int]], classes: int, dimensions: int = 16, epochs: int = 5, rate: float = 0.5, seed: int = 7) -> SubwordModel:
    """Learn vectors and output layer from bags of (rows, how often each, class)."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-0.1 / dimensions, 0.1 / dimensions, (BUCKETS, dimensions)).astype(np.float32)
    layer, bias = rng.uniform(-0.3, 0.3, (classes, dimensions)).astype(np.float32), np.zeros(classes, np.float32)
    order = np.concatenate([np.empty(0, int), *(rng.permutation(len(bags)) for _ in range(epochs))])
    for step, i in enumerate(order):
        rows, counts, label = bags[i]
        pace = rate * (1 - step / len(order))
        share = (counts / max(1, counts.sum())).astype(np.float32)
        mean = share @ vectors[rows]
        scores = layer @ mean + bias
        error = np.exp(scores - scores.max())
        error /= error.sum()
        error[label] -= 1
        back = error @ layer
        layer -= pace * np.outer(error, mean)
        bias -= pace * error
        # Rows that fill a hundredth of the text take the full step, rarer ones their part of it:
        # so common runs are learned, and words seen in one text hardly move.
        vectors[rows] -= (pace * np.minimum(1, 100 * share))[:, None] * back
    return SubwordModel(np.ascontiguousarray((vectors @ layer.T).T), bias)


def held_out(id_col: Column) -> Column:
    """A fixed quarter of the documents, from which nothing is learned."""
    return F.crc32(id_col.cast("string")) % 4 == 2


def training_bags(docs: DataFrame, labels: DataFrame, label_col: str, limit: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Features of at most ``limit`` labelled documents outside the held-out quarter."""
    chosen = (
        labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels[label_col].cast("int").alias("label"))
        .where(F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))

    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, counts = [], []
            for block in blocks(batch.column(1)):
                parts = list(features(block))
                text, row = (np.concatenate(x) for x in zip(*parts))
                keys, n = np.unique(text * BUCKETS + row, return_counts=True)
                cuts = np.searchsorted(keys, np.arange(1, len(block)) * BUCKETS)
                rows += np.split((keys % BUCKETS).astype(np.int32), cuts)
                counts += np.split(n.astype(np.int32), cuts)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(rows, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "label", "rows", "counts"])

    found = texts.join(F.broadcast(chosen), "doc_id").mapInArrow(bag, "doc_id long, label int, rows array<int>, counts array<int>").toArrow()
    found = found.sort_by([("doc_id", "ascending")])
    columns = [found.column(name).combine_chunks() for name in ("rows", "counts", "label")]
    return [(rows.values.to_numpy(), counts.values.to_numpy(), label.as_py()) for rows, counts, label in zip(*columns)]


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", limit: int = TRAINING_DOCUMENTS) -> SubwordModel:
    """Train on a bounded sample of the labelled documents; labels run from 0, two classes at least."""
    bags = training_bags(docs, labels, label_col, limit)
    return train(bags, max([1, *(label for *_, label in bags)]) + 1)


def score(docs: DataFrame, model: SubwordModel, id_col: str = "doc_id", text_col: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """Probability of class 1 for every row of ``docs``.

    Only the text counts: repeated rows get equal scores, null and empty texts get the
    score of a text without features, a null id stays null and is not held out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = shared.value.probabilities(batch.column(2))[:, 1]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(good, pa.float64()), pa.array((good >= keep_from).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    ids = docs[id_col].cast("long")
    return docs.select(ids, F.coalesce(held_out(ids), F.lit(False)), docs[text_col].cast("string")).mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is a good one, learned from the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    return score(docs, fit(docs, read_table(spark, data_dir, "labels")))
