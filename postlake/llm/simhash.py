"""Near-duplicate documents by SimHash fingerprints and a trie self-join.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of all
runs of consecutive words.  Two documents are linked if their fingerprints differ in
few bits.  If they differ in at most ``d`` bits and the 64 bits are cut into ``d + 2``
slices, two slices at least are equal in both.  So fingerprints are dealt out by each
pair of slices in turn, and every task joins its fingerprints with themselves: it walks pairs of
nodes of the binary trie of the sorted fingerprints, adds up the bits in which the
paths differ, and drops a pair of nodes as soon as there are too many.

Equal fingerprints are one entry from the start, and a task hands on a tree of links
for each group it finds, not all pairs of the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.config import cut_lineage, read_table
from postlake.llm.components import components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Pairs of trie nodes that a task expands at once.
_PAIRS = 1 << 18
#: Pairs of nodes with this many pairs of entries are not split further.
_SMALL = 1 << 10


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits over the XXH64 of every shingle; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[shingle_words - 1 :] - 1 if len(words) >= shingle_words else ends[-1:] - 1
    first = np.concatenate([[0], ends])[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255 * 256):  # sums of 255 bits still fit a byte
        part = hashes[at : at + 255 * 256]
        part = np.append(part, np.zeros(-len(part) % 255, np.uint64))
        bits = np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 255, 64)
        ones += bits.sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(docs[id_col].cast("long"), docs[text_col].cast("string")).mapInArrow(run, "doc_id long, fp long")


def _settle(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked entries, and all that share a label with them, the least label."""
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != label[label]).any():
            label[:] = label[label]


def _leaf_pairs(a0, a1, b0, b1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of entries of each pair of ranges, about ``_PAIRS`` at a time."""
    width = b1 - b0
    sizes = (a1 - a0) * width
    for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // _PAIRS)) + 1):
        node = np.repeat(rows, sizes[rows])
        at = np.arange(len(node)) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows], sizes[rows])
        yield a0[node] + at // width[node], b0[node] + at % width[node]


def near_groups(values: np.ndarray, max_distance: int, shared_bits: int = 0) -> np.ndarray:
    """For sorted distinct fingerprints, the index of the least one of each entry's linked group.

    Only entries that agree in their first ``shared_bits`` bits are compared.  A node is a
    range of the sorted values; a pair of small nodes is compared entry by entry.  A pair
    of nodes whose entries all belong to one group already can add nothing and is dropped.
    """
    label = np.arange(len(values))
    if not len(values):
        return label
    top = values >> np.uint64(64 - shared_bits) if shared_bits else np.zeros(len(values), np.uint64)
    starts = np.flatnonzero(np.append(True, top[1:] != top[:-1]))
    ends = np.append(starts[1:], len(values))
    starts, ends = starts[ends - starts > 1], ends[ends - starts > 1]
    # A pair is (range of a, range of b, bit to look at next, bits that differ so far).
    stack = [(starts, ends, starts, ends, np.full(len(starts), 63 - shared_bits), np.zeros(len(starts), int))]
    while stack:
        a0, a1, b0, b1, bit, differ = stack.pop()
        changes = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])
        known = (label[a0] == label[b0]) & (changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1])
        small = ((a1 - a0) * (b1 - b0) <= _SMALL) & ~known
        for x, y in _leaf_pairs(*(x[small] for x in (a0, a1, b0, b1))):
            near = np.bitwise_count(values[x] ^ values[y]) <= max_distance
            _settle(label, x[near], y[near])
        a0, a1, b0, b1, bit, differ = (x[~small & ~known] for x in (a0, a1, b0, b1, bit, differ))
        if not len(a0):
            continue

        # The upper half of a range begins at the first value with the bit set.
        half = np.uint64(1) << bit.astype(np.uint64)
        middle = lambda lo: np.searchsorted(values, (values[lo] & ~(half - np.uint64(1))) | half)
        am, bm = (np.clip(middle(lo), lo, hi) for lo, hi in ((a0, a1), (b0, b1)))
        same = (a0 == b0) & (a1 == b1)
        made = []
        for p0, p1, q0, q1, more, wanted in ((a0, am, b0, bm, 0, True), (am, a1, bm, b1, 0, True), (a0, am, bm, b1, 1, True), (am, a1, b0, bm, 1, ~same)):
            ok = (p0 < p1) & (q0 < q1) & (differ + more <= max_distance) & wanted
            made.append([x[ok] for x in (p0, p1, q0, q1, bit - 1, differ + more)])
        joined = [np.concatenate(x) for x in zip(*made)]
        stack += [tuple(x[at : at + _PAIRS] for x in joined) for at in range(0, len(joined[0]), _PAIRS)]
    return label


def _orders(max_distance: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Orders of the slices of a fingerprint: (bits of the two slices in front, [(lowest bit, bits)])."""
    cuts = [round(i * 64 / (max_distance + 2)) for i in range(max_distance + 3)]
    slices = [(lo, hi - lo) for lo, hi in zip(cuts, cuts[1:])]
    return [(a[1] + b[1], [a, b, *(s for s in slices if s not in (a, b))]) for a, b in combinations(slices, 2)]


def links(fps: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b): links that connect every group of near fingerprints of column ``fp``, which are distinct."""
    orders = _orders(max_distance)

    def reordered(slices: list[tuple[int, int]]) -> Column:
        key, at = F.lit(0).cast("long"), 64
        for lo, bits in slices:
            at -= bits
            key = key.bitwiseOR(F.shiftleft(F.shiftrightunsigned("fp", lo).bitwiseAND((1 << bits) - 1), at))
        return key

    dealt = fps.select("fp", F.posexplode(F.array(*(reordered(slices) for _, slices in orders))).alias("turn", "key"))
    front = F.element_at(F.array(*(F.lit(64 - bits) for bits, _ in orders)), F.col("turn") + 1)
    dealt = dealt.withColumn("front", F.call_function("shiftrightunsigned", "key", front))

    def group(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        turns = rows.column("turn").to_numpy()
        for turn in np.unique(turns):
            own = np.flatnonzero(turns == turn)
            keys = rows.column("key").to_numpy()[own].view(np.uint64)
            order = np.argsort(keys)
            fp, least = rows.column("fp").to_numpy()[own][order], near_groups(keys[order], max_distance, orders[turn][0])
            linked = np.flatnonzero(least != np.arange(len(least)))
            pair = fp[linked], fp[least[linked]]
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(*pair)), pa.array(np.minimum(*pair))], ["a", "b"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of (turn, front); whole groups of equal front are joined together."""
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= _PAIRS:
                rows = pa.Table.from_batches(waiting).combine_chunks()
                turn, front = (rows.column(name).to_numpy() for name in ("turn", "front"))
                changes = np.flatnonzero((turn[1:] != turn[:-1]) | (front[1:] != front[:-1]))
                cut = int(changes[-1]) + 1 if len(changes) else 0
                if cut:
                    yield from group(rows.slice(0, cut))
                    waiting = rows.slice(cut).to_batches()
        if waiting:
            yield from group(pa.Table.from_batches(waiting))

    return dealt.repartition("turn", "front").sortWithinPartitions("turn", "front").mapInArrow(join, "a long, b long")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int) -> DataFrame:
    """(doc_id, fp, component_id, root) for every row; rows of one group have one root."""
    rows = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    known = cut_lineage(rows.groupBy("fp").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")))
    groups = components(links(known.select("fp"), max_distance))
    # Only fingerprints of several documents need a look-up; all others name themselves.
    rooted = known.join(groups, known["fp"] == groups["node"], "left").select("fp", "least", "n", F.coalesce("root", "fp").alias("root"), F.col("root").isNotNull().alias("linked"))
    named = rooted.where("linked").groupBy("root").agg(F.min("least").alias("component_id"))
    shared = rooted.where("linked").join(named, "root").select("fp", "component_id", "root").unionByName(
        rooted.where("NOT linked AND n > 1").select("fp", F.col("least").alias("component_id"), "root")
    )
    return rows.join(cut_lineage(shared), "fp", "left").select("doc_id", "fp", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("root", "fp").alias("root"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the least id that can be reached over links.  Null and empty texts
    have fingerprint zero and are linked with each other.  Rows that repeat an id each keep
    their own fingerprint and group.  A null id never names a group that has other ids.
    """
    found = _grouped(docs, id_col, text_col, shingle_words, max_distance)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, with all its columns: the one with the least id.

    Rows that repeat an id are told apart by their texts, so each of their groups keeps a row.
    A row without an id stays, as nothing tells it from its copies.
    """
    found = _grouped(docs, id_col, text_col, shingle_words, max_distance).where("doc_id IS NOT NULL")
    by_id = found.groupBy(F.col("doc_id").alias("_id")).agg(F.count(F.lit(1)).alias("rows"), F.min("component_id").alias("least"))
    by_id = cut_lineage(by_id.where("rows > 1 OR _id <> least"))
    key = docs[id_col].cast("long")
    kept = docs.join(by_id.select("_id"), key == F.col("_id"), "left_anti")
    repeated = by_id.where("rows > 1").select("_id")
    if repeated.isEmpty():
        return kept
    # Only the rows of repeated ids get a number, and their fingerprints once more.
    again = cut_lineage(docs.join(repeated, key == F.col("_id"), "left_semi").withColumn("_row", F.monotonically_increasing_id()))
    owners = fingerprints(again, "_row", text_col, shingle_words).select(F.col("doc_id").alias("_row"), "fp").join(again.select("_row", again[id_col].cast("long").alias("_id")), "_row")
    naming = found.where("doc_id = component_id").select(F.col("doc_id").alias("_id"), "fp", "root").join(repeated, "_id", "left_semi").distinct()
    first = owners.join(naming, ["_id", "fp"]).groupBy("root").agg(F.min("_row").alias("_row"))
    return kept.unionByName(again.join(first.select("_row"), "_row", "left_semi").drop("_row"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
