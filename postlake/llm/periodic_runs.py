"""Find stretches of a text that repeat the same words over and over, and collapse them.

A run is a stretch of words with period q, words q apart being equal, that no neighbouring
word extends.  Words are appended one by one to a suffix automaton.  Each state remembers
where its words ended last; a link-cut tree over the suffix links keeps these ends as
coloured paths.  Appending a word recolours the path of the new prefix: a piece of it with
earlier end p and longest state L tells that the last L words also ended at p.  If L is at
least the distance to p, the words form a square, which is then extended to its run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlake.llm.words import SPACED_WORDS, Block, blocks

MIN_LENGTH = 6
MIN_EXPONENT = 4
RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def squares(words: list[int], exponent: int = 2) -> Iterator[tuple[int, int, int]]:
    """Triples (end, period, length): the ``length`` words up to and with ``end`` have that smallest period.

    Every run of at least ``exponent`` periods gives a triple at its last word, at the latest.
    """
    follow: list[dict[int, int]] = [{}]
    size, link = [0], [-1]
    # The link-cut tree: children are shorter (left) and longer (right) states of the same
    # path; the colour of a path, its latest end, stands at the root of its splay tree.
    left, right, up, colour = [-1], [-1], [-1], [-1]

    def splay(x: int) -> None:
        p = up[x]
        while p >= 0 and (left[p] == x or right[p] == x):
            g = up[p]
            inner = g >= 0 and (left[g] == p or right[g] == p)
            if inner:
                # One rotation of the parent first if all three lie in line, else of x twice.
                turn = p if (left[g] == p) == (left[p] == x) else x
                rotate(turn)
            rotate(x)
            p = up[x]

    def rotate(x: int) -> None:
        p = up[x]
        g = up[p]
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child >= 0:
            up[child] = p
        up[p] = x
        up[x] = g
        if g >= 0 and left[g] == p:
            left[g] = x
        elif g >= 0 and right[g] == p:
            right[g] = x
        else:
            colour[x] = colour[p]

    last = 0
    for i, word in enumerate(words):
        new = len(size)
        size.append(i + 1)
        follow.append({})
        p = last
        while p >= 0 and word not in follow[p]:
            follow[p][word] = new
            p = link[p]
        if p < 0:
            suffix = 0
        else:
            suffix = follow[p][word]
            if size[suffix] != size[p] + 1:
                q, suffix = suffix, new + 1
                size.append(size[p] + 1)
                follow.append(dict(follow[q]))
                while p >= 0 and follow[p].get(word) == q:
                    follow[p][word] = suffix
                    p = link[p]
        link.append(suffix)
        left.append(-1)
        right.append(-1)
        up.append(suffix)
        colour.append(-1)
        if suffix > new:
            # The split-off state stands right above q on q's path and shares its latest end.
            link.append(link[q])
            link[q] = suffix
            splay(q)
            left.append(left[q])
            right.append(-1)
            up.append(q)
            colour.append(-1)
            if left[q] >= 0:
                up[left[q]] = suffix
            left[q] = suffix
        last = new
        below, x = -1, new
        while x >= 0:
            splay(x)
            end = colour[x]
            if end >= 0 and size[x] >= (exponent - 1) * (i - end):
                yield i, i - end, size[x] + i - end
            if right[x] >= 0:
                colour[right[x]] = end
            right[x] = below
            below, x = x, up[x]
        colour[below] = i


def _equal_steps(a: np.ndarray, b: np.ndarray) -> int:
    """How many entries two arrays have in common from their start."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differ = np.flatnonzero(a[at : min(n, at + step)] != b[at : min(n, at + step)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 4 * step
    return n


def find_runs(words: np.ndarray, begin: int = 0, end: int | None = None, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> set[tuple[int, int, int]]:
    """Runs (start, length, period) of ``words`` that lie between ``begin`` and ``end``, extended beyond if they go on."""
    found, known_end = set(), {}
    for at, period, length in squares(words[begin:end].tolist(), min_exponent):
        at += begin
        if length < min_length or at < known_end.get(period, 0):
            continue
        first, after = at - length + 1, at + 1
        first -= _equal_steps(words[:first][::-1], words[: first + period][::-1])
        after += _equal_steps(words[after:], words[after - period :])
        known_end[period] = after
        found.add((first, after - first, period))
    return found


def _candidates(words: np.ndarray, text: np.ndarray, min_exponent: int, grams: int) -> Iterator[tuple[int, int]]:
    """Ranges of ``words`` outside which no run can lie.

    After its first period, all ``grams`` neighbouring words of a run stood at most one period
    earlier.  So the places where they recur form a stretch with distances small against its length.
    """
    n = len(words) - grams + 1
    if n <= 0:
        return
    key = text[:n].astype(np.uint64)
    for k in range(grams):
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    again = key[order[1:]] == key[order[:-1]]
    distance = np.full(n, len(words) + 1)
    distance[order[1:][again]] = (order[1:] - order[:-1])[again]
    alive = (distance <= len(words)) & (text[:n] == text[grams - 1 :])
    while True:
        edges = np.flatnonzero(np.diff(alive, prepend=False, append=False))
        firsts, lasts = edges[::2], edges[1::2]
        longest = (lasts - firsts + grams - 1) // (min_exponent - 1)  # the longest period that fits
        places = np.flatnonzero(alive)
        far = distance[places] > np.repeat(longest, lasts - firsts)
        if not far.any():
            break
        alive[places[far]] = False
    for first, last, period in zip(firsts.tolist(), lasts.tolist(), longest.tolist()):
        yield max(0, first - period), last + grams - 1


def _block_runs(block: Block, min_length: int, min_exponent: int) -> tuple[np.ndarray, ...]:
    """Words of a block (starts, ends, text of each; first word of each text) and its runs as sorted rows (text, start, period, length)."""
    inside = SPACED_WORDS[block.data]
    starts, ends = block.spans(inside)
    text = block.text_of(starts)
    limits = np.searchsorted(text, np.arange(len(block) + 1))
    letters = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=letters[1:])
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(letters), pa.py_buffer(block.data[inside])])
    words = column.dictionary_encode().indices.to_numpy()
    shortest = min(max(min_length, min_exponent * q) - q for q in range(1, min_length + 2))
    found = set()
    for begin, end in _candidates(words, text, min_exponent, min(3, shortest)):
        k = int(text[end - 1])
        low, high = int(limits[k]), int(limits[k + 1])
        for start, length, period in find_runs(words[low:high], max(0, begin - low), end - low, min_length, min_exponent):
            found.add((k, start, period, length))
    return starts, ends, text, limits, np.array(sorted(found), np.int64).reshape(-1, 4)


def _collapsed(block: Block, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, limits: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the block's texts with each run cut to its first period and one space between words."""
    cover = np.zeros(len(starts) + 1, np.int64)
    first = limits[runs[:, 0]] + runs[:, 1]
    np.add.at(cover, first + runs[:, 2], 1)
    np.add.at(cover, first + runs[:, 3], -1)
    kept = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
    more = kept[:-1][text[kept[:-1]] == text[kept[1:]]]  # kept words with another one after them
    change = np.zeros(len(block.data) + 1, np.int8)
    change[starts[kept]] += 1
    change[ends[kept]] -= 1
    keep = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    data = block.data.copy()
    data[ends[more]] = 32
    keep[ends[more]] = True
    sums = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=sums[1:])
    return data[keep], sums[block.offsets]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """Per row its id, ``n_words``, its ``runs`` by start and period, and the text with each run cut to its first period.

    Runs have at least ``min_length`` words and ``min_exponent`` periods (two or more), counted in
    the smallest period; starts are word numbers from 0.  The collapsed text has one space between
    words.  Null and empty texts have no runs and an empty collapsed text; repeated rows give equal
    results and ids may be null.  Texts of any length are searched whole: memory grows with the
    longest repetitive stretch of one text.
    """
    if min_exponent < 2:
        raise ValueError("runs have two periods at least")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                starts, ends, text, limits, runs = _block_runs(block, min_length, min_exponent)
                data, offsets = _collapsed(block, starts, ends, text, limits, runs)
                fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 3, 2)], ["start", "length", "period"])
                cuts = np.searchsorted(runs[:, 0], np.arange(len(block) + 1)).astype(np.int32)
                collapsed = pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(np.diff(limits)), pa.ListArray.from_arrays(pa.array(cuts), fields), collapsed],
                    ["id", "n_words", "runs", "collapsed"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, n_words bigint, runs {RUNS_TYPE}, collapsed string").withColumnRenamed("id", id_col)
