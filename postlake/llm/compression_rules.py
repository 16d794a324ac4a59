"""Quality rules from counts and from how well a text compresses.

Repetitive text compresses far better than prose of its length, and encoded or
random text hardly at all.  Each text is compressed with zstandard as a whole
and in chunks, the last of which ends with the text; the size ratios must lie in a
band that depends on the length.  A text whose whole ratio is normal can still hold a
long repetitive or random stretch: then too large a share of its chunks lies outside
their band, wherever the stretch stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from postlake.config import read_table
from postlake.llm.words import SPACED_WORDS, Block, blocks, byte_set, mixed, runs_of

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW = 8
#: Texts with more than this percentage of their words in repeated windows fail.
MAX_REPEAT_PERCENT = 30

#: (bytes from, least ratio, largest ratio) of original to compressed size.  Longer texts
#: share more with themselves; texts under the first length are too short to judge.
TEXT_BANDS = ((200, 1.05, 3.2), (1_000, 1.25, 3.6), (4_000, 1.4, 4.2), (16_000, 1.5, 5.0), (64_000, 1.5, 5.6))
#: (bytes from, bytes of a chunk, least ratio, largest ratio).  Shorter texts have smaller chunks,
#: so that a stretch fills some of them; shorter chunks compress less.
CHUNK_BANDS = ((256, 256, 1.15, 2.6), (2_048, 512, 1.25, 3.0), (4_096, 1_024, 1.3, 3.4), (16_384, 4_096, 1.3, 4.2))
#: A text fails if more than this share of its chunks lies outside the chunk band.
MAX_ODD_CHUNKS = 0.25

RESULT = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, text_ratio double, odd_chunks double, kept boolean"


def _repeated(keys: np.ndarray) -> np.ndarray:
    """For each key, whether it stands more than once in ``keys``."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def word_counts(block: Block) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and repeated words of each text."""
    data, n = block.data, len(block)
    starts, ends = block.spans(SPACED_WORDS[data])
    text = block.text_of(starts)
    per_text = lambda rows, weights=None: np.bincount(rows, weights, n).astype(np.int64)
    characters = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=characters[1:])
    out = {
        "n_words": per_text(text),
        "word_chars": per_text(text, characters[ends] - characters[starts]),
        "n_symbols": block.totals(byte_set(SYMBOLS)[data]),
    }

    line_starts, line_ends = block.spans(data != ord("\n"))
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    of = block.text_of(line_starts)
    distinct = np.unique(block.span_hashes(line_starts, line_ends) + mixed(of.astype(np.uint64)), return_index=True)[1]
    out["n_dup_lines"] = per_text(of) - per_text(of[distinct])

    windows = runs_of(block.span_hashes(starts, ends), REPEAT_WINDOW)
    whole = np.flatnonzero(text[: len(windows)] == text[REPEAT_WINDOW - 1 :]) if len(windows) else np.empty(0, np.int64)
    again = whole[_repeated(windows[whole] + mixed(text[whole].astype(np.uint64)))]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WINDOW, -1)
    out["n_repeat_words"] = per_text(text[np.cumsum(cover[:-1]) > 0])
    return out


def band_of(bands: tuple[tuple, ...], n_bytes: int) -> tuple | None:
    """The last band that texts of this length reach, without its first entry."""
    return next((band[1:] for band in reversed(bands) if n_bytes >= band[0]), None)


def compression_ratios(data: np.ndarray, compressor: zstandard.ZstdCompressor) -> tuple[float, np.ndarray]:
    """Original over compressed size of a whole text and of each of its chunks."""
    view = memoryview(data)
    ratio = lambda part: len(part) / len(compressor.compress(part))
    if not (band := band_of(CHUNK_BANDS, len(view))):
        return (ratio(view) if len(view) else 1.0), np.empty(0)
    size, last = band[0], len(view) - band[0]
    return ratio(view), np.array([ratio(view[at : at + size]) for at in [*range(0, last, size), last]])


def in_band(n_bytes: int, text_ratio: float, chunk_ratios: np.ndarray) -> tuple[bool, float]:
    """Whether the ratios are normal for the length, and the share of chunks outside their band."""
    odd = 0.0
    if len(chunk_ratios):
        _, least, largest = band_of(CHUNK_BANDS, n_bytes)
        odd = float(np.mean((chunk_ratios < least) | (chunk_ratios > largest)))
    band = band_of(TEXT_BANDS, n_bytes)
    return (not band or band[0] <= text_ratio <= band[1]) and odd <= MAX_ODD_CHUNKS, odd


def judged(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3)
    for block in blocks(texts):
        counts = word_counts(block)
        failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
        ratios, odd, normal = np.empty(len(block)), np.empty(len(block)), np.empty(len(block), bool)
        for i, (a, b) in enumerate(zip(block.offsets, block.offsets[1:])):
            ratios[i], chunks = compression_ratios(block.data[a:b], compressor)
            normal[i], odd[i] = in_band(b - a, ratios[i], chunks)
        made = [*counts.values(), failed, ratios, odd, ~failed & normal]
        names = ["doc_id", *counts, "base_failed", "text_ratio", "odd_chunks", "kept"]
        yield pa.RecordBatch.from_arrays([ids[block.first : block.last], *map(pa.array, made)], names)


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, compression ratios and the verdict for every row of ``docs``.

    Each row is judged by itself: repeated rows get equal results, a null id stays
    null, and a null or empty text has no words and is not kept.  Other columns are
    ignored; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from judged(batch.column(0), batch.column(1))

    return docs.select(docs[id_col].cast("long"), docs[text_col].cast("string")).mapInArrow(run, RESULT)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts = [part.column("kept") for part in judged(pa.nulls(len(batch), pa.int64()), batch.column(at))]
            if verdicts:
                yield batch.filter(pa.concat_arrays(verdicts))

    return docs.mapInArrow(run, docs.schema)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth training on, by counts and compression bands."""
    return quality_rules(read_table(spark, data_dir, "documents"))
