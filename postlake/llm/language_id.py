"""Tell the language of texts: the language family first, then the language within it.

Texts are counted as hashed words and runs of letters.  Linear support vector machines
compare families in pairs; within the family that wins most comparisons, further ones
compare its languages in pairs.  So close relatives are told apart by machines that were
trained on nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.config import read_table
from postlake.llm.words import Block, blocks, byte_set

BUCKETS = 1 << 16
LETTER_RUNS = (2, 3)
#: Texts of each language used for training, chosen by a hash of their ids.
TRAINING_TEXTS = 400
#: Languages learned at most, the most frequent ones.
LANGUAGES = 500
UNKNOWN = "und"
#: Languages by family, as ISO 639-1 codes.  A language that is not listed is a family of its own.
FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Indo-Aryan": "bn gu hi mr ne pa si ur",
    "Iranian": "fa ku ps tg",
    "Romance": "ca es fr gl it oc pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tr tk tt uz",
    "Uralic": "et fi hu",
}
_FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}

_LETTERS = byte_set(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))


def held_out(id_col: Column) -> Column:
    """A fixed fifth of the documents, from which nothing is learned."""
    return F.crc32(id_col.cast("string")) % 5 == 0


def features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of (text of the block, bucket): words first, then letter runs, which may begin at the gap before a word."""
    inside = _LETTERS[block.data]
    spaced = Block(block.first, block.last, np.where(inside, block.data, np.uint8(32)), block.offsets)
    bucket = lambda h: (h >> np.uint64(65 - BUCKETS.bit_length())).astype(np.int32)
    starts, ends = spaced.spans(inside)
    yield spaced.text_of(starts), bucket(spaced.span_hashes(starts, ends))
    letters = np.flatnonzero((block.data & 0xC0) != 0x80)
    text = spaced.text_of(letters)
    gaps = np.zeros(len(letters) + 1, np.int32)
    np.cumsum(~inside[letters], out=gaps[1:])
    edges = np.append(letters, len(block.data))
    for n in LETTER_RUNS:
        at = np.arange(max(0, len(letters) - n + 1))
        at = at[(gaps[at + n] == gaps[at + 1]) & (text[at] == text[at + n - 1])]
        yield text[at], bucket(spaced.span_hashes(edges[at], edges[at + n]))


def _separator(bags: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, rounds: int = 12, limit: float = 1.0) -> np.ndarray:
    """Weights of a linear support vector machine, found by dual coordinate descent."""
    weights, share = np.zeros(BUCKETS), np.zeros(len(bags))
    norms = [float(values @ values) for _, values in bags]
    rng = np.random.default_rng(5)
    for _ in range(rounds):
        for i in rng.permutation(len(bags)):
            buckets, values = bags[i]
            if norms[i]:
                slope = signs[i] * (weights[buckets] @ values) - 1
                to = min(max(share[i] - slope / norms[i], 0.0), limit)
                weights[buckets] += (to - share[i]) * signs[i] * values
                share[i] = to
    return weights.astype(np.float32)


def _winner(names: list[str], margins: Mapping[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text the name that wins most pairs (ties: by the greater sum of margins), and its smallest margin."""
    votes, totals, least = np.zeros((len(names), n)), np.zeros((len(names), n)), np.full((len(names), n), np.inf)
    for (i, a), (j, b) in combinations(enumerate(names), 2):
        margin = margins[a, b]
        for k, m in ((i, margin), (j, -margin)):
            votes[k] += m > 0
            totals[k] += m
            least[k] = np.minimum(least[k], m)
    best = np.lexsort((totals, votes), axis=0)[-1]
    return best, least[best, np.arange(n)]


@dataclass
class LanguageModel:
    """Languages by family, and the weights that separate each pair of families and of languages in a family."""

    families: dict[str, list[str]]
    separators: dict[tuple[str, str], np.ndarray]

    def predict(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Language of each text, and how sure the closest of the comparisons it won is (0 to 1)."""
        languages, scores = [np.empty(0, object)], [np.empty(0)]
        for block in blocks(pc.utf8_lower(texts)):
            n, margins = np.zeros(len(block)), {pair: np.zeros(len(block)) for pair in self.separators}
            for text, bucket in features(block):
                n += np.bincount(text, minlength=len(block))
                for pair, weights in self.separators.items():
                    margins[pair] += np.bincount(text, weights[bucket], len(block))
            for margin in margins.values():
                margin /= np.sqrt(np.maximum(n, 1))
            family, closest = _winner(list(self.families), margins, len(block))
            language = np.full(len(block), UNKNOWN, object)
            for k, names in enumerate(self.families.values()):
                here = np.flatnonzero(family == k)
                best, least = _winner(names, {pair: m[here] for pair, m in margins.items()}, len(here))
                language[here] = np.array(names, object)[best]
                closest[here] = np.minimum(closest[here], least)
            languages.append(language)
            scores.append(1 / (1 + np.exp(-2 * np.clip(closest, -300, 300))))
        return np.concatenate(languages), np.concatenate(scores)


def train(bags: list[tuple[np.ndarray, np.ndarray]], languages: list[str], family_of: Mapping[str, str] = _FAMILY_OF) -> LanguageModel:
    """Learn from bags of (buckets, how often each) and their languages."""
    bags = [(buckets, counts / np.sqrt(max(1, counts.sum()))) for buckets, counts in bags]
    families: dict[str, list[str]] = {}
    for name in sorted(set(languages)):
        families.setdefault(family_of.get(name, f"only {name}"), []).append(name)
    separators = {}

    def separate(a: str, b: str, kinds: list[str]) -> None:
        rows = [i for i, kind in enumerate(kinds) if kind in (a, b)]
        separators[a, b] = _separator([bags[i] for i in rows], np.array([1.0 if kinds[i] == a else -1.0 for i in rows]))

    for a, b in combinations(families, 2):
        separate(a, b, [family_of.get(name, f"only {name}") for name in languages])
    for names in families.values():
        for a, b in combinations(names, 2):
            separate(a, b, languages)
    return LanguageModel(families, separators)


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", limit: int = TRAINING_TEXTS) -> LanguageModel:
    """Train on at most ``limit`` texts of each language; rows without text or language and held-out rows teach nothing."""
    rows = docs.select(docs[id_col].cast("string").alias("id"), docs[text_col].cast("string").alias("text"), docs[lang_col].cast("string").alias("language"))
    rows = rows.where(F.col("text").isNotNull() & F.col("language").isNotNull() & ~F.coalesce(held_out(F.col("id")), F.lit(False)))
    # A first draw by hash leaves about twice the texts needed, however many rows a language has,
    # so only these are shuffled.
    sizes = rows.groupBy("language").agg(F.count("*").alias("size")).orderBy(F.desc("size"), "language").limit(LANGUAGES)
    order = F.xxhash64("id", F.lit(11))
    drawn = rows.join(F.broadcast(sizes), "language").where(F.pmod(order, F.lit(1 << 30)) <= F.lit((2 * limit + 40) * float(1 << 30)) / F.col("size"))
    numbered = drawn.withColumn("place", F.row_number().over(Window.partitionBy("language").orderBy(order, "id", "text")))

    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, counts = [], []
            for block in blocks(pc.utf8_lower(batch.column(0))):
                text, bucket = (np.concatenate(x) for x in zip(*features(block)))
                keys, n = np.unique(text * BUCKETS + bucket, return_counts=True)
                cuts = np.searchsorted(keys, np.arange(1, len(block)) * BUCKETS)
                buckets += np.split((keys % BUCKETS).astype(np.int32), cuts)
                counts += np.split(n.astype(np.int32), cuts)
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(buckets, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))], ["language", "place", "buckets", "counts"])

    found = numbered.where(F.col("place") <= limit).select("text", "language", "place").mapInArrow(bag, "language string, place int, buckets array<int>, counts array<int>").toArrow()
    found = found.sort_by([("language", "ascending"), ("place", "ascending")])
    buckets, counts = (found.column(name).combine_chunks() for name in ("buckets", "counts"))
    return train([(b.values.to_numpy(), c.values.to_numpy()) for b, c in zip(buckets, counts)], found.column("language").to_pylist())


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language and score of every row of ``docs``.

    Null texts and texts without a letter are ``und`` with score 0, as are all texts if the model
    has learned no language.  Only the text counts, so repeated rows get equal results; a text of
    any length is judged whole.  A null id stays null and is not held out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not shared.value.families:
                language, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            else:
                language, score = shared.value.predict(batch.column(2))
                blank = pc.invert(pc.fill_null(pc.match_substring_regex(batch.column(2), r"\pL"), False)).to_numpy(zero_copy_only=False)
                language[blank], score[blank] = UNKNOWN, 0
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(language, pa.string()), pa.array(score, pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    ids = docs[id_col].cast("long")
    return docs.select(ids, F.coalesce(held_out(ids), F.lit(False)), docs[text_col].cast("string")).mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the documents whose language is known."""
    docs = read_table(spark, data_dir, "documents")
    return predict(docs, fit(docs))
