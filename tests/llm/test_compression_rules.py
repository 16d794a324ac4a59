import base64
import random
import re
from collections import Counter

import pytest

from postlake.llm.compression_rules import keep_good, quality_rules
from tests.llm.brute_words import spaced

# Made-up texts: prose of random words, repetition, noise, odd rows.
_rng = random.Random(5)
_vocabulary = ["".join(_rng.choices("abcdefghijklmnoprstuvwyé", k=_rng.randint(2, 9))) for _ in range(2_000)]
PROSE = " ".join(_rng.choices(_vocabulary, k=3_000))
NOISE = " ".join("".join(chr(_rng.randint(0x4E00, 0x9FFF)) for _ in range(9)) for _ in range(2_000))
DOCS = [
    (1, PROSE), (2, "same old thing " * 400), (3, NOISE), (4, ""), (5, None), (6, " \n\t "), (None, PROSE[:900]), (1, PROSE),
    (7, "a line\n a line\na line\n\n\nb # $x | <tag>&\na line"), (8, PROSE + "Ab" * 30_000), (9, PROSE[:500] + " " + PROSE[:200] + " " + PROSE[:200]),
]


def brute(text):
    words = spaced(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if spaced(line):
            dup += line in seen
            seen.add(line)
    n = len(words)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(covered), n < 20 or 100 * len(covered) > 30 * n


def test_counts_match_brute_force(spark):
    got = quality_rules(spark.createDataFrame(DOCS, "doc_id long, text string")).collect()
    assert sorted((r[:7] for r in got), key=str) == sorted(((i, *brute(t)) for i, t in DOCS), key=str)


@pytest.mark.parametrize("doc_id, kept", [(1, True), (2, False), (3, False), (4, False), (5, False), (8, False)])
def test_verdicts(spark, doc_id, kept):
    got = quality_rules(spark.createDataFrame(DOCS, "doc_id long, text string")).where(f"doc_id = {doc_id}").collect()
    assert {r.kept for r in got} == {kept}


def test_keep_good_keeps_rows_whole(spark):
    docs = spark.createDataFrame([(*r, 1.5) for r in DOCS], "n_words long, text string, kept double")
    assert {(r.n_words, r.kept) for r in keep_good(docs).collect()} >= {(1, 1.5), (None, 1.5)}
    assert keep_good(docs).columns == docs.columns and keep_good(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n_prose, n_noise", [(8_192, 4_000), (4_096, 4_000), (2_000, 1_500), (600, 500)])
def test_noise_counts_wherever_it_stands(spark, n_prose, n_noise):
    noise = base64.b85encode(_rng.randbytes(n_noise)).decode()[:n_noise]  # made-up encoded bytes
    prose = PROSE[:n_prose]
    docs = [(1, f"{prose} {noise}"), (2, f"{noise} {prose}"), (3, prose)]
    assert {r.doc_id: r.kept for r in quality_rules(spark.createDataFrame(docs, "doc_id long, text string")).collect()} == {1: False, 2: False, 3: True}
