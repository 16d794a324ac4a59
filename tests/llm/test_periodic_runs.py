import random

import numpy as np
import pytest

from postlake.llm.periodic_runs import collapse_runs, find_runs
from tests.llm.brute_words import spaced


def brute_runs(words, min_length, exponent):
    """Compare each word with the one q before it, for every period q."""
    found = {}
    for q in range(1, len(words) // exponent + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                length = i - start
                if length >= max(min_length, exponent * q) and not any(s <= start and i <= e for s, e in found):
                    found[start, i] = q
                start = i - q + 1
    return sorted((s, q, e - s) for (s, e), q in found.items())


def brute_collapsed(words, runs):
    dropped = {i for start, q, length in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive(rng, n, vocabulary):
    words = [rng.choice(vocabulary) for _ in range(n)]
    for _ in range(rng.randint(0, 3)):
        start, period = rng.randrange(n), rng.randint(1, 9)
        for i in range(start + period, min(n, start + period * rng.randint(2, 7))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("min_length, exponent", [(6, 4), (2, 2), (9, 3)])
def test_runs_match_brute_force(spark, min_length, exponent):
    rng = random.Random(exponent)
    few, many = ["a", "b"], [f"w{i}é" for i in range(300)]
    texts = [rng.choice([" ", "\n", " \t "]).join(repetitive(rng, rng.randint(1, 80), rng.choice([few, many]))) for _ in range(400)]
    texts += ["", None, " \n", "x", "no " * 7, texts[0], " tail tail tail tail tail tail\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "runs int, text string")  # an id named like a result
    got = {r[0]: r for r in collapse_runs(df.withColumnRenamed("runs", "doc_id"), min_length=min_length, min_exponent=exponent).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = spaced(text)
        want = brute_runs(words, min_length, exponent)
        assert [(r.start, r.period, r.length) for r in got[i].runs] == want
        assert got[i].collapsed == brute_collapsed(words, want) and got[i].n_words == len(words)


def test_long_text_and_empty_table(spark):
    sentence = " ".join(f"w{i}" for i in range(1_000))
    df = spark.createDataFrame([(None, f"start {sentence} " + f"{sentence} " * 150 + "end")], "doc_id long, text string")
    row = collapse_runs(df).first()
    assert [tuple(r) for r in row.runs] == [(1, 151_000, 1_000)] and row.collapsed == f"start {sentence} end" and row.doc_id is None
    assert collapse_runs(df.limit(0)).count() == 0


def test_run_that_leaves_the_searched_range():
    words = np.array([5, *[1, 2] * 10, 7])
    assert find_runs(words, 3, 18) == {(1, 20, 2)}
