import math
import random
from collections import Counter

import pytest

from postlake.llm.backoff_scores import backoff_scores
from tests.llm.brute_words import alphanumeric


def brute(texts, order, backoff=0.4):
    words = [alphanumeric(t) for t in texts]
    grams = lambda w: Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1))
    everywhere = sum(map(grams, words), Counter())
    total = sum(map(len, words))
    for w in words:
        own, logs, unknown = grams(w), 0.0, 0
        left = lambda g: everywhere[g] - own[g]
        others = max(1, total - len(w))
        for i in range(len(w)):
            discount = 1.0
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(w[i - n + 1 : i + 1])
                if left(gram):
                    logs += math.log10(discount * left(gram) / (left(gram[:-1]) if n > 1 else others))
                    break
                discount *= backoff
            else:
                unknown += 1
                logs += math.log10(discount / others)
        yield len(w), unknown, pytest.approx(logs / len(w)) if w else None


@pytest.mark.parametrize("order", [1, 2, 3])
def test_matches_brute_force(spark, order):
    rng = random.Random(order)  # made-up texts over few words
    texts = [" ".join(rng.choices("a b c D, e. f g é h".split(), k=rng.randint(1, 40))) for _ in range(40)] + [None, "", " .,", "the " * 30_000, "once only"]
    texts += texts[:2]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(5)
    got = [(r.n_words, r.n_unknown, r.score) for r in backoff_scores(df, order=order).orderBy("doc_id").collect()]
    assert got == list(brute(texts, order))


def test_rows_without_id_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    assert sorted((r.n_words, r.n_unknown) for r in backoff_scores(df).collect()) == [(0, 0), (2, 0), (2, 0)]
    assert backoff_scores(df.limit(0)).count() == 0


def test_known_pairs_in_unknown_order_score_lower(spark):
    texts = ["a b c", "a b c", "x b d", "x b d", "a b d"]
    scores = [r.score for r in backoff_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert scores[4] < scores[0]
