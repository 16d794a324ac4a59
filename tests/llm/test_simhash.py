import random

import numpy as np
import pytest
import xxhash

from postlake.llm.components import components
from postlake.llm.simhash import near_duplicates, near_groups, one_of_each_group
from tests.llm.brute_words import lowered, spaced


def brute_fingerprint(text):
    words = spaced(lowered(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(values, distance):
    """Least reachable position for each value."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(len(values)):
                if (values[i] ^ values[j]).bit_count() <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


@pytest.mark.parametrize("seed", range(4))
def test_trie_join_finds_all_groups(seed):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(20)] + [0, (1 << 64) - 1]
    values = {rng.choice(centres) ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 6))}) for _ in range(250)}
    values = sorted(values)
    assert near_groups(np.array(values, np.uint64), 4).tolist() == brute_groups(values, 4)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    words = ["Word%d" % i for i in range(400)] + ["é", "ÀB"]
    docs = []
    for i in range(60):  # made-up near copies: some words of a text changed
        base = rng.choices(words, k=rng.choice([2, 30, 400]))
        for copy in range(3):
            changed = [rng.choice(words) if rng.random() < 0.01 * copy else w for w in base]
            docs.append((len(docs) + 5, " ".join(changed), "x"))
    docs += [(1, None, "x"), (2, "", "x"), (3, " \n", None), (4, docs[0][1] + "\t", "x"), (5, docs[0][1], "x"), (900, "long " * 50_000, "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, fp string")
    prints = [brute_fingerprint(t) for _, t, _ in docs]
    order = sorted(range(len(docs)), key=lambda i: docs[i][0])
    group = brute_groups([prints[i] for i in order], 4)
    want = sorted((docs[i][0], f"{prints[i]:016x}", docs[order[g]][0]) for i, g in zip(order, group))
    assert sorted(map(tuple, near_duplicates(df).collect())) == want
    stays = {i for i, _, component in want if i == component}
    kept = one_of_each_group(df)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, *_ in docs if i in stays) and kept.columns == df.columns


def test_rows_without_id_and_empty_table(spark):
    df = spark.createDataFrame([(None, "one text"), (None, "one text"), (7, "one text")], "doc_id long, text string")
    assert [(r.doc_id, r.component_id) for r in near_duplicates(df).orderBy("doc_id").collect()] == [(None, 7), (None, 7), (7, 7)]
    assert one_of_each_group(df).count() == 3
    assert near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("rows, stay", [
    ([(3, "A"), (5, "A"), (5, "B"), (7, "B")], [(3, "A"), (5, "B")]),
    ([(3, "A"), (3, "B"), (5, "A"), (7, "B"), (3, "A")], [(3, "A"), (3, "B")]),
    ([(4, "A"), (4, "A"), (2, "B"), (9, None)], [(2, "B"), (4, "A"), (9, None)]),
])
def test_each_group_keeps_a_row_when_ids_repeat(spark, rows, stay):
    df = spark.createDataFrame(rows, "doc_id int, text string")
    assert sorted(map(tuple, one_of_each_group(df).collect()), key=str) == sorted(stay, key=str)


def test_components_of_a_path_and_a_star(spark):
    pairs = [(i + 1, i) for i in range(40)] + [(100 + i, 99) for i in range(30)]
    got = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 99 for i in range(99, 130)}}
