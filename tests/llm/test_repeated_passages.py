import random
import re

from postlake.llm.repeated_passages import without_repeated_passages

# Made-up texts; P is a passage that several of them share.
P = "Here begins a passage of some length. It goes on for quite a few words more! Does it end here?"


def split(text):
    """Sentences with the white space after them; white space before the first stands apart."""
    lead, rest = re.match(r"(\s*)(.*)", text or "", re.S).groups()
    return lead, [m for m in re.findall(r"\S+(?:[^\S\n]+\S+)*?(?:(?<=[.!?])(?:\s+|$)|\s*\n\s*|\s*$)", rest)]


def brute(docs, size=2, least=10):
    seen, out = {}, []
    for i, t in sorted(set(docs), key=lambda d: (d[0] is not None, d[0] or 0)):
        parts = [s.strip() for s in split(t)[1]]
        for at in range(len(parts) - size + 1):
            run = tuple(parts[at : at + size])
            if len(" ".join(run).split()) >= least:
                seen.setdefault(run, (i, t, at))
    for i, t in docs:
        lead, parts = split(t)
        runs = [tuple(s.strip() for s in parts[at : at + size]) for at in range(len(parts) - size + 1)]
        gone = {at + k for at, run in enumerate(runs) if run in seen and seen[run] != (i, t, at) for k in range(size)}
        out.append((i, len(parts), len(gone), t if not gone else lead + "".join(p for k, p in enumerate(parts) if k not in gone)))
    return out


def test_matches_brute_force(spark):
    docs = [
        (3, f"Own start of the third text. {P} Own end."), (1, f"  First text.\n{P}\nLast line"), (2, P), (4, "Short. Bits. Here. Short. Bits. Here."),
        (5, None), (6, ""), (7, " \n "), (8, "No sentence end at all " * 3000), (9, f"{P} {P}"), (3, f"Own start of the third text. {P} Own end."), (10, "é " + P + " ü. Ja."),
        (11, "Here begins a passage of some length. It was changed."),
    ]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, hash int")
    got = without_repeated_passages(df)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute(docs), key=str)
    assert sum(P in (r.text or "") for r in got.collect()) == 1


def test_rows_without_id_and_with_one_id(spark):
    df = spark.createDataFrame([(None, P), (7, "Something else stands here. " + P), (7, "Another text under the same id, left alone. It stays.")], "doc_id long, text string")
    assert sorted((r.n_removed, r.doc_id or 0) for r in without_repeated_passages(df).collect()) == [(0, 0), (0, 7), (3, 7)]
    assert without_repeated_passages(df.limit(0)).count() == 0


def test_passage_of_short_sentences(spark):
    short = " ".join(f"Word{i}!" for i in range(30))  # made-up text
    df = spark.createDataFrame([(1, f"{short} One end."), (2, f"Another start. {short} Other end.")], "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.text) for r in without_repeated_passages(df).collect()}
    assert got == {1: (0, f"{short} One end."), 2: (30, "Another start. Other end.")}


def test_no_passage_of_fifty_words_stays_in_two_texts(spark):
    rng = random.Random(3)  # made-up words without any sentence end
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = [words(50 + i) for i in range(40)]
    docs = [(i, " ".join(words(i) + s + words(7))) for i, s in enumerate(shared)] + [(100 + i, " ".join(words(60 - i) + s + words(i))) for i, s in enumerate(shared)]
    got = {r.doc_id: r.text for r in without_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i, s in enumerate(shared):
        assert got[i] == docs[i][1]
        left = got[100 + i].split()
        assert len(left) <= 60 + len(s) - 26 and left[: 60 - i] == docs[40 + i][1].split()[: 60 - i]
        assert not any(" ".join(left[k : k + 50]) in got[i] for k in range(len(left) - 49))
