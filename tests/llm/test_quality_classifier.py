import random

from postlake.llm.quality_classifier import fit, held_out, score


def test_learns_to_tell_unseen_texts_apart(spark):
    rng = random.Random(4)  # made-up texts: soft syllables are good, hard ones are not
    word = lambda parts: "".join(rng.choices(parts, k=rng.randint(1, 4)))
    kinds = (["krx", "tzk", "pfz", "gkt"], ["ala", "mire", "sona", "élu"])
    docs = [(i, " ".join(word(kinds[i % 2]) for _ in range(rng.randint(5, 200))), i % 2) for i in range(400)]
    df = spark.createDataFrame(docs, "doc_id long, text string, quality int")
    labels = df.select("doc_id", "quality").unionAll(spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int"))
    model = fit(df, labels)
    odd = spark.createDataFrame([(900, None, 1), (901, "", 1), (None, "ala", 1), (902, "ala " * 50_000, 1)], df.schema)
    rows = {r.doc_id: r for r in score(df.unionAll(odd), model).collect()}
    assert len(rows) == 404 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows.values())
    held = [r.doc_id for r in df.where(held_out(df["doc_id"])).collect()]
    assert 50 < len(held) < 150 and all(rows[i].held_out for i in held)
    assert sum(rows[i].predicted == i % 2 for i in held) > 0.95 * len(held)
    assert rows[900].score == rows[901].score and not rows[None].held_out and rows[902].predicted == 1


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = fit(df, labels)
    assert abs(score(df, model).first().score - 0.5) < 0.01
    assert score(df.limit(0), model).count() == 0
