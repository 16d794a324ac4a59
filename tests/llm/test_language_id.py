import random

from postlake.llm.language_id import FAMILIES, fit, held_out, predict

#: Made-up languages: the families share no syllables, languages of one family most of them.
SYLLABLES = {
    "de": ["kra", "zug", "ten", "sch", "ung"], "en": ["kra", "zug", "ten", "sch", "ing"],
    "fr": ["eau", "élu", "oni", "ami", "eux"], "es": ["eau", "élu", "oni", "ami", "ión"],
    "xx": ["qq", "ww", "jj"],
}


def documents(n):
    rng = random.Random(2)
    word = lambda parts: "".join(rng.choices(parts, k=rng.randint(1, 4)))
    names = list(SYLLABLES)
    return [(i, " ".join(word(SYLLABLES[names[i % 5]]) for _ in range(rng.randint(15, 200))), names[i % 5]) for i in range(n)]


def test_tells_unseen_texts_apart(spark):
    docs = documents(600)
    odd = [(900, None, "de"), (901, "", "en"), (902, "12 !? 3", None), (None, docs[0][1], None), (903, docs[1][1] * 500, None), (904, docs[2][1].upper(), None)]
    df = spark.createDataFrame(docs + odd, "doc_id long, text string, lang string").withColumnRenamed("lang", "language")
    model = fit(df, lang_col="language")
    assert sorted(map(sorted, model.families.values())) == [["de", "en"], ["es", "fr"], ["xx"]]
    rows = {r.doc_id: r for r in predict(df, model).collect()}
    assert len(rows) == 606 and all(0 <= r.score <= 1 for r in rows.values())
    held = {r.doc_id for r in df.where(held_out(df["doc_id"])).collect()}
    assert held == {i for i, r in rows.items() if r.held_out}
    unseen = [(i, lang) for i, _, lang in docs if i in held]
    assert len(unseen) > 80 and sum(rows[i].lang_pred == lang for i, lang in unseen) > 0.97 * len(unseen)
    assert [(rows[i].lang_pred, rows[i].score) for i in (900, 901, 902)] == [("und", 0)] * 3
    assert [rows[i].lang_pred for i in (None, 903, 904)] == ["de", "en", "fr"] and not rows[None].held_out


def test_learns_only_from_rows_in_use(spark):
    docs = [(i, text, lang if i % 5 else None) for i, text, lang in documents(100)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    other = df.selectExpr("doc_id", "text", "if(crc32(string(doc_id)) % 5 = 0, 'xx', lang) as lang")
    first, second = (predict(df, fit(x, limit=10)).collect() for x in (df, other))
    assert sorted(first, key=str) == sorted(second, key=str)


def test_without_known_languages_and_empty_table(spark):
    df = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = fit(df)
    assert tuple(predict(df, model).first())[2:] == ("und", 0)
    assert predict(df.limit(0), model).count() == 0


def test_no_language_has_two_families():
    names = " ".join(FAMILIES.values()).split()
    assert len(names) == len(set(names))
