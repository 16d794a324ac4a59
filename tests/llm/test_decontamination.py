import hashlib

from postlake.llm.decontamination import contamination, without_contaminated
from tests.llm.brute_words import alphanumeric

ITEM = "One two three four five six seven eight nine ten eleven Twelve."
# Made-up test items and documents.
ITEMS = [(1, ITEM), (10, "Zwölf über, alles"), (2, ITEM + " More words"), (3, ""), (4, None), (None, "lonely item here"), (1, ITEM)]
DOCS = [
    (1, "before " + ITEM.upper() + " after", "x"),
    (2, "one two three four five six seven eight nine", "x"),
    (3, "ZWöLF ÜBER alles; zwölf über alles", "x"),
    (4, "", None), (5, None, None), (None, "a lonely-item here", "x"), (2, "clean words only", "x"), (2, "clean words only", "x"),
    (6, ("w " * 5000) + ITEM + " tail" * 5000, "x"),
]


def expected(text, window=10):
    words, hit, ids = alphanumeric(text), set(), set()
    for item, item_text in ITEMS:
        own = alphanumeric(item_text)
        size = min(window, len(own))
        grams = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in grams:
                hit.update(range(i, i + size))
                ids.update({str(item)} if item is not None else ())
    return len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)


def frames(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string, item_id string"), spark.createDataFrame(ITEMS, "item_id long, text string")


def test_matches_brute_force(spark):
    docs, items = frames(spark)
    want = sorted(((i, *expected(t)) for i, t, _ in DOCS), key=str)
    for limit in (1_000, 2):  # one broadcast, and several parts
        assert sorted(map(tuple, contamination(docs, items, max_windows=limit).collect()), key=str) == want


def test_removes_contaminated_documents(spark):
    docs, items = frames(spark)
    want = sorted((r for r in DOCS if not expected(r[1])[1]), key=str)
    for limit in (1_000, 2):
        assert sorted(map(tuple, without_contaminated(docs, items, max_windows=limit).collect()), key=str) == want


def test_empty_tables(spark):
    docs, items = frames(spark)
    assert contamination(docs.limit(0), items).count() == 0
    assert not any(r.contaminated for r in contamination(docs, items.limit(0)).collect())
