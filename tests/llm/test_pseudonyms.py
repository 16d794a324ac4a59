import datetime
import re

import pytest
from pyspark.sql import functions as F

from postlake.llm.pseudonyms import permuted, permuted_digits, with_pseudonyms

KEY = "test key"


def texts(spark, *values, key=KEY):
    rows = [(i, v) for i, v in enumerate(values)]
    return [r.text for r in with_pseudonyms(spark.createDataFrame(rows, "id int, text string"), key=key).orderBy("id").collect()]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


# Made-up personal values, none of a real person.
@pytest.mark.parametrize("value, shape", [
    ("4929348385146306", r"\d{16}"), ("4929 3483 8514 6306", r"\d{4} \d{4} \d{4} \d{4}"), ("+1 (017) 555-7713", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    ("129.38.82.176", r"\d{1,3}(\.\d{1,3}){3}"), ("2021-02-28", r"\d{4}-\d\d-\d\d"), ("28/02/2021", r"\d\d/\d\d/\d{4}"), ("3.7.1999", r"\d{1,2}\.\d{1,2}\.\d{4}"),
    ("02/28/2021", r"\d\d/\d\d/\d{4}"), ("123-45-6789", r"\d{3}-\d\d-\d{4}"), ("ana.é9@mail2.example.com", r"u[0-9a-f]{12}@mail2\.example\.com"),
    ("908038b7daaf91e730d2f64001c52934d43d9336", r"[0-9a-f]{40}"), ("9233A8ECF7C5B09FE5949719B6B82BC439E9329B", r"[0-9A-F]{40}"),
])
def test_format_is_kept_and_values_stay_linked(spark, value, shape):
    a, b, c = texts(spark, f"see {value}, ok", f"{value}\n{value}!!", "x | " + value)
    new = a[4:-4]
    assert re.fullmatch(shape, new) and new != value
    assert b == f"{new}\n{new}!!" and c == "x | " + new
    assert texts(spark, value, key="other key") != [new]


def test_cards_and_dates_stay_valid(spark):
    new = texts(spark, "4929348385146306", "5555555555554444", "2020-02-29", "31/12/1999")
    assert luhn(new[0]) and luhn(new[1])
    assert 1900 <= datetime.date.fromisoformat(new[2]).year < 2100
    assert datetime.datetime.strptime(new[3], "%d/%m/%Y")


def test_other_text_stays(spark):
    clean = ["", None, "License, Version 2.0.", "1234567812345678", "2021-02-30", "300.1.1.1", "000-12-3456", "a 12 345 b", "π = 3.14159", "x" * 300_000]
    assert texts(spark, *clean) == clean


def test_permutation_reaches_every_value_once(spark):
    days = spark.range(17 * 4297).select(permuted(F.floor(F.col("id") / 4297), F.col("id") % 4297, (17, 4297), KEY, "x").alias("p")).select("p.*")
    assert days.distinct().count() == 17 * 4297 and days.agg(F.max("left"), F.max("right")).first() == (16, 4296)
    digits = spark.range(1000).select(permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), KEY, "x").alias("d"))
    assert digits.where("length(d) = 3").distinct().count() == 1000


def test_rows_and_other_columns_stay(spark):
    df = spark.createDataFrame([(1, "10.0.0.1", "10.0.0.1"), (1, "10.0.0.1", "10.0.0.1"), (None, None, None)], "left long, text string, value string")
    got = with_pseudonyms(df, key=KEY)
    assert got.columns == df.columns and got.count() == 3 and got.where("value = '10.0.0.1' AND text <> value").count() == 2
    assert with_pseudonyms(df.limit(0)).count() == 0


def test_card_beside_other_numbers(spark):
    # Made-up cards, an expiry date, security codes and a date.
    cards = ["4929 3483 8514 6306", "4929348385146306"]
    for card, new in zip(cards, texts(spark, *cards)):
        assert texts(spark, f"{card} 12/27", f"{card} 124", f"{card} 12 27", f"12 {card}", f"{card} 12 {card}") == [f"{new} 12/27", f"{new} 124", f"{new} 12 27", f"12 {new}", f"{new} 12 {new}"]
        assert texts(spark, f"{card} 28/02/2021", f"{card} 10.20.30.40") == [f"{new} {other}" for other in texts(spark, "28/02/2021", "10.20.30.40")]


def test_long_repetitive_texts(spark):
    parts = [("c.", 20_000), ("f0.", 20_000), ("a-.", 20_000), ("1-", 2_000), ("4 ", 500), ("+1 ", 2_000), ("(1) ", 2_000), ("12/", 2_000)]
    for new in texts(spark, *("see a@b.de." + part * n + "c" for part, n in parts)):
        assert re.match(r"see u[0-9a-f]{12}@b\.de", new)
