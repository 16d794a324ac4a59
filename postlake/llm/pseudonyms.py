"""Replace personal numbers and dates by pseudonyms of the same format.

Payment cards, social security numbers, phone numbers, network addresses and dates are
recognised, checked for validity, and permuted within their own format by a keyed
Feistel cipher: a value is split into two halves, and in each round one half is shifted
by a keyed digest of the other.  Every step can be undone, so different values stay
different, and equal values get equal pseudonyms in all documents.  A card still has a
right check digit and a date is still a day of the calendar.

Mail names and long hexadecimal secrets have no such range; keyed digests replace them.
All work is done by Spark's own column functions.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.config import read_table

KEY_CONF = "postlake.pseudonym.key"
ROUNDS = 8

_MAIL_NAME = r"[\p{L}\p{N}._%+\-]"
MAIL = rf"(?<!{_MAIL_NAME}){_MAIL_NAME}++@[\p{{L}}\p{{N}}\-]++(?:\.[\p{{L}}\p{{N}}\-]++)++"
SECRET = r"\b[0-9a-fA-F]{32,}+\b"
YEAR_FIRST = r"(?<![\w.\-/])\d{4}([\-/.])\d{2}\1\d{2}(?![\w\-/])"
YEAR_LAST = r"(?<![\w.\-/])\d{1,2}([\-/.])\d{1,2}\1\d{4}(?![\w\-/])"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
SOCIAL = r"(?<![\w\-])\d{3}-\d{2}-\d{4}(?![\w\-])"
#: A card does not go on into a date or address after it, nor start with a short number before it.
_NO_CARD = r"\d{1,2}[/.]\d|\d{4}[/.]\d\d[/.]\d\d|\d{1,3}\.\d{1,3}\.\d"
_WHOLE_CARD = r"(?:\d{13,19}|\d{4}[ \-]\d{4}[ \-]\d{4}[ \-]\d{4}|\d{4}[ \-]\d{6}[ \-]\d{4,5})(?![\w\-])"
CARD = rf"(?<![\w+\-])(?!\d{{1,3}} {_WHOLE_CARD})\d(?:(?:[ \-](?!{_NO_CARD}))?\d){{12,18}}(?![\w\-])"
PHONE = r"(?:(?<![\w+])\+\d{1,3}[ .\-]?(?:\(\d{1,4}\)[ .\-]?)?\d{2,4}(?:[ .\-]?\d{2,4}){1,4}|(?<![\w+.\-])(?:\(\d{3}\) ?|\d{3}[.\-])\d{3}[.\-]\d{4})(?![\w])"

#: 1900-01-01 to 2099-12-31 are 17 * 4297 days.
_FIRST_DAY, _DAY_PARTS = "1900-01-01", (17, 4297)


def _any_of(*patterns: str) -> str:
    """One pattern for all; a back-reference must count the groups before its own."""
    out, groups = [], 0
    for pattern in patterns:
        own = pattern.count(r"\1") > 0
        out.append(pattern.replace(r"\1", rf"\{groups + 1}"))
        groups += own
    return "|".join(out)


PRIVATE = _any_of(MAIL, SECRET, YEAR_FIRST, YEAR_LAST, ADDRESS, SOCIAL, CARD, PHONE)


def permuted(left: Column, right: Column, sizes: tuple[Column | int, Column | int], key: str, kind: str) -> Column:
    """A struct (left, right): the pair permuted within 0 <= left < sizes[0], 0 <= right < sizes[1]."""
    size = [F.lit(s).cast("long") for s in sizes]

    def step(pair: Column, turn: Column) -> Column:
        digest = lambda half: F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn, half), 256), 1, 14), 16, 10).cast("long")
        on_left = F.struct(F.pmod(pair["left"] + digest(pair["right"]), size[0]).alias("left"), pair["right"].alias("right"))
        on_right = F.struct(pair["left"].alias("left"), F.pmod(pair["right"] + digest(pair["left"]), size[1]).alias("right"))
        return F.when(turn % 2 == 0, on_left).otherwise(on_right)

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0") if isinstance(width, int) else F.call_function("lpad", number.cast("string"), width, F.lit("0"))


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of 2 to 36 digits, permuted among all of its length."""
    half = (F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    ten_to = lambda n: F.call_function("rpad", F.lit("1"), n + 1, F.lit("0")).cast("long")
    pair = permuted(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), (ten_to(half), ten_to(rest)), key, kind)
    return F.concat(_padded(pair["left"], half), _padded(pair["right"], rest))


def _refilled(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced by ``digits`` in turn."""

    def step(done: Column, at: Column) -> Column:
        char = F.substr(template, at, F.lit(1))
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(done["text"], F.when(is_digit, F.substr(digits, done["next"], F.lit(1))).otherwise(char)).alias("text"),
            (done["next"] + is_digit.cast("int")).alias("next"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.length(template)), start, step, lambda done: done["text"])


def _card(value: Column, key: str) -> Column:
    """The longest start of ``value`` that is a valid card gets a pseudonym; other numbers after it stay."""

    def is_card(length: Column) -> Column:
        digits = _digits(F.substr(value, F.lit(1), length))
        ends = ~F.substr(value, length, F.lit(2)).rlike(r"^(?:\D|\d\d)")
        return ends & (F.length(digits) >= 13) & F.call_function("luhn_check", digits)

    def replaced(length: Column) -> Column:
        card = F.substr(value, F.lit(1), length)
        digits = _digits(card)
        body = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
        check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda c: F.call_function("luhn_check", F.concat(body, c.cast("string"))))
        return F.concat(_refilled(card, F.concat(body, F.element_at(check, 1).cast("string"))), F.substr(value, length + 1))

    lengths = F.filter(F.sequence(F.length(value), F.lit(13), F.lit(-1)), is_card)
    return F.get(F.transform(F.slice(lengths, 1, 1), replaced), F.lit(0))


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+(?:\d{1,3}(?=\D)|\d)", 0)
    own = F.substr(value, F.length(country) + 1)
    return F.when(F.length(_digits(value)).between(8, 15), F.concat(country, _refilled(own, permuted_digits(_digits(own), key, "phone"))))


def _social(value: Column, key: str) -> Column:
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    pair = permuted(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, (898, 99 * 9999), key, "social")
    new_area = pair["left"] + F.when(pair["left"] >= 665, 2).otherwise(1)
    return F.when(valid, F.concat_ws("-", _padded(new_area, 3), _padded(F.floor(pair["right"] / 9999) + 1, 2), _padded(pair["right"] % 9999 + 1, 4)))


def _address(value: Column, key: str) -> Column:
    part = [F.split(value, r"\.")[i].cast("int") for i in range(4)]
    pair = permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], (65536, 65536), key, "address")
    made = [F.shiftright(pair["left"], 8), pair["left"] % 256, F.shiftright(pair["right"], 8), pair["right"] % 256]
    return F.when(reduce(lambda a, b: a & b, (p <= 255 for p in part)), F.concat_ws(".", *made))


def _date(value: Column, key: str, year_first: bool) -> Column:
    """Day before month if the year comes last, unless only the other order is a date."""
    mark = F.regexp_extract(value, r"[^0-9]", 0)
    part = F.split(value, r"[^0-9]")
    day_of = lambda year, month, day: F.concat_ws("-", year, _padded(month, 2), _padded(day, 2)).try_cast("date")
    usual = day_of(part[0], part[1], part[2]) if year_first else day_of(part[2], part[1], part[0])
    day = usual if year_first else F.coalesce(usual, day_of(part[2], part[0], part[1]))
    since = F.date_diff(day, F.lit(_FIRST_DAY).cast("date"))
    pair = permuted(F.floor(since / _DAY_PARTS[1]), since % _DAY_PARTS[1], _DAY_PARTS, key, "date")
    new = F.date_add(F.lit(_FIRST_DAY).cast("date"), (pair["left"] * _DAY_PARTS[1] + pair["right"]).cast("int"))
    if year_first:
        order = F.lit("yyyy-MM-dd")
    else:
        order = F.when(usual.isNotNull(), F.when(F.length(value) == 10, "dd-MM-yyyy").otherwise("d-M-yyyy")).otherwise(F.when(F.length(value) == 10, "MM-dd-yyyy").otherwise("M-d-yyyy"))
    written = F.replace(F.call_function("date_format", new, order), F.lit("-"), mark)
    return F.when(since.between(0, _DAY_PARTS[0] * _DAY_PARTS[1] - 1), written)


def _mail(value: Column, key: str) -> Column:
    name = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), F.lower(value)), 256), 1, 12)
    return F.concat(F.lit("u"), name, F.regexp_extract(value, "@.*", 0))


def _secret(value: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("secret"), F.lower(value)), 512)
    made = F.call_function("rpad", digest, F.length(value), digest)
    return F.when(value == F.upper(value), F.upper(made)).otherwise(made)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one recognised value; a value that is not valid stays as it is."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return F.coalesce(
        F.when(value.contains("@"), _mail(value, key))
        .when(whole(SECRET), _secret(value, key))
        .when(whole(YEAR_FIRST), _date(value, key, year_first=True))
        .when(whole(YEAR_LAST), _date(value, key, year_first=False))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(SOCIAL), _social(value, key))
        .when(whole(CARD), _card(value, key))
        .when(whole(PHONE), _phone(value, key)),
        value,
    )


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced; null stays null."""
    found = F.transform(F.regexp_extract_all(text, F.lit(PRIVATE), F.lit(0)), lambda value: pseudonym(value, key))
    between = F.split(text, PRIVATE, -1)
    joined = F.array_join(F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return F.when(text.rlike(PRIVATE), joined).otherwise(text)


def with_pseudonyms(docs: DataFrame, text_col: str = "text", key: str | None = None) -> DataFrame:
    """``docs`` with personal values replaced in ``text_col``; rows and other columns stay as they are.

    ``key`` comes from the setting ``postlake.pseudonym.key`` if it is not given.  Without
    either a new key is drawn, so pseudonyms are linked within this result only.
    """
    key = key or docs.sparkSession.conf.get(KEY_CONF, None) or secrets.token_hex(16)
    return docs.select(*(pseudonymised(docs[c].cast("string"), key).alias(c) if c == text_col else docs[c] for c in docs.columns))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal numbers, dates, mail names and secrets replaced."""
    return with_pseudonyms(read_table(spark, data_dir, "documents").select("doc_id", "text"))
