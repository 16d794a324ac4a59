"""Allow and block URLs by host and path rules with a sort-merge range join.

A host is written with its labels reversed (``www.example.com`` becomes
``com.example.www.``), so all hosts under a rule's host form one interval of the sorted
keys, and intervals are nested or apart.  URLs and rules are sorted together; a sweep
keeps the stack of rules whose interval it is in and picks the longest that also fits
the path.

Very frequent hosts are spread over several tasks: the sorted keys are cut at sampled
points, which may fall within one host, and each rule is given to every part it reaches.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.config import read_table

#: Sampled URLs for each part; they only decide where the sorted keys are cut.
SAMPLE_PER_PART = 50
DEFAULT_VERDICT = "allow"
RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_ALL = "\U0010ffff"
_ROWS = "part int, key string, is_url boolean, id long, host string, path string, verdict string"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path up to the query; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.substr(url, F.instr(url, "://") + 3))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class _Active:
    """Rules of one host: verdicts by path, and the lengths that their paths have."""

    def __init__(self, key: str, host: str):
        self.key, self.host = key, host
        self.verdicts: dict[str, str] = {}
        self.lengths: list[int] = []

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != "block":  # of contradicting rules the blocking one holds
            self.verdicts[path] = verdict
        self.lengths = sorted({*self.lengths, len(path)}, reverse=True)

    def longest(self, path: str) -> str | None:
        return next((path[:n] for n in self.lengths if n <= len(path) and path[:n] in self.verdicts), None)


def sweep(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(id, host, path, rule, verdict) of every URL; ``rows`` are sorted by part, key, rules first."""
    stack: list[_Active] = []
    current = None
    for part, key, is_url, row_id, host, path, verdict in rows:
        if part != current:
            stack, current = [], part
        while stack and not key.startswith(stack[-1].key):
            stack.pop()
        if not is_url:
            if not stack or stack[-1].key != key:
                stack.append(_Active(key, host))
            stack[-1].add(path, verdict)
            continue
        fits = [(len(a.host) + len(p), len(a.host), a.host + p, a.verdicts[p]) for a in stack if (p := a.longest(path)) is not None]
        rule, found = max(fits)[2:] if fits else (None, None)
        yield row_id, host, path, rule, found


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """The longest fitting rule and its verdict for every row of ``pages``.

    ``rules`` has columns host, path and verdict.  A rule fits its host and all subdomains
    where the path begins with the rule's; of equally long ones the longer host wins.  No
    rule: ``default``.  Null URLs have an empty host and path.  Rules with a null are void.
    """
    spark = pages.sparkSession
    host, path = host_and_path(pages[url_col].cast("string"))
    urls = pages.select(pages[id_col].cast("long").alias("id"), host.alias("host"), path.alias("path"))
    urls = urls.select(reversed_host(F.col("host")).alias("key"), F.xxhash64("id", "path").alias("spread"), "id", "host", "path")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A share of the hashes that gives about the same number of URLs whatever the table's size.
    one_in = max(1, pages.count() // (SAMPLE_PER_PART * parts))
    drawn = urls.where(F.pmod(F.xxhash64("spread"), F.lit(one_in)) == 0).select("key", "spread").distinct()
    sample = sorted(map(tuple, drawn.collect()))
    cuts = sorted({sample[i * len(sample) // parts] for i in range(1, parts)}) if sample else []

    def place_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, spread, row_id, host, path = batch.columns
            part = [bisect_left(cuts, x) for x in zip(key.to_pylist(), spread.to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), key, pa.array([True] * len(part)), row_id, host, path, pa.nulls(len(part), pa.string())], _NAMES)

    def place_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for rule in batch.to_pylist():
                first = bisect_left(cuts, (rule["key"],))
                last = bisect_left(cuts, (rule["key"] + _AFTER_ALL,))
                rows += [{"part": part, "is_url": False, "id": None, **rule} for part in range(first, last + 1)]
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    own = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict").dropna().distinct()
    placed = urls.mapInArrow(place_urls, _ROWS).unionAll(own.select(reversed_host(F.col("host")).alias("key"), "host", "path", "verdict").mapInArrow(place_rules, _ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for row_id, host, path, rule, verdict in sweep(rows):
            out.append({"id": row_id, "host": host, "path": path, "rule": rule, "verdict": verdict or default})
            if len(out) == 10_000:
                yield pa.RecordBatch.from_pylist(out, _JUDGED)
                out = []
        yield pa.RecordBatch.from_pylist(out, _JUDGED)

    judged = placed.repartition("part").sortWithinPartitions("part", "key", "is_url").mapInArrow(run, "id long, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", "page_id")


_NAMES = ["part", "key", "is_url", "id", "host", "path", "verdict"]
_ARROW = pa.schema(list(zip(_NAMES, [pa.int32(), pa.string(), pa.bool_(), pa.int64(), pa.string(), pa.string(), pa.string()])))
_JUDGED = pa.schema([("id", pa.int64()), *((name, pa.string()) for name in ("host", "path", "rule", "verdict"))])


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the URL rules allow."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
