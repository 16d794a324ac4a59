"""Captured responses of a paged JSON listing crawl.

A body looks like ``{"kind": "Listing", "data": {"after": <cursor>,
"children": [{"kind": "t3", "data": {"title": ..., "name": ...}}, ...]}}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.json import only_value
from postlake.functions.urls import query_param_empty_or_absent, set_query_param, url_host
from postlake.operators import posts

def parse_listing(pages: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``valid`` (body is JSON), ``cursor`` (``data.after``, empty read as null) and ``children``."""
    read = lambda value, path: F.try_variant_get(value, path, "string")
    item = lambda child: F.struct(F.struct(read(child, "$.data.title").alias("title"), read(child, "$.data.name").alias("name")).alias("data"))
    children = F.try_variant_get(F.col("_value"), "$.data.children", "array<variant>")
    return (
        pages.withColumn("_value", only_value(pages, F.col(body)))
        .withColumn("valid", F.col("_value").isNotNull())
        .withColumn("cursor", F.nullif(read(F.col("_value"), "$.data.after"), F.lit("")))
        .withColumn("children", F.transform(children, item))
        .drop("_value")
    )


def usable(pages: DataFrame) -> DataFrame:
    """Parsed pages with status 200 and a valid JSON body."""
    return parse_listing(pages).where((F.col("status") == 200) & F.col("valid"))


def explode_items(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per child item: ``item_index`` (0-based), ``title``, ``name``."""
    rows = parsed.select(*keep, F.posexplode("children").alias("item_index", "_c"))
    return rows.select(*keep, F.col("item_index").cast("int"), F.col("_c.data.title").alias("title"), F.col("_c.data.name").alias("name"))


def next_cursor_url(url: str = "url", cursor: str = "cursor"):
    """The next page's URL: ``url`` with ``after`` set to the cursor (null without a cursor)."""
    return F.when(F.col(cursor).isNotNull(), set_query_param(F.col(url), "after", F.col(cursor)))


def latest_pages(pages: DataFrame) -> DataFrame:
    """One page per URL: the latest fetch (ties: greater page_id)."""
    return posts.pick_per_key(pages, "url", [F.col("fetched_at"), F.col("page_id")], ["page_id", "status", "body"], first=False)


def is_seed(url: str = "url"):
    """A crawl starts at a URL without a non-empty ``after`` parameter."""
    return query_param_empty_or_absent(F.col(url), "after")


def on_host(url, host: str):
    return url_host(url) == host.lower()
