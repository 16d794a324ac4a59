"""Captured HTML quote pages: quote records and next-page links, parsed in Spark tasks.

Parsing is the one step with no built-in Spark function (Spark's XPath
functions reject real-world HTML), so each task parses its pages with the
small reader in :mod:`postlake.functions.html`; rows move as Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from postlake.functions import html

QUOTE_SCHEMA = "page_id bigint, quote_index int, text string, author string"
LINK_SCHEMA = "page_id bigint, next_url string"


def extract_quotes(pages: DataFrame) -> DataFrame:
    """One row per quote block of every page: ``page_id, quote_index, text, author``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for pid, doc in zip(pdf["page_id"], pdf["html"]):
                for i, (text, author) in enumerate(html.quotes(html.parse(doc))):
                    rows.append((pid, i, text, author))
            yield pd.DataFrame(rows, columns=["page_id", "quote_index", "text", "author"]).astype(
                {"page_id": "int64", "quote_index": "int32"}
            )

    return pages.select("page_id", "html").mapInPandas(run, QUOTE_SCHEMA)


def next_link_urls(pages: DataFrame) -> DataFrame:
    """Each page's next-page link resolved against its URL (null when there is none)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            nxt = [html.next_link(html.parse(doc), url) for url, doc in zip(pdf["url"], pdf["html"])]
            yield pd.DataFrame({"page_id": pdf["page_id"].astype("int64"), "next_url": nxt})

    return pages.select("page_id", "url", "html").mapInPandas(run, LINK_SCHEMA)
