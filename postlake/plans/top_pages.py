"""Stored pages of the top listings, so that a reader goes on after a cursor without ranking anything again.

The pages lie sorted by topic and number.  File statistics then lead to the page asked for, and a
Bloom filter to the one that a cursor ends, whatever the size of the listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.config import new_work_dir
from postlake.plans.feed import TOP_POSTS_PAGED_SQL, top_posts_paged

TOPIC = "movies"
NEXT_TOP_PAGE_SQL = f"SELECT * FROM ({TOP_POSTS_PAGED_SQL}) WHERE topic = '{TOPIC}' AND page = 1"


def store_pages(paged: DataFrame, path: str) -> None:
    """Write rows with ``topic``, ``page``, ``page_row`` and ``cursor`` as a table to be read page by page."""
    ordered = paged.repartitionByRange("topic", "page").sortWithinPartitions("topic", "page", "page_row")
    ordered.write.option("parquet.bloom.filter.enabled#cursor", "true").parquet(path)


def page_after(pages: DataFrame, topic: str, cursor: str | None = None) -> DataFrame:
    """The page of ``topic`` that follows ``cursor``; the first one without a cursor, no rows after an unknown one."""
    of_topic = pages.where(F.col("topic") == topic)
    if cursor is None:
        return of_topic.where("page = 0")
    ended = of_topic.where(F.col("cursor") == cursor).select("page").first()
    return of_topic.where(F.col("page") == (ended.page + 1 if ended else -1))


def next_top_page(spark: SparkSession, data_dir: str, topic: str = TOPIC) -> DataFrame:
    """Store every topic's top listing, then read one topic's first page and return the page after it."""
    path = f"{new_work_dir(spark, 'next_top_page')}/pages"
    store_pages(top_posts_paged(spark, data_dir), path)
    pages = spark.read.parquet(path)
    last = page_after(pages, topic).select("cursor").first()
    # A topic without posts, or with one page only, has no page after the first.
    return page_after(pages, topic, last.cursor) if last and last.cursor else pages.limit(0)
