"""Jobs over captured pages: the paged JSON listing crawl and the HTML quote crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.config import cut_lineage, new_work_dir, read_table, use_utc
from postlake.functions.urls import url_host
from postlake.operators import chains
from postlake.operators.stages import append_batches as union_batches
from postlake.operators.stages import apply_item_stages as run_stages
from postlake.sources import listings, quote_pages
from postlake.sources.html_records import Field, extract_records

ALLOWED_HOST = "www.example.com"
MAX_DEPTH = 100


def _listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "listing_pages")


# --------------------------------------------------------------------------
# Single pages.

EXPLODE_LISTING_SQL = """
SELECT page_id, CAST(i AS INTEGER) AS item_index, json_extract_string(c, '$.data.title') AS title
FROM (
  SELECT page_id, UNNEST(json_extract(body, '$.data.children[*]')) AS c,
         UNNEST(range(CAST(coalesce(json_array_length(body, '$.data.children'), 0) AS BIGINT))) AS i
  FROM listing_pages WHERE status = 200 AND json_valid(body)
)
"""


def explode_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per child item of every usable listing response, with its title."""
    pages = listings.usable(_listing_pages(spark, data_dir))
    return listings.explode_items(pages, ["page_id"]).select("page_id", "item_index", "title")


LISTING_PAGE_STATS_SQL = """
SELECT page_id, CAST(coalesce(json_array_length(body, '$.data.children'), 0) AS INTEGER) AS items,
       nullif(json_extract_string(body, '$.data.after'), '') AS cursor,
       nullif(json_extract_string(body, '$.data.after'), '') IS NULL AS is_last
FROM listing_pages WHERE status = 200 AND json_valid(body)
"""


def listing_page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable listing page's item count, cursor, and whether it ends its chain."""
    pages = listings.usable(_listing_pages(spark, data_dir))
    return pages.select(
        "page_id",
        F.coalesce(F.size("children"), F.lit(0)).cast("int").alias("items"),
        "cursor",
        F.col("cursor").isNull().alias("is_last"),
    ).withColumn("items", F.when(F.col("items") < 0, 0).otherwise(F.col("items")))


NEXT_CURSOR_URLS_SQL = """
WITH p AS (
  SELECT page_id, url, nullif(json_extract_string(body, '$.data.after'), '') AS a,
         position('?' IN url) > 0 AS has_q,
         split_part(url, '?', 1) AS base,
         CASE WHEN position('?' IN url) > 0 THEN substr(url, position('?' IN url) + 1) ELSE '' END AS q
  FROM listing_pages WHERE status = 200 AND json_valid(body)
), s AS (
  SELECT *, string_split(q, '&') AS params,
         list_bool_or(list_transform(string_split(q, '&'), lambda x: x = 'after' OR starts_with(x, 'after='))) AS present
  FROM p
)
SELECT page_id,
       CASE WHEN a IS NULL THEN NULL
            WHEN NOT has_q THEN url || '?after=' || a
            WHEN present THEN base || '?' || array_to_string(
                 list_transform(params, lambda x: CASE WHEN x = 'after' OR starts_with(x, 'after=') THEN 'after=' || a ELSE x END), '&')
            WHEN q = '' THEN url || 'after=' || a
            ELSE url || '&after=' || a END AS next_url
FROM s
"""


def next_cursor_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable listing page's next-page URL (its cursor set as the ``after`` parameter)."""
    pages = listings.usable(_listing_pages(spark, data_dir))
    return pages.select("page_id", listings.next_cursor_url().alias("next_url"))


APPEND_BATCHES_SQL = """
SELECT page_id, json_extract_string(c, '$.data.title') AS title, json_extract_string(c, '$.data.name') AS name
FROM (SELECT page_id, UNNEST(json_extract(body, '$.data.children[*]')) AS c
      FROM listing_pages WHERE status = 200 AND json_valid(body))
"""


def append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of every usable page appended into one collection, repeats included.

    Each page is a batch; appending all batches is one explode over all
    pages (``union_batches`` appends separately built batches the same way).
    """
    pages = listings.usable(_listing_pages(spark, data_dir))
    return union_batches([listings.explode_items(pages, ["page_id"]).select("page_id", "title", "name")])


# --------------------------------------------------------------------------
# Listing chains.

def listing_graph(pages: DataFrame, allowed_host: str = ALLOWED_HOST):
    """Per URL: its latest page parsed, usability, the raw next URL, and the followed link.

    Returns ``(nodes, seeds, successors)``.  A link is followed only from a
    usable page with a cursor, to the allowed host, and to a URL that has a
    usable page itself.
    """
    latest = listings.parse_listing(listings.latest_pages(pages))
    nodes = latest.withColumn("is_usable", (F.col("status") == 200) & F.col("valid")).withColumn(
        "next_url", F.when(F.col("is_usable"), listings.next_cursor_url())
    )
    # Seeds, links, and later the reports all read the parsed pages: parse once.
    nodes = cut_lineage(nodes.drop("body"))
    seeds = nodes.where(listings.is_seed("url")).select(F.col("url").alias("start"), F.col("url").alias("node"))
    targets = nodes.where("is_usable").select(F.col("url").alias("next"))
    successors = (
        nodes.where(F.col("next_url").isNotNull() & listings.on_host(F.col("next_url"), allowed_host))
        .select(F.col("url").alias("node"), F.col("next_url").alias("next"))
        .join(targets, "next", "left_semi")
    )
    return nodes, seeds, successors


def _reached(spark: SparkSession, data_dir: str):
    pages = _listing_pages(spark, data_dir)
    nodes, seeds, successors = listing_graph(pages)
    reached = chains.walk(seeds, successors, MAX_DEPTH)
    return nodes, reached


FOLLOW_PAGES_SQL = """
WITH RECURSIVE latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS k FROM listing_pages
  ) WHERE k = 1
), p AS (
  SELECT url, status = 200 AND json_valid(body) AS usable,
         CASE WHEN status = 200 AND json_valid(body) THEN nullif(json_extract_string(body, '$.data.after'), '') END AS a,
         position('?' IN url) > 0 AS has_q,
         split_part(url, '?', 1) AS base,
         CASE WHEN position('?' IN url) > 0 THEN substr(url, position('?' IN url) + 1) ELSE '' END AS q
  FROM latest
), n AS (
  SELECT url, usable,
         NOT list_bool_or(list_transform(string_split(split_part(q, '#', 1), '&'),
                                         lambda x: starts_with(x, 'after=') AND length(x) > 6)) AS is_seed,
         CASE WHEN a IS NULL THEN NULL
              WHEN NOT has_q THEN url || '?after=' || a
              WHEN list_bool_or(list_transform(string_split(q, '&'), lambda x: x = 'after' OR starts_with(x, 'after=')))
                THEN base || '?' || array_to_string(list_transform(string_split(q, '&'),
                     lambda x: CASE WHEN x = 'after' OR starts_with(x, 'after=') THEN 'after=' || a ELSE x END), '&')
              WHEN q = '' THEN url || 'after=' || a
              ELSE url || '&after=' || a END AS next_url
  FROM p
), succ AS (
  SELECT n.url AS node, n.next_url AS next FROM n JOIN n t ON t.url = n.next_url
  WHERE n.usable AND t.usable
    AND lower(regexp_extract(n.next_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*)', 1)) = 'www.example.com'
), walk(seed, url, depth, path) AS (
  SELECT url, url, 0, [url] FROM n WHERE is_seed
  UNION ALL
  SELECT w.seed, s.next, w.depth + 1, list_append(w.path, s.next)
  FROM walk w JOIN succ s ON s.node = w.url
  WHERE w.depth < 100 AND NOT list_contains(w.path, s.next)
)
SELECT seed AS seed_url, url, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2
"""


def follow_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every URL reached from every seed, with its depth (cycle, host and depth limits applied)."""
    _, reached = _reached(spark, data_dir)
    return reached.select(F.col("start").alias("seed_url"), F.col("node").alias("url"), F.col("depth").cast("int"))


_WALK_SELECT = "SELECT seed AS seed_url, url, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2"

LISTING_CRAWL_REPORT_SQL = FOLLOW_PAGES_SQL.replace(
    _WALK_SELECT,
    """, reached AS (SELECT seed, url, min(depth) AS depth FROM walk GROUP BY 1, 2),
per_seed AS (
  SELECT r.seed, CAST(count(*) AS INTEGER) AS pages,
         CAST(sum(CASE WHEN n.usable THEN coalesce(json_array_length(l.body, '$.data.children'), 0) ELSE 0 END) AS BIGINT) AS items,
         CAST(max(r.depth) AS INTEGER) AS max_depth, arg_max(r.url, r.depth) AS last
  FROM reached r JOIN n ON n.url = r.url JOIN latest l ON l.url = r.url GROUP BY r.seed
)
SELECT s.seed AS seed_url, s.pages, s.items, s.max_depth,
       CASE WHEN NOT n.usable OR n.next_url IS NULL THEN 'end'
            WHEN EXISTS (SELECT 1 FROM reached r WHERE r.seed = s.seed AND r.url = n.next_url) THEN 'cycle'
            WHEN s.max_depth + 1 > 100 THEN 'depth_limit'
            WHEN coalesce(lower(regexp_extract(n.next_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*)', 1)), '') <> 'www.example.com'
              THEN 'other_host'
            WHEN NOT EXISTS (SELECT 1 FROM n t WHERE t.url = n.next_url AND t.usable) THEN 'missing'
            ELSE 'end' END AS stop
FROM per_seed s JOIN n ON n.url = s.last""",
)


def listing_crawl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seed: pages reached, items, depth reached, and why the crawl stopped."""
    nodes, reached = _reached(spark, data_dir)
    info = nodes.select(F.col("url").alias("node"), "is_usable", "next_url", F.coalesce(F.size("children"), F.lit(0)).alias("n"))
    r = reached.join(info, "node", "left")
    per_seed = r.groupBy("start").agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum(F.when(F.col("is_usable"), F.greatest(F.col("n"), F.lit(0))).otherwise(0)).cast("bigint").alias("items"),
        F.max("depth").cast("int").alias("max_depth"),
        F.max(F.struct("depth", "is_usable", "next_url")).alias("_deep"),
    )
    targets = nodes.where("is_usable").select(F.col("url").alias("_t"), F.lit(True).alias("_has_page"))
    seen = reached.select(F.col("start").alias("_s"), F.col("node").alias("_n"), F.lit(True).alias("_seen"))
    d = per_seed.select("*", F.col("_deep.is_usable").alias("_u"), F.col("_deep.next_url").alias("_next"))
    d = d.join(seen, (F.col("_s") == F.col("start")) & (F.col("_n") == F.col("_next")), "left")
    d = d.join(targets, F.col("_t") == F.col("_next"), "left")
    stop = (
        F.when(~F.coalesce(F.col("_u"), F.lit(False)) | F.col("_next").isNull(), "end")
        .when(F.col("_seen").isNotNull(), "cycle")
        .when(F.col("max_depth") + 1 > MAX_DEPTH, "depth_limit")
        .when(~listings.on_host(F.col("_next"), ALLOWED_HOST) | url_host(F.col("_next")).isNull(), "other_host")
        .when(F.col("_has_page").isNull(), "missing")
        .otherwise("end")
    )
    return d.select(F.col("start").alias("seed_url"), "pages", "items", "max_depth", stop.alias("stop"))


def _collect_stage(items: DataFrame) -> DataFrame:
    """The crawl's collecting stage: every item joins the result unchanged."""
    return items


CRAWL_ITEM_STAGES = [(300, _collect_stage)]


CRAWL_LISTING_TITLES_SQL = f"""
WITH reached AS ({FOLLOW_PAGES_SQL.strip()}),
latest_pages AS (
  SELECT url, body FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS k FROM listing_pages
  ) WHERE k = 1 AND status = 200 AND json_valid(body)
)
SELECT r.seed_url, r.depth, CAST(c.i AS INTEGER) AS item_index, r.url AS page_url,
       json_extract_string(c.child, '$.data.title') AS title
FROM reached r JOIN (
  SELECT url, UNNEST(json_extract(body, '$.data.children[*]')) AS child,
         UNNEST(range(CAST(coalesce(json_array_length(body, '$.data.children'), 0) AS BIGINT))) AS i
  FROM latest_pages
) c ON c.url = r.url
"""


def crawl_listing_titles(spark: SparkSession, data_dir: str, stages=None) -> DataFrame:
    """Item titles of every page reached from every seed, passed through the item stages."""
    nodes, reached = _reached(spark, data_dir)
    pages = nodes.where("is_usable").select(F.col("url").alias("node"), "children")
    items = listings.explode_items(reached.join(pages, "node"), ["start", "node", "depth"])
    items = items.select(
        F.col("start").alias("seed_url"), F.col("depth").cast("int"), "item_index", F.col("node").alias("page_url"), "title"
    )
    return run_stages(items, stages if stages is not None else CRAWL_ITEM_STAGES)


# --------------------------------------------------------------------------
# HTML quote pages.

def _html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "html_pages")


def extract_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per quote block of every captured page: first text node and author."""
    return quote_pages.extract_quotes(_html_pages(spark, data_dir))


def next_link_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each captured page's next-page link, resolved against the page URL."""
    return quote_pages.next_link_urls(_html_pages(spark, data_dir))


SEED_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/tag/[^/]+/$"


def crawl_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes of every page reached from each first page of a tag, following next links.

    No depth or host limit; a page reached again ends the walk.  The
    collected quotes are also exported as a JSON dataset.
    """
    html = _html_pages(spark, data_dir)
    latest = listings.latest_pages(html.withColumnRenamed("html", "body")).withColumnRenamed("body", "html")
    ok = cut_lineage(latest.where(F.col("status") == 200))
    links = quote_pages.next_link_urls(ok).join(ok.select("page_id", "url"), "page_id")
    successors = links.select(F.col("url").alias("node"), F.col("next_url").alias("next")).join(
        ok.select(F.col("url").alias("next")), "next", "left_semi"
    )
    seeds = latest.where(F.col("url").rlike(SEED_PATH)).select(F.col("url").alias("start"), F.col("url").alias("node"))
    reached = chains.walk(seeds, successors)
    found = quote_pages.extract_quotes(ok).join(ok.select("page_id", F.col("url").alias("node")), "page_id")
    out = reached.join(found, "node").select(
        F.col("start").alias("seed_url"), F.col("node").alias("page_url"), F.col("depth").cast("int"), "quote_index", "text", "author"
    )
    out.write.json(f"{new_work_dir(spark, 'crawl_quotes')}/quotes.json")
    return out


def quote_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: distinct quotes and distinct pages over the crawled quote pages."""
    q = crawl_quotes(spark, data_dir).where(F.col("author").isNotNull())
    return q.groupBy("author").agg(F.countDistinct("text").alias("quotes"), F.countDistinct("page_url").alias("pages"))


def trim_item(items: DataFrame) -> DataFrame:
    """Stage 1: trim outer white space of text and author; an empty author becomes null."""
    def strip(c: str):
        return F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")

    return items.withColumn("text", strip("text")).withColumn("author", F.nullif(strip("author"), F.lit("")))


def drop_empty_text(items: DataFrame) -> DataFrame:
    """Stage 2: drop items whose text is empty."""
    return items.where(F.col("text") != "")


def count_text_chars(items: DataFrame) -> DataFrame:
    """Stage 3: add the number of Unicode code points of the text."""
    return items.withColumn("text_chars", F.length("text").cast("int"))


QUOTE_ITEM_STAGES = [(1, trim_item), (2, drop_empty_text), (3, count_text_chars)]


def apply_item_stages(spark: SparkSession, data_dir: str, stages=None) -> DataFrame:
    """Quotes of every page with status 200, passed through the item stages by priority."""
    html = _html_pages(spark, data_dir).where(F.col("status") == 200)
    items = quote_pages.extract_quotes(html)
    out = run_stages(items, stages if stages is not None else QUOTE_ITEM_STAGES)
    return out.select("page_id", "quote_index", "text", "author", "text_chars")


# --------------------------------------------------------------------------
# Records of HTML pages by selectors.

QUOTE_CONTAINER = "div.quote"
QUOTE_FIELDS: dict[str, Field] = {
    "text": "span.text",
    "author": "span > small.author",
    "author_url": ("span > a", "href"),
    "tag": "div.tags a.tag",
}


def extract_html_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts, authors with their links, and tags of all quotes on the captured pages."""
    return extract_records(read_table(spark, data_dir, "html_pages"), QUOTE_CONTAINER, QUOTE_FIELDS)
