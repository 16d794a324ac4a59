"""Which posts the feed misses, and how often topics must be polled to miss none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.config import read_table, use_utc
from postlake.functions.json import only_value
from postlake.operators.ranking import row_numbers
from postlake.sources import landing

MISSED_TOP_POSTS_SQL = """
WITH shown AS (SELECT page_id, url, fetched_at, UNNEST(json_extract(body, '$.data.children[*]')) AS e,
                      UNNEST(range(CAST(json_array_length(body, '$.data.children') AS BIGINT))) AS i
               FROM listing_pages WHERE status = 200 AND json_valid(body)),
posts AS (SELECT *, json_extract_string(e, '$.data.name') AS name,
                 row_number() OVER (PARTITION BY json_extract_string(e, '$.data.name') ORDER BY fetched_at DESC, page_id DESC, i) AS k FROM shown),
landed AS (SELECT json_extract_string(UNNEST(json_extract(body, '$[*]')), '$.name') AS name FROM landing_files WHERE json_valid(body) AND json_type(body) = 'ARRAY')
SELECT name, max(json_extract_string(e, '$.data.subreddit')) FILTER (k = 1) AS topic, max(json_extract_string(e, '$.data.title')) FILTER (k = 1) AS title,
       max(TRY_CAST(json_extract_string(e, '$.data.score') AS INTEGER)) FILTER (k = 1) AS score, min(fetched_at) AS first_captured, count(DISTINCT url) AS pages
FROM posts WHERE name IS NOT NULL
  AND name NOT IN (SELECT name FROM observations WHERE name IS NOT NULL UNION ALL SELECT name FROM stored_posts WHERE name IS NOT NULL
                   UNION ALL SELECT name FROM landed WHERE name IS NOT NULL)
GROUP BY name
"""


def missed_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts in captured top listings that were neither observed, landed nor stored, as their latest page shows them."""
    use_utc(spark)
    pages = read_table(spark, data_dir, "listing_pages").where(F.col("status") == 200)
    children = F.try_variant_get(only_value(pages, F.col("body")), "$.data.children", "array<variant>")
    shown = pages.select("page_id", "url", "fetched_at", F.posexplode_outer(children).alias("position", "child"))
    value = lambda member, kind="string": F.try_variant_get("child", f"$.data.{member}", kind)
    shown = shown.select("page_id", "url", "fetched_at", "position", value("name").alias("name"), value("subreddit").alias("topic"), value("title").alias("title"), value("score").try_cast("int").alias("score"))
    files = read_table(spark, data_dir, "landing_files")
    known = read_table(spark, data_dir, "observations").select("name").unionByName(read_table(spark, data_dir, "stored_posts").select("name"))
    known = known.unionByName(landing.records(files.select("file_id", "body")).select("name"))
    missed = shown.where("name IS NOT NULL").join(known, "name", "left_anti")
    latest = F.max(F.struct("fetched_at", "page_id", (-F.col("position")).alias("place"), "topic", "title", "score")).alias("latest")
    found = missed.groupBy("name").agg(latest, F.min("fetched_at").alias("first_captured"), F.countDistinct("url").alias("pages"))
    return found.select("name", "latest.topic", "latest.title", "latest.score", "first_captured", "pages")


POLL_INTERVAL_ADVICE_SQL = """
WITH p AS (SELECT subreddit AS topic, name, min(created_utc) AS created FROM (
             SELECT subreddit, name, created_utc FROM observations UNION ALL SELECT subreddit, name, created_utc FROM stored_posts
             UNION ALL SELECT subreddit, name, created_utc FROM archive_posts) WHERE name IS NOT NULL GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY created, name) AS k FROM p),
g AS (SELECT t.topic, (b.created - a.created) / 60 AS minutes, a.created AS since FROM topics t
      JOIN n a ON a.topic = t.topic JOIN n b ON b.topic = t.topic AND b.k = a.k + t.poll_limit WHERE t.poll_listing = 'new'),
s AS (SELECT topic, min(minutes) AS safe_minutes FROM g GROUP BY topic)
SELECT t.topic, (SELECT count(*) FROM p WHERE p.topic = t.topic) AS posts, s.safe_minutes,
       (SELECT min(since) FROM g WHERE g.topic = t.topic AND g.minutes = s.safe_minutes) AS busiest_from,
       coalesce(t.poll_minutes <= s.safe_minutes, true) AS keeps_up
FROM topics t LEFT JOIN s ON s.topic = t.topic WHERE t.poll_listing = 'new'
"""


def poll_interval_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each topic polled for new posts, the longest interval at which no poll would have lost a post.

    A poll shows ``poll_limit`` posts at most, so the busiest stretch of that many posts sets the pace.
    """
    use_utc(spark)
    topics = read_table(spark, data_dir, "topics").where("poll_listing = 'new'").select("topic", "poll_limit", "poll_minutes")
    seen = [read_table(spark, data_dir, t).select(F.col("subreddit").alias("topic"), "name", "created_utc") for t in ("observations", "stored_posts", "archive_posts")]
    posts = seen[0].unionByName(seen[1]).unionByName(seen[2]).where("name IS NOT NULL").groupBy("topic", "name").agg(F.min("created_utc").alias("created"))
    # Numbered by ranges, a busy topic is spread over many tasks; the post to compare with is found by its number.
    numbered = row_numbers(posts, ["topic"], [F.col("created"), F.col("name")], "place").select("topic", "created", "place").join(topics, "topic")
    later = numbered.select("topic", (F.col("place") - F.col("poll_limit")).alias("place"), F.col("created").alias("until")).where("place > 0")
    minutes = ((F.col("until") - F.col("created")) / 60).alias("safe_minutes")
    gaps = numbered.join(later, ["topic", "place"]).groupBy("topic").agg(F.min(F.struct(minutes, F.col("created").alias("busiest_from"))).alias("gap"))
    counts = numbered.groupBy("topic").agg(F.count(F.lit(1)).alias("posts"))
    out = topics.join(counts, "topic", "left").join(gaps, "topic", "left")
    return out.select(
        "topic", F.coalesce("posts", F.lit(0)).alias("posts"), "gap.safe_minutes", "gap.busiest_from",
        F.coalesce(F.col("poll_minutes") <= F.col("gap.safe_minutes"), F.lit(True)).alias("keeps_up"),
    )
