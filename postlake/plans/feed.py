"""Jobs over the observed feed: what each poll returned and what is stored.

Every job is a function of ``(spark, data_dir)`` that reads the feed tables
from ``data_dir`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.config import read_table, use_utc
from postlake.operators import keys, posts, ranking
from postlake.operators.mapping import apply_mapping as map_columns
from postlake.operators.mapping import load_mapping

NEWEST_LIMIT = 100


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


# --------------------------------------------------------------------------
# The central question: which of each topic's newest posts are not stored yet.

FRESH_POSTS_SUMMARY_SQL = """
WITH posts AS (
  SELECT DISTINCT name, subreddit, created_utc FROM observations WHERE name IS NOT NULL
), newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, name DESC) AS rn FROM posts
  ) WHERE rn <= 100
), fresh AS (
  SELECT * FROM newest WHERE name NOT IN (SELECT name FROM stored_posts WHERE name IS NOT NULL)
), firsts AS (
  SELECT * FROM (
    SELECT o.*, row_number() OVER (PARTITION BY o.name ORDER BY p.polled_at, o.poll_id, o.position) AS k
    FROM observations o JOIN polls p USING (poll_id)
    WHERE o.name IN (SELECT name FROM fresh)
  ) WHERE k = 1
)
SELECT f.subreddit AS topic, o.id, o.name, o.num_comments, o.score AS vote, o.title, o.url, o.created_utc AS created
FROM fresh f JOIN firsts o USING (name)
"""


def fresh_posts_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, the newest 100 posts the curated table lacks, as post summaries.

    The newest-100 cut is a per-topic top-n (pruned before the shuffle); the
    stored check is an anti-join; the summary values come from each post's
    first observation, computed only for the surviving names.
    """
    obs, polls, stored = _tables(spark, data_dir, "observations", "polls", "stored_posts")
    candidates = posts.distinct_posts(obs, "subreddit", "created_utc")
    newest = ranking.top_n(
        candidates, ["subreddit"], [F.col("created_utc").desc(), F.col("name").desc()], NEWEST_LIMIT
    )
    fresh = keys.exclude_existing(newest.select("name"), stored)
    firsts = posts.first_observation(
        obs.join(fresh, "name", "left_semi"),
        polls,
        ["subreddit", "id", "num_comments", "score", "title", "url", "created_utc"],
    )
    return posts.summarize_posts(firsts, keep=[F.col("subreddit").alias("topic")])


# --------------------------------------------------------------------------
# Projections and filters.

SUMMARIZE_POSTS_SQL = """
SELECT DISTINCT obs_id, id, name, num_comments, score AS vote, title, url, created_utc AS created FROM observations
"""


def summarize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-column post summary per observation, source types kept."""
    (obs,) = _tables(spark, data_dir, "observations")
    rows = posts.once(obs, "id", "name", "num_comments", "score", "title", "url", "created_utc")
    return posts.summarize_posts(rows, keep=["obs_id"])


DROP_FIELDS_SQL = "SELECT * EXCLUDE (subreddit, author) FROM observations"


def drop_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posts without the subreddit and author attributes, every row kept."""
    (obs,) = _tables(spark, data_dir, "observations")
    return posts.drop_fields(obs, ["subreddit", "author"])


APPLY_MAPPING_SQL = """
SELECT id, name, TRY_CAST(num_comments AS INTEGER) AS num_comments, TRY_CAST(score AS INTEGER) AS vote,
       title, url, TRY_CAST(created_utc AS DOUBLE) AS created
FROM observations
"""


def apply_mapping(spark: SparkSession, data_dir: str, mapping: str = "post_summary") -> DataFrame:
    """Observation rows selected, renamed and cast by a named mapping."""
    obs, mappings = _tables(spark, data_dir, "observations", "field_mappings")
    return map_columns(obs, load_mapping(mappings, mapping))


SELECT_TOPIC_SQL = """
SELECT DISTINCT o.obs_id, o.poll_id, o.name
FROM observations o JOIN polls p USING (poll_id)
WHERE lower(trim(p.topic)) = 'movies'
"""


def select_topic(spark: SparkSession, data_dir: str, topic: str = "movies") -> DataFrame:
    """The observations of polls that asked for one topic."""
    polls, obs = _tables(spark, data_dir, "polls", "observations")
    chosen = posts.select_topic(polls, topic).select("poll_id")
    return posts.once(obs.join(chosen, "poll_id", "left_semi"), "poll_id", "name")


FILTER_KEYS_SQL = """
SELECT DISTINCT obs_id, name FROM observations
WHERE name IN (SELECT name FROM stored_posts WHERE subreddit = 'movies' AND name IS NOT NULL)
"""


def filter_keys(spark: SparkSession, data_dir: str, topic: str = "movies") -> DataFrame:
    """Observations whose name is in the list of stored names of one topic."""
    obs, stored = _tables(spark, data_dir, "observations", "stored_posts")
    listed = stored.where(F.col("subreddit") == topic).select("name")
    return posts.once(keys.filter_keys(obs, "name", listed), "name")


# --------------------------------------------------------------------------
# Keys against the curated table.

DISTINCT_KEYS_SQL = "SELECT name FROM stored_posts GROUP BY name"


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names of the curated table."""
    (stored,) = _tables(spark, data_dir, "stored_posts")
    return keys.distinct_keys(stored, "name")


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole observation row per name (null names collapse into one)."""
    (obs,) = _tables(spark, data_dir, "observations")
    return keys.dedup_by_key(obs, ["name"]).select("name", "obs_id", "subreddit", "created_utc", "author_fullname")


EXCLUDE_EXISTING_SQL = """
SELECT DISTINCT obs_id, poll_id, name, score FROM observations o
WHERE NOT EXISTS (SELECT 1 FROM stored_posts s WHERE s.name = o.name)
"""


def exclude_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows (each obs_id once) whose name is not stored yet."""
    obs, stored = _tables(spark, data_dir, "observations", "stored_posts")
    rows = posts.once(obs, "poll_id", "name", "score")
    return keys.exclude_existing(rows, stored, "name").select("obs_id", "poll_id", "name", "score")


# --------------------------------------------------------------------------
# Orderings of the feed.

FIRST_SEEN_SQL = """
SELECT name, obs_id, poll_id, polled_at, score, num_comments FROM (
  SELECT o.*, p.polled_at,
         row_number() OVER (PARTITION BY o.name ORDER BY p.polled_at, o.poll_id, o.position, o.obs_id) AS k
  FROM observations o JOIN polls p USING (poll_id) WHERE o.name IS NOT NULL
) WHERE k = 1
"""


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's first observation across all topics, in poll order."""
    obs, polls = _tables(spark, data_dir, "observations", "polls")
    first = posts.first_observation(obs, polls, ["obs_id", "score", "num_comments"])
    return first.select("name", "obs_id", "poll_id", "polled_at", "score", "num_comments")


NEWEST_POSTS_SQL = """
SELECT * FROM (
  SELECT subreddit AS topic, name, created_utc,
         CAST(row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, name DESC) AS INTEGER) AS rank
  FROM (SELECT DISTINCT name, subreddit, created_utc FROM observations WHERE name IS NOT NULL)
) WHERE rank <= 100
"""


def newest_posts(spark: SparkSession, data_dir: str, n: int = NEWEST_LIMIT) -> DataFrame:
    """Per topic, the ``n`` newest distinct posts by creation time."""
    (obs,) = _tables(spark, data_dir, "observations")
    candidates = posts.distinct_posts(obs, "subreddit", "created_utc")
    top = ranking.top_n(candidates, ["subreddit"], [F.col("created_utc").desc(), F.col("name").desc()], n)
    return top.select(F.col("subreddit").alias("topic"), "name", "created_utc", F.col("rank").cast("int"))


LATEST_STATE_SQL = """
latest AS (
  SELECT * FROM (
    SELECT o.*, p.polled_at,
           row_number() OVER (PARTITION BY o.name ORDER BY p.polled_at DESC, o.poll_id DESC, o.position, o.obs_id) AS k
    FROM observations o JOIN polls p USING (poll_id) WHERE o.name IS NOT NULL
  ) WHERE k = 1
)
"""

HOT_POSTS_SQL = f"""
WITH {LATEST_STATE_SQL}
SELECT * FROM (
  SELECT subreddit AS topic, name, score, num_comments, title,
         CAST(row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, created_utc DESC, name) AS INTEGER) AS rank
  FROM latest
) WHERE rank <= 1
"""


def hot_posts(spark: SparkSession, data_dir: str, n: int = 1, hotness=None) -> DataFrame:
    """Per topic, the ``n`` hottest posts of their latest observed state.

    ``hotness`` is a Column over the latest-state row; the default is its score.
    """
    obs, polls = _tables(spark, data_dir, "observations", "polls")
    latest = posts.latest_state(obs, polls, ["subreddit", "score", "num_comments", "title", "created_utc"])
    heat = hotness if hotness is not None else F.col("score")
    top = ranking.top_n(
        latest.withColumn("_hot", heat),
        ["subreddit"],
        [F.col("_hot").desc(), F.col("created_utc").desc(), F.col("name").asc()],
        n,
    )
    return top.select(
        F.col("subreddit").alias("topic"), "name", "score", "num_comments", "title", F.col("rank").cast("int")
    )


TOP_POSTS_PAGED_SQL = f"""
WITH {LATEST_STATE_SQL},
numbered AS (
  SELECT subreddit AS topic, name, score,
         row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, name) - 1 AS rn,
         count(*) OVER (PARTITION BY subreddit) AS total
  FROM latest
), paged AS (
  SELECT *, CAST(rn // 25 AS INTEGER) AS page, CAST(rn % 25 AS INTEGER) AS page_row FROM numbered
)
SELECT p.topic, p.name, p.score, p.page, p.page_row,
       CASE WHEN (p.page + 1) * 25 >= p.total THEN NULL
            ELSE max(CASE WHEN p.page_row = 24 THEN p.name END) OVER (PARTITION BY p.topic, p.page) END AS cursor
FROM paged p
"""

PAGE_SIZE = 25


def top_posts_paged(spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Each topic's posts by latest score, in pages with a resume cursor.

    Every post is numbered within its topic (skew-safe, see
    :func:`postlake.operators.ranking.row_numbers`); the cursor of a page is
    the name of its last post, null on the topic's last page.
    """
    obs, polls = _tables(spark, data_dir, "observations", "polls")
    latest = posts.latest_state(obs, polls, ["subreddit", "score"]).select("name", "subreddit", "score")
    numbered = ranking.row_numbers(
        latest, ["subreddit"], [F.col("score").desc(), F.col("name").asc()], "rn", total="_total"
    )
    paged = ranking.pages(numbered, "rn", page_size)
    last_of_page = F.max_by("name", "rn").over(Window.partitionBy("subreddit", "page"))
    cursor = F.when((F.col("page") + 1) * page_size < F.col("_total"), last_of_page)
    return paged.select(
        F.col("subreddit").alias("topic"), "name", "score", "page", "page_row", cursor.alias("cursor")
    )


def resume_after(paged: DataFrame, topic: str, cursor: str | None) -> DataFrame:
    """The rows of the pages that follow ``cursor`` in one topic (all pages if None)."""
    rows = paged.where(F.col("topic") == topic)
    if cursor is None:
        return rows
    page = rows.where(F.col("cursor") == cursor).select("topic", F.col("page").alias("_after")).distinct()
    return rows.join(page, "topic").where(F.col("page") > F.col("_after")).drop("_after")
