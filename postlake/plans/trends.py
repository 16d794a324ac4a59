"""What topics share and what is gaining in them: common authors, rising title words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.config import read_table, use_utc
from postlake.functions import times
from postlake.operators import ranking

TOPIC_AUTHOR_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT subreddit, author_fullname FROM observations WHERE author_fullname IS NOT NULL),
n AS (SELECT subreddit, count(*) AS authors FROM a GROUP BY subreddit),
s AS (SELECT x.subreddit AS topic_a, y.subreddit AS topic_b, count(*) AS shared
      FROM a x JOIN a y ON x.author_fullname = y.author_fullname AND x.subreddit < y.subreddit GROUP BY 1, 2)
SELECT topic_a, topic_b, na.authors AS authors_a, nb.authors AS authors_b, shared,
       shared / (na.authors + nb.authors - shared) AS overlap
FROM s JOIN n na ON na.subreddit = topic_a JOIN n nb ON nb.subreddit = topic_b
"""


def shared_members(rows: DataFrame, group: str, member: str) -> DataFrame:
    """Pairs of groups with members in common: ``group_a, group_b, members_a, members_b, shared``.

    Members of exactly the same groups are counted together first, so pairs are made once per
    distinct set of groups, not once per member.  A set holds each group at most once.
    """
    sets = rows.where(F.col(member).isNotNull() & F.col(group).isNotNull()).groupBy(member).agg(
        F.array_sort(F.collect_set(group)).alias("_groups")
    )
    sets = sets.groupBy("_groups").agg(F.count(F.lit(1)).alias("_members"))
    firsts = sets.select("_members", "_groups", F.posexplode("_groups").alias("_at", "group_a"))
    # A group paired with itself gives its own number of members.
    pairs = firsts.select("_members", "group_a", F.explode(F.expr("slice(_groups, _at + 1, size(_groups))")).alias("group_b"))
    counts = pairs.groupBy("group_a", "group_b").agg(F.sum("_members").alias("shared"))
    sizes = counts.where(F.col("group_a") == F.col("group_b"))
    both = counts.where(F.col("group_a") != F.col("group_b"))
    both = both.join(sizes.select("group_a", F.col("shared").alias("members_a")), "group_a")
    both = both.join(sizes.select("group_b", F.col("shared").alias("members_b")), "group_b")
    return both.select("group_a", "group_b", "members_a", "members_b", "shared")


def topic_author_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which topics share their authors, and how large the common part is."""
    use_utc(spark)
    pairs = shared_members(read_table(spark, data_dir, "observations"), "subreddit", "author_fullname")
    union = F.col("members_a") + F.col("members_b") - F.col("shared")
    return pairs.select(
        F.col("group_a").alias("topic_a"), F.col("group_b").alias("topic_b"), F.col("members_a").alias("authors_a"),
        F.col("members_b").alias("authors_b"), "shared", (F.col("shared") / union).alias("overlap"),
    )


TRENDING_TITLE_WORDS_SQL = r"""
WITH w AS (
  SELECT DISTINCT subreddit AS topic, CAST(date_trunc('week', make_timestamp(CAST(created_utc * 1e6 AS BIGINT))) AS DATE) AS week_start,
         name, UNNEST(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+')) AS word
  FROM observations WHERE name IS NOT NULL AND title IS NOT NULL
), c AS (SELECT topic, week_start, word, count(*) AS posts FROM w GROUP BY ALL),
g AS (SELECT c.*, c.posts - coalesce(b.posts, 0) AS gain
      FROM c LEFT JOIN c b ON b.topic = c.topic AND b.word = c.word AND b.week_start = c.week_start - 7)
SELECT topic, week_start, CAST(row_number() OVER (PARTITION BY topic, week_start ORDER BY gain DESC, word) AS INTEGER) AS rank, word, posts, gain
FROM g WHERE gain >= 1 QUALIFY rank <= 10
"""

WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def title_words(obs: DataFrame) -> DataFrame:
    """``topic, week_start, word``: one row per post and distinct word of its titles."""
    titled = obs.where(F.col("name").isNotNull() & F.col("title").isNotNull())
    # Posts are observed many times under few titles: keep each title once before it is cut.
    titles = titled.groupBy("name").agg(
        F.min("subreddit").alias("topic"), F.min("created_utc").alias("created"), F.collect_set("title").alias("titles")
    )
    words = F.regexp_extract_all(F.lower(F.array_join("titles", "\n")), F.lit(WORD_PATTERN), F.lit(0))
    monday = F.date_trunc("week", times.utc_date_of_epoch(F.col("created"))).cast("date")
    return titles.select("topic", monday.alias("week_start"), F.explode(F.array_distinct(words)).alias("word"))


def trending_title_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per topic and week, the title words that gained most posts over the week before."""
    use_utc(spark)
    counts = title_words(read_table(spark, data_dir, "observations")).groupBy("topic", "week_start", "word").agg(
        F.count(F.lit(1)).alias("posts")
    )
    weeks = Window.partitionBy("topic", "word").orderBy("week_start")
    last_week = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    before = F.when(last_week, F.lag("posts").over(weeks)).otherwise(0)
    gains = counts.withColumn("gain", F.col("posts") - before).where(F.col("gain") >= 1)
    top = ranking.top_n(gains, ["topic", "week_start"], [F.col("gain").desc(), F.col("word").asc()], n)
    return top.select("topic", "week_start", "rank", "word", "posts", "gain")
