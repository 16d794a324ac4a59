"""Estimates, samples and similarity over the feed, all as mergeable aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.config import read_table, use_utc
from postlake.functions import times
from postlake.operators import chains, posts
from postlake.operators.similarity import near_duplicates, title_tokens

# HLL sketch size (log2 of buckets): about 0.8% relative standard error; the
# sketch counts exactly while it holds few distinct values.
HLL_LG_K = 14
# Rank accuracy of the quantile summary: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
SAMPLE_RATE = 0.01
SAMPLE_SEED = 42
TOP_DOMAINS = 20


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per topic and UTC creation day (HLL sketches, merged per group)."""
    (obs,) = _tables(spark, data_dir, "observations")
    g = obs.groupBy(F.col("subreddit").alias("topic"), times.utc_date_of_epoch(F.col("created_utc")).alias("day"))
    return g.agg(F.hll_sketch_estimate(F.hll_sketch_agg("author_fullname", HLL_LG_K)).alias("authors_est"))


APPROX_DISTINCT_AUTHORS_EXACT_SQL = """
SELECT subreddit AS topic, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT author_fullname) AS authors
FROM observations GROUP BY 1, 2
"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of posts' latest scores per topic (bounded rank error)."""
    obs, polls = _tables(spark, data_dir, "observations", "polls")
    latest = posts.latest_state(obs, polls, ["subreddit", "score"])
    q = latest.groupBy(F.col("subreddit").alias("topic")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("topic", "n", *[F.col("_q")[i].cast("int").alias(c) for i, c in enumerate(["p50", "p90", "p99"])])


MIN_DOMAIN_SHARE = 0.01


def approx_top_domains(spark: SparkSession, data_dir: str, k: int = TOP_DOMAINS) -> DataFrame:
    """The link domains with the most posts (case ignored), each holding at least 1% of posts.

    Counts are exact: distinct posts per domain come from an aggregate with
    map-side partial aggregation, so a dominant domain is combined before the
    shuffle, and the top-k keeps ``k`` rows per task.
    """
    (obs,) = _tables(spark, data_dir, "observations")
    p = posts.distinct_posts(obs, "domain").where(F.col("domain").isNotNull())
    counts = p.groupBy(F.lower("domain").alias("domain")).agg(F.count(F.lit(1)).alias("posts_est"))
    total = counts.agg(F.coalesce(F.sum("posts_est"), F.lit(0))).first()[0]
    counts = counts.where(F.col("posts_est") >= F.lit(MIN_DOMAIN_SHARE * total))
    return counts.orderBy(F.col("posts_est").desc(), F.col("domain")).limit(k)


APPROX_TOP_DOMAINS_EXACT_SQL = """
SELECT lower(domain) AS domain, count(*) AS posts
FROM (SELECT DISTINCT name, domain FROM observations WHERE name IS NOT NULL AND domain IS NOT NULL) GROUP BY 1
"""


def sample_posts_per_topic(spark: SparkSession, data_dir: str, rate: float = SAMPLE_RATE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible ~1% sample of distinct posts per topic, decided by a hash of name and seed."""
    (obs,) = _tables(spark, data_dir, "observations")
    p = posts.distinct_posts(obs, "subreddit")
    buckets = 1_000_000
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("name")), F.lit(buckets))
    return p.where(u < int(rate * buckets)).select(F.col("subreddit").alias("topic"), "name")


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct posts in one topic whose title token sets have Jaccard >= 0.8."""
    (obs,) = _tables(spark, data_dir, "observations")
    p = posts.distinct_posts(obs.where(F.col("title").isNotNull()), "subreddit", "title")
    p = p.withColumn("tokens", title_tokens(F.col("title")))
    pairs = near_duplicates(p, "subreddit", "name", "tokens")
    return pairs.select(F.col("subreddit").alias("topic"), "name_a", "name_b", "similarity")


def crosspost_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crosspost's original post, following crossposts of crossposts, and the hops taken."""
    (obs,) = _tables(spark, data_dir, "observations")
    edges = (
        obs.where(F.col("name").isNotNull() & F.col("crosspost_parent").isNotNull())
        .groupBy(F.col("name").alias("node")).agg(F.min("crosspost_parent").alias("next"))
    )
    return chains.follow_parents(edges).select(F.col("node").alias("name"), "root", "hops")
