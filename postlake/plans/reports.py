"""Reports over the observed feed: topics, authors, polls and the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.config import read_table, use_utc
from postlake.functions import times
from postlake.operators import posts, ranking, sessions


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


# --------------------------------------------------------------------------
# Polls.

NORMALIZE_POLL_TOPICS_SQL = """
SELECT p.poll_id, p.topic AS requested, t.topic, t.topic IS NOT NULL AS known, t.poll_enabled AS enabled
FROM polls p LEFT JOIN topics t ON lower(trim(p.topic)) = lower(t.topic)
"""


def normalize_poll_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each poll's requested topic resolved to a known topic (or flagged unknown)."""
    polls, topics = _tables(spark, data_dir, "polls", "topics")
    resolved = posts.resolve_topics(polls, topics, "topic_norm")
    return resolved.select(
        "poll_id",
        F.col("topic").alias("requested"),
        F.col("topic_norm").alias("topic"),
        F.col("topic_norm").isNotNull().alias("known"),
        F.col("_enabled").alias("enabled"),
    )


BATCH_PATHS_SQL = """
SELECT poll_id, trim(topic) || '/reddit-' || strftime(polled_at AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S') || '-' || poll_id || '.json' AS path
FROM polls WHERE status = 'ok'
"""


def batch_path(folder, prefix: str, polled_at, poll_id, ext: str):
    """``<folder>/<prefix><UTC yyyyMMddTHHmmss>-<id>.<ext>``: unique per poll, no colons."""
    return F.concat(
        folder, F.lit(f"/{prefix}"), times.utc_format(polled_at, times.BATCH_TIME_PATTERN),
        F.lit("-"), poll_id.cast("string"), F.lit(f".{ext}"),
    )


def batch_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing batch file name of every successful poll."""
    (polls,) = _tables(spark, data_dir, "polls")
    ok = polls.where(F.col("status") == "ok")
    return ok.select("poll_id", batch_path(F.trim("topic"), "reddit-", F.col("polled_at"), F.col("poll_id"), "json").alias("path"))


def _poll_rows(obs: DataFrame) -> DataFrame:
    """Per poll: distinct rows returned and the creation-time span of its posts."""
    return obs.groupBy("poll_id").agg(
        F.countDistinct("obs_id").alias("rows"),
        F.min("created_utc").alias("oldest"),
        F.max("created_utc").alias("newest"),
    )


POLL_HEALTH_SQL = """
WITH r AS (SELECT poll_id, count(DISTINCT obs_id) AS n FROM observations GROUP BY poll_id),
p AS (
  SELECT t.topic, CAST(p.polled_at AT TIME ZONE 'UTC' AS DATE) AS day, p.status, p.requested_limit, coalesce(r.n, 0) AS n
  FROM polls p LEFT JOIN topics t ON lower(trim(p.topic)) = lower(t.topic) LEFT JOIN r USING (poll_id)
)
SELECT topic, day, count(*) AS polls, count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'error') AS error, count(*) FILTER (WHERE status = 'timeout') AS timeout,
       count(*) FILTER (WHERE status = 'ok' AND n < requested_limit) AS short, CAST(sum(n) AS BIGINT) AS rows
FROM p GROUP BY topic, day
"""


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and UTC day: polls by status, short successful polls, rows returned."""
    polls, obs, topics = _tables(spark, data_dir, "polls", "observations", "topics")
    counts = obs.groupBy("poll_id").agg(F.countDistinct("obs_id").alias("n"))
    rows = posts.resolve_topics(polls, topics, "topic_norm").join(counts, "poll_id", "left").fillna(0, ["n"])
    ok = F.col("status") == "ok"
    return rows.groupBy(F.col("topic_norm").alias("topic"), times.utc_date(F.col("polled_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(ok).alias("ok"),
        F.count_if(F.col("status") == "error").alias("error"),
        F.count_if(F.col("status") == "timeout").alias("timeout"),
        F.count_if(ok & (F.col("n") < F.col("requested_limit"))).alias("short"),
        F.sum("n").cast("bigint").alias("rows"),
    )


POLL_COVERAGE_GAPS_SQL = """
WITH r AS (SELECT poll_id, count(DISTINCT obs_id) AS n, min(created_utc) AS oldest, max(created_utc) AS newest
           FROM observations GROUP BY poll_id),
p AS (
  SELECT t.topic, p.poll_id, p.polled_at, p.requested_limit, r.n, r.oldest, r.newest,
         lag(p.poll_id) OVER w AS prev_poll_id, lag(r.newest) OVER w AS prev_newest
  FROM polls p JOIN r USING (poll_id) LEFT JOIN topics t ON lower(trim(p.topic)) = lower(t.topic)
  WHERE p.listing = 'new' AND p.status = 'ok'
  WINDOW w AS (PARTITION BY lower(trim(p.topic)) ORDER BY p.polled_at, p.poll_id)
)
SELECT topic, prev_poll_id, poll_id AS next_poll_id, oldest - prev_newest AS gap_seconds
FROM p WHERE prev_poll_id IS NOT NULL AND n >= requested_limit AND oldest > prev_newest
"""


def poll_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive full new-listing polls of a topic whose post windows do not overlap.

    Each poll is set beside the one before it that asked for the same topic, known or not.
    """
    polls, obs, topics = _tables(spark, data_dir, "polls", "observations", "topics")
    chosen = polls.where((F.col("listing") == "new") & (F.col("status") == "ok"))
    stats = chosen.join(_poll_rows(obs.join(chosen.select("poll_id"), "poll_id", "left_semi")), "poll_id")
    stats = posts.resolve_topics(stats, topics, "topic_norm").select(
        F.col("topic_norm").alias("topic"), posts.normalized_topic(F.col("topic")).alias("_asked"),
        "poll_id", "polled_at", "requested_limit", "rows", "oldest", "newest",
    )
    w = Window.partitionBy("_asked").orderBy("polled_at", "poll_id")
    pairs = stats.withColumn("prev_poll_id", F.lag("poll_id").over(w)).withColumn("prev_newest", F.lag("newest").over(w))
    gaps = pairs.where((F.col("rows") >= F.col("requested_limit")) & (F.col("oldest") > F.col("prev_newest")))
    return gaps.select(
        "topic", "prev_poll_id", F.col("poll_id").alias("next_poll_id"), (F.col("oldest") - F.col("prev_newest")).alias("gap_seconds")
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH o AS (SELECT DISTINCT obs_id, subreddit, received_at, poll_id FROM observations)
SELECT o.subreddit AS topic, CAST(p.polled_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(o.received_at) - epoch_us(p.polled_at) > 3600000000) AS late_rows,
       max((epoch_us(o.received_at) - epoch_us(p.polled_at)) / 1e6) AS max_delay_seconds
FROM o JOIN polls p USING (poll_id) GROUP BY 1, 2
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and UTC poll day: rows, rows over an hour late, and the worst delay."""
    obs, polls = _tables(spark, data_dir, "observations", "polls")
    rows = posts.with_poll_time(posts.once(obs, "poll_id", "subreddit", "received_at"), polls)
    delay = times.seconds_between(F.col("received_at"), F.col("polled_at"))
    return rows.groupBy(F.col("subreddit").alias("topic"), times.utc_date(F.col("polled_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 3600).alias("late_rows"),
        F.max(delay).alias("max_delay_seconds"),
    )


HOURLY_TOPIC_ACTIVITY_SQL = """
WITH o AS (SELECT DISTINCT obs_id, poll_id, name FROM observations),
j AS (SELECT o.*, p.polled_at, t.topic, date_trunc('hour', p.polled_at AT TIME ZONE 'UTC') AS hour
      FROM o JOIN polls p USING (poll_id) LEFT JOIN topics t ON lower(trim(p.topic)) = lower(t.topic)),
f AS (SELECT name, date_trunc('hour', min(polled_at) AT TIME ZONE 'UTC') AS first_hour FROM j WHERE name IS NOT NULL GROUP BY name)
SELECT topic, hour, count(*) AS rows, count(DISTINCT j.name) AS distinct_posts,
       count(DISTINCT CASE WHEN f.first_hour = j.hour THEN j.name END) AS new_posts
FROM j LEFT JOIN f USING (name) GROUP BY topic, hour
"""


def hourly_topic_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and UTC polling hour: rows, distinct posts, and posts first seen that hour."""
    obs, polls, topics = _tables(spark, data_dir, "observations", "polls", "topics")
    rows = posts.once(obs, "poll_id", "name")
    rows = rows.join(posts.resolve_topics(polls, topics, "topic_norm").select("poll_id", "polled_at", "topic_norm"), "poll_id")
    rows = rows.withColumn("hour", times.utc_hour(F.col("polled_at")))
    first = rows.where(F.col("name").isNotNull()).groupBy("name").agg(times.utc_hour(F.min("polled_at")).alias("first_hour"))
    rows = rows.join(first, "name", "left")
    return rows.groupBy(F.col("topic_norm").alias("topic"), "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("name").alias("distinct_posts"),
        F.countDistinct(F.when(F.col("first_hour") == F.col("hour"), F.col("name"))).alias("new_posts"),
    )


# --------------------------------------------------------------------------
# Posts over time.

LIFECYCLE_SQL = """
lc AS (
  SELECT o.name, any_value(o.subreddit) AS topic, min(p.polled_at) AS first_polled, max(p.polled_at) AS last_polled,
         count(DISTINCT o.poll_id) AS polls,
         arg_min(o.score, (p.polled_at, o.poll_id, o.position)) AS first_score,
         arg_max(o.score, (p.polled_at, o.poll_id, o.position)) AS last_score,
         max(o.score) AS max_score,
         arg_max(o.num_comments, (p.polled_at, o.poll_id, o.position)) AS last_comments
  FROM observations o JOIN polls p USING (poll_id) WHERE o.name IS NOT NULL GROUP BY o.name
)
"""

POST_LIFECYCLE_SQL = f"WITH {LIFECYCLE_SQL} SELECT * FROM lc"


def lifecycle(obs: DataFrame, polls: DataFrame) -> DataFrame:
    """One row per named post: first/last poll time, polls, and how score and comments moved."""
    rows = posts.with_poll_time(obs.where(F.col("name").isNotNull()), polls)
    key = [F.col("polled_at"), F.col("poll_id"), F.col("position")]
    return rows.groupBy("name").agg(
        F.max("subreddit").alias("topic"),
        F.min("polled_at").alias("first_polled"),
        F.max("polled_at").alias("last_polled"),
        F.countDistinct("poll_id").alias("polls"),
        F.min(F.struct(*key, F.col("score"))).score.alias("first_score"),
        F.max(F.struct(*key, F.col("score"), F.col("num_comments"))).alias("_last"),
        F.max("score").alias("max_score"),
    ).select(
        "name", "topic", "first_polled", "last_polled", "polls", "first_score",
        F.col("_last.score").alias("last_score"), "max_score", F.col("_last.num_comments").alias("last_comments"),
    )


def post_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: first and last seen, polls, first/last/max score, last comment count."""
    obs, polls = _tables(spark, data_dir, "observations", "polls")
    return lifecycle(obs, polls)


SCORE_VELOCITY_TOP_SQL = f"""
WITH {LIFECYCLE_SQL},
v AS (
  SELECT topic, name,
         (last_score - first_score) / ((epoch_us(last_polled) - epoch_us(first_polled)) / 3600e6) AS velocity
  FROM lc WHERE last_polled > first_polled
)
SELECT * FROM (
  SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY velocity DESC, name) AS INTEGER) AS rank, name, velocity FROM v
) WHERE rank <= 10
"""


def score_velocity_top(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per topic, the posts whose score rose fastest per hour between first and last poll."""
    obs, polls = _tables(spark, data_dir, "observations", "polls")
    lc = lifecycle(obs, polls).where(F.col("last_polled") > F.col("first_polled"))
    hours = times.seconds_between(F.col("last_polled"), F.col("first_polled")) / 3600.0
    v = lc.select("topic", "name", ((F.col("last_score") - F.col("first_score")) / hours).alias("velocity"))
    top = ranking.top_n(v, ["topic"], [F.col("velocity").desc(), F.col("name").asc()], n)
    return top.select("topic", F.col("rank").cast("int"), "name", "velocity")


EDITED_POSTS_SQL = """
WITH r AS (
  SELECT o.name, o.poll_id, o.edited, p.polled_at, o.position FROM observations o JOIN polls p USING (poll_id)
  WHERE o.name IS NOT NULL
), f AS (
  SELECT name, min((polled_at, poll_id, position)) AS k FROM r WHERE edited = 'false' GROUP BY name
), e AS (
  SELECT r.name, arg_min(r.poll_id, (r.polled_at, r.poll_id, r.position)) AS first_edited_poll,
         arg_min(TRY_CAST(r.edited AS DOUBLE), (r.polled_at, r.poll_id, r.position)) AS edited_at
  FROM r JOIN f USING (name)
  WHERE TRY_CAST(r.edited AS DOUBLE) IS NOT NULL AND (r.polled_at, r.poll_id, r.position) > f.k
  GROUP BY r.name
)
SELECT * FROM e
"""


def edited_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose edited marker went from ``false`` to a time while observed."""
    obs, polls = _tables(spark, data_dir, "observations", "polls")
    rows = posts.with_poll_time(obs.where(F.col("name").isNotNull()), polls).select(
        "name", "poll_id", "position", "polled_at", "edited"
    )
    key = F.struct("polled_at", "poll_id", "position")
    first_false = rows.where(F.col("edited") == "false").groupBy("name").agg(F.min(key).alias("_k0"))
    stamped = rows.withColumn("_at", F.col("edited").try_cast("double")).where(F.col("_at").isNotNull())
    later = stamped.join(first_false, "name").where(key > F.col("_k0"))
    first = later.groupBy("name").agg(F.min(F.struct(key.alias("k"), F.col("poll_id").alias("p"), F.col("_at").alias("a"))).alias("_f"))
    return first.select("name", F.col("_f.p").alias("first_edited_poll"), F.col("_f.a").alias("edited_at"))


# --------------------------------------------------------------------------
# Topics and authors.

LATEST_SQL = """
latest AS (
  SELECT * FROM (
    SELECT o.*, p.polled_at,
           row_number() OVER (PARTITION BY o.name ORDER BY p.polled_at DESC, o.poll_id DESC, o.position, o.obs_id) AS k
    FROM observations o JOIN polls p USING (poll_id) WHERE o.name IS NOT NULL
  ) WHERE k = 1
)
"""

AUTHOR_ACTIVITY_SQL = f"""
WITH {LATEST_SQL},
a AS (SELECT author_fullname, count(*) AS posts, count(DISTINCT subreddit) AS topics, CAST(sum(score) AS BIGINT) AS total_score
      FROM latest WHERE author_fullname IS NOT NULL GROUP BY 1),
b AS (SELECT author_fullname, count(DISTINCT obs_id) AS observations FROM observations WHERE author_fullname IS NOT NULL GROUP BY 1)
SELECT author_fullname, coalesce(a.posts, 0) AS posts, coalesce(a.topics, 0) AS topics,
       coalesce(a.total_score, 0) AS total_score, b.observations
FROM b LEFT JOIN a USING (author_fullname)
"""


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts, topics reached, total latest score and observation rows.

    Both halves are plain aggregates with map-side partial aggregation, so an
    author holding a large share of all rows is combined before the shuffle.
    """
    obs, polls = _tables(spark, data_dir, "observations", "polls")
    latest = posts.latest_state(obs, polls, ["author_fullname", "subreddit", "score"])
    per_post = latest.where(F.col("author_fullname").isNotNull()).groupBy("author_fullname").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("subreddit").alias("topics"),
        F.sum("score").cast("bigint").alias("total_score"),
    )
    per_row = (
        obs.where(F.col("author_fullname").isNotNull())
        .select("author_fullname", "obs_id")
        .dropDuplicates(["obs_id"])
        .groupBy("author_fullname")
        .agg(F.count(F.lit(1)).alias("observations"))
    )
    return per_row.join(per_post, "author_fullname", "left").select(
        "author_fullname",
        F.coalesce("posts", F.lit(0)).alias("posts"),
        F.coalesce("topics", F.lit(0)).alias("topics"),
        F.coalesce("total_score", F.lit(0)).cast("bigint").alias("total_score"),
        "observations",
    )


TOPIC_DAILY_SUMMARY_SQL = f"""
WITH {LATEST_SQL}
SELECT subreddit AS topic, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts,
       count(DISTINCT author_fullname) AS authors, avg(CASE WHEN is_self THEN 1.0 ELSE 0.0 END) AS self_share,
       CAST(quantile_disc(score, 0.5) AS INTEGER) AS median_score
FROM latest GROUP BY 1, 2
"""


def topic_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and UTC creation day: posts, authors, self-post share and lower median score."""
    obs, polls = _tables(spark, data_dir, "observations", "polls")
    latest = posts.latest_state(obs, polls, ["subreddit", "created_utc", "author_fullname", "is_self", "score"])
    return latest.groupBy(
        F.col("subreddit").alias("topic"), times.utc_date_of_epoch(F.col("created_utc")).alias("day")
    ).agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("author_fullname").alias("authors"),
        F.avg(F.col("is_self").cast("double")).alias("self_share"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY score)").cast("int").alias("median_score"),
    )


AUTHOR_POSTING_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT name, author_fullname, created_utc FROM observations
           WHERE name IS NOT NULL AND author_fullname IS NOT NULL AND created_utc IS NOT NULL),
g AS (SELECT *, CASE WHEN created_utc - lag(created_utc) OVER w > 1800 OR lag(created_utc) OVER w IS NULL THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (PARTITION BY author_fullname ORDER BY created_utc, name)),
h AS (SELECT *, sum(s) OVER (PARTITION BY author_fullname ORDER BY created_utc, name ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT author_fullname, min(created_utc) AS session_start, max(created_utc) AS session_end, count(*) AS posts
FROM h GROUP BY author_fullname, sid
"""

SESSION_GAP_SECONDS = 1800


def author_posting_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each author's posts grouped into sessions split by gaps over ``gap_seconds``.

    Skew-safe: a prolific author's posts are spread over many tasks (see
    :mod:`postlake.operators.sessions`).
    """
    (obs,) = _tables(spark, data_dir, "observations")
    p = posts.distinct_posts(obs.where(F.col("author_fullname").isNotNull() & F.col("created_utc").isNotNull()),
                             "author_fullname", "created_utc")
    s = sessions.sessions(p, "author_fullname", "created_utc", "name", float(gap_seconds))
    return s.select("author_fullname", "session_start", "session_end", F.col("events").alias("posts"))


# --------------------------------------------------------------------------
# Crossposts.

CROSSPOST_TOPIC_MATRIX_SQL = """
WITH c AS (SELECT DISTINCT name, subreddit, crosspost_parent FROM observations WHERE name IS NOT NULL AND crosspost_parent IS NOT NULL),
t AS (SELECT DISTINCT name, subreddit FROM observations WHERE name IS NOT NULL)
SELECT c.subreddit AS from_topic, t.subreddit AS to_topic, count(DISTINCT c.name) AS crossposts
FROM c JOIN t ON c.crosspost_parent = t.name GROUP BY 1, 2
"""


def crosspost_topic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossposts counted from each topic to the topic of their observed parent."""
    (obs,) = _tables(spark, data_dir, "observations")
    named = obs.where(F.col("name").isNotNull())
    cross = named.where(F.col("crosspost_parent").isNotNull()).select("name", "subreddit", "crosspost_parent").distinct()
    parents = named.select(F.col("name").alias("crosspost_parent"), F.col("subreddit").alias("to_topic")).distinct()
    j = cross.join(parents, "crosspost_parent")
    return j.groupBy(F.col("subreddit").alias("from_topic"), "to_topic").agg(F.countDistinct("name").alias("crossposts"))


# --------------------------------------------------------------------------
# The curated table.

STORED_SCORE_DRIFT_SQL = f"""
WITH {LATEST_SQL},
s AS (SELECT name, arg_max(score, (stored_at, score)) AS stored_score FROM stored_posts WHERE name IS NOT NULL GROUP BY name)
SELECT s.name, s.stored_score, l.score AS observed_score, l.score - s.stored_score AS drift
FROM s JOIN latest l USING (name)
"""


def latest_stored(stored: DataFrame, payload: list[str]) -> DataFrame:
    """Each stored name's row with the greatest stored_at (ties: greater score)."""
    rows = stored.where(F.col("name").isNotNull())
    return posts.pick_per_key(rows, "name", [F.col("stored_at"), F.col("score")], payload, first=False)


def stored_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored score against latest observed score for every name in both."""
    stored, obs, polls = _tables(spark, data_dir, "stored_posts", "observations", "polls")
    s = latest_stored(stored, ["score"]).withColumnRenamed("score", "stored_score")
    o = posts.latest_state(obs, polls, ["score"]).select("name", F.col("score").alias("observed_score"))
    return s.join(o, "name").select(
        "name", "stored_score", "observed_score", (F.col("observed_score") - F.col("stored_score")).alias("drift")
    )


DUPLICATE_STORED_NAMES_SQL = """
SELECT name, count(*) AS copies, min(stored_at) AS first_stored, max(stored_at) AS last_stored,
       count(DISTINCT score) > 1 AS score_differs
FROM stored_posts WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
"""


def duplicate_stored_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names written to the curated table more than once."""
    (stored,) = _tables(spark, data_dir, "stored_posts")
    g = stored.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("stored_at").alias("first_stored"),
        F.max("stored_at").alias("last_stored"),
        (F.min("score") != F.max("score")).alias("score_differs"),
    )
    return g.where(F.col("copies") > 1)


VALIDATE_CURATED_OUTPUT_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE name IS NULL) AS null_name,
         count(name) - count(DISTINCT name) AS repeated_name,
         count(*) FILTER (WHERE name IS NOT NULL AND name <> 't3_' || id) AS name_id_mismatch,
         count(*) FILTER (WHERE num_comments < 0) AS negative_comments
  FROM stored_posts
)
SELECT 'null_name' AS check_name, null_name AS failures, null_name = 0 AS passed FROM c
UNION ALL SELECT 'repeated_name', repeated_name, repeated_name = 0 FROM c
UNION ALL SELECT 'name_id_mismatch', name_id_mismatch, name_id_mismatch = 0 FROM c
UNION ALL SELECT 'negative_comments', negative_comments, negative_comments = 0 FROM c
"""


def curated_checks(stored: DataFrame) -> DataFrame:
    """The four promises of the curated table, one row per check with its failures."""
    per_name = stored.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_name.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit("repeated_name").alias("check_name"), "failures"
    )
    row_checks = stored.agg(
        F.count_if(F.col("name").isNull()).alias("null_name"),
        F.count_if(F.col("name").isNotNull() & (F.col("name") != F.concat(F.lit("t3_"), F.col("id")))).alias("name_id_mismatch"),
        F.count_if(F.col("num_comments") < 0).alias("negative_comments"),
    ).select(
        F.expr(
            "stack(3, 'null_name', null_name, 'name_id_mismatch', name_id_mismatch, "
            "'negative_comments', negative_comments) AS (check_name, failures)"
        )
    )
    long = row_checks.select("check_name", F.col("failures").cast("bigint")).unionByName(repeated)
    return long.select("check_name", "failures", (F.col("failures") == 0).alias("passed"))


class CuratedCheckFailed(AssertionError):
    """Raised by :func:`assert_curated` when the curated table breaks a promise."""


def assert_curated(checks: DataFrame) -> None:
    """Fail the run when any check failed (the check table has four rows)."""
    failed = [r.check_name for r in checks.where(~F.col("passed")).collect()]
    if failed:
        raise CuratedCheckFailed("curated table checks failed: " + ", ".join(sorted(failed)))


def validate_curated_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table's checks, each flagged passed or failed."""
    (stored,) = _tables(spark, data_dir, "stored_posts")
    return curated_checks(stored)


# --------------------------------------------------------------------------
# Freshness of the feed and topic growth.

LATENCY_ACCURACY = 10_000

INGEST_LATENCY_EXACT_SQL = """
WITH f AS (
  SELECT o.name, any_value(o.subreddit) AS topic, min(epoch_us(p.polled_at)) / 1e6 - any_value(o.created_utc) AS lag_s
  FROM observations o JOIN polls p USING (poll_id) WHERE o.name IS NOT NULL GROUP BY o.name
)
SELECT topic, count(*) AS posts, quantile_disc(lag_s / 60.0, 0.5) AS median_minutes,
       quantile_disc(lag_s / 60.0, 0.9) AS p90_minutes, max(lag_s) / 60.0 AS max_minutes
FROM f GROUP BY topic
"""


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: how long after creation posts were first seen by a poll (minutes).

    A post's latency is its first ``polled_at`` minus ``created_utc``; the
    median and 90th percentile come from a mergeable quantile summary, the
    maximum is exact.  It shows whether the poll interval keeps up with the
    topic's posting rate.
    """
    obs, polls = _tables(spark, data_dir, "observations", "polls")
    first = posts.first_observation(obs, polls, ["subreddit", "created_utc"])
    minutes = (F.unix_micros("polled_at") / 1_000_000 - F.col("created_utc")) / 60.0
    g = first.withColumn("_m", minutes).groupBy(F.col("subreddit").alias("topic")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("_m", [0.5, 0.9], LATENCY_ACCURACY).alias("_q"),
        F.max("_m").alias("max_minutes"),
    )
    return g.select("topic", "posts", F.col("_q")[0].alias("median_minutes"), F.col("_q")[1].alias("p90_minutes"), "max_minutes")


TOPIC_SUBSCRIBER_TREND_SQL = """
WITH d AS (
  SELECT subreddit AS topic, CAST(p.polled_at AT TIME ZONE 'UTC' AS DATE) AS day, max(o.subreddit_subscribers) AS subscribers
  FROM observations o JOIN polls p USING (poll_id) GROUP BY 1, 2
)
SELECT topic, day, subscribers,
       subscribers - lag(subscribers) OVER (PARTITION BY topic ORDER BY day) AS change
FROM d
"""


def topic_subscriber_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and UTC poll day: subscribers seen (the day's maximum) and the change since the previous polled day.

    The daily aggregate is partial-aggregated before its shuffle; the window
    then runs over one row per topic and day.
    """
    obs, polls = _tables(spark, data_dir, "observations", "polls")
    rows = posts.with_poll_time(obs.select("poll_id", "subreddit", "subreddit_subscribers"), polls)
    daily = rows.groupBy(F.col("subreddit").alias("topic"), times.utc_date(F.col("polled_at")).alias("day")).agg(
        F.max("subreddit_subscribers").alias("subscribers")
    )
    prev = F.lag("subscribers").over(Window.partitionBy("topic").orderBy("day"))
    return daily.withColumn("change", F.col("subscribers") - prev)
