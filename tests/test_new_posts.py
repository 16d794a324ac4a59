import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from postlake.config import new_work_dir
from postlake.plans import new_posts
from tests.oracle import assert_matches_sql, spark_rows

TABLES = ("polls", "observations", "stored_posts", "topics")


def landed_files(spark, root):
    raw = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    rows = raw.select(F.substring_index("_metadata.file_path", "/", -2), "value").collect()
    return {path: body for path, body in rows if body != "[]"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(new_posts.ingest_new_posts(spark, d), d, new_posts.INGEST_NEW_POSTS_SQL)


def test_runs_with_late_rows_equal_one_run(spark, sf001):
    polls, obs, stored, topics = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in TABLES]
    work = new_work_dir(spark, "test_new_posts")
    whole = spark_rows(new_posts.ingest_polls(spark, polls, obs, stored, topics, f"{work}/a/landing", f"{work}/a/state"))

    def run(polls, obs, stored, since):
        return new_posts.ingest_polls(spark, polls, obs, stored, topics, f"{work}/b/landing", f"{work}/b/state", since)

    # Rows reach the feed up to two days after their poll.
    noon = F.lit("2026-02-15 12:00:00").cast("timestamp")
    early = run(polls.where(F.col("polled_at") < noon), obs.where(F.col("received_at") < noon), stored, None)
    # The curated table takes in what was landed before the next run.
    curated = stored.select("name").unionByName(early.where("landed_file IS NOT NULL").select("name"))
    curated.write.parquet(f"{work}/curated")
    curated = spark.read.parquet(f"{work}/curated")
    since = dt.date(2026, 2, 13)
    assert spark_rows(run(polls, obs, curated, since)) == whole
    assert spark_rows(run(polls, obs, curated, since)) == whole
    assert landed_files(spark, f"{work}/b/landing") == landed_files(spark, f"{work}/a/landing")


def test_made_up_polls(spark):
    # Made-up polls: one of an unknown topic, one whose first row comes late.
    at = dt.datetime(2026, 1, 5, 10)
    polls = spark.createDataFrame(
        [(1, " Movies", at, "ok"), (2, "movies", at + dt.timedelta(hours=1), "ok"), (3, "nowhere", at, "ok"), (4, "movies", at, "error")],
        "poll_id long, topic string, polled_at timestamp, status string",
    )
    topics = spark.createDataFrame([("movies", True)], "topic string, poll_enabled boolean")
    stored = spark.createDataFrame([("t3_old",), (None,)], "name string")
    columns = "obs_id long, poll_id long, position int, name string, subreddit string"
    rows = [(1, 2, 0, "t3_a", "movies"), (2, 2, 1, None, "movies"), (3, 3, 0, "t3_b", "x"), (4, 2, 2, "t3_old", "movies"), (5, 4, 0, "t3_c", "movies")]
    work = new_work_dir(spark, "test_new_posts")

    def run(rows):
        obs = spark.createDataFrame(rows, columns)
        out = new_posts.ingest_polls(spark, polls, obs, stored, topics, f"{work}/landing", f"{work}/state", at.date())
        return sorted((r.poll_id, r.topic, r.name) for r in out.collect())

    assert run(rows) == [(2, "movies", "t3_a")]
    assert {r.obs_id for r in spark.read.parquet(f"{work}/state/set_aside").collect()} == {2, 3}
    assert run([*rows, (6, 1, 0, "t3_a", "movies")]) == [(1, "movies", "t3_a")]
    assert list(landed_files(spark, f"{work}/landing")) == ["movies/20260105T100000-1.json"]
