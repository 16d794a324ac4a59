"""Land what each poll newly returned, one batch file per poll.

A poll's new posts are the names that no earlier successful poll returned, minus those the
curated table holds.  "No earlier poll returned it" means that the poll holds the name's first
observation, so a run is one aggregate and a few joins, not an ordered replay of polls.

The poll is the unit: a run reads all rows of the polls it takes, whenever they arrived, and
writes each poll's file whole.  What was seen is kept in a table partitioned by the day of the
poll.  A run replaces the days it covers, so it can be repeated, and a daily run that starts a
few days back takes in the rows that came late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.config import cut_lineage, new_work_dir, read_table, use_utc
from postlake.functions import times
from postlake.operators import keys, posts
from postlake.plans.ingest import DROPPED_FIELDS, record_json
from postlake.sinks.files import json_array, read_back, write_named_files

INGEST_NEW_POSTS_SQL = """
WITH r AS (SELECT o.*, p.polled_at, p.topic AS poll_topic FROM observations o JOIN polls p USING (poll_id)
           WHERE p.status = 'ok' AND o.name IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY polled_at, poll_id, position, obs_id) AS k FROM r) WHERE k = 1)
SELECT f.poll_id, t.topic, f.name, f.position,
       t.topic || '/' || strftime(f.polled_at AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S') || '-' || f.poll_id || '.json' AS landed_file
FROM f JOIN topics t ON lower(trim(f.poll_topic)) = lower(t.topic)
WHERE f.name NOT IN (SELECT name FROM stored_posts WHERE name IS NOT NULL)
"""

SEEN_SCHEMA = "poll_id bigint, topic string, name string, position int, landed_file string, landed boolean, day date"


def read_seen(spark: SparkSession, state: str) -> DataFrame:
    """Every successful poll with the names it returned first, and which of them it landed."""
    path = f"{state}/seen"
    return read_back(spark, path, SEEN_SCHEMA, lambda p: spark.read.schema(SEEN_SCHEMA).parquet(p))


def _replace_days(rows: DataFrame, path: str) -> None:
    writer = rows.hint("rebalance", "day").write.partitionBy("day").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def ingest_polls(
    spark: SparkSession,
    polls: DataFrame,
    obs: DataFrame,
    stored: DataFrame,
    topics: DataFrame,
    landing_root: str,
    state: str,
    since: dt.date | None = None,
) -> DataFrame:
    """Land the new posts of all successful polls from the UTC day ``since`` on; returns all landed so far.

    Polls of earlier days stand as earlier runs left them; without ``since`` all polls are taken.
    A post stays landed once the curated table has taken it in.  A poll that loses all its posts
    to an earlier one, whose rows came late, keeps a file with an empty array.  Rows without a
    name and rows of polls of unknown topics are written to ``set_aside`` under ``state``.
    """
    settled = F.lit(False) if since is None else F.col("day") < F.lit(since)
    before = read_seen(spark, state)
    ok = posts.resolve_topics(polls.where(F.col("status") == "ok"), topics, "topic_norm").select(
        "poll_id", "polled_at", F.col("topic_norm").alias("topic"), times.utc_date(F.col("polled_at")).alias("day")
    ).where(~settled)
    rows = obs.join(ok, "poll_id")
    _replace_days(rows.where(F.col("name").isNull() | F.col("topic").isNull()).distinct(), f"{state}/set_aside")

    order = [F.col("polled_at"), F.col("poll_id"), F.col("position")]
    first = posts.pick_per_key(rows.where(F.col("name").isNotNull()), "name", order, rows.columns, first=True)
    first = first.join(before.where(settled & F.col("name").isNotNull()).select("name"), "name", "left_anti")
    in_table = keys.stored_keys(stored).distinct().withColumn("_stored", F.lit(True))
    landed_before = before.where(~settled & F.col("landed"))
    first = first.join(in_table, "name", "left")
    first = first.join(landed_before.select("name", F.lit(True).alias("_landed")), "name", "left")
    landed = F.col("topic").isNotNull() & (F.col("_stored").isNull() | F.col("_landed").isNotNull())
    file = F.concat(
        F.col("topic"), F.lit("/"), times.utc_format(F.col("polled_at"), times.BATCH_TIME_PATTERN),
        F.lit("-"), F.col("poll_id").cast("string"), F.lit(".json"),
    )
    first = cut_lineage(first.withColumn("landed", landed).withColumn("landed_file", F.when(landed, file)))

    kept = [c for c in obs.columns if c not in DROPPED_FIELDS]
    batches = first.where("landed").groupBy("landed_file").agg(json_array(record_json(kept), F.col("position")).alias("body"))
    emptied = landed_before.select("landed_file").distinct().join(first.where("landed"), "landed_file", "left_anti")
    write_named_files(batches.unionByName(emptied.withColumn("body", F.lit("[]"))), landing_root, "landed_file", "body").count()

    # Polls that returned nothing new are kept too, so every day that is run again is replaced.
    found = first.select("poll_id", "name", "position", "landed_file", "landed")
    _replace_days(ok.drop("polled_at").join(found, "poll_id", "left"), f"{state}/seen")
    return read_seen(spark, state).where("landed").select("poll_id", "topic", "name", "position", "landed_file")


def ingest_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each successful poll's posts that are new to the feed and to the curated table."""
    use_utc(spark)
    polls, obs, stored, topics = [read_table(spark, data_dir, t) for t in ("polls", "observations", "stored_posts", "topics")]
    work = new_work_dir(spark, "ingest_new_posts")
    return ingest_polls(spark, polls, obs, stored, topics, f"{work}/landing", f"{work}/state")
