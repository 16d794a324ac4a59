"""Keep each topic's hourly activity up to date while observations arrive.

Spark's state holds the rows of open hours only: an hour closes once no row of it can come in
time any more, and is then written as one row per topic, hour and post.  What must be known of
closed hours, the names seen, is a table and takes no memory.  Every batch writes folders of its
own, so a batch that runs again replaces its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.sinks.files import exists, read_back
from postlake.streaming.arrival import run_available

LATE_AFTER_HOURS = 72
CLOSED_SCHEMA = "topic string, hour timestamp, name string, late boolean, rows bigint, batch bigint"
REPORT_SCHEMA = "topic string, hour timestamp, rows bigint, distinct_posts bigint, new_posts bigint, batch bigint"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_back(spark, path, schema, lambda p: spark.read.schema(schema).parquet(p))


def closed_hours(stream: DataFrame, polls: DataFrame, ends: DataFrame, late_after_hours: int) -> DataFrame:
    """Rows per topic, hour and post of each hour that closes; each ``obs_id`` counts once.

    Late rows are counted apart, under the hour in which they came.  ``ends`` is a stream of
    times (``at``) up to which the feed is complete.
    """
    late = F.col("received_at") > F.col("polled_at") + F.make_interval(hours=F.lit(late_after_hours))
    rows = stream.select("obs_id", "poll_id", "name", "received_at").join(polls.select("poll_id", "polled_at", "topic"), "poll_id")
    rows = rows.withColumn("late", F.coalesce(late, F.lit(False)))
    rows = rows.withColumn("at", F.when(F.col("late"), F.col("received_at")).otherwise(F.col("polled_at")))
    rows = rows.select("obs_id", "topic", "name", "late", "at").unionByName(ends, allowMissingColumns=True)
    # One hour more than a row may take, as Spark also drops rows that lie on the watermark.
    rows = rows.withWatermark("at", f"{late_after_hours + 1} hours").dropDuplicates(["obs_id", "at"])
    counted = rows.groupBy(F.window("at", "1 hour").alias("_w"), "topic", "name", "late").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("topic", F.col("_w.start").alias("hour"), "name", "late", "rows")


def report_closed(spark: SparkSession, closed: DataFrame, batch_id: int, root: str) -> None:
    """Write the report rows of one batch's closed hours.

    Hours close in order, so a post is new in the least hour of the first batch that holds it.
    """
    closed.write.mode("overwrite").parquet(f"{root}/closed/batch={batch_id}")
    posts = _read(spark, f"{root}/closed", CLOSED_SCHEMA).where((F.col("batch") == batch_id) & ~F.col("late"))
    known = _read(spark, f"{root}/names", "name string, first_hour timestamp, batch bigint")
    first = posts.where(F.col("name").isNotNull()).groupBy("name").agg(F.min("hour").alias("first_hour"))
    first = first.join(known.where(F.col("batch") < batch_id), "name", "left_anti")
    first.write.mode("overwrite").parquet(f"{root}/names/batch={batch_id}")
    first = spark.read.parquet(f"{root}/names/batch={batch_id}")
    report = posts.join(first, "name", "left").groupBy("topic", "hour").agg(
        F.sum("rows").alias("rows"),
        F.count("name").alias("distinct_posts"),
        F.count_if(F.col("first_hour") == F.col("hour")).alias("new_posts"),
    )
    report.write.mode("overwrite").parquet(f"{root}/report/batch={batch_id}")


def update_activity(
    stream: DataFrame, polls: DataFrame, root: str, complete_until: dt.datetime | None = None, late_after_hours: int = LATE_AFTER_HOURS
) -> None:
    """Count all observations available now and report the hours that close.

    ``polls`` has ``poll_id``, ``polled_at`` and the known ``topic``.  With ``complete_until``
    the hours that end more than ``late_after_hours`` + 1 before it close without waiting for
    further observations.  Runs on the same ``root`` continue each other.
    """
    spark = stream.sparkSession
    ends = f"{root}/ends"
    if complete_until is not None or not exists(ends):
        times = [] if complete_until is None else [(complete_until,)]
        spark.createDataFrame(times, "at timestamp").coalesce(1).write.mode("append").parquet(ends)
    closed = closed_hours(stream, polls, spark.readStream.schema("at timestamp").parquet(ends), late_after_hours)
    run_available(closed, f"{root}/checkpoint", lambda batch, batch_id: report_closed(spark, batch, batch_id, root))


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """The report so far: rows, distinct posts and new posts per topic and closed hour."""
    return _read(spark, f"{root}/report", REPORT_SCHEMA).drop("batch")


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """How many rows were set aside as late, per topic and hour in which they came."""
    return _read(spark, f"{root}/closed", CLOSED_SCHEMA).where("late").groupBy("topic", "hour").agg(F.sum("rows").alias("rows"))
