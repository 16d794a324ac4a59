import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from postlake.config import new_work_dir
from postlake.streaming import activity


def test_runs_continue_each_other(spark):
    # Made-up polls and rows: a row sent twice, a post seen again in a later run, a row 80 hours late.
    start = dt.datetime(2026, 1, 5, 10)

    def at(hours):
        return start + dt.timedelta(hours=hours)

    polls = spark.createDataFrame([(1, at(0), "a"), (2, at(0.5), "b"), (3, at(100), "a")], "poll_id long, polled_at timestamp, topic string")
    work = new_work_dir(spark, "test_activity")
    columns = "obs_id long, poll_id long, name string, received_at timestamp"

    def arrive(rows, until=None):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{work}/in")
        activity.update_activity(spark.readStream.schema(columns).parquet(f"{work}/in"), polls, f"{work}/state", until)
        return {(r.topic, r.hour): (r.rows, r.distinct_posts, r.new_posts) for r in activity.hourly_activity(spark, f"{work}/state").collect()}

    assert arrive([(1, 1, "x", at(0)), (2, 1, None, at(0))]) == {}
    assert arrive([(1, 1, "x", at(0)), (3, 2, "x", at(1)), (4, 1, "y", at(70))]) == {}
    first = {("a", at(0)): (3, 2, 2), ("b", at(0)): (1, 1, 1)}
    assert arrive([(5, 1, "z", at(80)), (6, 3, "x", at(100)), (7, 3, "z", at(100))]) == first
    whole = first | {("a", at(100)): (2, 2, 1)}
    assert arrive([(6, 3, "x", at(100))], at(200)) == whole
    assert activity.late_rows(spark, f"{work}/state").agg(F.sum("rows")).first()[0] == 1
