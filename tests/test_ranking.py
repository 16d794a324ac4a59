"""Numbering and sessions over ranges, compared with plain windows that take each group whole."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postlake.operators import ranking, sessions
from tests.oracle import spark_rows


def observations(spark, scale):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{scale}/observations.parquet")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_row_numbers_equal_a_window(spark, scale):
    rows = observations(spark, scale).select("subreddit", "obs_id", "score").dropDuplicates(["obs_id"])
    order = [F.col("score").desc(), F.col("obs_id")]
    group = Window.partitionBy("subreddit")
    want = rows.withColumn("t", F.count(F.lit(1)).over(group)).withColumn("rn", F.row_number().over(group.orderBy(*order)))
    got = ranking.row_numbers(rows, ["subreddit"], order, "rn", partitions=23, total="t")
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sessions_equal_a_window(spark, scale):
    posts = observations(spark, scale).where("name IS NOT NULL AND author_fullname IS NOT NULL AND created_utc IS NOT NULL")
    posts = posts.select("name", "author_fullname", "created_utc").dropDuplicates(["name"])
    author = Window.partitionBy("author_fullname").orderBy("created_utc", "name")
    starts = F.coalesce(F.col("created_utc") - F.lag("created_utc").over(author) > 1800, F.lit(True)).cast("int")
    numbered = posts.withColumn("s", starts).withColumn("id", F.sum("s").over(author))
    want = numbered.groupBy("author_fullname", "id").agg(F.min("created_utc"), F.max("created_utc"), F.count("name")).drop("id")
    got = sessions.sessions(posts, "author_fullname", "created_utc", "name", 1800.0, partitions=23)
    assert spark_rows(got) == spark_rows(want)


@pytest.mark.parametrize("partitions", [1, 2, 5, 9])
def test_sessions_on_made_up_times(spark, partitions):
    # Made-up times; one session may reach over several ranges.
    rows = [("u", 0.0, "a"), ("u", 1800.0, "b"), ("u", 1800.0, "c"), ("u", 3600.5, "d"), ("v", 10.0, "e"), (None, 5.0, "f"), (None, 6.0, "g")]
    df = spark.createDataFrame(rows, "k string, t double, n string")
    got = {tuple(r) for r in sessions.sessions(df, "k", "t", "n", 1800.0, partitions).collect()}
    assert got == {("u", 0.0, 1800.0, 3), ("u", 3600.5, 3600.5, 1), ("v", 10.0, 10.0, 1), (None, 5.0, 6.0, 2)}


def test_a_null_group_is_numbered_like_any_other(spark):
    rows = [(None, i) for i in range(30)] + [("a", i) for i in range(3)]
    got = ranking.row_numbers(spark.createDataFrame(rows, "g string, v int"), ["g"], [F.col("v")], "rn", partitions=7)
    assert {(r.g, r.v, r.rn) for r in got.collect()} == {(g, v, v + 1) for g, v in rows}
