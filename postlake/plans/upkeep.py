"""Upkeep of the curated post table: packing its files, and repairing repeated or unnamed posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.config import new_work_dir, read_table, use_utc
from postlake.functions import times
from postlake.operators.posts import pick_per_key
from postlake.plans.curation import DATABASE
from postlake.sinks.versions import VersionedTable
from postlake.sources import catalog

COMPACTED_COLUMNS = ["name", "id", "subreddit", "title", "score", "num_comments", "created_utc", "stored_at"]

COMPACTED_ROWS_SQL = f"SELECT {', '.join(COMPACTED_COLUMNS)} FROM stored_posts"

REPAIR_CURATED_TABLE_SQL = """
WITH p AS (SELECT * REPLACE (coalesce(name, 't3_' || id) AS name) FROM stored_posts),
r AS (
  SELECT *, count(*) OVER (PARTITION BY name) AS copies, row_number() OVER (
    PARTITION BY name ORDER BY stored_at DESC NULLS LAST, score DESC NULLS LAST, num_comments DESC NULLS LAST,
    title DESC NULLS LAST, subreddit DESC NULLS LAST) AS k
  FROM p
)
SELECT name, subreddit, title, score, num_comments, stored_at, copies FROM r WHERE k = 1 AND name IS NOT NULL
"""


def open_posts(rows: DataFrame, root: str, name: str) -> VersionedTable:
    """A curated table ``name`` below ``root`` that has the columns of ``rows``."""
    spark = rows.sparkSession
    catalog.database(spark, DATABASE, f"{root}/{DATABASE}.db")
    ddl = ", ".join(f"{catalog.quoted(f.name)} {f.dataType.simpleString()}" for f in rows.schema)
    return VersionedTable(spark, f"{DATABASE}.{name}", f"{root}/posts", ddl)


def post_name() -> Column:
    """A stored row's post: its name or, without one, the name that its id gives."""
    return F.coalesce("name", F.concat(F.lit("t3_"), F.col("id")))


def repair(table: VersionedTable) -> bool:
    """Keep each post's latest row, with a name; returns whether the table had to change.

    The latest row has the greatest ``stored_at``, then score, then number of comments.  Rows with
    neither name nor id belong to no known post and stay as they are.
    """
    rows = table.spark.table(table.name)
    posts = rows.withColumn("name", post_name())
    unnamed = rows.where("name IS NULL AND id IS NOT NULL").limit(1)
    repeated = posts.where("name IS NOT NULL").groupBy("name").count().where("count > 1").limit(1)
    if unnamed.isEmpty() and repeated.isEmpty():
        return False
    order = [F.col("stored_at"), F.col("score"), F.col("num_comments")]
    latest = pick_per_key(posts.where("name IS NOT NULL"), "name", order, ["title", "subreddit", *rows.columns], first=False)
    table.replace(latest.select(*rows.columns).unionByName(posts.where("name IS NULL")))
    return True


def compact_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack a curated table that daily runs left in one file a day; returns its rows and their files."""
    use_utc(spark)
    stored = read_table(spark, data_dir, "stored_posts")
    table = open_posts(stored, new_work_dir(spark, "compact_curated_table"), "packed_posts")
    table.replace(stored.withColumn("_day", times.utc_date(F.col("stored_at"))), file_per="_day")
    while table.compact():
        pass
    file = F.regexp_extract(F.input_file_name(), "/version=[^/]*/(.*)$", 1)
    return spark.table(table.name).select(*COMPACTED_COLUMNS, file.alias("data_file"))


def repair_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a curated table back to one named row a post; returns its posts and how many rows each had."""
    use_utc(spark)
    stored = read_table(spark, data_dir, "stored_posts")
    table = open_posts(stored, new_work_dir(spark, "repair_curated_table"), "repaired_posts")
    table.replace(stored)
    repair(table)
    copies = stored.groupBy(post_name().alias("name")).agg(F.count("*").alias("copies"))
    return spark.table(table.name).join(copies, "name").select("name", "subreddit", "title", "score", "num_comments", "stored_at", "copies")
