"""Follow posts over time and through the layers: versions of their metrics, and where they were lost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.config import cut_lineage, new_work_dir, read_table, use_utc
from postlake.operators import posts
from postlake.sources import landing

POST_VERSIONS_SQL = """
WITH r AS (SELECT DISTINCT o.obs_id, o.poll_id, o.position, o.name, o.score, o.num_comments, o.edited, p.polled_at
           FROM observations o JOIN polls p USING (poll_id) WHERE o.name IS NOT NULL),
c AS (SELECT *, CASE WHEN lag(obs_id) OVER w IS NOT NULL AND score IS NOT DISTINCT FROM lag(score) OVER w
                      AND num_comments IS NOT DISTINCT FROM lag(num_comments) OVER w
                      AND edited IS NOT DISTINCT FROM lag(edited) OVER w THEN 0 ELSE 1 END AS starts
      FROM r WINDOW w AS (PARTITION BY name ORDER BY polled_at, poll_id, position, obs_id)),
v AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY name ORDER BY polled_at, poll_id, position, obs_id) AS INTEGER) AS version FROM c),
g AS (SELECT name, version, min(polled_at) AS valid_from, any_value(score) AS score, any_value(num_comments) AS num_comments,
             any_value(edited) AS edited, count(*) AS observations FROM v GROUP BY name, version)
SELECT name, version, valid_from, lead(valid_from) OVER (PARTITION BY name ORDER BY version) AS valid_to,
       score, num_comments, edited, observations FROM g
"""


def versions(rows: DataFrame, key: str, order: list[str], time: str, state: list[str]) -> DataFrame:
    """Unbroken runs of equal ``state`` per ``key``, in ``order``, as dated versions.

    A run lasts from the ``time`` of its first row to that of the next run's first row.  The
    runs, their sizes and their ends all come from one shuffle by ``key``.
    """
    in_order = Window.partitionBy(key).orderBy(*order)
    values = F.struct(*state)
    starts = (~values.eqNullSafe(F.lag(values).over(in_order))).cast("int")
    numbered = rows.withColumn("_starts", starts).withColumn("version", F.sum("_starts").over(in_order).cast("int"))
    runs = numbered.groupBy(key, "version").agg(
        F.min(time).alias("valid_from"), *[F.first(c).alias(c) for c in state], F.count(F.lit(1)).alias("observations")
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy(key).orderBy("version"))
    return runs.select(key, "version", "valid_from", valid_to.alias("valid_to"), *state, "observations")


def post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's score, comments and edit mark as dated versions, so any past state can be queried."""
    use_utc(spark)
    obs = read_table(spark, data_dir, "observations").where(F.col("name").isNotNull())
    state = ["score", "num_comments", "edited"]
    rows = posts.with_poll_time(posts.once(obs, "poll_id", "position", "name", *state), read_table(spark, data_dir, "polls"))
    return versions(rows, "name", ["polled_at", "poll_id", "position", "obs_id"], "polled_at", state)


TRACE_POSTS_SQL = """
WITH seen AS (
  SELECT o.name, p.polled_at AS polled, NULL::TIMESTAMPTZ AS landed, NULL::TIMESTAMPTZ AS stored
  FROM observations o JOIN polls p USING (poll_id)
  UNION ALL
  SELECT json_extract_string(elem, '$.name'), NULL, written_at, NULL
  FROM (SELECT written_at, UNNEST(json_extract(body, '$[*]')) AS elem FROM landing_files
        WHERE json_valid(body) AND json_type(body) = 'ARRAY') WHERE json_type(elem) = 'OBJECT'
  UNION ALL
  SELECT name, NULL, NULL, stored_at FROM stored_posts
), t AS (
  SELECT name, min(polled) AS first_polled, min(landed) AS first_landed, min(stored) AS first_stored
  FROM seen WHERE name IS NOT NULL GROUP BY name
)
SELECT *, CASE WHEN first_stored IS NOT NULL THEN NULL WHEN first_landed IS NOT NULL THEN 'landing' ELSE 'poll' END AS lost_after FROM t
"""


def trace(polled: DataFrame, landed: DataFrame, stored: DataFrame) -> DataFrame:
    """When each post first reached every layer, and after which layer it was lost.

    Each input has ``name`` and ``at``.  The three are stacked and aggregated once, so a
    post's rows are combined before the only shuffle.
    """
    layers = {"first_polled": polled, "first_landed": landed, "first_stored": stored}
    stacked = reduce(DataFrame.unionByName, [
        rows.where(F.col("name").isNotNull()).select(
            "name", *[(F.col("at") if c == column else F.lit(None)).cast("timestamp").alias(c) for c in layers]
        )
        for column, rows in layers.items()
    ])
    first = stacked.groupBy("name").agg(*[F.min(c).alias(c) for c in layers])
    lost = F.when(F.col("first_stored").isNull(), F.when(F.col("first_landed").isNotNull(), "landing").otherwise("poll"))
    return first.withColumn("lost_after", lost)


def trace_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post traced from poll to landed file to curated table.

    Landed files that hold no JSON array are listed in ``unreadable_files`` of the run's work
    folder: their posts count as not landed.
    """
    use_utc(spark)
    obs, polls, files, stored = [read_table(spark, data_dir, t) for t in ("observations", "polls", "landing_files", "stored_posts")]
    parsed = cut_lineage(landing.with_elements(files.select("file_id", "path", "written_at", "body")).drop("body"))
    parsed.where(~F.col("valid")).select("file_id", "path", "written_at").write.parquet(
        f"{new_work_dir(spark, 'trace_posts')}/unreadable_files"
    )
    polled = posts.with_poll_time(obs.select("name", "poll_id"), polls).select("name", F.col("polled_at").alias("at"))
    landed = landing.records(parsed).select("name", F.col("written_at").alias("at"))
    return trace(polled, landed, stored.select("name", F.col("stored_at").alias("at")))
