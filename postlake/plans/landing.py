"""Jobs over landed JSON batches: reading, auditing, schema discovery, conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.config import cut_lineage, new_work_dir, read_table, use_utc
from postlake.functions import times
from postlake.operators import schemas
from postlake.operators.mapping import load_mapping, member_path
from postlake.sources import catalog, landing
from postlake.sinks.files import exists

CURATED_MAPPING = "curated_post"
# Landing files written before this instant form the first discovery.
REDISCOVERY_CUTOFF = "2026-02-15 00:00:00"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    files = read_table(spark, data_dir, "landing_files")
    return files.withColumn("dataset", F.substring_index("path", "/", 1))


def read_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every batch body as a file in its topic folder, read the files back, one row per element.

    Bodies that are not a JSON array give no rows and are written to the
    quarantine folder with their reason.
    """
    files = _files(spark, data_dir)
    work = new_work_dir(spark, "read_json_batches")
    landing.land_files(files, f"{work}/landing")
    found = landing.read_landed_elements(spark, f"{work}/landing")
    aside = F.when(F.col("element_index").isNull(), "invalid_json").when(F.col("name").isNull(), "no_name")
    found.select("file_id", "element_index", aside.alias("reason")).where("reason IS NOT NULL").write.parquet(f"{work}/quarantine")
    return found.where("element_index IS NOT NULL").select("file_id", "topic", "element_index", "name")


def quarantine_bad_landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files and records curation must set aside: ``invalid_json`` or ``no_name``."""
    files = _files(spark, data_dir)
    q = landing.quarantine(files.select("file_id", "body"))
    return q.join(files.select("file_id", "path"), "file_id").select("file_id", "path", "element_index", "reason")


def _members(files: DataFrame, *keep: str) -> DataFrame:
    return landing.members(landing.records(files.select("file_id", "body", *keep)))


def discover_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic folder: every top-level field, its discovered type and how many records hold it."""
    files = _files(spark, data_dir)
    return schemas.discover(_members(files, "dataset"), ["dataset"])


def _schema_rows(discovered: DataFrame) -> dict[str, dict[str, str]]:
    rows = discovered.where(F.col("type") != "null").select("dataset", "field", "type").collect()
    out: dict[str, dict[str, str]] = {}
    for r in rows:
        out.setdefault(r.dataset, {})[r.field] = r.type
    return out


def combine_compatible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the topic datasets so each group's schemas are pairwise compatible.

    Discovery runs on Spark; the grouping itself works on the discovered
    schemas (datasets x fields, a small table).
    """
    discovered = discover_schema(spark, data_dir)
    per_ds = _schema_rows(discovered)
    groups = schemas.group_compatible(per_ds)
    counts = {}
    for ds, g in groups.items():
        counts.setdefault(g, set()).update(per_ds[ds])
    rows = [(ds, g, len(counts[g])) for ds, g in groups.items()]
    return spark.createDataFrame(rows, "dataset string, group_no int, field_count int")


def evolve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields added, deprecated or retyped between a first discovery and a re-discovery.

    The first discovery registers one table per topic folder.  After the re-discovery the tables
    show all records with the new columns and types, new folders have tables too, and vanished
    and retyped fields are listed in the table properties.
    """
    files = _files(spark, data_dir)
    is_early = F.col("written_at") < F.lit(REDISCOVERY_CUTOFF).cast("timestamp")
    # One parse of every record serves both discoveries.
    kinds = _members(files, "dataset", "written_at").groupBy("dataset", "field").agg(
        F.collect_set(F.when(is_early, F.col("kind"))).alias("before"), F.count_if(is_early).alias("records_before"),
        F.collect_set("kind").alias("after"), F.count(F.lit(1)).alias("records_after"),
    )
    kinds = cut_lineage(kinds)

    def discovered(when: str) -> DataFrame:
        found = kinds.where(F.col(f"records_{when}") > 0)
        return found.select("dataset", "field", schemas.merged_type(F.col(when)).alias("type"), F.col(f"records_{when}").alias("records"))

    before, after = discovered("before"), discovered("after")
    changes = cut_lineage(schemas.schema_changes(before, after, ["dataset"]))

    work = new_work_dir(spark, "evolve_table")
    db = catalog.database(spark, "video", f"{work}/video.db")
    catalog.register_json_folders(spark, files.where(is_early), f"{work}/raw", db, "reddit", _schema_rows(before))
    registered = catalog.register_json_folders(spark, files.where(~is_early), f"{work}/raw", db, "reddit", _schema_rows(after), "append")
    catalog.note_schema_changes(spark, registered, changes.collect())
    return changes


def schema_drift_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every landed field: first and last file time it was seen, record count, value kinds."""
    files = _files(spark, data_dir)
    m = _members(files, "written_at")
    kind = F.when(F.col("kind").isin("integer", "fraction"), "number").otherwise(F.col("kind"))
    g = m.withColumn("k", kind).groupBy("field").agg(
        F.min("written_at").alias("first_seen"),
        F.max("written_at").alias("last_seen"),
        F.count(F.lit(1)).alias("records"),
        F.array_join(F.array_sort(F.collect_set("k")), ",").alias("kinds"),
    )
    return g


def _mapped_sources(spark: SparkSession, data_dir: str) -> list[str]:
    return [m.source for m in load_mapping(read_table(spark, data_dir, "field_mappings"), CURATED_MAPPING)]


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and curated column: records, how many carry a non-null value, and the share."""
    files = _files(spark, data_dir)
    sources = _mapped_sources(spark, data_dir)
    recs = landing.records(files.select("file_id", "body", "dataset"))
    totals = recs.groupBy("dataset").agg(F.count(F.lit(1)).alias("records"))
    m = landing.members(recs).where(F.col("field").isin(sources) & (F.col("kind") != "null"))
    filled = m.groupBy("dataset", "field").agg(F.count(F.lit(1)).alias("filled"))
    grid = totals.select("dataset", "records", F.explode(F.array(*[F.lit(s) for s in sources])).alias("field"))
    out = grid.join(filled, ["dataset", "field"], "left").fillna(0, ["filled"])
    return out.select(
        F.col("dataset").alias("topic"), "field", "records", "filled", (F.col("filled") / F.col("records")).alias("fill_rate")
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: parses or not, records, nameless and repeated names, unmapped fields."""
    files = _files(spark, data_dir)
    sources = _mapped_sources(spark, data_dir)
    elements = cut_lineage(landing.with_elements(files.select("file_id", "body")).drop("body"))
    parsed = elements.select("file_id", "valid", F.coalesce(F.size("elements"), F.lit(0)).alias("records"))
    recs = landing.records(elements)
    names = recs.groupBy("file_id").agg(
        F.count_if(F.col("name").isNull()).alias("null_names"), F.countDistinct("name").alias("distinct_names")
    )
    unmapped = (
        landing.members(recs).where(~F.col("field").isin(sources)).groupBy("file_id").agg(F.countDistinct("field").alias("unmapped"))
    )
    out = parsed.join(names, "file_id", "left").join(unmapped, "file_id", "left").fillna(0, ["null_names", "distinct_names", "unmapped"])
    return out.select(
        "file_id",
        "valid",
        F.col("records").cast("int"),
        F.col("null_names").cast("int"),
        F.col("distinct_names").cast("int"),
        (F.col("records") - F.col("null_names") - F.col("distinct_names")).cast("int").alias("repeated_names"),
        F.col("unmapped").cast("int"),
    )


def convert_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite named landed records as Parquet partitioned by topic and UTC landing day.

    Columns are the union of all discovered fields, typed by discovery
    (nested values kept as VARIANT); a name that is taken gets a number.  Returns the dataset read back, counted
    per partition.
    """
    files = _files(spark, data_dir)
    recs = landing.records(files.select("file_id", "body", "dataset", "written_at")).where(F.col("name").isNotNull())
    recs = cut_lineage(recs)
    merged = schemas.discover(landing.members(recs), [])
    fields = {r.field: r.type for r in merged.collect()}
    spark_types = {"bigint": "bigint", "double": "double", "boolean": "boolean", "string": "string", "null": "string"}
    # The post's name keeps its column name, whatever other fields there are.
    names = {"name": "name"} | catalog.unique_names(fields.keys() - {"name"}, taken=["name", "topic", "day"])
    cols = []
    for f, t in sorted(fields.items()):
        path = member_path(f)
        if t in spark_types:
            cols.append(F.try_variant_get(F.col("rec"), path, spark_types[t]).alias(names[f]))
        else:
            cols.append(F.try_variant_get(F.col("rec"), path, "variant").alias(names[f]))
    out = recs.select(
        F.col("dataset").alias("topic"), times.utc_date(F.col("written_at")).alias("day"), *cols
    )
    path = f"{new_work_dir(spark, 'convert_to_parquet')}/posts"
    # Rebalance: adaptive execution splits a hot (topic, day) over several
    # writers and merges small ones, so neither skew nor tiny files pile up.
    out.hint("rebalance", "topic", "day").write.partitionBy("topic", "day").parquet(path)
    if not exists(path):
        return spark.createDataFrame([], "topic string, day date, records bigint, names bigint")
    back = spark.read.parquet(path)
    return back.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("records"), F.countDistinct("name").alias("names"))


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write landed records as JSON per topic folder and register each folder as a SQL table.

    Tables live in database ``video`` as ``reddit<folder>`` (lower case).
    Registering again is a no-op; new files show after a refresh.
    """
    files = _files(spark, data_dir)
    work = new_work_dir(spark, "register_table")
    db = catalog.database(spark, "video", f"{work}/video.db")
    tables = catalog.register_json_folders(spark, files, f"{work}/raw", db, "reddit", _schema_rows(discover_schema(spark, data_dir)))
    out = spark.createDataFrame([], "table_name string, rows bigint")
    for t in tables.values():
        out = out.unionByName(spark.table(t).agg(F.lit(t.split(".")[-1]).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    return out


# --------------------------------------------------------------------------
# SQL statements of the same results, over the landing_files table.

_ELEMENTS_SQL = """
el AS (
  SELECT file_id, path, written_at, split_part(path, '/', 1) AS dataset,
         UNNEST(json_extract(body, '$[*]')) AS elem, UNNEST(range(CAST(json_array_length(body) AS BIGINT))) AS i
  FROM landing_files WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
obj AS (SELECT * FROM el WHERE json_type(elem) = 'OBJECT'),
mem AS (
  SELECT *, CASE json_type(elem, '$."' || replace(field, '"', '\\"') || '"')
              WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'DOUBLE' THEN 'fraction'
              ELSE 'integer' END AS kind
  FROM (SELECT *, UNNEST(json_keys(elem)) AS field FROM obj)
)
"""

READ_JSON_BATCHES_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT file_id, dataset AS topic, CAST(i AS INTEGER) AS element_index, json_extract_string(elem, '$.name') AS name FROM el
"""

QUARANTINE_BAD_LANDING_RECORDS_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT file_id, path, CAST(NULL AS INTEGER) AS element_index, 'invalid_json' AS reason FROM landing_files
WHERE NOT (json_valid(body) AND json_type(body) = 'ARRAY')
UNION ALL
SELECT file_id, path, CAST(i AS INTEGER), 'no_name' FROM el
WHERE json_type(elem) <> 'OBJECT' OR json_extract_string(elem, '$.name') IS NULL
"""

DISCOVER_SCHEMA_SQL = f"""
WITH {_ELEMENTS_SQL},
k AS (
  SELECT dataset, field, count(*) AS records,
         list_sort(list_distinct(list(kind) FILTER (WHERE kind <> 'null'))) AS kinds
  FROM mem GROUP BY dataset, field
)
SELECT dataset, field,
       CASE WHEN kinds IS NULL OR len(kinds) = 0 THEN 'null'
            WHEN len(kinds) = 1 THEN CASE kinds[1] WHEN 'object' THEN 'struct' WHEN 'integer' THEN 'bigint'
                                                   WHEN 'fraction' THEN 'double' ELSE kinds[1] END
            WHEN kinds = ['fraction', 'integer'] THEN 'double'
            ELSE 'string' END AS type,
       records
FROM k
"""

SCHEMA_DRIFT_TIMELINE_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT field, min(written_at) AS first_seen, max(written_at) AS last_seen, count(*) AS records,
       array_to_string(list_sort(list_distinct(list(CASE WHEN kind IN ('integer', 'fraction') THEN 'number' ELSE kind END))), ',') AS kinds
FROM mem GROUP BY field
"""

FIELD_FILL_RATES_SQL = f"""
WITH {_ELEMENTS_SQL},
t AS (SELECT dataset, count(*) AS records FROM el GROUP BY dataset),
s AS (SELECT source AS field FROM field_mappings WHERE mapping = 'curated_post'),
f AS (SELECT dataset, field, count(*) AS filled FROM mem WHERE kind <> 'null' GROUP BY dataset, field)
SELECT t.dataset AS topic, s.field, t.records, coalesce(f.filled, 0) AS filled, coalesce(f.filled, 0) / t.records AS fill_rate
FROM t, s LEFT JOIN f ON f.dataset = t.dataset AND f.field = s.field
"""

LANDING_FILE_AUDIT_SQL = f"""
WITH {_ELEMENTS_SQL},
n AS (SELECT file_id, count(*) FILTER (WHERE json_extract_string(elem, '$.name') IS NULL) AS null_names,
             count(DISTINCT json_extract_string(elem, '$.name')) AS distinct_names FROM el GROUP BY file_id),
u AS (SELECT file_id, count(DISTINCT field) AS unmapped FROM mem
      WHERE field NOT IN (SELECT source FROM field_mappings WHERE mapping = 'curated_post') GROUP BY file_id),
v AS (SELECT file_id, json_valid(body) AND json_type(body) = 'ARRAY' AS valid FROM landing_files)
SELECT v.file_id, v.valid,
       CAST(coalesce((SELECT count(*) FROM el WHERE el.file_id = v.file_id), 0) AS INTEGER) AS records,
       CAST(coalesce(n.null_names, 0) AS INTEGER) AS null_names,
       CAST(coalesce(n.distinct_names, 0) AS INTEGER) AS distinct_names,
       CAST(coalesce((SELECT count(*) FROM el WHERE el.file_id = v.file_id), 0) - coalesce(n.null_names, 0) - coalesce(n.distinct_names, 0) AS INTEGER) AS repeated_names,
       CAST(coalesce(u.unmapped, 0) AS INTEGER) AS unmapped
FROM v LEFT JOIN n USING (file_id) LEFT JOIN u USING (file_id)
"""

REGISTER_TABLE_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT 'reddit' || lower(split_part(path, '/', 1)) AS table_name,
       sum((SELECT count(*) FROM obj WHERE obj.file_id = f.file_id))::BIGINT AS rows
FROM landing_files f GROUP BY 1
"""

CONVERT_TO_PARQUET_SQL = """
SELECT split_part(path, '/', 1) AS topic, CAST(written_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS records, count(DISTINCT n) AS names
FROM (SELECT path, written_at, json_extract_string(e, '$.name') AS n
      FROM (SELECT path, written_at, UNNEST(json_extract(body, '$[*]')) AS e FROM landing_files
            WHERE json_valid(body) AND json_type(body) = 'ARRAY') WHERE json_type(e) = 'OBJECT')
WHERE n IS NOT NULL GROUP BY 1, 2
"""
