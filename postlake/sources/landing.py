"""Landed JSON batches: files holding one JSON array of post objects each.

Layout: ``<root>/<topic>/<file_id>_<batch name>.json``.  The topic folder is
the dataset; batch names may hold spaces and colons.  Bodies are parsed in
three steps, all JVM-side:

1. the body as ``array<string>``: one raw JSON text per element, or null when
   the body is not a JSON array (invalid or truncated files are quarantined);
2. each element as a VARIANT record, from which mapped fields are read;
3. for schema work, each record is exploded into its members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.json import only_value
from postlake.sinks.files import COLON_SAFE_READ, relative_path, write_named_files
from postlake.sources.json_arrays import read_json_arrays
from postlake.streaming.sources import ANY_AGE, many_small_files


def landing_name(file_id: Column, path: Column) -> Column:
    """Where a landed body is stored: its topic folder, then ``<file_id>_<file name>``.

    The id keeps two batches landed in the same second apart.
    """
    folder = F.substring_index(path, "/", 1)
    base = F.substring_index(path, "/", -1)
    return F.concat(folder, F.lit("/"), file_id.cast("string"), F.lit("_"), base)


def land_files(files: DataFrame, root: str) -> int:
    """Write every ``(file_id, path, body, written_at)`` row as a file under ``root``.

    Files carry their landing time; returns the number of files written.
    """
    named = files.select(landing_name(F.col("file_id"), F.col("path")).alias("path"), "body", "written_at")
    return write_named_files(named, root, mtime_col="written_at").count()


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed file: ``file_id``, ``topic`` (its folder), ``file_name``, ``body``."""
    raw = spark.read.options(**COLON_SAFE_READ).text(root, wholetext=True, recursiveFileLookup=True)
    return landed_file_columns(raw, root)


def read_landed_elements(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of the landed files: ``file_id``, ``topic``, ``element_index``, ``rec`` and ``name``.

    Files of any size are read in pieces.  A file that is not one JSON array gives a row without index.
    """
    found = read_json_arrays(spark, root)
    rec = F.try_parse_json("text")
    return found.select(
        F.regexp_extract("path", r"/(\d+)_[^/]*$", 1).cast("bigint").alias("file_id"),
        F.substring_index("path", "/", 1).alias("topic"),
        F.col("element_index").cast("int").alias("element_index"),
        F.when(F.schema_of_variant(rec).startswith("OBJECT"), rec).alias("rec"),
    ).withColumn("name", F.try_variant_get("rec", "$.name", "string"))


def stream_landed_files(spark: SparkSession, root: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The landed files as a stream, oldest first; same columns as :func:`read_landed_files`.

    Landed files are small, so a micro-batch is bounded by bytes, not by their number.
    """
    reader = spark.readStream.options(**COLON_SAFE_READ).option("wholetext", True).option("latestFirst", False)
    reader = reader.option("maxFileAge", ANY_AGE)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    with many_small_files(spark):
        return landed_file_columns(reader.format("text").load(f"{root.rstrip('/')}/*"), root)


def landed_file_columns(raw: DataFrame, root: str) -> DataFrame:
    """Derive ``file_id``, ``topic`` and ``file_name`` from where a landed file lies."""
    rel = relative_path(F.col("_metadata.file_path"), root)
    raw = raw.select(rel.alias("rel"), F.col("value").alias("body"))
    return raw.select(
        F.regexp_extract("rel", r"/(\d+)_[^/]*$", 1).cast("bigint").alias("file_id"),
        F.substring_index("rel", "/", 1).alias("topic"),
        F.substring_index("rel", "/", -1).alias("file_name"),
        "body",
    )


def with_elements(files: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``elements`` (null if the body is not exactly one JSON array) and ``valid``.

    An element has its raw ``text`` and tells whether it ``is_object``.

    Input that already has ``elements`` is returned as it is, so a parsed
    (and checkpointed) table can feed several steps without parsing again.
    """
    if "elements" in files.columns:
        return files
    parsed = files.withColumn("_array", F.try_variant_get(only_value(files, F.col(body)), "$", "array<variant>"))
    is_object = F.transform("_array", lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    elements = F.zip_with(
        F.from_json(F.col(body), "array<string>"), is_object, lambda text, known: F.struct(text.alias("text"), known.alias("is_object"))
    )
    return parsed.withColumn("elements", F.when(F.col("_array").isNotNull(), elements)).withColumn("valid", F.col("elements").isNotNull()).drop("_array")


def records(files: DataFrame, body: str = "body", with_text: bool = False) -> DataFrame:
    """One row per element of every valid body.

    Adds ``element_index`` (0-based), ``rec`` (VARIANT; null unless the element is an object),
    ``name`` and, on request, ``rec_text``, the element as it was written.
    """
    keep = [c for c in files.columns if c not in (body, "elements", "valid")]
    # The outer form keeps Spark from parsing every body once more to filter out empty arrays.
    if with_text or "elements" in files.columns:
        rows = with_elements(files, body).select(*keep, F.posexplode_outer("elements").alias("element_index", "_element"))
        rows = rows.withColumn("rec_text", F.col("_element.text"))
        rows = rows.withColumn("rec", F.when(F.col("_element.is_object"), F.try_parse_json("rec_text"))).drop("_element")
    else:
        elements = F.try_variant_get(only_value(files, F.col(body)), "$", "array<variant>")
        rows = files.select(*keep, F.posexplode_outer(elements).alias("element_index", "rec"))
        rows = rows.withColumn("rec", F.when(F.schema_of_variant("rec").startswith("OBJECT"), F.col("rec")))
    rows = rows.where(F.col("element_index").isNotNull()).withColumn("element_index", F.col("element_index").cast("int"))
    return rows.withColumn("name", F.try_variant_get(F.col("rec"), "$.name", "string"))


def quarantine(files: DataFrame, body: str = "body") -> DataFrame:
    """Files and records curation sets aside, with the reason.

    ``invalid_json``: the body is not a JSON array (``element_index`` null).
    ``no_name``: an element that is not an object, or whose name is missing or null.
    """
    parsed = with_elements(files, body)
    bad_files = parsed.where(~F.col("valid")).select(
        "file_id", F.lit(None).cast("int").alias("element_index"), F.lit("invalid_json").alias("reason")
    )
    recs = records(files, body)
    nameless = recs.where(F.col("rec").isNull() | F.col("name").isNull()).select(
        "file_id", "element_index", F.lit("no_name").alias("reason")
    )
    return bad_files.unionByName(nameless)


MEMBERS_SQL = "SELECT r.*, m.key AS field, m.value AS value FROM {recs} r, LATERAL variant_explode(r.rec) m"


def members(recs: DataFrame) -> DataFrame:
    """One row per top-level member of every object record; a member that is repeated counts once.

    ``field`` (case kept), ``value`` (VARIANT) and ``kind``: one of ``null, boolean, string,
    object, array, integer, fraction``.  A number is a fraction if it was written with a
    fraction or an exponent.
    """
    rows = recs.sparkSession.sql(MEMBERS_SQL, recs=recs.drop("rec_text"))
    vtype = F.upper(F.schema_of_variant("value"))
    kind = (
        F.when(vtype == "VOID", "null")
        .when(vtype == "BOOLEAN", "boolean")
        .when(vtype.startswith("OBJECT"), "object")
        .when(vtype.startswith("ARRAY"), "array")
        # Whole numbers beyond the range of bigint are held as decimals of 19 digits and more.
        .when(vtype.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\((19|[23][0-9]),0\))"), "integer")
        .when(vtype.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "fraction")
        .otherwise("string")
    )
    return rows.withColumn("kind", kind).drop("rec")
