"""Remove one author's posts from everything the lake keeps, as a deletion request demands.

A post is the author's if any layer shows its name with the author's key.  The cleaned layers are
written as tables of the same form; records that stay keep their text, order and repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.config import cut_lineage, new_work_dir, read_table, use_utc
from postlake.functions.json import only_value
from postlake.sources import landing

AUTHOR = "t2_9hq0tz"

ERASE_AUTHOR_SQL = f"""
WITH el AS (
  SELECT file_id, UNNEST(json_extract(body, '$[*]')) AS e FROM landing_files
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), rec AS (
  SELECT file_id, json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.author_fullname') AS author FROM el
), names AS (
  SELECT name FROM observations WHERE author_fullname = '{AUTHOR}' UNION
  SELECT name FROM stored_posts WHERE author_fullname = '{AUTHOR}' UNION
  SELECT name FROM rec WHERE author = '{AUTHOR}'
), known AS (SELECT name FROM names WHERE name IS NOT NULL),
line AS (
  SELECT export_id, UNNEST(regexp_extract_all(body, '(?:[^"\\n]|"[^"]*")+')[2:]) AS l FROM summary_exports
), hit AS (
  SELECT 'landing' AS layer, file_id AS source_id, coalesce(author = '{AUTHOR}', false) OR coalesce(name IN (FROM known), false) AS gone FROM rec
  UNION ALL
  SELECT 'curated', 0, coalesce(author_fullname = '{AUTHOR}', false) OR coalesce(name IN (FROM known), false) FROM stored_posts
  UNION ALL
  SELECT 'export', export_id, split_part(l, ',', 3) IN (FROM known) FROM line
)
SELECT layer, source_id, count(*) FILTER (WHERE gone) AS removed, count(*) FILTER (WHERE NOT gone) AS kept
FROM hit GROUP BY layer, source_id HAVING bool_or(gone)
"""

# A CSV record with its line end.  Only a quote that begins a field opens a quoted one, which may
# hold line breaks; any other quote is text.  Records and blank lines together are the whole text;
# blank lines before the header belong to it.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"[^,\n]*+|[^,\n]*+)'
CSV_RECORD = rf'(?!\z)(?:\A\n++)?{CSV_FIELD}(?:,{CSV_FIELD})*+(?:\n|\z)'


def _is(author: str, column: str = "author_fullname") -> Column:
    return F.coalesce(F.col(column) == author, F.lit(False))


def _landed_elements(files: DataFrame) -> DataFrame:
    """Adds ``items``: each element's JSON text, name and author; null if the body is no JSON array."""
    parsed = landing.with_elements(files)
    variants = F.try_variant_get(only_value(files, F.col("body")), "$", "array<variant>")

    def item(element: Column, value: Column) -> Column:
        # Elements are read as text, which leaves out the quotes of a plain string.
        plain = F.schema_of_variant(value) == "STRING"
        return F.struct(
            F.coalesce(F.when(plain, F.to_json(value)).otherwise(element["text"]), F.lit("null")).alias("text"),
            F.when(element["is_object"], F.try_variant_get(value, "$.name", "string")).alias("name"),
            F.when(element["is_object"], F.try_variant_get(value, "$.author_fullname", "string")).alias("author_fullname"),
        )

    return parsed.withColumn("items", F.zip_with("elements", variants, item)).drop("elements", "valid")


def _export_records(exports: DataFrame) -> DataFrame:
    """Adds ``items``: each record's text and name; the first is the header."""
    fields = F.from_csv("text", F.lit("row string, id string, name string"), {"escape": '"', "mode": "PERMISSIVE"})
    lines = exports.select("export_id", F.posexplode(F.regexp_extract_all("body", F.lit(CSV_RECORD), F.lit(0))).alias("at", "text"))
    return lines.where((F.col("at") > 0) & (F.col("text") != "\n")).select("export_id", "at", fields["name"].alias("name"))


def _mark(rows: DataFrame, names: DataFrame, by_author: Column) -> DataFrame:
    """Adds ``gone``: whether the row goes, by its name or by the author it carries."""
    known = names.withColumn("_known", F.lit(True))
    return rows.join(known, "name", "left").withColumn("gone", by_author | F.col("_known").isNotNull()).drop("_known")


def _removed(marked: DataFrame, layer: str, key: Column) -> DataFrame:
    counts = marked.groupBy(key.cast("bigint").alias("source_id")).agg(
        F.count_if("gone").alias("removed"), F.count_if(~F.col("gone")).alias("kept")
    )
    return counts.where("removed > 0").select(F.lit(layer).alias("layer"), "source_id", "removed", "kept")


def _places(marked: DataFrame, key: str) -> DataFrame:
    return marked.where("gone").groupBy(key).agg(F.collect_set("at").alias("_gone"))


def erase(
    observations: DataFrame, landing_files: DataFrame, stored_posts: DataFrame, summary_exports: DataFrame, author: str, out: str
) -> DataFrame:
    """Write the layers without the author's posts under ``out``; returns what each place lost.

    ``out`` gets ``landing_files``, ``stored_posts`` and ``summary_exports`` as Parquet, and
    ``to_review``: landed files that cannot be read and so may still hold posts of the author.
    """
    landed = _landed_elements(landing_files.select("file_id", "body"))
    records = landed.select("file_id", F.posexplode("items").alias("at", "item")).select(
        "file_id", "at", F.col("item.name").alias("name"), F.col("item.author_fullname").alias("author_fullname")
    )
    records = cut_lineage(records)
    shown = [t.where(_is(author)).select("name") for t in (observations, stored_posts, records)]
    names = shown[0].unionByName(shown[1]).unionByName(shown[2]).where(F.col("name").isNotNull())
    names = cut_lineage(names.distinct())

    in_files = cut_lineage(_mark(records, names, _is(author)))
    in_exports = cut_lineage(_mark(_export_records(summary_exports), names, F.lit(False)))
    in_table = _mark(stored_posts, names, _is(author))

    # Only files that lose records are put together again.
    lost = landed.join(_places(in_files, "file_id"), "file_id")
    kept = F.filter("items", lambda item, at: ~F.array_contains("_gone", at))
    bodies = lost.select("file_id", F.concat(F.lit("["), F.array_join(F.transform(kept, lambda item: item["text"]), ","), F.lit("]")).alias("_body"))
    _with_bodies(landing_files, bodies, "file_id").write.parquet(f"{out}/landing_files.parquet")
    landed.where("items IS NULL").select("file_id").join(landing_files.drop("body"), "file_id").write.parquet(f"{out}/to_review")

    lines = summary_exports.join(_places(in_exports, "export_id"), "export_id")
    kept = F.filter(F.regexp_extract_all("body", F.lit(CSV_RECORD), F.lit(0)), lambda text, at: ~F.array_contains("_gone", at))
    bodies = lines.select("export_id", F.array_join(kept, "").alias("_body"))
    _with_bodies(summary_exports, bodies, "export_id").write.parquet(f"{out}/summary_exports.parquet")

    in_table.where("NOT gone").select(*stored_posts.columns).write.parquet(f"{out}/stored_posts.parquet")
    return (
        _removed(in_files, "landing", F.col("file_id"))
        .unionByName(_removed(in_table, "curated", F.lit(0)))
        .unionByName(_removed(in_exports, "export", F.col("export_id")))
    )


def _with_bodies(table: DataFrame, bodies: DataFrame, key: str) -> DataFrame:
    """The table with the bodies given for some of its rows."""
    body = F.coalesce("_body", "body").alias("body")
    return table.join(bodies, key, "left").select(*[body if c == "body" else c for c in table.columns])


def erase_author(spark: SparkSession, data_dir: str, author: str = AUTHOR) -> DataFrame:
    """Erase one author's posts from landed files, the curated table and the CSV exports."""
    use_utc(spark)
    tables = [read_table(spark, data_dir, t) for t in ("observations", "landing_files", "stored_posts", "summary_exports")]
    return erase(*tables, author, new_work_dir(spark, "erase_author"))
