import datetime as dt

from postlake.config import new_work_dir
from postlake.plans import landing


def landed(spark, name, rows):
    """A folder with made-up landed files: (path, day, body)."""
    folder = new_work_dir(spark, name)
    files = [(i, path, path.split("/")[0], dt.datetime(2026, 1, 1) + dt.timedelta(days=day), body) for i, (path, day, body) in enumerate(rows)]
    schema = "file_id long, path string, topic string, written_at timestamp, body string"
    spark.createDataFrame(files, schema).write.parquet(f"{folder}/landing_files.parquet")
    return folder


def test_tables_show_all_records_after_a_new_discovery(spark):
    folder = landed(spark, "test_evolve", [
        ("films/1", 0, '[{"name": "a", "score": 1}, "text"]'),
        ("films/2", 80, '[{"name": "b",\n "score": 1.5, "tag": "x"}]'),
        ("books/3", 80, '[{"name": "c"}]'),
    ])
    changes = {(r.dataset, r.field, r.change, r.old_type, r.new_type) for r in landing.evolve_table(spark, folder).collect()}
    assert changes == {
        ("films", "score", "type_changed", "bigint", "double"), ("films", "tag", "added", None, "string"), ("books", "name", "added", None, "string"),
    }
    assert sorted(map(tuple, spark.table("video.redditfilms").select("name", "score", "tag").collect())) == [("a", 1.0, None), ("b", 1.5, "x")]
    assert [r.name for r in spark.table("video.redditbooks").collect()] == ["c"]


def test_folders_and_fields_that_differ_in_case(spark):
    folder = landed(spark, "test_register", [
        ("Plays/1", 0, '[{"name": "a", "Name": "A", "topic": "t"}]'), ("plays/2", 0, '[{"name": "b"}, {"name": "c"}]'), ("empty/3", 0, "[]"),
    ])
    rows = {r.table_name: r.rows for r in landing.register_table(spark, folder).collect()}
    assert rows == {"redditplays": 1, "redditplays_2": 2, "redditempty": 0}
    assert sorted((r.topic, r.records) for r in landing.convert_to_parquet(spark, folder).collect()) == [("Plays", 1), ("plays", 2)]
