import io
import os
import random

import pytest

from postlake.config import new_work_dir
from postlake.plans import reports, upkeep
from postlake.sinks.versions import copy_lines, pack_files
from tests.oracle import assert_matches_sql


def data_dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_packed_rows_are_the_stored_ones(spark, scale):
    packed = upkeep.compact_curated_table(spark, data_dir(scale))
    assert_matches_sql(packed.drop("data_file"), data_dir(scale), upkeep.COMPACTED_ROWS_SQL)
    assert packed.select("data_file").distinct().count() == 1 and packed.first().data_file


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repair_matches_sql(spark, scale):
    assert_matches_sql(upkeep.repair_curated_table(spark, data_dir(scale)), data_dir(scale), upkeep.REPAIR_CURATED_TABLE_SQL)


def rows_of(table):
    return sorted(map(repr, table.spark.table(table.name).collect()))


def test_files_get_fitting_sizes_and_a_stop_midway_changes_nothing(spark, sf001, monkeypatch):
    stored = spark.read.parquet(f"{sf001}/stored_posts.parquet")
    table = upkeep.open_posts(stored, new_work_dir(spark, "test_upkeep"), "test_packing")
    table.smallest, table.largest = 4_000, 16_000
    table.replace(stored.withColumn("_part", stored.score % 40 * (stored.score % 3)), file_per="_part")
    before, first = rows_of(table), table.files()
    assert before == sorted(map(repr, stored.collect()))
    assert min(first.values()) < table.smallest and max(first.values()) > table.largest

    with monkeypatch.context() as m:
        m.setattr(type(table), "_switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.compact()
    assert rows_of(table) == before and table.files() == first

    assert table.compact() > 0
    packed = table.files()
    assert rows_of(table) == before
    assert all(table.smallest <= size <= table.largest for size in packed.values())
    fitting = {path for path, size in first.items() if table.smallest <= size <= table.largest}
    assert fitting and fitting <= packed.keys()
    assert table.compact() == 0 and table.files() == packed

    table.append(stored.limit(2))
    assert len(rows_of(table)) == len(before) + 2
    table.append(stored.limit(3))
    assert table.compact() == 1 and len(rows_of(table)) == len(before) + 5


def test_a_repaired_table_passes_its_checks_and_stays(spark):
    # Made-up rows: repeats, a row without a name, one with neither name nor id, names that differ in case or spaces.
    rows = [
        ("t3_a", "a", "s", "old", 9, 1, 1), ("t3_a", "a", "s", "new", 1, 1, 2), (None, "a", "s", "newest", None, 1, 3), ("t3_a", "a", "s", "x", None, 0, 3),
        ("t3_A", "A", "s", None, 1, 1, 1), ("t3_b ", "b ", "s", "two\nlines", 1, 1, 1), (None, None, "s", "lost", 1, 1, 1), (None, None, "s", "lost", 1, 1, 1),
    ]
    stored = spark.createDataFrame(rows, "name string, id string, subreddit string, title string, score int, num_comments int, at long")
    stored = stored.selectExpr("* EXCEPT (at)", "timestamp_micros(at) AS stored_at")
    table = upkeep.open_posts(stored, new_work_dir(spark, "test_upkeep"), "test_repair")
    table.replace(stored)
    assert upkeep.repair(table)
    after = spark.table(table.name)
    assert after.columns == stored.columns
    assert sorted((r.name or "", r.title or "") for r in after.collect()) == [("", "lost")] * 2 + [("t3_A", ""), ("t3_a", "newest"), ("t3_b ", "two\nlines")]
    failed = {r.check_name: r.failures for r in reports.curated_checks(after.where("id IS NOT NULL")).collect()}
    assert not any(failed.values())
    files = table.files()
    assert not upkeep.repair(table) and table.files() == files


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], "name string, id string, subreddit string, title string, score int, num_comments int, stored_at timestamp")
    table = upkeep.open_posts(empty, new_work_dir(spark, "test_upkeep"), "test_empty")
    table.replace(empty)
    assert not upkeep.repair(table) and table.compact() == 0 and spark.table(table.name).count() == 0


def test_cut_files_keep_every_line_once():
    draw = random.Random(5)
    for _ in range(300):
        lines = [b"x" * draw.choice([0, 1, 5, 40]) for _ in range(draw.randint(1, 30))]
        text = b"\n".join(lines) + draw.choice([b"", b"\n"])
        files = {"a": len(text), "b": 3}
        out = io.BytesIO()
        for parts in pack_files(files, 20, 80):
            for path, start, end in parts:
                source = text if path == "a" else b"end"
                copy_lines(io.BytesIO(source), len(source), start, end, out)
        copied = out.getvalue().split(b"\n")
        if 20 <= len(text) <= 80:
            assert copied == [b""]
        else:
            assert [x for x in copied if x] == [x for x in lines if x] + [b"end"]
