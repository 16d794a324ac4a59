import csv
import io
import json
import os

import pytest

from postlake.config import new_work_dir
from postlake.plans import erasure
from tests.oracle import assert_matches_sql

TABLES = ("observations", "landing_files", "stored_posts", "summary_exports")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(erasure.erase_author(spark, d), d, erasure.ERASE_AUTHOR_SQL)


def test_a_second_run_finds_nothing_and_the_rest_stays(spark, sf001):
    obs, *layers = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in TABLES]
    out = new_work_dir(spark, "test_erasure")
    lost = {(r.layer, r.source_id): (r.removed, r.kept) for r in erasure.erase(obs, *layers, erasure.AUTHOR, f"{out}/1").collect()}
    assert {layer for layer, _ in lost} == {"landing", "curated", "export"}
    cleaned = [spark.read.parquet(f"{out}/1/{t}.parquet") for t in TABLES[1:]]
    assert erasure.erase(obs, *cleaned, erasure.AUTHOR, f"{out}/2").count() == 0
    for layer, before, after in (("landing", layers[0], cleaned[0]), ("export", layers[2], cleaned[2])):
        before, after = [{r[0]: r.body for r in t.collect()} for t in (before, after)]
        assert before.keys() == after.keys()
        for key, body in before.items():
            if (layer, key) not in lost:
                assert after[key] == body
            elif layer == "landing":
                left = json.loads(after[key])
                assert len(left) == lost[layer, key][1] and all(r in json.loads(body) for r in left)
            else:
                left = list(csv.reader(io.StringIO(after[key])))
                assert len(left) == lost[layer, key][1] + 1 and all(r in list(csv.reader(io.StringIO(body))) for r in left)


def test_export_text_that_stays_is_unchanged(spark):
    # Made-up export: stray quotes, blank lines, a quoted line break, no line end after the last record.
    obs = spark.createDataFrame([("t3_a", "t2_x"), ("t3_c", "t2_x")], "name string, author_fullname string")
    landed = spark.createDataFrame([], "file_id long, path string, body string")
    stored = spark.createDataFrame([], "name string, author_fullname string")
    lines = ['\n,id,name,title\n', '0,b,t3_b,5" disk\n', '1,a,t3_a,6" disk\n', "\n", '2,c,t3_c,"x\n""y"""\n', '3,d,t3_d,"x\n,t3_a"\n', "\n", '4,e,t3_e,7" disk']
    exports = spark.createDataFrame([(7, "".join(lines)), (8, "\n\n")], "export_id long, body string")
    out = new_work_dir(spark, "test_erasure")
    lost = erasure.erase(obs, landed, stored, exports, "t2_x", out).collect()
    assert list(map(tuple, lost)) == [("export", 7, 2, 3)]
    bodies = {r.export_id: r.body for r in spark.read.parquet(f"{out}/summary_exports.parquet").collect()}
    assert bodies == {7: "".join(lines[k] for k in (0, 1, 3, 5, 6, 7)), 8: "\n\n"}


def test_made_up_records(spark):
    # Made-up records: numbers, plain strings and nulls beside posts, a quoted line break, an unreadable file.
    obs = spark.createDataFrame([("t3_a", "t2_x"), (None, "t2_x"), ("t3_b", "t2_y")], "name string, author_fullname string")
    landed = spark.createDataFrame(
        [
            (1, "m/1", '[{"name": "t3_a"}, "t3_a", null, 1.0, {"name":"t3_b","score":1.0}]'),
            (2, "m/2", '[{"author_fullname":"t2_x"}]'),
            (3, "m/3", '[{"name": "t3_a"'),
            (4, "m/4", '[ ]'),
        ],
        "file_id long, path string, body string",
    )
    stored = spark.createDataFrame([("t3_b", None), (None, None)], "name string, author_fullname string")
    exports = spark.createDataFrame([(7, ',id,name,title\n0,a,t3_a,"one ""1""\n,t3_b"\n1,b,t3_b,"t3_a\nx"\n')], "export_id long, body string")
    out = new_work_dir(spark, "test_erasure")
    lost = erasure.erase(obs, landed, stored, exports, "t2_x", out).collect()
    assert sorted(map(tuple, lost)) == [("export", 7, 1, 1), ("landing", 1, 1, 4), ("landing", 2, 1, 0)]
    bodies = {r.file_id: r.body for r in spark.read.parquet(f"{out}/landing_files.parquet").collect()}
    assert bodies == {1: '["t3_a",null,1.0,{"name":"t3_b","score":1.0}]', 2: "[]", 3: '[{"name": "t3_a"', 4: "[ ]"}
    assert spark.read.parquet(f"{out}/summary_exports.parquet").first().body == ',id,name,title\n1,b,t3_b,"t3_a\nx"\n'
    assert [r.file_id for r in spark.read.parquet(f"{out}/to_review").collect()] == [3]
