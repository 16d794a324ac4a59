"""Hand-made landing batches and key sets (all rows are made up for the tests)."""

import datetime as dt
import json

from postlake.config import new_work_dir
from postlake.operators import keys
from postlake.sources import landing

BODIES = [
    '[{"name":"t3_a","score":5,"edited":false,"gildings":{},"likes":null},'
    '{"name":"t3_b","score":7,"edited":1563000000.0,"gildings":{"g1":1}}]',
    '[{"name":"t3_b","score":9},{"name":"t3_c","score":1,"extra":"x"}]',
    "[]",
]


def _files(spark):
    t0 = dt.datetime(2026, 1, 1, 10, 0, 0)
    rows = [
        (i + 1, f"movies/reddit-2026-01-01 10:00:0{i}.json", "movies", t0 + dt.timedelta(seconds=i), body)
        for i, body in enumerate(BODIES)
    ]
    return spark.createDataFrame(rows, "file_id bigint, path string, topic string, written_at timestamp, body string")


def test_files_with_spaces_and_colons_are_read(spark):
    root = f"{new_work_dir(spark, 'edge_landing')}/landing"
    assert landing.land_files(_files(spark), root) == 3
    recs = landing.records(landing.read_landed_files(spark, root))
    got = sorted((r.file_id, r.element_index, r.name) for r in recs.collect())
    assert got == [(1, 0, "t3_a"), (1, 1, "t3_b"), (2, 0, "t3_b"), (2, 1, "t3_c")]


def _names(spark, values):
    return spark.createDataFrame([(v,) for v in values], "name string")


def test_key_membership_cases(spark):
    cases = [
        (["a", "b", "c"], ["b", "b", "d"], {"b"}, {"a", "c"}),
        (["a"], [], set(), {"a"}),
        ([], ["a"], set(), set()),
        (["o'k"], ["o'k"], {"o'k"}, set()),
        ([None], [None], set(), {None}),
    ]
    for cand, target, found, new in cases:
        c, t = _names(spark, cand), _names(spark, target)
        assert {r.name for r in keys.existing_keys(t, c).collect()} == found
        assert {r.name for r in keys.exclude_existing(c, t).collect()} == new


def test_filter_keys_literals(spark):
    df = _names(spark, ["o'k", "a", None])
    assert {r.name for r in keys.filter_keys(df, "name", ["o'k"]).collect()} == {"o'k"}
    assert keys.filter_keys(df, "name", []).count() == 0
