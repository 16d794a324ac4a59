"""Curation, incremental reads and stream dedup, checked against direct computations."""

import datetime as dt
import os

import pytest
from postlake.plans import landing
from tests.oracle import assert_matches_sql, duck, spark_rows


def scale_dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


SCALES = ["sf0.01", "odd"]
KEY_COLUMNS = ["name", "id", "title", "subreddit_name_prefixed", "created_utc"]


# ---------------------------------------------------------------------------
# Schema discovery, grouping and evolution.

def _discover_sql(where):
    return landing.DISCOVER_SCHEMA_SQL.replace(
        "FROM landing_files WHERE json_valid(body)", f"FROM landing_files WHERE {where} AND json_valid(body)"
    )


@pytest.mark.parametrize("scale", SCALES)
def test_evolve_table_matches_two_discoveries(spark, scale):
    d = scale_dir(scale)
    con = duck(d)
    cut = f"written_at < TIMESTAMPTZ '{landing.REDISCOVERY_CUTOFF}+00'"
    before = {(a, f): t for a, f, t, _ in con.execute(_discover_sql(cut)).fetchall() if t != "null"}
    after = {(a, f): t for a, f, t, _ in con.execute(_discover_sql("TRUE")).fetchall() if t != "null"}
    want = set()
    for k in set(before) | set(after):
        b, a = before.get(k), after.get(k)
        if b is None:
            want.add((*k, "added", None, a))
        elif a is None:
            want.add((*k, "deprecated", b, None))
        elif a != b:
            want.add((*k, "type_changed", b, a))
    got = set(spark_rows(landing.evolve_table(spark, d)))
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_register_table_counts(spark, scale):
    d = scale_dir(scale)
    assert_matches_sql(landing.register_table(spark, d), d, landing.REGISTER_TABLE_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_convert_to_parquet_counts(spark, scale):
    d = scale_dir(scale)
    assert_matches_sql(landing.convert_to_parquet(spark, d), d, landing.CONVERT_TO_PARQUET_SQL)
