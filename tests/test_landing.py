import pytest
from pyspark.sql import functions as F
from postlake.functions.urls import set_query_param
from postlake.plans import landing
from tests.oracle import assert_matches_sql
from tests.test_catalog import landed

CASES = [
    ("read_json_batches", landing.read_json_batches, landing.READ_JSON_BATCHES_SQL),
    ("quarantine_bad_landing_records", landing.quarantine_bad_landing_records, landing.QUARANTINE_BAD_LANDING_RECORDS_SQL),
    ("discover_schema", landing.discover_schema, landing.DISCOVER_SCHEMA_SQL),
    ("schema_drift_timeline", landing.schema_drift_timeline, landing.SCHEMA_DRIFT_TIMELINE_SQL),
    ("field_fill_rates", landing.field_fill_rates, landing.FIELD_FILL_RATES_SQL),
    ("landing_file_audit", landing.landing_file_audit, landing.LANDING_FILE_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, job, sql, scale):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(job(spark, d), d, sql)


def test_repeated_members_and_names_beside_name(spark):
    folder = landed(spark, "test_members", [("a_b/1", 0, '[{"x": 1, "x": 2, "name": "p", "Name": "q"}, {"name": "r", "Name": "q"}]'), ("a-b/2", 0, '[{"name": "s"}]')])
    assert {(r.dataset, r.field): r.records for r in landing.discover_schema(spark, folder).collect()}["a_b", "x"] == 1
    assert sorted((r.topic, r.records, r.names) for r in landing.convert_to_parquet(spark, folder).collect()) == [("a-b", 1, 1), ("a_b", 2, 2)]
    assert sorted(map(tuple, landing.register_table(spark, folder).collect())) == [("reddita_b", 1), ("reddita_b_2", 2)]


def test_parameters_go_before_a_fragment(spark):
    urls = ["https://a.example/x?q=1&after=b#top", "https://a.example/x#top?after=c", "https://a.example/x?q=1"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in df.select(set_query_param(df["url"], "after", F.lit("t3_z"))).collect()] == [
        "https://a.example/x?q=1&after=t3_z#top", "https://a.example/x?after=t3_z#top?after=c", "https://a.example/x?q=1&after=t3_z",
    ]
