import os

import pytest

from postlake.plans import tracking, trends
from tests.oracle import assert_matches_sql

CASES = [
    ("post_versions", tracking.post_versions, tracking.POST_VERSIONS_SQL),
    ("trace_posts", tracking.trace_posts, tracking.TRACE_POSTS_SQL),
    ("topic_author_overlap", trends.topic_author_overlap, trends.TOPIC_AUTHOR_OVERLAP_SQL),
    ("trending_title_words", trends.trending_title_words, trends.TRENDING_TITLE_WORDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, job, sql, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    result = job(spark, d)
    assert_matches_sql(result, d, sql)
    assert result.count() > 0


def test_returning_values_start_a_new_version(spark):
    rows = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, None), ("a", 4, 5), ("b", 1, None)], "k string, t int, v int")
    got = tracking.versions(rows, "k", ["t"], "t", ["v"]).orderBy("k", "version").collect()
    assert [tuple(r) for r in got] == [
        ("a", 1, 1, 3, 5, 2), ("a", 2, 3, 4, None, 1), ("a", 3, 4, None, 5, 1), ("b", 1, 1, None, None, 1),
    ]


def test_members_of_equal_sets_are_counted_together(spark):
    rows = spark.createDataFrame(
        [("x", 1), ("y", 1), ("x", 1), ("x", 2), ("y", 2), ("z", 2), ("z", 3), ("w", 4), ("x", None)], "g string, m int"
    )
    got = {(r.group_a, r.group_b): (r.members_a, r.members_b, r.shared) for r in trends.shared_members(rows, "g", "m").collect()}
    assert got == {("x", "y"): (2, 2, 2), ("x", "z"): (2, 2, 1), ("y", "z"): (2, 2, 1)}
