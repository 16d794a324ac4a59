import os

import pytest

from postlake.plans import feed
from tests.oracle import assert_matches_sql

CASES = [
    ("fresh_posts_summary", feed.fresh_posts_summary, feed.FRESH_POSTS_SUMMARY_SQL),
    ("summarize_posts", feed.summarize_posts, feed.SUMMARIZE_POSTS_SQL),
    ("apply_mapping", feed.apply_mapping, feed.APPLY_MAPPING_SQL),
    ("select_topic", feed.select_topic, feed.SELECT_TOPIC_SQL),
    ("filter_keys", feed.filter_keys, feed.FILTER_KEYS_SQL),
    ("distinct_keys", feed.distinct_keys, feed.DISTINCT_KEYS_SQL),
    ("exclude_existing", feed.exclude_existing, feed.EXCLUDE_EXISTING_SQL),
    ("first_seen", feed.first_seen, feed.FIRST_SEEN_SQL),
    ("newest_posts", feed.newest_posts, feed.NEWEST_POSTS_SQL),
    ("hot_posts", feed.hot_posts, feed.HOT_POSTS_SQL),
    ("top_posts_paged", feed.top_posts_paged, feed.TOP_POSTS_PAGED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, job, sql, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(job(spark, d), d, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drop_fields_keeps_all_else(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    raw, kept = spark.read.parquet(f"{d}/observations.parquet"), feed.drop_fields(spark, d)
    assert kept.columns == [c for c in raw.columns if c not in ("subreddit", "author")]
    nested = ["gildings", "all_awardings"]
    assert_matches_sql(kept.drop(*nested), d, f"SELECT * EXCLUDE ({', '.join(nested)}) FROM ({feed.DROP_FIELDS_SQL})")
    assert sorted(map(repr, kept.select("obs_id", *nested).collect())) == sorted(map(repr, raw.select("obs_id", *nested).collect()))
