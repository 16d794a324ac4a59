import math
import os

import pytest

from postlake.plans import reports
from tests.oracle import assert_matches_sql

CASES = [
    ("normalize_poll_topics", reports.normalize_poll_topics, reports.NORMALIZE_POLL_TOPICS_SQL),
    ("batch_paths", reports.batch_paths, reports.BATCH_PATHS_SQL),
    ("poll_health", reports.poll_health, reports.POLL_HEALTH_SQL),
    ("poll_coverage_gaps", reports.poll_coverage_gaps, reports.POLL_COVERAGE_GAPS_SQL),
    ("late_arrival_report", reports.late_arrival_report, reports.LATE_ARRIVAL_REPORT_SQL),
    ("hourly_topic_activity", reports.hourly_topic_activity, reports.HOURLY_TOPIC_ACTIVITY_SQL),
    ("post_lifecycle", reports.post_lifecycle, reports.POST_LIFECYCLE_SQL),
    ("score_velocity_top", reports.score_velocity_top, reports.SCORE_VELOCITY_TOP_SQL),
    ("edited_posts", reports.edited_posts, reports.EDITED_POSTS_SQL),
    ("author_activity", reports.author_activity, reports.AUTHOR_ACTIVITY_SQL),
    ("topic_daily_summary", reports.topic_daily_summary, reports.TOPIC_DAILY_SUMMARY_SQL),
    ("author_posting_sessions", reports.author_posting_sessions, reports.AUTHOR_POSTING_SESSIONS_SQL),
    ("crosspost_topic_matrix", reports.crosspost_topic_matrix, reports.CROSSPOST_TOPIC_MATRIX_SQL),
    ("stored_score_drift", reports.stored_score_drift, reports.STORED_SCORE_DRIFT_SQL),
    ("duplicate_stored_names", reports.duplicate_stored_names, reports.DUPLICATE_STORED_NAMES_SQL),
    ("validate_curated_output", reports.validate_curated_output, reports.VALIDATE_CURATED_OUTPUT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, job, sql, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(job(spark, d), d, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_subscriber_trend(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(reports.topic_subscriber_trend(spark, d), d, reports.TOPIC_SUBSCRIBER_TREND_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_latency_within_rank_error(spark, scale):
    from tests.oracle import duck

    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = {r[0]: r for r in duck(d).execute(reports.INGEST_LATENCY_EXACT_SQL).fetchall()}
    lags = {}
    for topic, lag in duck(d).execute(
        "SELECT any_value(o.subreddit), (min(epoch_us(p.polled_at)) / 1e6 - any_value(o.created_utc)) / 60.0 "
        "FROM observations o JOIN polls p USING (poll_id) WHERE o.name IS NOT NULL GROUP BY o.name"
    ).fetchall():
        lags.setdefault(topic, []).append(lag)
    for r in reports.ingest_latency(spark, d).collect():
        e = exact[r.topic]
        assert r.posts == e[1]
        assert abs(r.max_minutes - e[4]) < 1e-6
        values = sorted(lags[r.topic])
        n = len(values)
        for q, v in ((0.5, r.median_minutes), (0.9, r.p90_minutes)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
