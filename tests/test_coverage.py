import os

import pytest

from postlake.plans import coverage
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(coverage.missed_top_posts, coverage.MISSED_TOP_POSTS_SQL), (coverage.poll_interval_advice, coverage.POLL_INTERVAL_ADVICE_SQL)])
def test_matches_sql(spark, job, sql, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert job(spark, d).count() > 0
    assert_matches_sql(job(spark, d), d, sql)
