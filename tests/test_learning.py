"""Held-out checks of the two learning jobs."""

import os

from postlake.plans import learning
from tests.oracle import duck


def test_forecast_beats_the_naive_forecast(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    r = learning.comment_volume_forecast(spark, d).first()
    assert r.train_posts > 0 and r.test_posts > 0
    assert r.rmse < r.naive_rmse
    assert r.mae < r.naive_mae


def test_classifier_reports_held_out_accuracy(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    r = learning.title_topic_classifier(spark, d).first()
    posts = duck(d).execute(
        "SELECT count(DISTINCT name) FROM observations WHERE name IS NOT NULL AND title IS NOT NULL"
    ).fetchall()[0][0]
    assert r.train_posts + r.test_posts == posts
    assert 0.0 <= r.accuracy <= 1.0
    assert 0.0 <= r.majority_baseline <= 1.0
    # the split is a hash of the post name: the held-out share is near one fifth
    assert 0.1 < r.test_posts / posts < 0.3
