"""Estimates checked against exact answers computed directly."""

import math
import os
import re
from itertools import combinations

import pytest

from postlake.plans import estimates
from tests.oracle import duck, spark_rows


def scale_dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_authors_within_error(spark, scale):
    d = scale_dir(scale)
    exact = {(t, str(day)): n for t, day, n in duck(d).execute(estimates.APPROX_DISTINCT_AUTHORS_EXACT_SQL).fetchall()}
    got = {(r.topic, str(r.day)): r.authors_est for r in estimates.approx_distinct_authors(spark, d).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


@pytest.mark.parametrize("scale", SCALES)
def test_score_quantiles_within_rank_error(spark, scale):
    d = scale_dir(scale)
    latest = duck(d).execute(
        """
        SELECT subreddit, score FROM (
          SELECT o.*, row_number() OVER (PARTITION BY o.name ORDER BY p.polled_at DESC, o.poll_id DESC, o.position) k
          FROM observations o JOIN polls p USING (poll_id) WHERE o.name IS NOT NULL) WHERE k = 1
        """
    ).fetchall()
    by_topic = {}
    for t, s in latest:
        by_topic.setdefault(t, []).append(s)
    for r in estimates.approx_score_quantiles(spark, d).collect():
        scores = sorted(by_topic[r.topic])
        n = len(scores)
        assert r.n == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(scores) if s == v]
            assert ranks and min(abs(x - target) for x in ranks) <= slack, (r.topic, q)


@pytest.mark.parametrize("scale", SCALES)
def test_top_domains(spark, scale):
    d = scale_dir(scale)
    exact = dict(duck(d).execute(estimates.APPROX_TOP_DOMAINS_EXACT_SQL).fetchall())
    total = sum(exact.values())
    got = {r.domain: r.posts_est for r in estimates.approx_top_domains(spark, d).collect()}
    assert len(got) <= 20
    for dom, n in exact.items():
        if n > 0.02 * total:
            assert dom in got
    for dom, est in got.items():
        assert exact[dom] >= 0.01 * total
        assert abs(est - exact[dom]) <= 0.005 * total


def test_sample_is_reproducible_and_a_subset(spark):
    d = scale_dir("sf0.1")
    a = spark_rows(estimates.sample_posts_per_topic(spark, d))
    b = spark_rows(estimates.sample_posts_per_topic(spark.newSession(), d))
    assert a == b
    posts = duck(d).execute("SELECT count(DISTINCT name) FROM observations WHERE name IS NOT NULL").fetchall()[0][0]
    assert 0.5 * 0.01 * posts <= len(a) <= 1.5 * 0.01 * posts


def _tokens(title):
    return {t for t in re.split(r"[\W_]+", title.lower()) if t}


@pytest.mark.parametrize("scale", SCALES)
def test_near_duplicates_match_all_pairs(spark, scale):
    d = scale_dir(scale)
    posts = duck(d).execute(
        "SELECT DISTINCT name, subreddit, title FROM observations WHERE name IS NOT NULL AND title IS NOT NULL"
    ).fetchall()
    by_topic = {}
    for name, topic, title in {p[0]: p for p in posts}.values():
        toks = _tokens(title)
        if len(toks) >= 3:
            by_topic.setdefault(topic, []).append((name, toks))
    want = set()
    for topic, items in by_topic.items():
        for (a, ta), (b, tb) in combinations(sorted(items), 2):
            j = len(ta & tb) / len(ta | tb)
            if j >= 0.8:
                want.add((topic, a, b, round(j, 9)))
    got = {(r.topic, r.name_a, r.name_b, round(r.similarity, 9)) for r in estimates.near_duplicate_titles(spark, d).collect()}
    assert got <= want
    assert len(got) >= 0.95 * len(want)


@pytest.mark.parametrize("scale", SCALES)
def test_crosspost_roots_match_walk(spark, scale):
    d = scale_dir(scale)
    edges = duck(d).execute(
        "SELECT name, min(crosspost_parent) FROM observations WHERE name IS NOT NULL AND crosspost_parent IS NOT NULL GROUP BY name"
    ).fetchall()
    parent = dict(edges)
    want = set()
    for start in parent:
        seen, cur, hops = {start}, start, 0
        while cur in parent:
            nxt = parent[cur]
            hops += 1
            if nxt in seen:
                cur = nxt
                break
            seen.add(nxt)
            cur = nxt
        want.add((start, cur, hops))
    got = {(r.name, r.root, r.hops) for r in estimates.crosspost_roots(spark, d).collect()}
    assert got == want


def test_crosspost_cycle(spark):
    from postlake.operators import chains

    # a -> b -> c -> b: the walk from a stops at b, the first repeated name
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "b"), ("x", "y")], "node string, next string")
    got = {(r.node, r.root, r.hops) for r in chains.follow_parents(edges).collect()}
    assert got == {("a", "b", 3), ("b", "b", 2), ("c", "c", 2), ("x", "y", 1)}


def test_long_crosspost_chain(spark):
    from postlake.operators import chains

    edges = spark.createDataFrame([(str(i), str(i + 1)) for i in range(37)], "node string, next string")
    got = {(r.node, r.root, r.hops) for r in chains.follow_parents(edges).collect()}
    assert got == {(str(i), "37", 37 - i) for i in range(37)}
