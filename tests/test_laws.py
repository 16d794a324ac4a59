"""Round trips, restart laws and brute-force checks of jobs without an SQL statement."""

import csv
import io
import json
import os

import pytest

from postlake.config import new_work_dir
from postlake.functions import html
from postlake.operators import keys, posts
from postlake.plans import feed, new_posts, pages, reports
from tests.oracle import spark_rows


def scale_dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


SCALES = ["sf0.01", "odd"]


def _tables(spark, d, *names):
    return [spark.read.parquet(f"{d}/{n}.parquet") for n in names]


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_restart_lands_nothing_twice(spark, scale):
    d = scale_dir(scale)
    polls, obs, stored, topics = _tables(spark, d, "polls", "observations", "stored_posts", "topics")
    work = new_work_dir(spark, "test_ingest_restart")
    first = spark_rows(new_posts.ingest_polls(spark, polls, obs, stored, topics, f"{work}/landing", f"{work}/state"))
    again = spark_rows(new_posts.ingest_polls(spark, polls, obs, stored, topics, f"{work}/landing", f"{work}/state"))
    assert first == again
    names = [r[2] for r in first]
    assert len(names) == len(set(names))
    # every landed batch file holds its poll's landed objects, without subreddit and author
    files = spark.read.option("multiLine", True).json(f"{work}/landing/*/*.json")
    assert "subreddit" not in files.columns and "author" not in files.columns
    assert files.count() == len(first)


@pytest.mark.parametrize("scale", SCALES)
def test_dedup_is_idempotent(spark, scale):
    d = scale_dir(scale)
    (obs,) = _tables(spark, d, "observations")
    once = keys.dedup_by_key(obs, ["name"])
    twice = keys.dedup_by_key(once, ["name"])
    assert once.count() == twice.count() == obs.select("name").distinct().count()


@pytest.mark.parametrize("scale", SCALES)
def test_resume_after_cursor_gives_later_pages(spark, scale):
    d = scale_dir(scale)
    paged = feed.top_posts_paged(spark, d)
    rows = paged.collect()
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r.topic, []).append(r)
    for topic, rs in list(by_topic.items())[:5]:
        rs.sort(key=lambda r: (r.page, r.page_row))
        cursors = [r.cursor for r in rs if r.cursor is not None]
        if not cursors:
            continue
        c = cursors[0]
        after = {r.name for r in feed.resume_after(paged, topic, c).collect()}
        page = next(r.page for r in rs if r.cursor == c)
        assert after == {r.name for r in rs if r.page > page}


def test_curated_checks_raise(spark):
    bad = spark.createDataFrame([(None, "x", 1), ("t3_a", "b", -1)], "name string, id string, num_comments int")
    with pytest.raises(reports.CuratedCheckFailed):
        reports.assert_curated(reports.curated_checks(bad))


# ---------------------------------------------------------------------------
# Quote crawl: a direct walk of the crawl rules over the captured pages.

@pytest.mark.parametrize("scale", SCALES)
def test_crawl_quotes_matches_walk(spark, scale):
    import re

    d = scale_dir(scale)
    latest = {}
    for r in spark.read.parquet(f"{d}/html_pages.parquet").collect():
        cur = latest.get(r.url)
        if cur is None or (r.fetched_at, r.page_id) > (cur.fetched_at, cur.page_id):
            latest[r.url] = r
    ok = {u: r for u, r in latest.items() if r.status == 200}
    want = set()
    for seed in latest:
        if not re.match(pages.SEED_PATH, seed):
            continue
        seen, cur, depth = {}, seed, 0
        while True:
            seen[cur] = depth
            if cur not in ok:
                break
            nxt = html.next_link(html.parse(ok[cur].html), cur)
            if nxt is None or nxt in seen or nxt not in ok:
                break
            cur, depth = nxt, depth + 1
        for u, dep in seen.items():
            if u in ok:
                for i, (text, author) in enumerate(html.quotes(html.parse(ok[u].html))):
                    want.add((seed, u, dep, i, text, author))
    got = set(spark_rows(pages.crawl_quotes(spark, d)))
    assert got == want
    authors = {}
    for seed, u, dep, i, text, author in want:
        if author is not None:
            authors.setdefault(author, (set(), set()))
            authors[author][0].add(text)
            authors[author][1].add(u)
    counts = {a: (len(t), len(p)) for a, (t, p) in authors.items()}
    got_counts = {r.author: (r.quotes, r.pages) for r in pages.quote_author_counts(spark, d).collect()}
    assert got_counts == counts


@pytest.mark.parametrize("scale", SCALES)
def test_item_stages_match_direct(spark, scale):
    d = scale_dir(scale)
    want = set()
    for r in spark.read.parquet(f"{d}/html_pages.parquet").where("status = 200").collect():
        for i, (text, author) in enumerate(html.quotes(html.parse(r.html))):
            t = text.strip() if text is not None else None
            a = author.strip() if author is not None else None
            a = a or None
            if t:
                want.add((r.page_id, i, t, a, len(t)))
    assert set(spark_rows(pages.apply_item_stages(spark, d))) == want
