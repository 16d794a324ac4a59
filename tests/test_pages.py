"""Page crawls checked against SQL, a plain-Python walk of the same rules, and hand-made pages."""

import datetime as dt
import json
import os

import pytest

from postlake.operators import chains
from postlake.plans import pages
from postlake.sources import listings, quote_pages
from tests.oracle import assert_matches_sql, spark_rows

HOST = "www.example.com"


def scale_dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize(
    "job,sql",
    [
        (pages.explode_listing, pages.EXPLODE_LISTING_SQL),
        (pages.listing_page_stats, pages.LISTING_PAGE_STATS_SQL),
        (pages.append_batches, pages.APPEND_BATCHES_SQL),
        (pages.next_cursor_urls, pages.NEXT_CURSOR_URLS_SQL),
        (pages.follow_pages, pages.FOLLOW_PAGES_SQL),
        (pages.crawl_listing_titles, pages.CRAWL_LISTING_TITLES_SQL),
        (pages.listing_crawl_report, pages.LISTING_CRAWL_REPORT_SQL),
    ],
    ids=[
        "explode_listing", "listing_page_stats", "append_batches", "next_cursor_urls", "follow_pages",
        "crawl_listing_titles", "listing_crawl_report",
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pages_match_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, scale_dir(scale)), scale_dir(scale), sql)


# ---------------------------------------------------------------------------
# A direct, one-page-at-a-time walk of the crawl rules.

def _set_after(url, value):
    if "?" not in url:
        return f"{url}?after={value}"
    base, query = url.split("?", 1)
    params = query.split("&")
    if any(p == "after" or p.startswith("after=") for p in params):
        return base + "?" + "&".join(f"after={value}" if (p == "after" or p.startswith("after=")) else p for p in params)
    if query == "":
        return f"{url}after={value}"
    return f"{url}&after={value}"


def _host(url):
    rest = url.split("://", 1)[1] if "://" in url else ""
    return rest.split("/", 1)[0].split("?", 1)[0].split(":", 1)[0].lower() or None


def _parse(body):
    try:
        return json.loads(body)
    except Exception:
        return None


def brute_crawl(rows, max_depth=100):
    latest = {}
    for r in rows:
        cur = latest.get(r["url"])
        if cur is None or (r["fetched_at"], r["page_id"]) > (cur["fetched_at"], cur["page_id"]):
            latest[r["url"]] = r

    def usable(u):
        r = latest.get(u)
        return r is not None and r["status"] == 200 and _parse(r["body"]) is not None

    def cursor(u):
        data = (_parse(latest[u]["body"]) or {}).get("data") or {}
        return data.get("after") or None

    def children(u):
        data = (_parse(latest[u]["body"]) or {}).get("data") or {}
        return data.get("children") or []

    def is_seed(u):
        q = u.split("?", 1)[1].split("#", 1)[0] if "?" in u else ""
        return not any(p.startswith("after=") and len(p) > 6 for p in q.split("&"))

    reached, reports, titles = [], [], []
    for seed in sorted(u for u in latest if is_seed(u)):
        seen = {seed: 0}
        cur, depth = seed, 0
        while True:
            if not usable(cur) or cursor(cur) is None:
                stop = "end"
                break
            nxt = _set_after(cur, cursor(cur))
            if nxt in seen:
                stop = "cycle"
                break
            if depth + 1 > max_depth:
                stop = "depth_limit"
                break
            if _host(nxt) != HOST:
                stop = "other_host"
                break
            if not usable(nxt):
                stop = "missing"
                break
            depth += 1
            seen[nxt] = depth
            cur = nxt
        items = 0
        for u, d in seen.items():
            reached.append((seed, u, d))
            if usable(u):
                kids = children(u)
                items += len(kids)
                for i, c in enumerate(kids):
                    titles.append((seed, d, i, u, ((c or {}).get("data") or {}).get("title")))
        reports.append((seed, len(seen), items, max(seen.values()), stop))
    return sorted(reached), sorted(reports), sorted(titles, key=str)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def crawled(request, spark):
    d = scale_dir(request.param)
    rows = [r.asDict() for r in spark.read.parquet(f"{d}/listing_pages.parquet").collect()]
    return d, brute_crawl(rows)


def test_follow_pages_matches_walk(spark, crawled):
    d, (reached, _, _) = crawled
    got = spark_rows(pages.follow_pages(spark, d))
    assert got == sorted(reached)


def test_crawl_report_matches_walk(spark, crawled):
    d, (_, reports, _) = crawled
    got = spark_rows(pages.listing_crawl_report(spark, d))
    assert got == reports


def test_crawl_titles_match_walk(spark, crawled):
    d, (_, _, titles) = crawled
    got = spark_rows(pages.crawl_listing_titles(spark, d))
    assert sorted(got, key=str) == titles


def test_follow_pages_depths_have_no_gaps(spark, crawled):
    d, _ = crawled
    rows = pages.follow_pages(spark, d).collect()
    by_seed = {}
    for r in rows:
        by_seed.setdefault(r.seed_url, []).append(r.depth)
    for depths in by_seed.values():
        assert sorted(depths) == list(range(len(depths)))


# ---------------------------------------------------------------------------
# Hand-made listing chains: a cycle, a missing page, another host, a long chain.

T0 = dt.datetime(2026, 1, 1)


def _page(pid, url, after, titles=("A",), status=200, body=None):
    if body is None:
        body = json.dumps({"data": {"after": after, "children": [{"data": {"title": t}} for t in titles]}})
    return (pid, url, T0 + dt.timedelta(seconds=pid), status, body)


def _made_up_pages():
    base = f"https://{HOST}/top.json?sort=top&limit=25"
    rows = [
        _page(1, base, "t3_b", ("A", "B")),
        _page(2, base + "&after=t3_b", None, ("C",)),
        # a cycle of two pages
        _page(3, f"https://{HOST}/c.json?q=late%20night%26co&after=", "x1"),
        _page(4, f"https://{HOST}/c.json?q=late%20night%26co&after=x1", "x2"),
        _page(5, f"https://{HOST}/c.json?q=late%20night%26co&after=x2", "x1"),
        # the next page was never captured
        _page(6, f"https://{HOST}/m.json", "gone"),
        # another host
        _page(7, "https://old.example.net/top.json", "t3_z"),
        _page(8, "https://old.example.net/top.json?after=t3_z", None),
        # malformed body and an error page
        _page(9, f"https://{HOST}/bad.json", None, body='{"data": {"after": "t3_q", "children": ['),
        _page(10, f"https://{HOST}/err.json", None, status=503, body="<html>busy</html>"),
    ]
    # a 102-page chain: 101 pages are reached (depths 0..100)
    long = f"https://{HOST}/long.json"
    rows.append(_page(100, long, "p1"))
    for i in range(1, 102):
        rows.append(_page(100 + i, f"{long}?after=p{i}", f"p{i + 1}" if i < 101 else None))
    return rows


def test_hand_made_chains(spark):
    rows = _made_up_pages()
    df = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, status int, body string")
    nodes, seeds, successors = pages.listing_graph(df)
    reached = chains.walk(seeds, successors, pages.MAX_DEPTH)
    got = {(r.start, r.node): r.depth for r in reached.collect()}
    want, _, _ = brute_crawl([dict(zip(["page_id", "url", "fetched_at", "status", "body"], r)) for r in rows])
    assert got == {(s, u): d for s, u, d in want}
    long_pages = [k for k in got if k[0] == f"https://{HOST}/long.json"]
    assert len(long_pages) == 101
    cyc = f"https://{HOST}/c.json?q=late%20night%26co&after="
    assert sorted(d for (s, _), d in got.items() if s == cyc) == [0, 1, 2]
    # the escaped parameter stays as it was
    assert (cyc, f"https://{HOST}/c.json?q=late%20night%26co&after=x1") in got


def test_next_cursor_url_rules(spark):
    df = spark.createDataFrame(
        [
            ("https://e.com/top.json?sort=top&limit=25", "t3_b"),
            ("https://e.com/top.json?sort=top&after=t3_a&limit=25", "t3_b"),
            ("https://e.com/top.json", "t3_b"),
            ("https://e.com/top.json?", "t3_b"),
            ("https://e.com/top.json?q=x%20y%26z&after=", "t3_c"),
            ("https://e.com/top.json", None),
        ],
        "url string, cursor string",
    )
    got = [r[0] for r in df.select(listings.next_cursor_url()).collect()]
    assert got == [
        "https://e.com/top.json?sort=top&limit=25&after=t3_b",
        "https://e.com/top.json?sort=top&after=t3_b&limit=25",
        "https://e.com/top.json?after=t3_b",
        "https://e.com/top.json?after=t3_b",
        "https://e.com/top.json?q=x%20y%26z&after=t3_c",
        None,
    ]


# ---------------------------------------------------------------------------
# HTML quote pages, made up for the test.

QUOTE_PAGE = (
    '<div class="quote"><span class="text">Salt &amp; light</span><span>by <small>Ada</small></span></div>\n'
    '<div class="quote wide"><span class="text">First<br>second</span></div>\n'
    '<div class="quotes"><span class="text">Not a match</span></div>\n'
    "<script>var s = '<div class=\"quote\"><span class=\"text\">fake</span></div></p>';</script>\n"
    "<p>unclosed paragraph\n"
    '<div class="quote"><span class="text">  After p </span><span>by <small class="author">Bo</small></span></div>\n'
    '<ul><li class="next"><a href="page/2/">Next</a></li></ul>'
)


def test_quote_extraction(spark):
    df = spark.createDataFrame([(1, "https://example.com/tag/fun/", QUOTE_PAGE)], "page_id bigint, url string, html string")
    got = [(r.quote_index, r.text, r.author) for r in quote_pages.extract_quotes(df).orderBy("quote_index").collect()]
    assert got == [(0, "Salt & light", "Ada"), (1, "First", None), (2, "  After p ", "Bo")]
    link = quote_pages.next_link_urls(df).collect()[0].next_url
    assert link == "https://example.com/tag/fun/page/2/"


def test_root_relative_next_link(spark):
    html = '<li class="next x"><a href="/tag/caf%C3%A9/page/2/">Next</a></li>'
    df = spark.createDataFrame([(1, "https://m.example.net/tag/café/", html)], "page_id bigint, url string, html string")
    assert quote_pages.next_link_urls(df).collect()[0].next_url == "https://m.example.net/tag/caf%C3%A9/page/2/"
