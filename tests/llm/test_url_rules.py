import random
import re

from postlake.llm.url_rules import RULES, judge_urls


def brute(url, rules, default="allow"):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if None not in (h, p, v) and ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, default)


def test_matches_brute_force(spark):
    rng = random.Random(1)
    labels, paths = ["com", "net", "example", "www", "a", "a-b", "a!"], ["", "/", "/en/", "/en/x", "/es/", "/EN/"]
    host = lambda: ".".join(rng.choices(labels, k=rng.randint(1, 4)))
    more = {(host(), rng.choice(paths)) for _ in range(60)} - {r[:2] for r in RULES}
    rules = RULES + [(h, p, rng.choice(["allow", "block"])) for h, p in sorted(more)]
    rules.append((None, "/", "block"))
    urls = [f"http{rng.choice(['', 's'])}://{host()}{rng.choice(paths)}{rng.choice(['', '?q=://x/', '#f', 'more'])}" for _ in range(800)]
    urls += [None, "", "no scheme", "://", "x://HOST.Com", "http://example.com?/en/", "http://.com./en/"] + ["http://www.example.com/en/1"] * 900
    pages = [(i, u, "x") for i, u in enumerate(urls)] + [(None, urls[0], "x"), (0, urls[0], "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, host string")
    got = judge_urls(df, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((i, *brute(u, rules)) for i, u, _ in pages), key=str)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.com", "/", None, "allow")]
