"""URL verdicts by rule and by host reputation, on made-up addresses."""

import pytest
from pyspark.sql import functions as F

from vidlake.llm.lookup import look_up
from vidlake.llm.url_reputation import Rule, host_of, judge_urls, path_of

RULES = (Rule("org", "/", "allow"), Rule("shop.org", "/es/", "block"), Rule("shop.org", "/", "block"), Rule("a.shop.org", "/es/", "allow"))
PAGES = "page_id long, url string, verdict string"


@pytest.mark.parametrize(("url", "host", "path"), [
    ("https://WWW.Shop.ORG/A/b?c=/d#e", "www.shop.org", "/A/b"), ("http://É.org", "É.org", ""), ("x://h?q=1/2", "h", ""),
    ("x://h#f", "h", ""), ("a://b://c/d", "b:", "//c/d"), ("no scheme/here", "", ""), ("", "", ""), (None, "", ""), ("s:///p", "", "/p"),
])
def test_url_parts(spark, url, host, path):
    row = spark.createDataFrame([(url,)], "url string").select(host_of(F.col("url")), path_of(F.col("url"))).first()
    assert tuple(row) == (host, path)


def _judge(spark, urls, outcomes):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], PAGES)
    known = spark.createDataFrame(outcomes, "host string, n long, bad long")
    rows = judge_urls(pages, RULES, known).collect()
    assert len(rows) == len(urls)
    return {urls[r.page_id]: r for r in rows}


def test_the_longest_rule_decides(spark):
    found = _judge(spark, ["http://x.org/", "http://x.org", "http://shop.org/es/1", "http://b.shop.org/es/1", "http://a.shop.org/es/1", "http://myshop.org/es/"], [])
    assert {u: (r.rule, r.verdict) for u, r in found.items()} == {
        "http://x.org/": ("org/", "allow"), "http://x.org": (None, "allow"), "http://shop.org/es/1": ("shop.org/es/", "block"),
        "http://b.shop.org/es/1": ("shop.org/es/", "block"), "http://a.shop.org/es/1": ("a.shop.org/es/", "allow"), "http://myshop.org/es/": ("org/", "allow")}


def test_hosts_with_few_labels_follow_their_domain(spark):
    """Junk hosts of one domain lend their rate to a new host there, but not to other domains."""
    junk = [(f"h{i}.junk.net", 20, 19) for i in range(8)]
    fine = [(f"h{i}.site{j}.net", 20, 1) for i in range(4) for j in range(6)]
    urls = [f"http://{h}/x" for h, _, _ in junk + fine] + ["http://new.junk.net/", "http://new.site1.net/", "http://new.co.uk/", "http://10.0.0.1:80/", None]
    found = _judge(spark, urls, junk + fine + [("new.site1.net", 1, 1)])
    assert {u for u, r in found.items() if r.verdict == "block"} == {f"http://{h}/x" for h, _, _ in junk} | {"http://new.junk.net/"}
    assert found["http://new.site1.net/"].bad_rate < 0.5 < found["http://new.junk.net/"].bad_at_least


def test_one_host_with_most_pages_and_no_pages_at_all(spark):
    found = _judge(spark, [f"http://big.net/{i}" for i in range(3_000)] + ["http://small.net/"], [("big.net", 500, 450)])
    assert found["http://big.net/7"].verdict == "block" and found["http://small.net/"].verdict == "allow"
    assert _judge(spark, [], []) == {}


def test_look_up_keeps_all_rows_of_common_rare_and_missing_keys(spark):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(["hot"] * 50 + ["r1", "r2", "none", None, None])], "k string, i long")
    found = spark.createDataFrame([("hot", 10_000, 1), ("r1", 1, 2), ("r2", 0, 3), (None, 5, 4)], "k string, w long, v long")
    got = sorted((r.i, r.v) for r in look_up(rows, found, ["k"], "w", F.col("i")).collect())
    assert got == [*((i, 1) for i in range(50)), (50, 2), (51, 3), (52, None), (53, None), (54, None)]
