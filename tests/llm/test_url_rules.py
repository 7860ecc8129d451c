"""Verdicts against a plain loop over all rules.  All hosts are made up for the test."""

import random
import re

from assetlens.llm import url_rules
from assetlens.llm.url_rules import judge_urls


def plain(url, rules):
    rest = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest, re.S).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = []
    for rule, verdict in rules:
        h, p = rule[: rule.index("/")].lower(), rule[rule.index("/") :]
        if (host == h or host.endswith("." + h)) and path.startswith(p):
            fits.append((len(rule), len(h), verdict, rule))
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_every_url_gets_the_longest_rule(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "SWEEP_ROWS", 50)
    rng = random.Random(4)
    labels, paths = ["a", "b", "ab", "org", "com", "x-y", "é", "a\x00", "1"], ["/", "/e", "/en/", "/en/1", "", "/É"]
    host = lambda: ".".join(rng.choice(labels) for _ in range(rng.randrange(1, 5)))
    rules = list({host() + rng.choice(paths[:4]): rng.choice(["allow", "block"]) for _ in range(80)}.items())
    urls = [None, "", "no scheme", "://", "http://", "http://ORG", "http://.org/", "http://a.org?x/../#y", "a://b://c/d", "http://a.org/e\nn"]
    urls += [f"{rng.choice(['http', 'HTTPS'])}://{host()}{rng.choice(paths)}{rng.choice(['', '2', '?q=://z', '#f'])}" for _ in range(2000)]
    table = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(table, spark.createDataFrame(rules, "rule string, verdict string")).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        assert got[i] == plain(url, rules), url


def test_odd_rules_and_empty_tables(spark):
    urls = spark.createDataFrame([(1, "http://a.org/x"), (1, "http://a.org/x"), (None, None)], "page_id long, url string")
    rules = spark.createDataFrame([(None, "block"), ("org", "block"), ("/x", "block"), ("a.org/", None)], "rule string, verdict string")
    assert [r.verdict for r in judge_urls(urls, rules, default="block").collect()] == ["block"] * 3
    assert judge_urls(urls.limit(0), rules).count() == 0
    assert judge_urls(urls.selectExpr("*", "map(1, url) m"), rules).count() == 3
    assert judge_urls(urls, rules.limit(0)).count() == 3


def test_urls_without_rules_are_dealt_out(spark, monkeypatch):
    """A domain that no rule speaks of is not swept by one task."""
    monkeypatch.setattr(url_rules, "SWEEP_ROWS", 50)
    urls = spark.range(2000).selectExpr("id", "concat('http://a', id % 3, '.net/') url")
    judged = judge_urls(urls, spark.createDataFrame([("org/", "block")], "rule string, verdict string"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [n for n in judged.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect() if n]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 2000 and max(sizes) < 1000


def test_only_built_in_functions_run(spark, small):
    plan = url_rules.judge_pages(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan)
