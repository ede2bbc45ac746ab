import random

import pytest

from iophase.llm import url_filter
from iophase.llm.url_filter import Rule, judge_urls, split_url


def brute_force(rules, url, default):
    host, path = split_url(url)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host))
            and path.startswith(r.path)]
    best = max(fits, default=None, key=lambda r: (len(r.text), len(r.host), r.verdict == "block"))
    return (best.text, best.verdict) if best else (None, default)


def test_equals_trying_every_rule(spark):
    rng = random.Random(7)
    hosts = ["com", "a.com", "b.a.com", "net", "ab.com", "c.b.a.com"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/en/x/", "/fr/"]
    rules = [Rule(rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"]))
             for _ in range(25)]
    urls = [f"http://{rng.choice(hosts).upper()}{rng.choice(paths)}{rng.choice(['', 'y', '?q=/en/', '#/'])}"
            for _ in range(300)] + [None, "", "a.com/en/", "x://", "http://.com/", "http://a..com/en/"]
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, host int")
    for row in judge_urls(pages, rules, default="block").collect():
        assert (row["rule"], row["verdict"]) == brute_force(rules, row["url"], "block"), row


def test_long_lists_and_empty_tables(spark, monkeypatch):
    pages = spark.createDataFrame([], "url string")
    assert judge_urls(pages, []).count() == 0
    monkeypatch.setattr(url_filter, "MAX_RULE_CHARS", 3)
    with pytest.raises(ValueError):
        judge_urls(pages, [Rule("example.com", "/", "block")])
