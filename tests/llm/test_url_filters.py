"""URL rules against a plain reading of their definition.  All URLs and rules here are made up."""

import random
import re

import pytest
from logbrook.llm.url_filters import RULE_SCHEMA, filter_urls

RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("Example.ORG", "/en/1", "block"), ("com", "", "block"),
    ("a.com", "/x", "allow"), ("a.com", "/x", "block"), ("net", None, "allow"), ("", "/", "block"), (None, "/", "block"),
    ("b.net", "/é/", "block"), ("com", "/long/path", "allow"), ("net", "/", None),
]


def judged(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for rule_host, rule_path, verdict in RULES:
        rule_host, rule_path = (rule_host or "").lower(), rule_path or ""
        if rule_host and verdict and ("." + host).endswith("." + rule_host) and path.startswith(rule_path):
            fitting.append((len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path))
    return (host, path, *((max(fitting)[3], max(fitting)[2]) if fitting else (None, "allow")))


@pytest.fixture(scope="module")
def urls():
    draw = random.Random(4)
    made = ["".join((draw.choice(["http://", "HTTPS://", "://", "x"]),
                     ".".join(draw.choices(["a", "b", "example", "EXAMPLE", "É"], k=draw.randint(0, 3))),
                     draw.choice([".com", ".org", ".net", "org", ".", ":80"]),
                     draw.choice(["", "/", "/es/", "/es", "/en/12", "/x/y", "/é/z", "/long/path/1", "//", "\n/"]),
                     draw.choice(["", "?q=/es/", "#top", "?a#b"]))) for _ in range(400)]
    return [None, "", "://", "http://", "http://" + "a." * 20_000 + "com/x", "http://a.com/" + "x/" * 50_000, *made, made[0]]


@pytest.mark.parametrize("digits,broadcast", [(8, "10MB"), (1, "-1")])
def test_the_longest_rule_that_fits_decides(spark, urls, digits, broadcast):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    pages = spark.createDataFrame([(k or None, u, "mine", 5) for k, u in enumerate(urls)],
                                  "page_id LONG, url STRING, rule STRING, row_key INT").repartition(3)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        got = {r.page_id or 0: tuple(r)[1:] for r in filter_urls(pages, rules, prefix_digits=digits).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {k: judged(url) for k, url in enumerate(urls)}


def test_without_rules_or_pages(spark):
    none = spark.createDataFrame([], RULE_SCHEMA)
    pages = spark.createDataFrame([(1, "http://A.b/c"), (1, "http://A.b/c"), (None, None)], "page_id LONG, url STRING")
    assert sorted(map(tuple, filter_urls(pages, none, default="block").collect()), key=str) == [
        (1, "a.b", "/c", None, "block")] * 2 + [(None, "", "", None, "block")]
    assert filter_urls(pages.where("false"), spark.createDataFrame(RULES, RULE_SCHEMA)).count() == 0
