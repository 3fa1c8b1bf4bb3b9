"""URL rules against a plain version, on made-up URLs with odd rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from sluice.llm import queries, url_filters


def _judge(url, rules):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = []
    for rule, verdict in rules.items():
        end, slash, start = rule.partition("/")
        if (host == end or host.endswith("." + end)) and path.startswith(slash + start):
            fits.append((len(rule), len(end), rule, verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


@pytest.fixture(scope="module")
def urls():
    pick = random.Random(3)
    names = ["a", "b", "shop", "example", "News", "É"]
    made = [
        f"http://{'.'.join(pick.choice(names) for _ in range(pick.randint(1, 4)))}.{pick.choice(['net', 'com', 'ORG'])}{pick.choice(['', '/', '/en/', '/en', '/de/x/', '/en/a?b=/de/', '#/en/'])}"
        for _ in range(1500)
    ]
    odd = [None, "", "no scheme.net/en/", "://", "http://", "http:///en/", "x://a.net://b.com/", "http://.net/en/", "http://a..net./en/", "http://a.net\n/en/", "http://" + "a." * 3000 + "net/" + "en/" * 3000]
    return made + odd + made[:40]


@pytest.mark.parametrize("max_cascade_rules", [url_filters.MAX_CASCADE_RULES, 1])
def test_longest_rule_decides(spark, urls, max_cascade_rules):
    pick = random.Random(4)
    rules = {"net/": "block", "example.net/en/": "allow", "com": "block", "b.com/en": "allow", "a.b.com/": "block", "É.org/": "block", ".net/en/": "block"}
    rules |= {f"{a}.{b}.net/{c}": pick.choice(["block", "allow"]) for a in ("a", "shop") for b in ("b", "example") for c in ("", "en/", "en/a")}
    listed = spark.createDataFrame([*rules.items(), *rules.items(), (None, "block"), ("", "block"), ("/en/", "block")], "rule string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumns({"judged": F.lit(1), "key": F.lit(2), "allowed": F.lit(3)})
    judged = url_filters.judge_urls(pages, listed, max_cascade_rules)
    assert sorted(judged.columns) == sorted(pages.columns)
    found = {r.page_id: tuple(r.judged) for r in judged.collect()}
    assert found == {i: _judge(url, rules) for i, url in enumerate(urls)}


def test_cascade_corrects_every_mistake(spark):
    """With a far too small size given for the corpus, many keys pass the first filter; all are put right."""
    listed, universe = spark.range(0, 30000, 7).select(F.col("id").cast("string").alias("key")), spark.range(30000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filters.build_cascade(listed, universe, 10)
    assert len(cascade) > 2
    assert universe.filter(url_filters.is_listed(F.col("key"), cascade) != (F.col("key").cast("long") % 7 == 0)).count() == 0


def test_query_over_pages(spark, odd_dir):
    rows = {r.page_id: r for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    found = queries.url_verdicts(spark, odd_dir)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {i: _judge(r.url, dict(queries.URL_RULES)) for i, r in rows.items()}


def test_no_rules_and_no_pages(spark):
    none, some = spark.createDataFrame([], "rule string, verdict string"), spark.createDataFrame([("http://a.net/",)], "url string")
    assert tuple(url_filters.judge_urls(some, none).first().judged) == ("a.net", "/", None, "allow")
    rules = spark.createDataFrame([("net", "block")], "rule string, verdict string")
    assert url_filters.judge_urls(some.limit(0), rules).count() == 0 and url_filters.judge_urls(some, rules).first().judged.verdict == "block"
