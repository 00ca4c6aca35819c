"""URL judgement against a plain restatement, with made-up URLs."""

import itertools

import pytest

from txrisk.llm import queries, url_filter

RULES = [*queries.URL_RULES, ("b.example.org", "/", "allow"), ("b.example.org", "/", "block")]


def plain_rule(url):
    rest = url.split("://", 1)[1] if url and "://" in url else None
    if rest is None:
        return "", "", None, None
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2] == "block"), default=(None,) * 3)
    return host, path, best[0] and best[0] + best[1], best[2]


@pytest.fixture(scope="module")
def pages(spark):
    hosts = ["example.org", "Example.ORG", "a.b.example.org", "xexample.org", "org", ".org", "a.com", "com", "a.net:80", "", "é.Ünet"]
    paths = ["", "/", "/es/1", "/es", "/en/1", "/en/12?x=/es/", "/fr/#top", "?q=/de/", "/de/\n/x", "#/fr/"]
    urls = [f"https://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "example.org/es/", "a://b.net/c://example.org/"]
    rows = [(i, u, "h", "v") for i, u in enumerate(urls * 2)]
    return spark.createDataFrame(rows, "page_id long, url string, host string, verdict string").repartition(3)


def test_longest_rule_wins(pages):
    judged = url_filter.judge_urls(pages, "url", RULES).collect()
    assert len(judged) == pages.count()
    for r in judged:
        host, path, rule, verdict = plain_rule(r.row.url)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow"), r.row.url


@pytest.mark.parametrize("url, terms, verdict", [
    ("http://x.net/casino", ["casino"], "block"),
    ("http://x.net/casinos-of", ["casinos"], "block"),
    ("http://CASINO.net/", ["casino"], "block"),
    ("http://x.net/occasinonal/casino7", [], "allow"),
    ("http://x.net/free/free", ["free"], "allow"),
    ("http://free-bets.net/", ["bets", "free"], "block"),
    ("http://x.net/ad_ads", ["ad", "ads"], "block"),
    ("http://x.net/écasinoé", ["casino"], "block"),
])
def test_terms_stand_alone(spark, url, terms, verdict):
    page = spark.createDataFrame([(url,)], "url string")
    found = url_filter.judge_urls(page, "url").first()
    assert (found.terms, found.verdict, found.rule) == (terms, verdict, None)


def test_empty_table_and_vocabulary(spark, pages):
    assert url_filter.judge_urls(pages.where("false"), "url", RULES).collect() == []
    assert {r.verdict for r in url_filter.judge_urls(pages, "url", strict=(), soft=()).collect()} == {"allow"}
