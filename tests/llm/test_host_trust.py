"""URL verdicts: rules against plain Python, and trust spread over links against repeated multiplication."""

import random
import re

import pytest

from opsflow.llm.host_trust import UrlRule, judge_urls, spread_trust

RULES = (UrlRule("net", "/", "block"), UrlRule("good.net", "/en/", "allow"), UrlRule("bad.com", "/", "block"), UrlRule("org", "/fr/", "allow"))


def test_rules_and_hosts(spark):
    urls = ["http://A.Good.NET/en/1?x#y", "https://good.net/de/", "http://evilgood.net/en/", "x://y.org/fr/a://b/", "http://net/", "http://x.net",
            "no scheme", None, "", "http://h.org?q=/fr/", "http://É.org/fr/ä", "http://a\nb.org/fr/"]
    pages = spark.createDataFrame([(i, u, None, 1) for i, u in enumerate(urls)], "page_id long, url string, html string, host int")
    for row in judge_urls(pages, RULES).collect():
        rest = (urls[row.page_id] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest).group()
        path = re.match(r"[^?#]*", rest[len(host):]).group()
        host = "".join(c.lower() if c < "\x7f" else c for c in host)
        fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fitting, key=lambda r: len(str(r)), default=None)
        assert (row.host, row.path, row.rule) == (host, path, best and str(best))
        assert row.verdict == best.verdict if best else row.verdict in ("allow", "block")


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    link = "<a href='https://{}/x'>x</a>".format
    pages = spark.createDataFrame(
        [(1, "http://bad.com/", None), (2, "http://farm.com/", link("bad.com") * 3), (3, "http://fine.com/", link("news.org")),
         (4, "http://news.org/fr/", link("fine.com")), (5, "http://mixed.com/", link("bad.com") + link("fine.com") * 40)],
        "page_id long, url string, html string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages, RULES).collect()}
    assert verdicts == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_distrust_is_not_divided_among_those_that_link_to_a_blocked_host(spark):
    rows = [(0, "http://bad.com/", "")] + [(i, f"http://farm{i}.com/", "<a href='http://bad.com/'>x</a>") for i in range(1, 30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.verdict for r in judge_urls(pages, RULES).collect()} == {"block"}


def test_scores_equal_repeated_multiplication(spark):
    rng = random.Random(3)
    hosts = [f"h{i}" for i in range(12)]
    links = {(a, b): rng.randint(1, 5) for a in hosts for b in hosts if a != b and rng.random() < 0.3}
    seeds = {h: (rng.random(), rng.random()) for h in hosts[:5]}
    found = spread_trust(spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double"),
                         spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "src string, dst string, links long"), tolerance=1e-4)
    trust, distrust = ({h: 0.0 for h in hosts} for _ in range(2))
    out = {h: sum(n for (a, _), n in links.items() if a == h) for h in hosts}
    for _ in range(200):
        trust = {h: seeds.get(h, (0, 0))[0] + 0.85 * sum(trust[a] * n / out[a] for (a, b), n in links.items() if b == h) for h in hosts}
        distrust = {h: max(seeds.get(h, (0, 0))[1], 0.85 * sum(distrust[b] * n / out[h] for (a, b), n in links.items() if a == h)) for h in hosts}
    for row in found.collect():
        assert (row.trust, row.distrust) == pytest.approx((trust[row.host], distrust[row.host]), abs=2e-3)


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0
