"""Url rules and trust between hosts against plain versions; all urls are made up for the tests."""

import random
from collections import defaultdict

from churnspark.llm import url_rules

RULES = [("allow", "com", "/"), ("block", "shop.com", "/en/"), ("allow", "www.shop.com", "/en/"), ("block", "bad.net", "/"), ("allow", "good.org", "/")]


def test_the_longest_rule_decides(spark):
    urls = {"http://a.com/x": "com/", "http://SHOP.com/en/1?x": "shop.com/en/", "http://www.shop.com/en/": "www.shop.com/en/",
            "http://m.shop.com/de": "com/", "http://com": None, "http://xcom/": None, "shop.com/en/": None, None: None, "": None,
            "ftp://shop.com/en/#http://bad.net/": "shop.com/en/", "http://x.bad.net/?": "bad.net/"}
    rows = [(k, u, None, "clash") for k, u in enumerate(urls)] + [(0, "http://a.com/x", "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, rule string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    found = url_rules.judge(pages, rules).collect()
    verdicts = {h + p: v for v, h, p in RULES}
    assert len(found) == len(rows)
    for r in found:
        want = list(urls.values())[r.page_id]
        assert (r.rule, r.verdict) == (want, verdicts.get(want, "allow")), r
    assert {(r.host, r.path) for r in found if r.page_id == 1} == {("shop.com", "/en/1")}
    assert url_rules.judge(pages.limit(0), rules).count() == 0
    assert url_rules.judge(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == len(rows)


def test_scores_equal_plain_rounds(spark):
    dice = random.Random(4)
    links = {(f"h{dice.randrange(12)}", f"h{dice.randrange(12)}"): dice.randrange(1, 9) for _ in range(40)}
    seeds, total = {"h0": 1.0, "h3": 1.0}, defaultdict(int)
    for (a, _), n in links.items():
        total[a] += n
    score = dict(seeds)
    for _ in range(200):
        new = defaultdict(float, seeds)
        for (a, b), n in links.items():
            new[b] += url_rules.FOLLOW * score.get(a, 0) * n / total[a]
        score = new
    found = url_rules.spread(spark.createDataFrame(list(seeds.items()), "host string, score double"),
                             spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "source string, target string, n long"),
                             tolerance=1e-6)
    assert {r.host: round(r.score, 4) for r in found.collect()} == {h: round(s, 4) for h, s in score.items() if s}


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    to = lambda *hosts: "".join(f"<p><a class=x href='http://{h.upper()}/1'>x</a>" for h in hosts)
    pages = [(1, "http://bad.net/1", to("innocent.io")), (2, "http://farm.io/1", to("bad.net", "bad.net")), (3, "http://good.org/", to("friend.io")),
             (4, "http://friend.io/", to("bad.net", "good.org")), (5, "http://innocent.io/", '<a href="/own">x</a>'), (6, "http://farm.io/2", None)]
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    found = url_rules.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block"}
