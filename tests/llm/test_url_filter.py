import random

import numpy as np

from saleslake.llm import url_filter


def link(host):
    return f'<p><a href="https://{host}/x">there</a> <a class="a" href="/here">here</a>'


def test_rules_parts_and_link_graph(spark):
    rows = [
        (1, "https://WWW.Example.org/en/1?x=1", ""), (2, "http://example.org/en/2#a", ""), (3, "https://a.com/fr/1", link("friend.net")),
        (4, "https://a.com/fr/2", link("friend.net")), (5, "http://bad.com/de/1", ""), (6, "http://farm.net/p", link("bad.com")),
        (7, "http://friend.net/p", ""), (8, None, None), (9, "no host", "x"), (10, "x://notexample.org", ""), (11, "http://other.net", None),
        (11, "http://other.net", None), (12, "http://sub.farm.net/q", ""),
    ]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages).collect()}
    assert found == {
        1: ("www.example.org", "/en/1", "example.org/en/1", "block"), 2: ("example.org", "/en/2", "org/", "allow"),
        3: ("a.com", "/fr/1", "com/fr/", "allow"), 4: ("a.com", "/fr/2", "com/fr/", "allow"), 5: ("bad.com", "/de/1", "com/de/", "block"),
        6: ("farm.net", "/p", None, "block"), 7: ("friend.net", "/p", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"),
        10: ("notexample.org", "", None, "allow"), 11: ("other.net", "", None, "allow"), 12: ("sub.farm.net", "/q", None, "block"),
    }


def test_empty_table(spark):
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_standing_equals_the_power_method(spark):
    """Links at random, and a chain of hosts that is longer than the scores need to settle elsewhere."""
    random_, n = random.Random(2), 40
    edges = {(random_.randrange(20), random_.randrange(20)): random_.randint(1, 4) for _ in range(60)} | {(k, k + 1): 1 for k in range(19, n - 1)}
    edges = {e: w for e, w in edges.items() if e[0] != e[1]}
    seeds = [(str(k), float(k % 3 == 0), float(k % 5 == 1)) for k in range(10)]
    rows = [(str(a), str(b), w) for (a, b), w in edges.items()]
    found = {r.host: (r.trust, r.distrust) for r in url_filter.host_standing(
        spark.createDataFrame(rows, "host string, to string, n long"), spark.createDataFrame(seeds, "host string, trusted double, distrusted double")).collect()}
    for kind in (0, 1):
        links = np.zeros((n, n))
        for (a, b), w in edges.items():
            links[(a, b) if kind == 0 else (b, a)] = w
        links /= np.maximum(links.sum(axis=1, keepdims=True), 1)
        start = np.array([seeds[k][1 + kind] if k < 10 else 0.0 for k in range(n)])
        start /= start.sum()
        score = start
        for _ in range(300):
            score = url_filter.PASSED_ON * score @ links + (1 - url_filter.PASSED_ON) * start
        own = np.array([found.get(str(k), (0, 0))[kind] for k in range(n)])
        assert np.abs(own - score).sum() < 0.01 and ((own > 0) == (score > 0)).all()
