"""PageRank and label propagation against direct Python iterations on small graphs."""

from collections import Counter

import pytest

from saleslake.operators import graph

EDGES = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("d", "d"), ("e", "a"), ("f", "g"), ("g", "f"),
         ("g", "h")]
VERTICES = ["a", "b", "c", "d", "e", "f", "g", "h", "i"]


def frames(spark):
    v = spark.createDataFrame([(x, None) for x in VERTICES], "customer_id string, signup_date date")
    e = spark.createDataFrame(EDGES, "src string, dst string")
    return v, e


def python_pagerank(iters=10, reset=0.15):
    out = Counter(s for s, _ in EDGES)
    r = {v: 1.0 for v in VERTICES}
    for _ in range(iters):
        inc = Counter()
        for s, d in EDGES:
            inc[d] += r[s] / out[s]
        r = {v: reset + (1 - reset) * inc[v] for v in VERTICES}
    total = sum(r.values())
    return {v: x * len(VERTICES) / total for v, x in r.items()}


def python_lpa(iters=5):
    nbrs = {v: [] for v in VERTICES}
    for s, d in EDGES:
        if s != d:
            nbrs[s].append(d)
            nbrs[d].append(s)
    lab = {v: v for v in VERTICES}
    for _ in range(iters):
        new = {}
        for v in VERTICES:
            if not nbrs[v]:
                new[v] = lab[v]
                continue
            c = Counter(lab[u] for u in nbrs[v])
            best = max(c.values())
            new[v] = min(k for k, n in c.items() if n == best)
        lab = new
    return lab


def test_pagerank_matches_direct_iteration(spark):
    v, e = frames(spark)
    got = {r.customer_id: r.pagerank for r in graph.pagerank(v, e).collect()}
    want = python_pagerank()
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)
    assert sum(got.values()) == pytest.approx(len(VERTICES), rel=1e-9)


def test_label_propagation_matches_direct_iteration(spark):
    v, e = frames(spark)
    got = {r.customer_id: r.community for r in graph.label_propagation(v, e).collect()}
    assert got == python_lpa()


def test_degrees_sum_to_edge_count(spark):
    refs = spark.createDataFrame([("a", "b", None), ("a", "b", None), ("b", "b", None), (None, "x", None)],
                                 "referrer_id string, referred_id string, referral_date date")
    cust = spark.createDataFrame([("a", None), ("z", None)], "customer_id string, signup_date date")
    vertices, edges = graph.referral_graph(cust, refs)
    deg = {r.customer_id: (r.out_degree, r.in_degree) for r in graph.vertex_degrees(vertices, edges).collect()}
    assert deg == {"a": (1, 0), "b": (1, 2), "z": (0, 0)}
