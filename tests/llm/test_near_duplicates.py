import re
from collections import Counter

import numpy as np

from saleslake.llm import near_duplicates
from saleslake.llm.tables import components

from .corpus import documents, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i: i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def expected(rows):
    """Groups from comparing every two texts."""
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((rows[i][0] for i, h in enumerate(group) if h == g and rows[i][0] is not None), default=None) for g in group}
    return Counter((rows[i][0], len(sets[i]), ids[g] if sets[i] else rows[i][0]) for i, g in enumerate(group))


def test_groups_equal_those_of_all_pairs(spark):
    found = near_duplicates.near_duplicates(documents(spark)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected(texts())
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_parts_of_a_large_cluster_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 150)
    found = near_duplicates.near_duplicates(documents(spark)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected(texts())


def test_one_row_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[3] == ids[50] == ids[11] == ids[30] == ids[None] == 1
    assert not {5, 9, 51, 34} & set(ids)


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0
    assert near_duplicates.keep_one_of_each(documents(spark, [])).count() == 0


def test_signature_agreement_estimates_similarity():
    random = np.random.default_rng(0)
    values = random.integers(0, 2**64, 1100, dtype=np.uint64)
    a, b = near_duplicates.signatures(np.concatenate([values[:1000], values[100:]]), np.array([0, 1000, 2000]))
    assert abs((a == b).mean() - 900 / 1100) < 0.08


def test_links_through_a_chain_are_found():
    """Neighbours are alike, the ends are not; all are one group."""
    sets = [np.arange(k * 4, k * 4 + 40, dtype=np.uint64) for k in range(8)] + [np.arange(1000, 1010, dtype=np.uint64)]
    label = near_duplicates.linked(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    assert label.tolist() == [0] * 8 + [8]


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 150)}}
