import numpy as np
import pytest

from saleslake.llm import nearest


def table(spark, rows):
    return spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, vector array<float>, list string")


def clusters(n, size=16):
    random = np.random.default_rng(0)
    centers = random.normal(size=(12, size))
    return (centers[np.arange(n) % 12] + 0.5 * random.normal(size=(n, size))).astype(np.float32)


def test_recall_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PART_VECTORS", 60)
    monkeypatch.setattr(nearest, "PART_QUERIES", 7)
    vectors = clusters(3000)
    own = table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)])
    found = nearest.nearest(own, own.where("vec_id % 50 = 0")).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, rows in found.groupby("query_id"):
        score = unit @ unit[query]
        score[query] = -2
        hits += len(set(np.argsort(-score)[:5]) & set(rows.vec_id))
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(rows.score, score[rows.vec_id], atol=1e-14)
    assert found.query_id.nunique() == 60 and hits >= 0.9 * 300


def test_ties_and_vectors_without_a_direction(spark):
    rows = [(0, [1.0, 0.0]), (9, [2.0, 0.0]), (4, [1.0, 0.0]), (7, [0.0, 1.0]), (1, None), (2, [0.0, 0.0]), (3, [None, 1.0]),
            (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (None, [1.0, 0.0]), (8, []), (10, [1.0])]
    own = table(spark, rows)
    found = nearest.nearest(own, own.where("vec_id = 0 or vec_id = 1")).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [(0, 1, 4, 1.0), (0, 2, 9, 1.0), (0, 3, 7, 0.0)]


@pytest.mark.parametrize("rows", [[], [(50, [1.0, 2.0])]])
def test_nothing_to_find(spark, rows):
    assert nearest.nearest(table(spark, rows), table(spark, rows)).count() == 0
