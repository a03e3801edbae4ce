"""The quality classifier on made-up texts, and its parts against plain computations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslake.llm import quality
from saleslake.llm.hashing import mix

from .corpus import documents, texts, words


def labelled(spark, n=600):
    """Every fourth text is bad in one of two ways."""
    random_, rows = random.Random(0), []
    for i in range(n):
        text = " ".join(words(2000 + i, 50))
        if i % 4 == 0:
            text = text.upper() if i % 8 else text.replace(" ", random_.choice(["## ", " | "]))
        rows.append((i, text))
    return documents(spark, rows), spark.createDataFrame([(i, int(i % 4 > 0), None) for i in range(n // 2)], "doc_id long, quality int, score double")


def test_texts_without_known_labels_are_recognised(spark):
    docs, labels = labelled(spark)
    scores = quality.score(docs, quality.fit(docs, labels))
    right = scores.select(F.avg(((F.col("score") >= quality.GOOD) == (F.col("doc_id") % 4 > 0)).cast("int"))).first()[0]
    assert right > 0.97


def test_held_out_labels_have_no_influence(spark):
    docs, labels = labelled(spark, 200)
    turned = labels.withColumn("quality", F.when(quality.held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    assert np.allclose(quality.fit(docs, labels), quality.fit(docs, turned))


def test_features_are_shares_of_kinds_and_their_runs():
    rows = [(t or "").encode() for _, t in texts()] + [b"a", b"ab", b"A1 !"]
    found = quality.features(np.frombuffer(b"".join(rows), np.uint8), np.cumsum([0, *map(len, rows)]))
    for row, text in zip(found, rows):
        kinds, expected = [int(quality.KINDS[b]) for b in text], np.zeros(quality.SIZE)
        for kind, n in Counter(kinds).items():
            expected[kind] = n / len(text)
        for run in zip(kinds, kinds[1:], kinds[2:]):
            code = np.uint64((run[0] * quality.N_KINDS + run[1]) * quality.N_KINDS + run[2])
            expected[quality.N_KINDS + int(mix(np.array([code]))[0] % np.uint64(quality.RUNS))] += 1 / len(text)
        expected[-1] = 1
        assert np.allclose(row**2, expected)


def test_the_fit_has_the_least_risk_and_none_below_zero():
    random_ = np.random.default_rng(0)
    good, bad = (random_.normal(m, 1, (4000, quality.SIZE)) for m in (0.3, -0.3))
    everything = np.concatenate([good[:3000], bad[:1000]])
    for x in (good, everything):
        x[:, -1] = 1
    products = [x.T @ x / len(x) for x in (everything, good)]

    def risk(w):
        f = [x @ w for x in (everything, good)]
        return 0.75 * np.mean((1 - f[1]) ** 2 / 4) + max(0, np.mean((1 + f[0]) ** 2 / 4) - 0.75 * np.mean((1 + f[1]) ** 2 / 4))

    best = quality.minimum(*products, 0.75)
    assert all(risk(best) < risk(best + random_.normal(0, 0.02, quality.SIZE)) for _ in range(50))


@pytest.mark.parametrize("labels,score", [([], 0), ([(1, 0), (3, 0), (None, 1), (5, None)], 0), ([(1, 1), (1, 0)], 1)])
def test_without_two_classes_all_scores_are_alike(spark, labels, score):
    docs = documents(spark, [*texts(), (1, "a b c")])
    found = quality.score(docs, quality.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int")))
    assert [r.score for r in found.collect()] == [score] * (len(texts()) + 1)
    assert quality.score(docs.where("false"), quality.fit(docs.where("false"), spark.createDataFrame(labels, "doc_id long, quality int"))).count() == 0
