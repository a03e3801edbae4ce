"""The insults below are harmless inventions for the test."""

import random

import pytest
from pyspark.sql import functions as F

from saleslake.llm import toxicity

from .corpus import documents, words


def labelled(spark, n=400):
    random_, rows = random.Random(0), []
    for i in range(n):
        text = words(1000 + i, 60)
        if i % 4 == 0:
            for _ in range(3):
                text[random_.randrange(60)] = random_.choice(["blorgface", "quizznit", "wugbrain"])
        rows.append((i, " ".join(text)))
    return documents(spark, rows), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(n)], "doc_id long, toxic int")


def test_held_out_documents_are_recognised(spark):
    docs, labels = labelled(spark)
    scores = toxicity.score(docs, *toxicity.fit(docs, labels)).join(labels, "doc_id").where(toxicity.held_out())
    right = scores.select(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_rejected_documents_go_and_columns_stay(spark):
    docs, labels = labelled(spark)
    odd = documents(spark, [(1000, None), (1001, ""), (None, "fine words"), (1002, "you blorgface, you wugbrain quizznit")])
    kept = toxicity.drop_toxic(docs.union(odd), labels)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and {1000, 1001, None, 3} <= ids and not {0, 1002} & ids


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0), (None, 1), (3, None)], [(1, 1), (1, 0)]])
def test_without_two_classes_the_score_is_their_share(spark, labels):
    docs = documents(spark, [(1, "a b c"), (2, None), (3, "d")])
    weights, intercept = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert not weights.any()
    assert toxicity.score(docs, weights, intercept).where("score between 0 and 1").count() == 3
