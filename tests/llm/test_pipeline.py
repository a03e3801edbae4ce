import os

from corpus_pipeline import STAGES, run


def test_all_stages_over_a_small_corpus(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    packed = run(spark, sf_small)
    assert packed.selectExpr("max(offset + length) <= 1024").first()[0]
