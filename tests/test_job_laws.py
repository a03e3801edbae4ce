"""Jobs without an exact SQL statement, checked by their laws on the small lake tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslake.operators import clv, segmentation
from saleslake.plans import graph_jobs, lake_jobs, modeling, sales, stream_jobs
from saleslake.session import scratch_dir


def test_segmentation_laws(spark, sf_small):
    seg = modeling.customer_segmentation(spark, sf_small)
    rows = seg.collect()
    rfm = modeling.rfm(spark, sf_small).filter(F.col("days_since_purchase").isNotNull())
    assert len(rows) == rfm.count() == len({r.customer_id for r in rows})
    labels = {r.segment: r.segment_label for r in rows}
    assert labels == {s: segmentation.SEGMENT_LABELS.get(s, segmentation.DEFAULT_LABEL) for s in labels}
    assert sorted(labels) == [0, 1, 2, 3]
    means = {s: np.mean([r.total_spent for r in rows if r.segment == s]) for s in labels}
    assert means[0] == max(means.values()) and means[1] == min(means.values()) and means[2] <= means[3]
    # At least 99% of customers lie nearest to their own segment's feature mean.
    z = segmentation.scale_features(modeling.rfm(spark, sf_small)).collect()
    seg_of = {r.customer_id: r.segment for r in rows}
    pts = {r.customer_id: np.array([r[c] for c in segmentation.Z_COLUMNS]) for r in z}
    centres = {s: np.mean([pts[c] for c in pts if seg_of[c] == s], axis=0) for s in labels}
    nearest = sum(min(centres, key=lambda s: np.sum((p - centres[s]) ** 2)) == seg_of[c] for c, p in pts.items())
    assert nearest >= 0.99 * len(pts)
    again = {r.customer_id: r.segment for r in modeling.customer_segmentation(spark, sf_small).collect()}
    assert again == seg_of


def test_lifetime_value_job_laws(spark, sf_small):
    out = modeling.run_clv_job(spark, sales.enriched(spark, sf_small), scratch_dir(spark, "clv-test"))
    data = spark.read.parquet(out["data"])
    pred = spark.read.parquet(out["predictions"]).collect()
    assert len(pred) == data.count() == len({r.customer_id for r in pred})
    train = data.filter(F.col("split") == "train").agg(F.min("clv_12_months"), F.max("clv_12_months")).first()
    assert all(train[0] - 1e-9 <= r.predicted_clv <= train[1] + 1e-9 for r in pred)
    for r in pred:
        p = r.predicted_clv
        want = ("VIP Treatment" if p > 500 else "Premium Care" if p > 300 else "Growth Potential" if p > 150
                else "Retention Focus" if r.segment_label == "At-Risk" else "Standard Care")
        assert r.recommendation == want
    model = clv.load_model(out["model"])
    scored = clv.predict_clv(model, data)
    metrics = {r.split: r for r in clv.regression_metrics(scored).collect()}
    assert set(metrics) == {"train", "test"} and metrics["test"].r2 > 0
    assert all(0 <= m.mae <= m.rmse and m.r2 <= 1 for m in metrics.values())
    first = {r.customer_id: r.predicted_clv for r in pred}
    again = {r.customer_id: r.predicted_clv for r in scored.select("customer_id", "predicted_clv").collect()}
    assert all(again[k] == pytest.approx(first[k], rel=1e-9) for k in first)
    imp = clv.feature_importance(spark, model).collect()
    assert [r.rank for r in imp] == list(range(1, 11))
    assert all(a.importance >= b.importance for a, b in zip(imp, imp[1:]))
    total = sum(model.stages[-1].featureImportances.toArray())
    assert total == pytest.approx(1.0)


def test_incremental_ingestion_equals_batch_conversion(spark, sf_small):
    cols = stream_jobs.INGESTED_COLUMNS
    inc = sorted(map(tuple, stream_jobs.ingest_new_files(spark, sf_small).select(*cols).collect()), key=str)
    batch = sorted(map(tuple, lake_jobs.convert_landed_files(spark, sf_small).select(*cols).collect()), key=str)
    assert inc == batch and len(inc) > 0


def test_approximate_quantiles_within_rank_error(spark, sf_small):
    spend = sorted(r.total_spent for r in modeling.rfm(spark, sf_small).collect())
    n = len(spend)
    for r in modeling.approx_spend_quantiles(spark, sf_small).collect():
        target = int(np.ceil(r.quantile * n))
        ranks = [i + 1 for i, v in enumerate(spend) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_pagerank_sums_to_vertex_count(spark, sf_small):
    ranks = [r.pagerank for r in graph_jobs.referral_pagerank(spark, sf_small).collect()]
    assert all(x > 0 for x in ranks) and sum(ranks) == pytest.approx(len(ranks), rel=1e-6)


def test_numeric_summary_matches_numpy(spark, sf_small):
    rfm = modeling.rfm(spark, sf_small).collect()
    got = {r.feature: r for r in modeling.customer_numeric_summary(spark, sf_small).collect()}
    for f in segmentation.SEGMENT_FEATURES:
        vals = np.array([r[f] for r in rfm if r[f] is not None], dtype=float)
        g = got[f]
        assert g["count"] == len(vals)
        assert g.mean == pytest.approx(vals.mean()) and g.std == pytest.approx(vals.std(ddof=1))
        assert (g.p25, g.p50, g.p75) == pytest.approx(tuple(np.quantile(vals, [0.25, 0.5, 0.75])))
        assert (g.min, g.max) == (vals.min(), vals.max())
