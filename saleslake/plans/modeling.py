"""Segmentation, profiling and lifetime-value jobs over the lake folder."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import session
from saleslake.operators import clv, customers, profiling, segmentation
from saleslake.plans import DEFAULT_AS_OF, sales
from saleslake.plans.customers import latest_customers
from saleslake.sources import lake, writers

log = logging.getLogger(__name__)

# Quantiles reported by the approximate spend summary.
SPEND_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Recommendation thresholds on predicted twelve-month value (VIP, Premium, Growth).
DEFAULT_THRESHOLDS = (500, 300, 150)
SEGMENT_COLUMNS = ["customer_id", "segment", "segment_label", "total_spent", "purchase_count",
                   "days_since_purchase", "primary_region", "preferred_payment"]


def rfm(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return customers.rfm_features(sales.enriched(spark, data_dir), as_of)


def scaled_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.scale_features(rfm(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.rfm_scores(rfm(spark, data_dir)).select(
        "customer_id", "avg_order_value", "recency_score", "frequency_score", "monetary_score",
        "engagement_score")


def clv_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_target(rfm(spark, data_dir)).select(
        "customer_id", "days_active", "clv_uncapped", "clv_cap", "clv_12_months")


def clv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target is stored first: its range and its counts are separate passes."""
    path = session.scratch_dir(spark, "clv-target")
    clv_target(spark, data_dir).select("clv_12_months").write.parquet(path)
    return profiling.histogram(spark.read.parquet(path), "clv_12_months", bins=10)


def clv_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.train_test_split(clv_target(spark, data_dir)).select("customer_id", "bucket", "split")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(lake.read_table(spark, data_dir, "purchases"))


def customer_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(rfm(spark, data_dir), segmentation.SEGMENT_FEATURES)


def customer_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = rfm(spark, data_dir).filter(F.col("days_since_purchase").isNotNull())
    return profiling.correlation_matrix(rows, segmentation.SEGMENT_FEATURES)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_quantiles(rfm(spark, data_dir), "total_spent", SPEND_QUANTILES)


# ---- segmentation job -------------------------------------------------------------------------

def run_segmentation(spark: SparkSession, tx: DataFrame, out_root: str, as_of: dt.date = DEFAULT_AS_OF,
                     k: int = 4, seed: int = 42, max_iter: int = 20) -> str:
    """Features from the enriched table, scaler + K-Means, labels; written by segment.

    The customer features are written first and read back, so the iterative fit reads a
    stored table instead of recomputing the sales lineage on every pass.
    """
    feats_path = f"{out_root}/customer_features"
    customers.rfm_features(tx, as_of).write.mode("overwrite").parquet(feats_path)
    feats = spark.read.parquet(feats_path)
    segmented, _ = segmentation.segment_customers(feats, k=k, seed=seed, max_iter=max_iter)
    seg_path = f"{out_root}/customer_segments"
    segmented.write.mode("overwrite").partitionBy("segment").parquet(seg_path)
    stored = spark.read.parquet(seg_path)
    sil = segmentation.silhouette(stored).first()
    log.info("segmentation silhouette: %s", sil.asDict() if sil else None)
    for row in segmentation.segment_stats(stored).collect():
        log.info("segment %s", row.asDict())
    return seg_path


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_segmentation(spark, sales.enriched(spark, data_dir), session.scratch_dir(spark, "segments"))
    return spark.read.parquet(path).select(*[F.col(c).cast("int") if c == "segment" else F.col(c)
                                             for c in SEGMENT_COLUMNS])


def segment_customers_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = customers.customer_profile(sales.enriched(spark, data_dir),
                                         latest_customers(spark, data_dir), DEFAULT_AS_OF)
    out = session.scratch_dir(spark, "segments-basic")
    feats = f"{out}/profile"
    profile.write.mode("overwrite").parquet(feats)
    clustered = segmentation.segment_customers_basic(spark.read.parquet(feats))
    path = f"{out}/segments"
    clustered.write.mode("overwrite").partitionBy("prediction").parquet(path)
    return spark.read.parquet(path).select("customer_id", "total_spent", "num_purchases",
                                           "days_since_purchase", F.col("prediction").cast("int"))


# ---- lifetime-value job -----------------------------------------------------------------------

def run_clv_job(spark: SparkSession, tx: DataFrame, out_root: str, as_of: dt.date = DEFAULT_AS_OF,
                thresholds=DEFAULT_THRESHOLDS) -> dict:
    """Segments, features and target, split, forest, metrics, predictions; model and CSV saved."""
    seg_path = run_segmentation(spark, tx, out_root, as_of)
    segments = spark.read.parquet(seg_path)
    feats = spark.read.parquet(f"{out_root}/customer_features")
    table = clv.clv_feature_table(feats, segments)
    target = clv.clv_target(feats).select("customer_id", "clv_12_months")
    data = clv.train_test_split(table.join(target, "customer_id"))
    data_path = f"{out_root}/clv_training_table"
    data.sortWithinPartitions(*clv.SIMILAR_ORDER).write.mode("overwrite").parquet(data_path)
    data = spark.read.parquet(data_path)
    model = clv.train_clv_model(data.filter(F.col("split") == "train"), order=clv.SIMILAR_ORDER)
    model_path = clv.save_model(model, f"{out_root}/clv_model")
    # Every customer passes 100 trees once; metrics and recommendations read the stored scores.
    scored_path = f"{out_root}/clv_scored"
    clv.predict_clv(model, data).select("customer_id", "split", "segment_label", "total_spent", "purchase_count", "clv_12_months",
                                        "predicted_clv").write.mode("overwrite").parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    metrics = clv.regression_metrics(scored)
    for row in metrics.collect():
        log.info("clv metrics %s", row.asDict())
    pred = clv.recommend(scored, thresholds).select(
        "customer_id", "segment_label", "total_spent", "purchase_count", "predicted_clv", "recommendation")
    pred_path = f"{out_root}/clv_predictions"
    pred.write.mode("overwrite").parquet(pred_path)
    writers.export_csv(spark.read.parquet(pred_path), f"{out_root}/clv_predictions_csv")
    return {"model": model_path, "data": data_path, "predictions": pred_path, "segments": seg_path}


def clv_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_clv_job(spark, sales.enriched(spark, data_dir), session.scratch_dir(spark, "clv"))
    return spark.read.parquet(out["predictions"])


def clv_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_clv_job(spark, sales.enriched(spark, data_dir), session.scratch_dir(spark, "clv"))
    model = clv.load_model(out["model"])
    return clv.regression_metrics(clv.predict_clv(model, spark.read.parquet(out["data"]))) \
        .orderBy(F.col("split").desc())


def clv_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_clv_job(spark, sales.enriched(spark, data_dir), session.scratch_dir(spark, "clv"))
    return clv.feature_importance(spark, clv.load_model(out["model"]))


def score_customers_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved forest and score every customer of the feature table."""
    out = run_clv_job(spark, sales.enriched(spark, data_dir), session.scratch_dir(spark, "clv"))
    model = clv.load_model(out["model"])
    return clv.predict_clv(model, spark.read.parquet(out["data"])).select("customer_id", "predicted_clv")
