"""Jobs that look ahead: churn, next year's revenue, recommendations, and moves between segments."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import session
from saleslake.operators import clv, customers, history, outlook, recommendations, segmentation
from saleslake.plans import sales

log = logging.getLogger(__name__)

CHURN_AS_OF = dt.date(2025, 9, 30)
REVENUE_CUTOFF = dt.date(2024, 12, 31)
RECOMMEND_AS_OF = dt.date(2025, 9, 30)
MIGRATION_AS_OF, MIGRATION_SINCE = dt.date(2025, 12, 31), dt.date(2025, 9, 30)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _report(df: DataFrame, path: str, what: str) -> None:
    """Write a small table of figures and log it."""
    for row in _stored(df, path).collect():
        log.info("%s: %s", what, row.asDict())


def run_churn(tx: DataFrame, out: str, as_of: dt.date = CHURN_AS_OF) -> str:
    """Learn from past dates who stopped buying, and write every customer's chance to do so at ``as_of``.

    The model, its quality on customers it has not seen, and the scores go under ``out``."""
    days = _stored(history.customer_days(tx.where(F.col("transaction_date") <= F.lit(as_of))), f"{out}/customer_days")
    examples = _stored(outlook.churn_examples(days, as_of), f"{out}/examples")
    model = outlook.train_churn_model(examples)
    if model is not None:
        clv.save_model(model, f"{out}/model")
        _report(outlook.chance_quality(outlook.churn_scores(model, examples), "churn_probability", "churned"), f"{out}/quality", "churn model")
    scores = outlook.churn_scores(model, history.snapshot(days, as_of))
    _stored(scores.select("customer_id", "total_spent", F.col("purchase_count").cast("long"), F.col("days_since_purchase").cast("int"),
                          "churn_probability"), f"{out}/scores")
    return f"{out}/scores"


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(run_churn(sales.enriched(spark, data_dir), session.scratch_dir(spark, "churn")))


def run_next_year_revenue(tx: DataFrame, out: str, cutoff: dt.date = REVENUE_CUTOFF) -> str:
    """Forecast each customer's revenue of the twelve months after ``cutoff`` and write it beside the real one.

    The model learns from the training customers only; their revenue counts up to its 95th percentile."""
    examples = _stored(outlook.year_examples(_stored(history.customer_days(tx), f"{out}/customer_days"), cutoff), f"{out}/revenue")
    capped = _stored(examples.withColumn("capped_revenue", F.least("actual_revenue", outlook.revenue_cap(examples))), f"{out}/examples")
    model = outlook.RevenueModel.fit(capped)
    if model is None:
        scored = capped.withColumn("predicted_revenue", F.lit(0.0))
    else:
        model.save(f"{out}/model")
        scored = model.predict(capped)
    scored = _stored(scored.select("customer_id", "split", "actual_revenue", "predicted_revenue", "capped_revenue"), f"{out}/forecasts")
    _report(clv.regression_metrics(scored, "capped_revenue", "predicted_revenue"), f"{out}/quality", "revenue model")
    return f"{out}/forecasts"


def next_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(run_next_year_revenue(sales.enriched(spark, data_dir), session.scratch_dir(spark, "next-year"))).drop("capped_revenue")


def run_recommendations(tx: DataFrame, out: str, as_of: dt.date = RECOMMEND_AS_OF) -> str:
    """Write the five products that each customer is most likely to buy next, and how often later sales prove it right."""
    dated = _stored(tx.where("transaction_date is not null").select("customer_id", "product_id", "transaction_date"), f"{out}/sales")
    known = F.col("transaction_date") <= F.lit(as_of)
    bought = _stored(recommendations.purchase_strengths(dated.where(known)), f"{out}/purchases")
    who = recommendations.numbered(bought.select("customer_id"), "customer", f"{out}/customers")
    what = recommendations.numbered(bought.select("product_id"), "product", f"{out}/products")
    strengths = _stored(bought.join(who, "customer_id").join(what, "product_id").select("customer", "product", "strength"), f"{out}/strengths")
    path = f"{out}/recommendations"
    if strengths.isEmpty():
        _stored(bought.select("customer_id", F.lit(1).alias("rank"), "product_id", F.col("strength").alias("score")), path)
        return path
    best = recommendations.best_products(recommendations.train_preferences(strengths), strengths)
    found = _stored(best.join(who, "customer").join(what, "product").select("customer_id", "rank", "product_id", "score"), path)
    _report(recommendations.hit_rate(found, bought, dated.where(~known)), f"{out}/quality", "recommendations")
    return path


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(run_recommendations(sales.enriched(spark, data_dir), session.scratch_dir(spark, "recommendations")))


def run_segment_migration(tx: DataFrame, out: str, as_of: dt.date = MIGRATION_AS_OF, since: dt.date = MIGRATION_SINCE) -> str:
    """Segment customers at ``as_of``, place them at ``since`` by the same yardstick, and write who moved where."""
    features = {at: _stored(customers.rfm_features(tx.where(F.col("transaction_date") <= F.lit(at)), at), f"{out}/features-{name}")
                for name, at in {"since": since, "as-of": as_of}.items()}
    placed = None
    if not features[as_of].isEmpty():
        yardstick = segmentation.Yardstick.fit(features[as_of])
        yardstick.save(f"{out}/model")
        now, then = (yardstick.place(features[at]).select("customer_id", F.col("segment_label").alias(name)) for at, name in ((as_of, "to_label"), (since, "from_label")))
        placed = now.join(then, "customer_id", "left")
    else:
        placed = features[as_of].select("customer_id", F.lit("").alias("to_label"), F.lit("").alias("from_label"))
    moves = segmentation.migration(_stored(placed, f"{out}/customers"))
    _stored(moves, f"{out}/migration")
    return f"{out}/migration"


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(run_segment_migration(sales.enriched(spark, data_dir), session.scratch_dir(spark, "migration")))
