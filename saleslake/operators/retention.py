"""How customers come back: cohorts by month of first purchase, and monthly conversion of visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions import money


def _month(date: str):
    return F.trunc(F.col(date).cast("date"), "month")


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Per cohort and month with purchases: active customers, revenue and share of the cohort.

    Sales are first reduced to one row per customer and month, so a busy account is one row.
    Sales without a transaction date are left out.
    """
    monthly = tx.where("transaction_date is not null").groupBy("customer_id", _month("transaction_date").alias("month")).agg(
        money.sum_cents("total_amount").alias("_cents"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_cents").alias("_cents"))
    # Every customer buys in the cohort's own month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        "active_customers", money.dollars("_cents").alias("revenue"),
        money.pct2("active_customers", F.col("cohort_size")).alias("retention_pct"))


STAGES = {"product_viewers": "product", "cart_users": "cart", "checkout_users": "checkout"}


def monthly_conversion(events: DataFrame, tx: DataFrame) -> DataFrame:
    """Per month: visitors, how many of them reached each page, and how many bought.

    ``events`` are parsed clicks (user_id, page, ts). Both inputs are reduced to one row per person
    and month before they meet.
    """
    visits = events.where("user_id is not null and ts is not null").groupBy(_month("ts").alias("month"), "user_id").agg(
        *(F.max((F.col("page") == page).cast("int")).alias(name) for name, page in STAGES.items()))
    buyers = tx.where("transaction_date is not null").select(
        _month("transaction_date").alias("month"), F.col("customer_id").alias("user_id"), F.lit(1).alias("buyers")).distinct()
    counted = [F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in (*STAGES, "buyers")]
    return visits.join(buyers, ["month", "user_id"], "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("visitors"), *counted).withColumn("conversion_pct", money.pct2("buyers", F.col("visitors")))
