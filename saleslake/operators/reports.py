"""The daily summary and the standard reports over enriched transactions.

All money sums are exact to the cent and averages are half-up rounded on integer cents (see
:mod:`saleslake.functions.money`). Each report is one aggregation with partial (map-side)
aggregation; shares of a total are taken over the aggregated rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions import dates, money
from saleslake.operators import enrich, relational

PAYMENT_METHODS = ["credit_card", "paypal", "debit_card"]


def filter_partition(tx: DataFrame, year: str, month: str | None = None,
                     day: str | None = None) -> DataFrame:
    """Rows of one ingestion partition; on a partitioned table this prunes to those folders."""
    cond = F.col("year") == year
    if month is not None:
        cond = cond & (F.col("month") == month)
    if day is not None:
        cond = cond & (F.col("day") == day)
    return tx.filter(cond)


def daily_summary(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Per ingestion day and region: counts, revenue, units, distinct customers and products."""
    c = money.cents("total_amount")
    agg = tx.groupBy("year", "month", "day", "region").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(c).alias("_cents"),
        F.min("total_amount").alias("min_transaction"),
        F.max("total_amount").alias("max_transaction"),
        F.sum("quantity").alias("total_units_sold"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
        F.count_if(F.col("is_weekend")).alias("weekend_transactions"),
        *[F.count_if(F.col("payment_method") == m).alias(f"{m}_count") for m in PAYMENT_METHODS],
    )
    revenue = money.dollars("_cents")
    return agg.select(
        "year", "month", "day", "region", "total_transactions",
        revenue.alias("total_revenue"),
        (revenue / F.col("total_transactions")).alias("avg_transaction_value"),
        "min_transaction", "max_transaction", "total_units_sold", "unique_customers",
        "unique_products", "weekend_transactions",
        *[f"{m}_count" for m in PAYMENT_METHODS],
        F.lit(as_of).cast("date").alias("processing_date"),
    )


def _money_stats(count_alias: str, sum_alias: str, avg_alias: str):
    return [F.count(F.lit(1)).alias(count_alias), money.sum_cents("total_amount").alias("_cents")], \
        [F.col(count_alias), money.dollars("_cents").alias(sum_alias),
         money.dollars(money.half_up_div(F.col("_cents"), F.col(count_alias))).alias(avg_alias)]


def revenue_by_region_payment(tx: DataFrame) -> DataFrame:
    """Per region and payment method: count, revenue, average and range; revenue descending."""
    aggs, outs = _money_stats("transaction_count", "total_revenue", "avg_transaction_value")
    return (tx.groupBy("region", "payment_method")
              .agg(*aggs, F.min("total_amount").alias("min_transaction"),
                   F.max("total_amount").alias("max_transaction"))
              .select("region", "payment_method", *outs, "min_transaction", "max_transaction")
              .orderBy(F.col("total_revenue").desc(), "region", "payment_method"))


def weekend_vs_weekday(tx: DataFrame) -> DataFrame:
    """Weekend against weekday sales; Weekday first."""
    aggs, outs = _money_stats("transactions", "revenue", "avg_value")
    return (tx.groupBy("is_weekend").agg(*aggs)
              .orderBy("is_weekend")
              .select(F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday").alias("day_type"),
                      *outs))


def revenue_category_distribution(tx: DataFrame) -> DataFrame:
    """Per revenue band: count, revenue, average and share of all revenue; revenue descending."""
    aggs, outs = _money_stats("transaction_count", "total_revenue", "avg_transaction")
    agg = tx.groupBy("revenue_category").agg(*aggs)
    agg = relational.share_of_total(agg, "_cents", "revenue_percentage")
    return (agg.select("revenue_category", *outs, "revenue_percentage")
               .orderBy(F.col("total_revenue").desc(), "revenue_category"))


def order_size_analysis(tx: DataFrame) -> DataFrame:
    """Per order-size band, in business order: orders, units, revenue and averages."""
    agg = tx.groupBy("order_size").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").alias("total_units_sold"),
        money.sum_cents("total_amount").alias("_cents"))
    out = agg.select(
        "order_size", "order_count", "total_units_sold",
        money.dollars("_cents").alias("total_revenue"),
        money.ratio2(F.col("total_units_sold"), F.col("order_count")).alias("avg_quantity_per_order"),
        money.dollars(money.half_up_div(F.col("_cents"), F.col("order_count"))).alias("avg_revenue_per_order"))
    return relational.sort_by_ordinal(out, "order_size", enrich.ORDER_SIZE_ORDER)


def discount_analysis(tx: DataFrame) -> DataFrame:
    """One row: how many sales were discounted and the mean and total discount."""
    disc_cents = money.cents("discount_amount")
    pct_hundredths = F.round(F.col("discount_percentage") * 100).cast("long")
    agg = tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("discount_amount") > 0).alias("discounted_transactions"),
        F.sum(disc_cents).alias("_disc"),
        F.sum(pct_hundredths).alias("_pct"),
    )
    n = F.col("total_transactions")
    return agg.select(
        "total_transactions", "discounted_transactions",
        money.pct2(F.col("discounted_transactions"), n).alias("discount_rate_pct"),
        money.dollars(money.half_up_div(F.col("_disc"), n)).alias("avg_discount"),
        money.dollars(money.half_up_div(F.col("_pct"), n)).alias("avg_discount_pct"),
        money.dollars("_disc").alias("total_discounts_given"),
    )


def top_customers(tx: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers with the highest spend (ties by customer_id).

    ``last_purchase_day`` is the alphabetically greatest weekday name among the customer's
    sales; ``latest_purchase_day`` the weekday of the latest sale. Weekday names are aggregated
    as small integers so the aggregation stays hash-based.
    """
    aggs, outs = _money_stats("purchase_count", "total_spent", "avg_order_value")
    agg = tx.groupBy("customer_id").agg(
        *aggs,
        F.sum("quantity").alias("total_items_purchased"),
        F.max(dates.weekday_alpha_rank("day_of_week")).alias("_day_rank"),
        F.max("transaction_date").alias("_latest"))
    out = agg.select(
        "customer_id", *outs, "total_items_purchased",
        dates.weekday_from_rank("_day_rank").alias("last_purchase_day"),
        dates.day_name(F.col("_latest")).alias("latest_purchase_day"))
    return relational.top_k(out, [F.col("total_spent").desc(), F.col("customer_id").asc_nulls_last()], n)


def product_performance(tx: DataFrame) -> DataFrame:
    """Per product: sales, units, revenue, plain mean unit price and mean sale; revenue descending."""
    aggs, outs = _money_stats("times_sold", "total_revenue", "avg_transaction_value")
    agg = tx.groupBy("product_id").agg(
        *aggs, F.sum("quantity").alias("total_units"),
        F.sum(money.cents("unit_price")).alias("_price_cents"))
    return (agg.select("product_id", outs[0], "total_units", outs[1],
                       money.dollars(money.half_up_div(F.col("_price_cents"), F.col("times_sold"))).alias("avg_unit_price"),
                       outs[2])
               .orderBy(F.col("total_revenue").desc(), "product_id"))


def amount_validation_summary(tx: DataFrame) -> DataFrame:
    """Count and share of sales per amount_validation value."""
    agg = tx.groupBy("amount_validation").agg(F.count(F.lit(1)).alias("transaction_count"))
    return relational.share_of_total(agg, "transaction_count", "percentage")


def day_of_week_pattern(tx: DataFrame) -> DataFrame:
    """Per weekday name: transactions, revenue, average and units; revenue descending."""
    aggs, outs = _money_stats("transactions", "revenue", "avg_transaction_value")
    return (tx.groupBy("day_of_week").agg(*aggs, F.sum("quantity").alias("total_units_sold"))
              .select("day_of_week", *outs, "total_units_sold")
              .orderBy(F.col("revenue").desc(), "day_of_week"))


def payment_preference_by_region(tx: DataFrame) -> DataFrame:
    """Usage of each payment method within each region and its share of the region's sales."""
    agg = tx.groupBy("region", "payment_method").agg(F.count(F.lit(1)).alias("usage_count"))
    out = relational.share_of_total(agg, "usage_count", "pct_in_region", by=["region"])
    return out.orderBy(F.col("region").asc_nulls_last(), F.col("usage_count").desc(), "payment_method")
