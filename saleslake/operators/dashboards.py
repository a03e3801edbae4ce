"""Datasets behind the dashboard visuals, the dashboard filters and calculated fields."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions import money
from saleslake.operators import relational

# Display labels of the revenue bands and order sizes, with their real bounds.
REVENUE_LABELS = {
    "low": "Low (< $50)",
    "medium": "Medium ($50-$199.99)",
    "high": "High ($200-$499.99)",
    "premium": "Premium ($500+)",
}
ORDER_SIZE_LABELS = {
    "single": "Single Item",
    "small": "Small (2-3)",
    "medium": "Medium (4-5)",
    "bulk": "Bulk (6+)",
}


def _label(col: str, mapping: dict[str, str]):
    expr = None
    for key, label in mapping.items():
        expr = F.when(F.col(col) == key, F.lit(label)) if expr is None else expr.when(F.col(col) == key, F.lit(label))
    return expr


def filter_period(tx: DataFrame, as_of: dt.date, period: str | None = None,
                  region: str | None = None) -> DataFrame:
    """Sales of the last 7 or 30 days ``(as_of - N, as_of]``, or of the previous calendar quarter.

    With ``period`` None every row passes; ``region`` must equal the stored value exactly.
    """
    d = F.col("transaction_date")
    cond = None
    if period in ("7d", "30d"):
        days = 7 if period == "7d" else 30
        cond = (d > F.date_sub(F.lit(as_of), days)) & (d <= F.lit(as_of))
    elif period == "quarter":
        this_q = F.trunc(F.lit(as_of), "quarter")
        cond = (d >= F.add_months(this_q, -3)) & (d < this_q)
    elif period is not None:
        raise ValueError(f"unknown period {period!r}; use '7d', '30d', 'quarter' or None")
    if region is not None:
        rc = F.col("region") == region
        cond = rc if cond is None else cond & rc
    return tx if cond is None else tx.filter(cond)


def add_display_labels(tx: DataFrame) -> DataFrame:
    """Revenue and order-size labels and the 'yyyy-MM' month of each sale."""
    return tx.withColumns({
        "revenue_label": _label("revenue_category", REVENUE_LABELS),
        "order_size_label": _label("order_size", ORDER_SIZE_LABELS),
        "year_month": F.date_format("transaction_date", "yyyy-MM"),
    })


def add_transaction_measures(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Margin after discount, in percent of the total, and days since the sale."""
    return tx.withColumns({
        "profit_margin": F.try_divide(F.col("total_amount") - F.col("discount_amount"),
                                      F.col("total_amount")) * 100,
        "days_since_transaction": F.datediff(F.lit(as_of), F.col("transaction_date")),
    })


def transaction_display_fields(tx: DataFrame, as_of: dt.date) -> DataFrame:
    out = add_transaction_measures(add_display_labels(tx), as_of)
    return out.select("transaction_id", "revenue_label", "order_size_label", "year_month",
                      "profit_margin", "days_since_transaction")


def customer_measures(tx: DataFrame) -> DataFrame:
    """Per customer: spend, purchases, average order value and New/Repeat."""
    agg = tx.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchase_count"),
                                        money.sum_cents("total_amount").alias("_cents"))
    return agg.select(
        "customer_id", money.dollars("_cents").alias("total_spent"), "purchase_count",
        money.dollars(money.half_up_div(F.col("_cents"), F.col("purchase_count"))).alias("avg_order_value"),
        F.when(F.col("purchase_count") > 1, "Repeat").otherwise("New").alias("customer_type"))


def executive_kpis(tx: DataFrame) -> DataFrame:
    """One row of headline figures: revenue, customers, orders, order value, basket size."""
    agg = tx.agg(money.sum_cents("total_amount").alias("_cents"),
                 F.count_distinct("customer_id").alias("unique_customers"),
                 F.count(F.lit(1)).alias("total_orders"),
                 F.sum("quantity").alias("_units"))
    n = F.col("total_orders")
    return agg.select(
        money.dollars("_cents").alias("total_revenue"), "unique_customers", "total_orders",
        money.dollars(money.half_up_div(F.col("_cents"), n)).alias("avg_order_value"),
        money.ratio2(F.col("_units"), n).alias("avg_basket_size"))


def revenue_by_region(tx: DataFrame) -> DataFrame:
    agg = tx.groupBy("region").agg(money.sum_cents("total_amount").alias("_cents"),
                                   F.count_distinct("customer_id").alias("unique_customers"),
                                   F.count(F.lit(1)).alias("transactions"))
    return (agg.select("region", money.dollars("_cents").alias("total_revenue"),
                       "unique_customers", "transactions")
               .orderBy(F.col("total_revenue").desc(), "region"))


def sales_trend(tx: DataFrame, grain: str = "day") -> DataFrame:
    """Revenue and orders per business day or calendar month; undated sales are left out."""
    dated = tx.filter(F.col("transaction_date").isNotNull())
    if grain == "day":
        agg = dated.groupBy("transaction_date")
        keys = ["transaction_date"]
    elif grain == "month":
        agg = dated.groupBy(F.trunc("transaction_date", "month").alias("month_start"))
        keys = ["month_start", F.date_format("month_start", "yyyy-MM").alias("month")]
    else:
        raise ValueError("grain must be 'day' or 'month'")
    out = agg.agg(money.sum_cents("total_amount").alias("_cents"), F.count(F.lit(1)).alias("orders"))
    return (out.select(*keys, money.dollars("_cents").alias("revenue"), "orders")
               .orderBy(keys[0]))


def top_products(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, ranked 1 to n (ties by product_id)."""
    agg = tx.groupBy("product_id").agg(money.sum_cents("total_amount").alias("_cents"),
                                       F.count(F.lit(1)).alias("times_sold"),
                                       F.sum("quantity").alias("total_units"))
    out = agg.select("product_id", money.dollars("_cents").alias("total_revenue"),
                     "times_sold", "total_units")
    ranked = relational.ranked_top_k(
        out, [F.col("total_revenue").desc(), F.col("product_id").asc_nulls_last()], n)
    return ranked.select("rank", "product_id", "total_revenue", "times_sold", "total_units")


def product_category_distribution(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Transactions, revenue and revenue share per product category.

    Sales are first aggregated per product, so the join with the catalogue sees one row per
    product; unknown products and NULL categories fall in the NULL category.
    """
    per_product = tx.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"),
                                               money.sum_cents("total_amount").alias("_cents"))
    catalogue = products.select("product_id", "category")
    joined = per_product.join(catalogue, "product_id", "left")
    agg = joined.groupBy("category").agg(F.sum("_n").alias("transactions"),
                                         F.sum("_cents").alias("_cents"))
    agg = relational.share_of_total(agg, "_cents", "revenue_share")
    return agg.select("category", "transactions", money.dollars("_cents").alias("total_revenue"),
                      "revenue_share")


def payment_mix(tx: DataFrame) -> DataFrame:
    agg = tx.groupBy("payment_method").agg(F.count(F.lit(1)).alias("transactions"),
                                           money.sum_cents("total_amount").alias("_cents"))
    agg = relational.share_of_total(agg, "transactions", "share_pct")
    return agg.select("payment_method", "transactions", "share_pct",
                      money.dollars("_cents").alias("revenue"))


def _bound_text(b: float) -> str:
    return str(int(b)) if float(b).is_integer() else str(b).replace(".", "_")


def discount_tier(bounds: Sequence[float] = (0, 5, 10)):
    """Tier of ``discount_percentage``: 'none' up to the first bound, 'up_to_<b>' up to each
    further bound, 'over_<last>' above."""
    p = F.col("discount_percentage")
    expr = F.when(p <= bounds[0], F.lit("none"))
    for b in bounds[1:]:
        expr = expr.when(p <= b, F.lit(f"up_to_{_bound_text(b)}"))
    return expr.when(p.isNotNull(), F.lit(f"over_{_bound_text(bounds[-1])}"))


def discount_tier_analysis(tx: DataFrame, bounds: Sequence[float] = (0, 5, 10)) -> DataFrame:
    agg = tx.groupBy(discount_tier(bounds).alias("discount_tier")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(money.cents("discount_amount")).alias("_disc"),
        F.sum(F.round(F.col("discount_percentage") * 100).cast("long")).alias("_pct"),
        money.sum_cents("total_amount").alias("_cents"))
    n = F.col("orders")
    return agg.select(
        "discount_tier", "orders",
        money.dollars(money.half_up_div(F.col("_disc"), n)).alias("avg_discount"),
        money.dollars(money.half_up_div(F.col("_pct"), n)).alias("avg_discount_pct"),
        money.dollars("_cents").alias("revenue"))


def sales_with_segments(tx: DataFrame, segments: DataFrame) -> DataFrame:
    """Every sale once, with its customer's segment (NULL when the customer has none).

    ``segments`` has one row per customer_id.
    """
    seg = segments.select("customer_id", "segment", "segment_label")
    return (tx.select("transaction_id", "customer_id", "total_amount", "transaction_date", "region")
              .join(seg, "customer_id", "left")
              .select("transaction_id", "customer_id", "total_amount", "transaction_date",
                      "region", "segment", "segment_label"))


def sales_by_segment(sales_segments: DataFrame) -> DataFrame:
    """Transactions, revenue and distinct customers per segment label (NULL: unsegmented)."""
    agg = sales_segments.groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("transactions"),
        money.sum_cents("total_amount").alias("_cents"),
        F.count_distinct("customer_id").alias("customers"))
    return agg.select("segment_label", "transactions", money.dollars("_cents").alias("revenue"),
                      "customers")


def revenue_by_customer_tier(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions, distinct customers, revenue and revenue share per customer tier.

    Sales are first reduced to one row per customer, then joined to the customer dimension
    (one row per id); unknown customers and versions without a tier fall in the NULL tier.
    """
    per_customer = tx.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"),
                                                 money.sum_cents("total_amount").alias("_cents"))
    tiers = customers.select("customer_id", "customer_tier")
    joined = per_customer.join(tiers, "customer_id", "left")
    agg = joined.groupBy("customer_tier").agg(F.sum("_n").alias("transactions"),
                                              F.count("customer_id").alias("customers"),
                                              F.sum("_cents").alias("_cents"))
    agg = relational.share_of_total(agg, "_cents", "revenue_share")
    return agg.select("customer_tier", F.col("transactions").cast("long"), F.col("customers").cast("long"),
                      money.dollars("_cents").alias("revenue"), "revenue_share")
