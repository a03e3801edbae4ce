"""Customer dimension and per-customer features.

Every per-customer feature is one hash aggregation keyed by ``customer_id``; partial aggregation
before the shuffle absorbs very busy accounts (the guest checkout account alone can hold a
tenth of all sales). Joins with the customer table happen after aggregation, so they see one
row per customer instead of one per sale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions import money

CUSTOMER_COLUMNS = ["customer_id", "name", "email", "country", "signup_date", "customer_tier",
                    "created_at", "ingested_at"]

# Order that picks the current version of a customer: latest ingested_at, then the greatest
# attribute values (NULL lowest); the last two only make the pick total.
VERSION_ORDER = ["ingested_at", "customer_tier", "email", "name", "country", "signup_date",
                 "created_at"]


def current_customers(versions: DataFrame) -> DataFrame:
    """One row per customer_id: its latest version, carried unchanged."""
    w = Window.partitionBy("customer_id").orderBy(*[F.col(c).desc_nulls_last() for c in VERSION_ORDER])
    return (versions.select(*CUSTOMER_COLUMNS)
                    .withColumn("_rn", F.row_number().over(w))
                    .filter(F.col("_rn") == 1).drop("_rn"))


def upsert_customers(dimension: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge new customer versions into a dimension keyed by customer_id.

    Re-applying the same updates, or applying them in several batches, gives the same table.
    """
    combined = updates.select(*CUSTOMER_COLUMNS)
    if dimension is not None:
        combined = dimension.select(*CUSTOMER_COLUMNS).unionByName(combined)
    return current_customers(combined)


def customer_region_features(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer and region, for customers known to ``customers`` (one row per id).

    Aggregates first, then keeps the groups whose customer exists (a semi join on the
    aggregated rows). ``spend_volatility`` is the sample standard deviation of the amounts,
    computed from exact integer cent moments.
    """
    c = money.cents("total_amount")
    agg = tx.groupBy("customer_id", "region").agg(
        F.sum(c).alias("_s1"),
        F.sum(c.cast("decimal(38,0)") * c.cast("decimal(38,0)")).alias("_s2"),
        F.count(F.lit(1)).alias("purchase_frequency"),
        F.avg("quantity").alias("avg_basket_size"))
    known = customers.select("customer_id")
    agg = agg.join(known, "customer_id", "left_semi")
    n = F.col("purchase_frequency")
    numer = n.cast("decimal(38,0)") * F.col("_s2") - F.col("_s1").cast("decimal(38,0)") * F.col("_s1")
    var = numer.cast("double") / (n * (n - 1)).cast("double")
    return agg.select(
        "customer_id", "region", money.dollars("_s1").alias("lifetime_value"), "purchase_frequency",
        "avg_basket_size",
        F.when(n > 1, F.sqrt(var) / F.lit(100.0)).alias("spend_volatility"))


def customer_profile(tx: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Per-customer spend, purchases, basket size and recency joined to the customer's attributes."""
    agg = tx.groupBy("customer_id").agg(
        money.sum_cents("total_amount").alias("_cents"),
        F.count(F.lit(1)).alias("num_purchases"),
        F.avg("quantity").alias("avg_basket_size"),
        F.max("transaction_date").alias("last_purchase_date"))
    attrs = customers.select("customer_id", "name", "email", "country", "customer_tier")
    return agg.join(attrs, "customer_id", "inner").select(
        "customer_id", money.dollars("_cents").alias("total_spent"), "num_purchases",
        "avg_basket_size", "last_purchase_date", "name", "email", "country", "customer_tier",
        F.datediff(F.lit(as_of), F.col("last_purchase_date")).alias("days_since_purchase"))


def sales_with_dimensions(tx: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale once with its customer's and product's reference data (NULL when unknown)."""
    cust = customers.select("customer_id", F.col("name").alias("customer_name"), "country",
                            "customer_tier")
    prod = products.select("product_id", F.col("name").alias("product_name"), "category",
                           "manufacturer")
    return (tx.select("transaction_id", "customer_id", "product_id", "quantity", "total_amount",
                      "region", "transaction_date")
              .join(cust, "customer_id", "left")
              .join(prod, "product_id", "left")
              .select("transaction_id", "customer_id", "product_id", "quantity", "total_amount",
                      "region", "transaction_date", "customer_name", "country", "customer_tier",
                      "product_name", "category", "manufacturer"))


def sales_as_of_customer(tx: DataFrame, versions: DataFrame) -> DataFrame:
    """Every sale with its customer's attributes as they were known on the day of the sale (UTC).

    Each customer's versions become one row, a short list with the last version of every day. So a busy
    account is joined like any other, and no sale is doubled.
    """
    day = F.to_date(F.timestamp_seconds(F.floor(F.unix_micros("ingested_at") / 86_400_000_000) * 86_400))
    latest = Window.partitionBy("customer_id", "_day").orderBy(*[F.col(c).desc_nulls_last() for c in VERSION_ORDER])
    daily = versions.withColumn("_day", day).withColumn("_rn", F.row_number().over(latest)).where("_rn = 1")
    known = daily.groupBy("customer_id").agg(F.collect_list(F.struct("_day", "country", "customer_tier", "ingested_at")).alias("_versions"))
    before = F.filter("_versions", lambda v: v["_day"] <= F.col("transaction_date"))
    return (tx.select("transaction_id", "customer_id", "transaction_date", "total_amount").join(known, "customer_id", "left")
            .withColumn("_version", F.array_max(before))
            .select("transaction_id", "customer_id", "transaction_date", "total_amount", "_version.country", "_version.customer_tier",
                    F.col("_version.ingested_at").alias("version_ingested_at")))


RFM_COLUMNS = ["customer_id", "total_spent", "purchase_count", "avg_basket_size",
               "avg_transaction_value", "last_purchase_date", "primary_region",
               "preferred_payment", "days_since_purchase", "avg_days_between_purchases"]


def _most_frequent(name: str) -> Column:
    """The non-NULL value of field ``name`` with the greatest sum of ``_n`` in ``_parts``; ties to the smallest."""
    parts = F.filter("_parts", lambda p: p[name].isNotNull())
    totals = F.transform(F.array_distinct(F.transform(parts, lambda p: p[name])), lambda value: F.struct(
        (-F.aggregate(F.filter(parts, lambda p: p[name] == value), F.lit(0).cast("long"), lambda n, p: n + p["_n"])).alias("n"),
        value.alias("value")))
    return F.array_min(totals)["value"]


def rfm_features(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary features per customer.

    ``primary_region`` and ``preferred_payment`` are the most frequent non-NULL values, ties to
    the smallest; ``avg_days_between_purchases`` is recency divided by purchase count.
    """
    # Plain hash aggregation first: a customer's rows shrink to one per region and payment method.
    parts = tx.groupBy("customer_id", "region", "payment_method").agg(
        money.sum_cents("total_amount").alias("_cents"), F.count(F.lit(1)).alias("_n"),
        F.sum("quantity").alias("_units"), F.count("quantity").alias("_counted"),
        F.max("transaction_date").alias("_last"))
    pairs = F.collect_list(F.struct("region", "payment_method", "_n"))
    agg = parts.groupBy("customer_id").agg(
        F.sum("_cents").alias("_cents"), F.sum("_n").alias("purchase_count"),
        (F.sum("_units") / F.sum("_counted")).alias("avg_basket_size"),
        F.max("_last").alias("last_purchase_date"), pairs.alias("_parts"))
    agg = agg.withColumns({"primary_region": _most_frequent("region"), "preferred_payment": _most_frequent("payment_method")})
    days = F.datediff(F.lit(as_of), F.col("last_purchase_date"))
    total = money.dollars("_cents")
    return agg.select(
        "customer_id", total.alias("total_spent"), "purchase_count", "avg_basket_size",
        (total / F.col("purchase_count")).alias("avg_transaction_value"),
        "last_purchase_date", "primary_region", "preferred_payment",
        days.alias("days_since_purchase"),
        (days / F.col("purchase_count")).alias("avg_days_between_purchases"))
