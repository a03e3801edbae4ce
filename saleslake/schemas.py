"""Declared schemas of the lake's raw tables and the column lists of derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASES = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("customer_tier", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("in_stock", T.BooleanType()),
    T.StructField("manufacturer", T.StringType()),
])

REFERRALS = T.StructType([
    T.StructField("referrer_id", T.StringType()),
    T.StructField("referred_id", T.StringType()),
    T.StructField("referral_date", T.DateType()),
])

CLICKSTREAM = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

INGEST_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("duration_ms", T.DoubleType()),
    T.StructField("error_message", T.StringType()),
])

LANDED_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "purchases": PURCHASES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "referrals": REFERRALS,
    "clickstream": CLICKSTREAM,
    "ingest_runs": INGEST_RUNS,
    "landed_files": LANDED_FILES,
}

PARTITION_COLUMNS = ["year", "month", "day"]
SALES_COLUMNS = [f.name for f in PURCHASES.fields]

# Typed sales record as parsed from landed CSV/JSON files.
LANDED_SALES = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("payment_method", T.StringType()),
])

LANDED_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("customer_tier", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

LANDED_PRODUCTS = PRODUCTS

ENRICHED_COLUMNS = SALES_COLUMNS + [
    "processing_timestamp", "processing_date", "transaction_date", "day_of_week", "is_weekend",
    "month_name", "calculated_total", "amount_validation", "revenue_category", "order_size",
    "discount_amount", "discount_percentage",
]
