"""Customer, dashboard, filter and time-series jobs over the lake folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from saleslake import schemas, session
from saleslake.operators import companions, customers, dashboards, reports, timeseries
from saleslake.plans import DEFAULT_AS_OF, sales
from saleslake.sources import dimension, files, lake, writers

# Default filter parameters of the period and partition queries.
DEFAULT_PERIOD = "30d"
DEFAULT_PARTITION = ("2025", "03", None)
DEFAULT_RANGE = (dt.date(2025, 2, 25), dt.date(2025, 3, 5))


def latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every customer, computed from the raw versions (not written)."""
    return customers.current_customers(lake.read_table(spark, data_dir, "customers"))


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw customer versions into a stored dimension and return it."""
    return dimension.merge_customers(spark, session.scratch_dir(spark, "customers"), lake.read_table(spark, data_dir, "customers"))


def customer_region_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_region_features(sales.enriched(spark, data_dir),
                                              latest_customers(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_profile(sales.enriched(spark, data_dir),
                                      latest_customers(spark, data_dir), DEFAULT_AS_OF)


def sales_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.sales_with_dimensions(sales.enriched(spark, data_dir),
                                           latest_customers(spark, data_dir),
                                           lake.read_table(spark, data_dir, "products"))


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_features(sales.enriched(spark, data_dir), DEFAULT_AS_OF)


def customer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.customer_measures(sales.enriched(spark, data_dir))


def transaction_display_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.transaction_display_fields(sales.enriched(spark, data_dir), DEFAULT_AS_OF)


def rolling_revenue_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.rolling_revenue(sales.enriched(spark, data_dir), days=30)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.executive_kpis(sales.enriched(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.revenue_by_region(sales.enriched(spark, data_dir))


def sales_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.sales_trend(sales.enriched(spark, data_dir), "day")


def sales_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.sales_trend(sales.enriched(spark, data_dir), "month")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.top_products(sales.enriched(spark, data_dir), n=10)


def product_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.product_category_distribution(sales.enriched(spark, data_dir),
                                                    lake.read_table(spark, data_dir, "products"))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.payment_mix(sales.enriched(spark, data_dir))


def discount_tier_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.discount_tier_analysis(sales.enriched(spark, data_dir), (0, 5, 10))


LAST_PERIOD_COLUMNS = ["transaction_id", "customer_id", "product_id", "quantity", "total_amount",
                       "region", "payment_method", "transaction_date", "revenue_category"]


def sales_last_period(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = sales.enriched(spark, data_dir)
    return dashboards.filter_period(tx, DEFAULT_AS_OF, DEFAULT_PERIOD).select(*LAST_PERIOD_COLUMNS)


INGESTION_DAY_COLUMNS = ["transaction_id", "customer_id", "product_id", "quantity", "unit_price",
                         "total_amount", "region", "payment_method", "year", "month", "day",
                         "transaction_date", "revenue_category", "order_size", "discount_amount",
                         "amount_validation"]


def sales_for_ingestion_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched table partitioned by ingestion day, then read one partition of it."""
    path = session.scratch_dir(spark, "enriched") + "/sales_enriched_transactions"
    writers.write_partitioned(sales.enriched(spark, data_dir), path, schemas.PARTITION_COLUMNS)
    table = writers.read_partitioned_parquet(spark, path, sales.enriched_schema())
    year, month, day = DEFAULT_PARTITION
    return reports.filter_partition(table, year, month, day).select(*INGESTION_DAY_COLUMNS)


def sales_for_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw purchases by ingestion date, then read only the partitions in a range."""
    path = session.scratch_dir(spark, "raw") + "/sales"
    writers.write_partitioned(lake.read_table(spark, data_dir, "purchases"), path,
                              schemas.PARTITION_COLUMNS)
    start, end = DEFAULT_RANGE
    return files.read_date_range(spark, path, start, end, schema=schemas.PURCHASES) \
        .select(*schemas.SALES_COLUMNS)


def revenue_by_customer_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.revenue_by_customer_tier(sales.enriched(spark, data_dir),
                                               latest_customers(spark, data_dir))


@session.in_utc
def sales_as_of_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.sales_as_of_customer(sales.enriched(spark, data_dir), lake.read_table(spark, data_dir, "customers"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the five others that most of its buyers also bought."""
    return companions.bought_together(sales.enriched(spark, data_dir))
