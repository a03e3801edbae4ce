"""Each job against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from saleslake.plans import (customers, customers_sql, graph_jobs, lake_jobs, lake_sql, model_sql, modeling, sales,
                             sales_sql, store_jobs, store_sql, stream_jobs, stream_sql)
from saleslake.session import scoped_conf
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (sales.sales_quality_metrics, sales_sql.SALES_QUALITY_METRICS_SQL),
    (sales.rejected_sales, sales_sql.REJECTED_SALES_SQL),
    (sales.etl_run_summary, sales_sql.ETL_RUN_SUMMARY_SQL),
    (sales.daily_summary, sales_sql.DAILY_SUMMARY_SQL),
    (sales.revenue_by_region_payment, sales_sql.REVENUE_BY_REGION_PAYMENT_SQL),
    (sales.weekend_vs_weekday, sales_sql.WEEKEND_VS_WEEKDAY_SQL),
    (sales.revenue_category_distribution, sales_sql.REVENUE_CATEGORY_DISTRIBUTION_SQL),
    (sales.order_size_analysis, sales_sql.ORDER_SIZE_ANALYSIS_SQL),
    (sales.discount_analysis, sales_sql.DISCOUNT_ANALYSIS_SQL),
    (sales.top_customers, sales_sql.TOP_CUSTOMERS_SQL),
    (sales.product_performance, sales_sql.PRODUCT_PERFORMANCE_SQL),
    (sales.amount_validation_summary, sales_sql.AMOUNT_VALIDATION_SUMMARY_SQL),
    (sales.day_of_week_pattern, sales_sql.DAY_OF_WEEK_PATTERN_SQL),
    (sales.payment_preference_by_region, sales_sql.PAYMENT_PREFERENCE_BY_REGION_SQL),
    (sales.enriched, sales_sql.ENRICHED_TRANSACTIONS_SQL),
    (customers.current_customers, customers_sql.CURRENT_CUSTOMERS_SQL),
    (customers.customer_region_features, customers_sql.CUSTOMER_REGION_FEATURES_SQL),
    (customers.customer_profile, customers_sql.CUSTOMER_PROFILE_SQL),
    (customers.sales_with_dimensions, customers_sql.SALES_WITH_DIMENSIONS_SQL),
    (customers.rfm_features, customers_sql.RFM_FEATURES_SQL),
    (customers.customer_measures, customers_sql.CUSTOMER_MEASURES_SQL),
    (customers.transaction_display_fields, customers_sql.TRANSACTION_DISPLAY_FIELDS_SQL),
    (customers.rolling_revenue_30d, customers_sql.ROLLING_REVENUE_30D_SQL),
    (customers.executive_kpis, customers_sql.EXECUTIVE_KPIS_SQL),
    (customers.revenue_by_region, customers_sql.REVENUE_BY_REGION_SQL),
    (customers.sales_trend_daily, customers_sql.SALES_TREND_DAILY_SQL),
    (customers.sales_trend_monthly, customers_sql.SALES_TREND_MONTHLY_SQL),
    (customers.top_products, customers_sql.TOP_PRODUCTS_SQL),
    (customers.product_category_distribution, customers_sql.PRODUCT_CATEGORY_DISTRIBUTION_SQL),
    (customers.payment_mix, customers_sql.PAYMENT_MIX_SQL),
    (customers.discount_tier_analysis, customers_sql.DISCOUNT_TIER_ANALYSIS_SQL),
    (customers.sales_last_period, customers_sql.SALES_LAST_PERIOD_SQL),
    (customers.revenue_by_customer_tier, customers_sql.REVENUE_BY_CUSTOMER_TIER_SQL),
    (customers.sales_as_of_customer, customers_sql.SALES_AS_OF_CUSTOMER_SQL),
    (customers.bought_together, customers_sql.BOUGHT_TOGETHER_SQL),
    (graph_jobs.referral_revenue, lake_sql.REFERRAL_REVENUE_SQL),
    (store_jobs.cohort_retention, store_sql.COHORT_RETENTION_SQL),
    (store_jobs.monthly_conversion, store_sql.MONTHLY_CONVERSION_SQL),
    (stream_jobs.ingestion_metrics, stream_sql.INGESTION_METRICS_SQL),
    (modeling.null_profile, stream_sql.NULL_PROFILE_SQL),
    (modeling.clv_train_test_split, stream_sql.CLV_TRAIN_TEST_SPLIT_SQL),
    (modeling.rfm_scores, model_sql.RFM_SCORES_SQL),
    (modeling.clv_target, model_sql.CLV_TARGET_SQL),
    (modeling.clv_histogram, model_sql.CLV_HISTOGRAM_SQL),
    (graph_jobs.referral_graph, lake_sql.REFERRAL_GRAPH_SQL),
    (graph_jobs.referral_communities, lake_sql.REFERRAL_COMMUNITIES_SQL),
    (lake_jobs.normalize_column_types, lake_sql.NORMALIZE_COLUMN_TYPES_SQL),
]

# Jobs that write partitioned tables; checked once, on the smallest scale.
WRITING_CASES = [
    (sales.enrich_transactions, sales_sql.ENRICHED_TRANSACTIONS_SQL),
    (sales.basic_sales_etl, sales_sql.BASIC_SALES_ETL_SQL),
    (customers.sales_for_ingestion_day, customers_sql.SALES_FOR_INGESTION_DAY_SQL),
    (store_jobs.customer_upsert_batches, store_sql.CUSTOMER_UPSERT_BATCHES_SQL),
    (stream_jobs.refresh_daily_summary, stream_sql.REFRESH_DAILY_SUMMARY_SQL),
    (stream_jobs.deduplicate_sales_stream, stream_sql.DEDUPLICATE_SALES_STREAM_SQL),
    (stream_jobs.late_click_policy, stream_sql.LATE_CLICK_POLICY_SQL),
    (lake_jobs.land_sales_batches, lake_sql.LAND_SALES_BATCHES_SQL),
    (lake_jobs.register_lake_tables, lake_sql.REGISTER_LAKE_TABLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("job,sql", WRITING_CASES, ids=[c[0].__name__ for c in WRITING_CASES])
def test_writing_job_matches_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("job,sql", [
    (store_jobs.monthly_conversion, store_sql.MONTHLY_CONVERSION_SQL),
    (customers.sales_as_of_customer, customers_sql.SALES_AS_OF_CUSTOMER_SQL),
    (lake_jobs.normalize_column_types, lake_sql.NORMALIZE_COLUMN_TYPES_SQL),
    (store_jobs.customer_upsert_batches, store_sql.CUSTOMER_UPSERT_BATCHES_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_days_and_months_are_utc_in_any_session(spark, sf_small, job, sql):
    with scoped_conf(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_same(job(spark, sf_small), sql, sf_small)
