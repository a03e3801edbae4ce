"""Sales ETL jobs and the report queries built on the enriched transactions."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import schemas, session
from saleslake.operators import enrich, quality, reports
from saleslake.plans import DEFAULT_AS_OF, DEFAULT_NOW
from saleslake.sources import lake, writers

log = logging.getLogger(__name__)


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.read_table(spark, data_dir, "purchases")


def enriched(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Enriched transactions computed from the raw purchases (not written)."""
    return enrich.enrich_sales(purchases(spark, data_dir), now)


def run_sales_etl(spark: SparkSession, raw: DataFrame, out_root: str,
                  now: dt.datetime = DEFAULT_NOW, as_of: dt.date = DEFAULT_AS_OF) -> dict:
    """The full sales ETL job.

    Logs quality metrics of the raw rows, writes the enriched table partitioned by
    year/month/day (overwriting), then builds the daily summary from the written rows and
    writes it the same way. Returns the output paths and the run counts.
    """
    metrics = quality.quality_metrics(raw).first().asDict()
    log.info("raw sales quality: %s", metrics)
    tx_path = f"{out_root}/sales_enriched_transactions"
    summary_path = f"{out_root}/daily_summary"
    tx = enrich.enrich_sales(raw, now)
    writers.write_partitioned(tx, tx_path, schemas.PARTITION_COLUMNS)
    written = writers.read_partitioned_parquet(spark, tx_path, enriched_schema())
    summary = reports.daily_summary(written, as_of)
    writers.write_partitioned(summary, summary_path, schemas.PARTITION_COLUMNS)
    counts = quality.acceptance_counts(raw).first().asDict()
    output_records = written.count()
    summary_rows = spark.read.parquet(summary_path).count()
    counts.update(output_records=output_records, summary_rows=summary_rows,
                  rejected_records=counts["input_records"] - counts["accepted_records"])
    log.info("sales ETL counts: %s", counts)
    return {"enriched": tx_path, "daily_summary": summary_path, "metrics": metrics, "counts": counts}


def enriched_schema():
    from pyspark.sql import types as T
    base = {f.name: f for f in schemas.PURCHASES.fields}
    extra = {
        "processing_timestamp": T.StringType(), "processing_date": T.StringType(),
        "transaction_date": T.DateType(), "day_of_week": T.StringType(),
        "is_weekend": T.BooleanType(), "month_name": T.StringType(),
        "calculated_total": T.DoubleType(), "amount_validation": T.StringType(),
        "revenue_category": T.StringType(), "order_size": T.StringType(),
        "discount_amount": T.DoubleType(), "discount_percentage": T.DoubleType(),
    }
    return T.StructType([base[c] if c in base else T.StructField(c, extra[c])
                         for c in schemas.ENRICHED_COLUMNS])


# ---- queries over the lake folder -------------------------------------------------------------

def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full sales ETL into a fresh folder and return the written enriched table."""
    out = run_sales_etl(spark, purchases(spark, data_dir), session.scratch_dir(spark, "sales-etl"))
    return writers.read_partitioned_parquet(spark, out["enriched"], enriched_schema()) \
        .select(*schemas.ENRICHED_COLUMNS)


def sales_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_metrics(purchases(spark, data_dir))


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected raw rows to a folder and return them."""
    path = session.scratch_dir(spark, "quarantine") + "/rejected_sales"
    quality.rejected_sales(purchases(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def etl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = purchases(spark, data_dir)
    tx = enrich.enrich_sales(raw, DEFAULT_NOW)
    out = tx.select(F.count(F.lit(1)).alias("output_records"))
    summ = reports.daily_summary(tx, DEFAULT_AS_OF).select(F.count(F.lit(1)).alias("summary_rows"))
    return quality.run_summary(quality.acceptance_counts(raw), out, summ)


def basic_sales_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic ETL written as Snappy Parquet by processing date; returns the written rows."""
    path = session.scratch_dir(spark, "basic-etl") + "/processed_sales"
    df = enrich.enrich_sales_basic(purchases(spark, data_dir), DEFAULT_AS_OF)
    writers.write_partitioned(df, path, ["processing_year", "processing_month", "processing_day"])
    back = spark.read.option("basePath", path).parquet(path)
    return back.select(*[F.col(c).cast("int") if c.startswith("processing_") and c != "processed_date"
                         else F.col(c) for c in enrich.BASIC_COLUMNS])


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary by ingestion day and return the written rows."""
    summary, path = reports.daily_summary(enriched(spark, data_dir), DEFAULT_AS_OF), session.scratch_dir(spark, "daily-summary")
    writers.write_partitioned(summary, path, schemas.PARTITION_COLUMNS)
    return writers.read_partitioned_parquet(spark, path, summary.schema).select(*summary.columns)


def revenue_by_region_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_region_payment(enriched(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekend_vs_weekday(enriched(spark, data_dir))


def revenue_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_category_distribution(enriched(spark, data_dir))


def order_size_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_size_analysis(enriched(spark, data_dir))


def discount_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_analysis(enriched(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(enriched(spark, data_dir), n=5)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_performance(enriched(spark, data_dir))


def amount_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_validation_summary(enriched(spark, data_dir))


def day_of_week_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_of_week_pattern(enriched(spark, data_dir))


def payment_preference_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_preference_by_region(enriched(spark, data_dir))
