"""Jobs over the stored tables: partition reports, previews, customer merges and catalogue refresh."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake import schemas, session
from saleslake.functions import money
from saleslake.operators import active, customers, quality, relational, reports, retention
from saleslake.plans import DEFAULT_NOW, sales
from saleslake.sources import compaction, conversion, dimension, files, lake, scans, transaction_index, writers
from saleslake.streaming import clicks

log = logging.getLogger(__name__)

DEFAULT_REPORT_DAY = ("2025", "11", "18")
PREVIEW_COLUMNS = ["transaction_id", "total_amount", "revenue_category", "day_of_week", "is_weekend"]

# Each report with the columns of its groups and its own query.
DAY_REPORTS = {
    "region_payment": (["region", "payment_method"], reports.revenue_by_region_payment),
    "payment_preference": (["region", "payment_method"], reports.payment_preference_by_region),
    "day_type": (["day_type"], reports.weekend_vs_weekday),
    "revenue_category": (["revenue_category"], reports.revenue_category_distribution),
    "order_size": (["order_size"], reports.order_size_analysis),
    "discount": ([], reports.discount_analysis),
    "top_customers": (["customer_id"], reports.top_customers),
    "product": (["product_id"], reports.product_performance),
    "amount_validation": (["amount_validation"], reports.amount_validation_summary),
    "day_of_week": (["day_of_week"], reports.day_of_week_pattern),
}


def stored_sales(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the enriched sales by ingestion day and read them back."""
    path = f"{root}/sales_enriched_transactions"
    writers.write_partitioned(sales.enriched(spark, data_dir, DEFAULT_NOW), path, schemas.PARTITION_COLUMNS)
    return writers.read_partitioned_parquet(spark, path, sales.enriched_schema())


def run_day_reports(tx: DataFrame, out: str) -> DataFrame:
    """Write the ten standard reports of ``tx`` under ``out`` and return the totals of all their groups."""
    tx = tx.withColumn("day_type", F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday"))
    totals = []
    for name, (groups, query) in DAY_REPORTS.items():
        query(tx).write.mode("overwrite").parquet(f"{out}/{name}")
        counted = tx.groupBy(*groups).agg(F.count(F.lit(1)).alias("transactions"), money.sum_cents("total_amount").alias("_cents")).where("transactions > 0")
        if name == "top_customers":
            counted = relational.top_k(counted, [F.desc("_cents"), F.asc("customer_id")], 5)
        named = [F.col(g).cast("string") for g in groups] + [F.lit(None).cast("string")] * 2
        totals.append(counted.select(F.lit(name).alias("report"), named[0].alias("group_1"), named[1].alias("group_2"),
                                     "transactions", money.dollars("_cents").alias("revenue")))
    return reduce(DataFrame.union, totals)


def ingestion_day_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysts' reports for one ingestion day, from that partition of the stored sales alone."""
    root = session.scratch_dir(spark, "day-reports")
    return run_day_reports(reports.filter_partition(stored_sales(spark, data_dir, root), *DEFAULT_REPORT_DAY), f"{root}/reports")


def preview_enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten stored sales with their calculated fields."""
    return relational.preview(stored_sales(spark, data_dir, session.scratch_dir(spark, "preview")), PREVIEW_COLUMNS, 10)


PRUNING_FILTERS = {"year": ("2025",), "month": ("2025", "11"), "day": ("2025", "11", "18")}


def pruning_report(spark: SparkSession, stored: DataFrame, filters: dict[str, tuple] = PRUNING_FILTERS) -> DataFrame:
    """The partitions that the regional report really reads under each filter, with their rows."""
    found = []
    for name, values in filters.items():
        report = reports.revenue_by_region_payment(reports.filter_partition(stored, *values))
        report.collect()  # a row for each region and payment method; the run's plan names the files
        found.append(scans.partitions_read(spark, report).select(F.lit(name).alias("report_filter"), "*"))
    rows = stored.groupBy(*schemas.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("partition_rows"))
    return reduce(DataFrame.union, found).join(rows, schemas.PARTITION_COLUMNS).select(
        "report_filter", *schemas.PARTITION_COLUMNS, "partition_rows", "files_read", "bytes_read")


def partition_pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pruning_report(spark, stored_sales(spark, data_dir, session.scratch_dir(spark, "pruning")))


def compact_sales_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the purchases in three appended loads, then merge each day's files."""
    path, raw = f"{session.scratch_dir(spark, 'compaction')}/purchases", lake.read_table(spark, data_dir, "purchases")
    load = F.pmod(F.xxhash64("transaction_id", "date"), F.lit(3))
    for number in range(3):
        writers.write_partitioned(raw.where(load == number), path, schemas.PARTITION_COLUMNS, mode="append")
    return compaction.compact(spark, path)


def load_deliveries(spark: SparkSession, batch: DataFrame, store: str, load: str) -> None:
    """Add one load to the store of deliveries and report which of its transactions other loads hold.

    The index names the days that may hold them; only those are opened. Loading a month again replaces it."""
    index = transaction_index.TransactionIndex(spark, f"{store}/index")
    path = f"{store}/loads/load={load}"
    batch.select(*schemas.SALES_COLUMNS).write.mode("overwrite").parquet(f"{store}/staged/load={load}")
    batch = spark.read.parquet(f"{store}/staged/load={load}")
    ids = batch.select("transaction_id").distinct()
    days, known, opened = index.days(ids, load), [], 0
    if days:
        stored = writers.read_partitioned_parquet(spark, f"{store}/sales").where(transaction_index.in_days(days))
        found = stored.select("transaction_id", *schemas.PARTITION_COLUMNS).join(ids.hint("merge"), "transaction_id", "left_semi")
        counts = found.agg(F.count_distinct("transaction_id"), F.count_distinct(transaction_index.day_of()))
        known, opened = counts.collect()[0], scans.partitions_read(spark, counts).where("day is not null").count()
    figures = batch.agg(F.count(F.lit(1)).alias("rows_loaded"), F.count_distinct("transaction_id").alias("transactions"))
    figures.select(F.lit(load).alias("load_month"), "*", *(F.lit(int(x)).cast("long").alias(n) for n, x in zip(
        ("known_transactions", "days_holding", "days_read"), (*(known or (0, 0)), opened)))).write.mode("overwrite").parquet(path)
    writers.write_partitioned(batch, f"{store}/sales", schemas.PARTITION_COLUMNS, dynamic=True)
    index.add(batch, load)


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted purchases month by month and report the transactions that were delivered before."""
    accepted, store = quality.clean_sales(lake.read_table(spark, data_dir, "purchases")), session.scratch_dir(spark, "deliveries")
    month = F.concat_ws("-", "year", "month")
    for name in sorted(r[0] for r in accepted.select(month).distinct().collect()):  # one row for each calendar month
        load_deliveries(spark, accepted.where(month == name), store, name)
    return delivery_report(spark, store)


def delivery_report(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/loads").drop("load")


ACTIVE_RANGES = (dt.date(2025, 1, 1), dt.date(2025, 12, 31), (7, 30, 90))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per day and region, answer all ranges from them, and report the error at the last one."""
    root, tx = session.scratch_dir(spark, "active"), sales.enriched(spark, data_dir)
    active.daily_customers(tx).write.parquet(f"{root}/daily")
    active.active_customers(spark.read.parquet(f"{root}/daily"), *ACTIVE_RANGES).write.parquet(f"{root}/ranges")
    answers = spark.read.parquet(f"{root}/ranges")
    active.measured_error(answers.where(F.col("range_end") == F.lit(ACTIVE_RANGES[1])), tx).write.parquet(f"{root}/error")
    log.info("customers over ranges: largest error %s %%", spark.read.parquet(f"{root}/error").agg(F.max("error_pct")).first()[0])
    return answers


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.cohort_retention(sales.enriched(spark, data_dir))


@session.in_utc
def monthly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.monthly_conversion(clicks.parse_clicks(lake.read_table(spark, data_dir, "clickstream")), sales.enriched(spark, data_dir))


def merge_by_month(spark: SparkSession, versions: DataFrame, store: str) -> DataFrame:
    """Merge customer versions month by month into the dimension in ``store`` and account for every batch."""
    month = F.date_format("ingested_at", "yyyy-MM")
    rows = []
    for name in sorted(r[0] for r in versions.select(month).distinct().collect()):  # one row for each calendar month
        batch, old = versions.where(month == name), dimension.read_customers(spark, store)
        new = dimension.merge_customers(spark, store, batch)
        old = (new.limit(0) if old is None else old).select("customer_id", F.col("customer_tier").alias("_before"), F.lit(True).alias("_known"))
        touched = (batch.select("customer_id").distinct().join(old, "customer_id", "left")
                   .join(new.select("customer_id", "customer_tier"), "customer_id"))
        changed = F.col("_known") & ~F.col("_before").eqNullSafe(F.col("customer_tier"))
        counts = touched.agg(F.count_if(F.col("_known").isNull()), F.count_if("_known"), F.count_if(changed)).first()
        rows.append((name, batch.count(), *counts, new.count()))
    return spark.createDataFrame(rows, "batch_month string, versions_received long, customers_inserted long, customers_updated long, "
                                       "tier_changes long, dimension_rows long")


@session.in_utc
def customer_upsert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all customer versions by month; fails if the result differs from merging them at once."""
    versions, store = lake.read_table(spark, data_dir, "customers"), session.scratch_dir(spark, "customer-batches")
    report = merge_by_month(spark, versions, store)
    stored, whole = dimension.read_customers(spark, store), customers.current_customers(versions)
    if stored is not None and not (stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()):
        raise RuntimeError("the dimension merged by month differs from the one merged at once")
    return report


def refresh_catalog(spark: SparkSession, products: DataFrame, landed: DataFrame, out: str) -> DataFrame:
    """Replace catalogue rows by the records uploaded last, and write the new catalogue under ``out``.

    Uploads that do not parse are listed under ``out/quarantine``. Each format is converted to its own
    Parquet folder with the columns it has; both are read back under one merged schema.
    """
    parsed = conversion.parse_records(landed.where("source = 'products'"))
    parsed.where("records is null").select("file_id", "path", "format").write.mode("overwrite").parquet(f"{out}/quarantine")
    for kind in ("csv", "json"):
        rows = parsed.where(F.lower("format") == kind).select("file_id", "landed_at", F.col("path").alias("source_path"), F.posexplode("records").alias("place", "_m"))
        typed = [conversion.typed_field(F.col("_m"), f) for f in schemas.LANDED_PRODUCTS.fields]
        rows.select("file_id", "landed_at", "source_path", "place", *typed).write.mode("overwrite").parquet(f"{out}/uploads/{kind}")
    uploads = files.read_merged(spark, f"{out}/uploads/*").where("product_id is not null")
    known = products.select("*", F.lit(None).cast("string").alias("source_path"))
    last = Window.partitionBy("product_id").orderBy(*(F.desc_nulls_last(c) for c in ("landed_at", "file_id", "place")))
    merged = relational.union_by_name([uploads, known]).withColumn("_rn", F.row_number().over(last)).where("_rn = 1")
    merged.select(*schemas.LANDED_PRODUCTS.fieldNames(), "source_path").write.mode("overwrite").parquet(f"{out}/catalog")
    return spark.read.parquet(f"{out}/catalog")


@session.in_utc
def product_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalogue with all uploaded product files applied."""
    return refresh_catalog(spark, lake.read_table(spark, data_dir, "products"), lake.read_table(spark, data_dir, "landed_files"),
                           session.scratch_dir(spark, "catalog"))
