"""Landing, conversion, catalog and type-normalisation jobs over the lake folder."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from saleslake import schemas, session
from saleslake.sources import catalog, conversion, landing, lake, writers

log = logging.getLogger(__name__)

CONVERTED_SALES_COLUMNS = ["source_path", "transaction_id", "date", "timestamp", "customer_id",
                           "product_id", "quantity", "unit_price", "total_amount", "region",
                           "payment_method"]


def land_sales_batches(spark: SparkSession, data_dir: str, fmt: str = "json") -> DataFrame:
    """Land every purchase row under its ingestion-date folder and return the manifest."""
    raw = lake.read_table(spark, data_dir, "purchases")
    root = session.scratch_dir(spark, "raw-zone")
    landing.land_batches(raw, root, "sales", fmt)
    return landing.ingestion_manifest(raw, "sales", fmt)


@session.in_utc
def convert_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all landed files to Parquet and return the typed sales rows."""
    files = lake.read_table(spark, data_dir, "landed_files")
    out = conversion.convert_landed(spark, files, session.scratch_dir(spark, "converted"))
    return spark.read.parquet(out["sales"]).select(*CONVERTED_SALES_COLUMNS)


@session.in_utc
def conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    files = lake.read_table(spark, data_dir, "landed_files")
    return conversion.conversion_report(spark, files, session.scratch_dir(spark, "conversion-report"))


def register_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sales by ingestion date, register sales, customers and products by name.

    Returns one row per table as read back through the catalog.
    """
    root = session.scratch_dir(spark, "lake")
    sales_path = f"{root}/sales"
    writers.write_partitioned(lake.read_table(spark, data_dir, "purchases"), sales_path,
                              schemas.PARTITION_COLUMNS)
    for name, schema in (("customers", schemas.CUSTOMERS), ("products", schemas.PRODUCTS)):
        lake.read_table(spark, data_dir, name).write.mode("overwrite").parquet(f"{root}/{name}")
    catalog.register_table(spark, "sales", sales_path, schemas.PURCHASES, schemas.PARTITION_COLUMNS)
    catalog.register_table(spark, "customers", f"{root}/customers", schemas.CUSTOMERS)
    catalog.register_table(spark, "products", f"{root}/products", schemas.PRODUCTS)
    summaries = [catalog.table_summary(spark, "sales", schemas.PARTITION_COLUMNS),
                 catalog.table_summary(spark, "customers"),
                 catalog.table_summary(spark, "products")]
    return reduce(DataFrame.unionByName, summaries)


@session.in_utc
def normalize_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the stored customer data's column types into a new folder and return it."""
    root = session.scratch_dir(spark, "normalized")
    src = f"{root}/customers_src"
    lake.read_table(spark, data_dir, "customers").write.mode("overwrite").parquet(src)
    dst = conversion.normalize_folder(spark, src, f"{root}/customers")
    return spark.read.parquet(dst)
