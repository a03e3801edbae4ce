"""The stored customer dimension: one row per customer, replaced as a whole by every merge.

A merge writes a new version beside the old one and the newest complete version counts, so readers
never see half a merge and a run that fails leaves the dimension as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import customers


def latest_version(spark: SparkSession, store: str) -> int:
    """Number of the newest complete version; 0 if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = system.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/version-*/_SUCCESS"))
    return max((int(f.getPath().getParent().getName().removeprefix("version-")) for f in done or []), default=0)


def read_customers(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored dimension, or None before the first merge."""
    version = latest_version(spark, store)
    return spark.read.parquet(f"{store}/version-{version}") if version else None


def merge_customers(spark: SparkSession, store: str, updates: DataFrame) -> DataFrame:
    """Merge customer versions into the stored dimension and return it; repeating a merge changes nothing."""
    merged = customers.upsert_customers(read_customers(spark, store), updates)
    merged.write.mode("overwrite").parquet(f"{store}/version-{latest_version(spark, store) + 1}")
    return read_customers(spark, store)
