"""An index from transactions to the stored days that hold them.

The store of sales is wide and grows with history. Whether a new load repeats stored transactions, and
in which days, is answered by a table of two numbers per stored sale: a 64-bit hash of its id, and its
day. A hash that two ids share can only name a day too many, never hide one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import schemas

SCHEMA = "id long, day string, load string"


def day_of(keys: Sequence[str] = tuple(schemas.PARTITION_COLUMNS)) -> Column:
    """The name of a row's ingestion day; missing parts are empty."""
    return F.concat_ws("/", *(F.coalesce(k, F.lit("")) for k in keys))


class TransactionIndex:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, rows: DataFrame, load: str) -> None:
        """Index the stored rows of one load; indexing a load again replaces its entries.

        Names of loads sort in the order of loading."""
        entries = rows.select(F.xxhash64("transaction_id").alias("id"), day_of().alias("day")).distinct()
        entries.write.mode("overwrite").parquet(f"{self.path}/load={load}")

    def days(self, ids: DataFrame, load: str) -> list[str]:
        """Days of loads before ``load`` that hold any of the transactions ``ids``; at most one for each calendar day."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return []
        return sorted(r[0] for r in self.holding(ids, load).collect())

    def holding(self, ids: DataFrame, load: str) -> DataFrame:
        """The table of those days."""
        entries = self.spark.read.schema(SCHEMA).parquet(self.path).where(F.col("load") < load)
        wanted = ids.select(F.xxhash64("transaction_id").alias("id")).hint("merge")  # a load is too large to pass through the driver
        return entries.join(wanted, "id", "left_semi").select("day").distinct()


def in_days(days: Sequence[str]) -> Column:
    """A filter on the partition columns that opens exactly these days."""
    return day_of().isin(list(days)) if days else F.lit(False)
