"""Sales deduplicated while they arrive, where a later copy can still turn out to be the right one.

Each load of the stream is reduced to the best copy of every transaction and the number of its
copies, and nothing else outlives the load. The stored table is a few parts of growing size: the n-th
load merges the last loads into one part, as many as the largest power of two that divides n. So a
sale is rewritten a logarithmic number of times while history grows, and a logarithmic number of parts
is read. A merged part leaves the smaller ones that it replaces in place, where running readers need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.functions import dates
from saleslake.operators import enrich, quality

#: The copy with the smallest values in this order is kept; nulls are smallest.
COPY_ORDER = ["transaction_date", *enrich.DEDUP_TIE_BREAK]


def accepted_copies(sales: DataFrame) -> DataFrame:
    """Raw sales that pass the cleaning rules, as copies to compare: transaction_id, copy and copies (1)."""
    dated = quality.clean_sales(sales).withColumn("transaction_date", dates.parse_business_date("date"))
    return dated.select("transaction_id", F.struct(*COPY_ORDER).alias("copy"), F.lit(1).cast("long").alias("copies"))


def best_copies(copies: DataFrame) -> DataFrame:
    """One row for each transaction. It can be applied to parts first and to their results again."""
    return copies.groupBy("transaction_id").agg(F.min("copy").alias("copy"), F.sum("copies").alias("copies"))


def parts_after(load: int) -> list[tuple[int, int]]:
    """First and last load (from 1) of each part that makes up the table after ``load`` loads."""
    found = []
    while load:
        first = load - (load & -load)
        found.append((first + 1, load))
        load = first
    return found[::-1]


def _part(store: str, loads: tuple[int, int]) -> str:
    return f"{store}/{loads[0]:012d}-{loads[1]:012d}"


def run_deduplication(spark: SparkSession, source: DataFrame, store: str, checkpoint: str) -> None:
    """Add all raw sales that ``source`` has ready to the table in ``store``.

    A stopped load is repeated under its old number and writes the same part again, so nothing is lost or doubled."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        part = parts_after(batch_id + 1)[-1]
        earlier = [spark.read.parquet(_part(store, loads)) for loads in parts_after(batch_id) if loads[0] >= part[0]]
        rows = accepted_copies(batch)
        for table in earlier:
            rows = rows.unionByName(table)
        best_copies(rows).write.mode("overwrite").parquet(_part(store, part))

    (source.writeStream.option("checkpointLocation", checkpoint)
     .foreachBatch(merge).trigger(availableNow=True).start().awaitTermination())


def _last_load(spark: SparkSession, store: str) -> int:
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{store}/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return max((int(file.getPath().getParent().getName().split("-")[1]) for file in found or []), default=0)


def stored_sales(spark: SparkSession, store: str) -> DataFrame:
    """The table as of the last load: the kept copy of every transaction, and ``copies``, all accepted ones."""
    rows = accepted_copies(spark.createDataFrame([], schemas.PURCHASES))
    for loads in parts_after(_last_load(spark, store)):
        rows = rows.unionByName(spark.read.parquet(_part(store, loads)))
    return best_copies(rows).select("transaction_id", "copy.*", "copies")
