"""Incremental processing of newly arrived files: conversion and daily-summary refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from saleslake import schemas
from saleslake.operators import enrich, reports
from saleslake.sources import conversion, transaction_index, writers


def ingest_new_files(spark: SparkSession, incoming: DataFrame, out: str, checkpoint: str) -> str:
    """Convert every sales file not processed before and append its rows to ``out/rows``.

    ``incoming`` is a streaming DataFrame of landed files (path, source, format, body). The file
    source's checkpoint remembers which inputs were consumed; each micro-batch writes into its
    own ``batch_id`` folder (overwritten on retry), so a run stopped midway and restarted neither
    loses nor doubles a file. A run with no new files adds nothing.
    """
    def convert_batch(batch: DataFrame, batch_id: int) -> None:
        sales_files = batch.filter(F.col("source") == "sales")
        rows = conversion.typed_rows(conversion.parse_records(sales_files), schemas.LANDED_SALES)
        rows.write.mode("overwrite").parquet(f"{out}/rows/batch_id={batch_id}")

    q = (incoming.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(convert_batch).trigger(availableNow=True).start())
    q.awaitTermination()
    return f"{out}/rows"


def refresh_summary(spark: SparkSession, raw_stream: DataFrame, store: str, checkpoint: str,
                    now: dt.datetime, as_of: dt.date) -> str:
    """Keep ``store/enriched`` and ``store/daily_summary`` current as raw sales arrive.

    Per micro-batch: clean the new rows, rank them together with the stored copies of the same
    transaction ids under the global dedup order, rewrite only the enriched partitions that hold
    any of those copies, and recompute the summary of exactly those partitions from the stored
    rows (dynamic partition overwrite). Every copy is stored, the kept one live and the others
    marked ``_deleted``: a partition whose copy stops winning still holds that marked row, so it
    is rewritten rather than left with stale rows; likewise a day left without live sales keeps
    one summary marker row with zero transactions. Read the results with :func:`live_rows` and
    :func:`live_summary`. Returns the summary folder.
    """
    enriched_path, summary_path = f"{store}/enriched", f"{store}/daily_summary"
    keys = schemas.PARTITION_COLUMNS
    stored_schema = StructType([*_enriched_schema().fields, StructField(DELETED, BooleanType())])

    def mark(copies: DataFrame) -> DataFrame:
        ranked = enrich.rank_copies(copies)
        return ranked.withColumn(DELETED, F.col("_rn") > 1).drop("_rn")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        new = enrich.enrich_sales(batch.select(*schemas.SALES_COLUMNS), now, dedup=False)
        stage = f"{store}/_staging/batch_id={batch_id}"
        index, load = transaction_index.TransactionIndex(spark, f"{store}/index"), f"{batch_id:012d}"
        own = [r[0] for r in new.select(transaction_index.day_of()).distinct().collect()]  # one row for each day
        if _exists(spark, enriched_path):
            stored = writers.read_partitioned_parquet(spark, enriched_path, stored_schema)
            ids = new.select("transaction_id").distinct()
            # The index names the days holding earlier copies; only those and the batch's own days are opened.
            days = sorted({*index.days(ids, load), *own})
            local = stored.filter(transaction_index.in_days(days))
            old = local.join(ids, "transaction_id", "left_semi")
            copies = mark(old.drop(DELETED).unionByName(new))
            keep = local.join(ids, "transaction_id", "left_anti")
            rewritten = keep.unionByName(copies)
        else:
            stored, rewritten, days = None, mark(new), own
        if stored is not None:
            # Stage the new partition contents before the table that they come from changes.
            rewritten.write.mode("overwrite").parquet(f"{stage}/rows")
            rewritten = spark.read.schema(stored_schema).parquet(f"{stage}/rows")
        parts = spark.createDataFrame([tuple(part or None for part in day.split("/")) for day in days], ", ".join(f"{k} string" for k in keys))
        writers.write_partitioned(rewritten, enriched_path, keys, dynamic=True)
        fresh = live_rows(writers.read_partitioned_parquet(spark, enriched_path, stored_schema)
                          .filter(transaction_index.in_days(days)))
        summary = reports.daily_summary(fresh, as_of)
        # A touched day left without live sales gets one marker row, so its partition is
        # overwritten too; readers skip rows with no transactions.
        emptied = parts.join(fresh.select(*keys), keys, "left_anti").distinct()
        markers = emptied.select(*keys, *[
            (F.lit(0).cast(f.dataType) if f.name == "total_transactions" else
             F.lit(as_of).cast("date") if f.name == "processing_date" else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in summary.schema.fields if f.name not in keys])
        writers.write_partitioned(summary.unionByName(markers), summary_path, keys, dynamic=True)
        index.add(new, load)
        _remove(spark, stage)  # written above by this same batch

    q = (raw_stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(merge_batch).trigger(availableNow=True).start())
    q.awaitTermination()
    return summary_path


DELETED = "_deleted"


def live_rows(stored: DataFrame) -> DataFrame:
    """The kept copy of every transaction in an incrementally maintained enriched store."""
    return stored.filter(~F.col(DELETED)).drop(DELETED)


def live_summary(summary: DataFrame) -> DataFrame:
    """Summary rows of an incrementally maintained summary, without emptied-day markers."""
    return summary.filter(F.col("total_transactions") > 0)


def _enriched_schema():
    from saleslake.plans.sales import enriched_schema
    return enriched_schema()


def _remove(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

