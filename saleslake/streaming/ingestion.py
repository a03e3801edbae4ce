"""Ingestion-run metrics per tumbling period, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ingestion_metrics(runs: DataFrame, period: str = "5 minutes", alert_rate: float = 0.05,
                      watermark: str = "1 hour") -> DataFrame:
    """Per epoch-aligned period: runs, records, failures, mean duration, error rate, alert."""
    if runs.isStreaming:
        runs = runs.withWatermark("started_at", watermark)
    agg = runs.groupBy(F.window("started_at", period)).agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("record_count"), F.lit(0)).cast("long").alias("records_ingested"),
        F.count_if(F.col("status") == "Failed").alias("errors"),
        F.avg("duration_ms").alias("avg_duration_ms"))
    rate = F.col("errors").cast("double") / F.col("runs").cast("double")
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "runs", "records_ingested", "errors", "avg_duration_ms",
                      rate.alias("error_rate"), (rate > alert_rate).alias("alert"))


def run_metrics_stream(runs_stream: DataFrame, out: str, checkpoint: str, period: str = "5 minutes",
                       watermark: str = "1 hour") -> str:
    """Maintain the per-period metrics from a stream of ingestion runs until the input drains.

    Update mode: each micro-batch writes the periods it changed into its own ``batch_id`` folder
    (overwritten on retry); :func:`latest_metrics` keeps each period's latest row.
    """
    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{out}/updates/batch_id={batch_id}")

    q = (ingestion_metrics(runs_stream, period, watermark=watermark).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).foreachBatch(write_updates)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return out


def latest_metrics(spark, out: str) -> DataFrame:
    updates = spark.read.parquet(f"{out}/updates")
    cols = [c for c in updates.columns if c not in ("window_start", "batch_id")]
    latest = updates.groupBy("window_start").agg(
        F.max_by(F.struct(*cols), F.col("batch_id").cast("long")).alias("r"))
    return latest.select("window_start", *[F.col(f"r.{c}").alias(c) for c in cols])
