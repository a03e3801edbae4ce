"""Checkout counts per user in event-time windows from JSON click events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLICK_FIELDS = "user_id string, page string, ts string"
CHECKOUT_PAGE = "checkout"


def parse_clicks(raw: DataFrame) -> DataFrame:
    """Parsed events: user_id, page, event time ``ts`` (UTC), plus ``_valid``.

    A payload that is not a JSON object, or lacks a parseable ts, is invalid.
    """
    parsed = F.from_json(F.col("payload"), CLICK_FIELDS)
    ts_text = parsed.getField("ts")
    ts = F.coalesce(F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
                    F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))
    return raw.select("seq", "received_at", "payload",
                      parsed.getField("user_id").alias("user_id"),
                      parsed.getField("page").alias("page"), ts.alias("ts")) \
        .withColumn("_valid", F.col("ts").isNotNull())


def checkout_counts(events: DataFrame, window: str = "10 seconds", watermark: str = "1 minute") -> DataFrame:
    """Count checkout views per user per tumbling event-time window (works on batch or stream)."""
    checkouts = events.filter(F.col("_valid") & (F.col("page") == CHECKOUT_PAGE))
    if events.isStreaming:
        checkouts = checkouts.withWatermark("ts", watermark)
    return (checkouts.groupBy(F.window("ts", window), "user_id")
            .agg(F.count(F.lit(1)).alias("checkout_count"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "user_id", "checkout_count"))


def run_checkout_stream(spark: SparkSession, source: DataFrame, out: str, checkpoint: str) -> str:
    """Run the click stream until the available input is drained.

    Malformed events are appended to ``out/quarantine``, windows to ``out/windows`` once the watermark
    has passed their end. Both sinks record what each micro-batch wrote, so a restart neither loses
    nor doubles a window. Rows behind the watermark are dropped by the state store.
    """
    events = parse_clicks(source)
    bad = events.filter(~F.col("_valid")).select("seq", "received_at", "payload")
    sinks = {"quarantine": bad, "windows": checkout_counts(events)}
    runs = [rows.writeStream.format("parquet").outputMode("append").option("path", f"{out}/{name}")
            .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start()
            for name, rows in sinks.items()]
    for run in runs:
        run.awaitTermination()
    return out


def closing_event(raw: DataFrame) -> DataFrame:
    """A checkout of nobody a day after the last click: it moves the watermark past all windows.

    Its own window never finishes, so it is not counted. Send it only when no more clicks follow."""
    last = F.coalesce(F.max("received_at"), F.to_timestamp(F.lit("1970-01-01"))) + F.expr("interval 1 day")
    time = F.date_format(last, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return raw.agg((F.coalesce(F.max("seq"), F.lit(0)) + 1).cast("long").alias("seq"), last.alias("received_at"),
                   F.format_string('{"page": "%s", "ts": "%s"}', F.lit(CHECKOUT_PAGE), time).alias("payload"))


def final_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts of all finished windows that the stream has written."""
    return spark.read.parquet(f"{out}/windows")
