"""Checkout counts that leave out clicks which arrived too late, however the stream is cut into batches.

A checkout is late when its window ended more than the allowed delay before the latest event time
seen so far. "So far" follows the arrival times, not the batches: every event is judged by the clicks
that arrived before it. Within a batch that is a running maximum, taken per minute of arrival and
carried over the minutes; between batches three numbers are handed on. So a replay in other batches,
or a restart, gives the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.streaming import clicks

WINDOW = "10 seconds"
ALLOWED_DELAY_SECONDS = 60
SECOND = 1_000_000
#: What one batch hands on: the last arrival, and the latest event time before it and up to it.
PROGRESS = "last long, before_last long, up_to_last long"
COUNTS = ["window_start", "window_end", "user_id", "checkout_count", "late_count"]


def latest_before(events: DataFrame, progress: tuple[int | None, int | None, int | None]) -> DataFrame:
    """Add ``latest``: the largest event time of all events that arrived earlier, here or in batches before.

    ``events`` has ``arrived`` and ``happened`` (microseconds); ``progress`` is that of the batch before.
    """
    last, before_last, up_to_last = (F.lit(x).cast("long") for x in progress)
    minute = F.floor(F.col("arrived") / (60 * SECOND)).alias("minute")
    minutes = events.groupBy(minute).agg(F.max("happened").alias("most"))  # one row for each minute
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("minute", F.max("most").over(earlier).alias("_minutes"))
    within = Window.partitionBy("minute").orderBy("arrived").rangeBetween(Window.unboundedPreceding, -1)
    carried = F.when(F.col("arrived") > last, up_to_last).otherwise(before_last)
    return (events.withColumn("minute", minute).withColumn("_within", F.max("happened").over(within)).join(minutes, "minute")
            .withColumn("latest", F.greatest("_within", "_minutes", carried)).drop("minute", "_within", "_minutes"))


def judged_checkouts(events: DataFrame, progress: tuple = (None, None, None)) -> DataFrame:
    """Every parseable checkout event with its window and whether it came too late."""
    slim = events.where("_valid").select("seq", "received_at", "user_id", "page", "ts", F.unix_micros("ts").alias("happened"),
                                         F.coalesce(F.unix_micros("received_at"), F.lit(0)).alias("arrived"))
    window = F.window("ts", WINDOW)
    late = F.unix_micros("window_end") + ALLOWED_DELAY_SECONDS * SECOND < F.col("latest")
    return (latest_before(slim, progress).where(F.col("page") == clicks.CHECKOUT_PAGE)
            .select("seq", "received_at", "user_id", "ts", window.start.alias("window_start"), window.end.alias("window_end"), "latest")
            .withColumn("late", F.coalesce(late, F.lit(False))).drop("latest"))


def next_progress(events: DataFrame, progress: tuple) -> DataFrame:
    """The one row that the next batch needs of this one and those before."""
    last, before_last, up_to_last = (F.lit(x).cast("long") for x in progress)
    times = events.where("_valid").groupBy(F.coalesce(F.unix_micros("received_at"), F.lit(0)).alias("arrived")).agg(F.max(F.unix_micros("ts")).alias("most"))
    final = F.greatest(times.agg(F.max("arrived")).scalar(), last)
    earlier = F.max(F.when(F.col("arrived") < final, F.col("most")))
    return times.agg(earlier.alias("earlier"), F.max("most").alias("most")).select(
        final.alias("last"), F.greatest("earlier", F.when(final > last, up_to_last).otherwise(before_last)).alias("before_last"),
        F.greatest("most", up_to_last).alias("up_to_last"))


def run_late_policy(spark: SparkSession, source: DataFrame, out: str, checkpoint: str) -> str:
    """Count the checkouts of a click stream until its input is drained.

    Clicks must arrive in order of ``received_at``. Per batch, folders under ``out`` receive the
    malformed events (quarantine), the late ones (late), partial counts and the progress. A batch that is
    repeated after a stop overwrites its own folders.
    """
    def count_batch(batch: DataFrame, batch_id: int) -> None:
        progress = tuple(spark.read.schema(PROGRESS).parquet(f"{out}/progress/batch_id={batch_id - 1}").first()) if batch_id else (None,) * 3
        events = clicks.parse_clicks(batch).persist()

        def write(rows: DataFrame, name: str) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")
            return spark.read.parquet(f"{out}/{name}/batch_id={batch_id}")

        write(events.where(~F.col("_valid")).select("seq", "received_at", "payload"), "quarantine")
        checkouts = write(judged_checkouts(events, progress), "checkouts")
        write(checkouts.where("late").drop("late"), "late")
        write(counted(checkouts), "counts")
        write(next_progress(events, progress), "progress")
        events.unpersist()

    run = (source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count_batch).trigger(availableNow=True).start())
    run.awaitTermination()
    return out


def counted(checkouts: DataFrame) -> DataFrame:
    return checkouts.groupBy("window_start", "window_end", "user_id").agg(
        F.count_if(~F.col("late")).alias("checkout_count"), F.count_if("late").alias("late_count"))


def final_counts(spark: SparkSession, out: str) -> DataFrame:
    """Counts over all batches so far: checkouts on time, and those left out."""
    return spark.read.parquet(f"{out}/counts").groupBy(*COUNTS[:3]).agg(*(F.sum(c).alias(c) for c in COUNTS[3:]))
