"""Streaming and end-to-end refresh jobs over the lake folder.

The lake tables are replayed as arrival-ordered files in a scratch folder, the way new click,
landing and sales files arrive, and each job consumes them with a file-source stream that
keeps its progress in a checkpoint.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake import schemas, session
from saleslake.operators import enrich, quality, reports
from saleslake.plans import DEFAULT_AS_OF, DEFAULT_NOW
from saleslake.sources import landing, lake, writers
from saleslake.streaming import clicks, deduplication, incremental, ingestion, late_clicks

log = logging.getLogger(__name__)


def replay_as_files(df: DataFrame, folder: str, order_key: Column, arrivals: int,
                    deliver: Callable[[], object] = lambda: None) -> str:
    """Write ``df`` into ``folder`` as consecutive ranges of ``order_key`` and call ``deliver`` after each.

    Rows without a key come first. The range bounds come from one approximate-quantile aggregate.
    A range is written in parallel by the tasks that read it, without a shuffle.
    """
    key = df.withColumn("_k", order_key)
    probs = [i / arrivals for i in range(1, arrivals)]
    bounds = key.agg(F.percentile_approx(F.col("_k"), probs, 10000).alias("b")).first()["b"] or []
    bounds = sorted(set(bounds))
    number = sum((F.when(F.col("_k") > bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    for i in range(len(bounds) + 1):
        key.where(number == i).drop("_k").write.mode("append").parquet(folder)
        deliver()
    return folder


def checkout_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the clicks in arrival order, then let time pass so that the last windows finish."""
    root = session.scratch_dir(spark, "clicks")
    incoming, raw = f"{root}/incoming", lake.read_table(spark, data_dir, "clickstream")

    def deliver() -> None:
        stream = spark.readStream.schema(schemas.CLICKSTREAM).parquet(incoming)
        clicks.run_checkout_stream(spark, stream, f"{root}/out", f"{root}/checkpoint")

    replay_as_files(raw, incoming, F.unix_micros("received_at"), 8, deliver)
    clicks.closing_event(raw).write.mode("append").parquet(incoming)
    deliver()
    return clicks.final_counts(spark, f"{root}/out")


@session.in_utc
def late_click_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the clicks in arrival order and count the checkouts that came in time and those that did not."""
    root = session.scratch_dir(spark, "late-clicks")

    def deliver() -> None:
        stream = spark.readStream.schema(schemas.CLICKSTREAM).parquet(f"{root}/incoming")
        late_clicks.run_late_policy(spark, stream, f"{root}/out", f"{root}/checkpoint")

    replay_as_files(lake.read_table(spark, data_dir, "clickstream"), f"{root}/incoming", F.unix_micros("received_at"), 4, deliver)
    return late_clicks.final_counts(spark, f"{root}/out")


def ingestion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingestion.ingestion_metrics(lake.read_table(spark, data_dir, "ingest_runs"), "5 minutes")


INGESTED_COLUMNS = ["source_path", "transaction_id", "customer_id", "product_id", "quantity",
                    "unit_price", "total_amount"]


@session.in_utc
def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver landed files in two arrivals and run the incremental conversion after each."""
    root = session.scratch_dir(spark, "ingest")
    files = lake.read_table(spark, data_dir, "landed_files").select("path", "source", "format", "body", "landed_at")
    cut = files.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).scalar()
    incoming = f"{root}/incoming"
    late = F.coalesce(F.unix_micros("landed_at") > cut, F.lit(False))  # files without an upload time come first
    first, second = files.filter(~late), files.filter(late)
    first.write.mode("append").parquet(incoming)
    schema = first.schema
    for arrival in (1, 2):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 4).parquet(incoming)
        out = incremental.ingest_new_files(spark, stream, f"{root}/out", f"{root}/checkpoint")
        if arrival == 1:
            second.write.mode("append").parquet(incoming)
    return spark.read.parquet(out).select(*INGESTED_COLUMNS)


SUMMARY_REFRESH_COLUMNS = ["year", "month", "day", "region", "total_transactions", "total_revenue",
                           "unique_customers", "unique_products"]


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw purchases in ingestion order and keep the daily summary current."""
    root = session.scratch_dir(spark, "refresh")

    def deliver() -> None:
        stream = spark.readStream.schema(schemas.PURCHASES).parquet(f"{root}/incoming")
        incremental.refresh_summary(spark, stream, f"{root}/store", f"{root}/checkpoint", DEFAULT_NOW, DEFAULT_AS_OF)

    replay_as_files(lake.read_table(spark, data_dir, "purchases"), f"{root}/incoming",
                    F.concat("year", "month", "day").cast("long"), 2, deliver)
    return incremental.live_summary(writers.read_partitioned_parquet(spark, f"{root}/store/daily_summary")).select(*SUMMARY_REFRESH_COLUMNS)


DEDUPLICATED_COLUMNS = ["transaction_id", "transaction_date", "customer_id", "product_id", "total_amount", "region", "copies"]


def deduplicate_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw purchases in ingestion order into a table with one row for each transaction."""
    root = session.scratch_dir(spark, "deduplicated")

    def deliver() -> None:
        stream = spark.readStream.schema(schemas.PURCHASES).parquet(f"{root}/incoming")
        deduplication.run_deduplication(spark, stream, f"{root}/sales", f"{root}/checkpoint")

    replay_as_files(lake.read_table(spark, data_dir, "purchases"), f"{root}/incoming",
                    F.concat("year", "month", "day").cast("long"), 4, deliver)
    return deduplication.stored_sales(spark, f"{root}/sales").select(*DEDUPLICATED_COLUMNS)


CURATED_COLUMNS = ["year", "month", "day", "region", "total_transactions", "total_revenue",
                   "unique_customers", "weekend_transactions"]


def run_nightly(spark: SparkSession, raw: DataFrame, root: str, now=DEFAULT_NOW, as_of=DEFAULT_AS_OF) -> dict:
    """Land, read back, clean and enrich, write processed, then the curated daily summary.

    Processed and curated zones are overwritten, so a rerun leaves them unchanged (repeated
    landings are exact copies, which the deduplication removes).
    """
    landed = landing.land_batches(raw, f"{root}/raw", "sales", "json")
    back = landing.read_landed(spark, landed, "json")
    processed = f"{root}/processed/sales_enriched_transactions"
    tx = enrich.enrich_sales(back, now)
    writers.write_partitioned(tx, processed, schemas.PARTITION_COLUMNS)
    from saleslake.plans.sales import enriched_schema
    written = writers.read_partitioned_parquet(spark, processed, enriched_schema())
    curated = f"{root}/curated/daily_summary"
    writers.write_partitioned(reports.daily_summary(written, as_of), curated, schemas.PARTITION_COLUMNS)
    counts = quality.acceptance_counts(back).first().asDict()
    log.info("nightly run counts: %s", counts)
    return {"raw": landed, "processed": processed, "curated": curated}


def raw_to_curated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_nightly(spark, lake.read_table(spark, data_dir, "purchases"), session.scratch_dir(spark, "nightly"))
    return writers.read_partitioned_parquet(spark, out["curated"]).select(*CURATED_COLUMNS)
