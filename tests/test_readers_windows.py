"""Readers over mixed folders, period filters and the rolling window's bounds, on rows built here."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from saleslake.operators import dashboards, timeseries
from saleslake.sources import files


def test_partitioned_reader_skips_other_formats_and_keeps_text_partitions(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="saleslake-mixed-"), "sales")
    a = spark.createDataFrame([("T1", 1.0, "2024", "01", "05"), ("T2", 2.0, "2024", "02", "29")],
                              "transaction_id string, total_amount double, year string, month string, day string")
    a.write.partitionBy("year", "month", "day").parquet(root)
    # A JSON file and a folder marker landed in the same folders must be ignored.
    with open(os.path.join(root, "year=2024", "month=01", "day=05", "batch.json"), "w") as fh:
        fh.write('{"transaction_id": "J1"}\n')
    open(os.path.join(root, "year=2024", "month=01", "_SUCCESS_marker"), "w").close()
    schema = "transaction_id string, total_amount double, year string, month string, day string"
    got = sorted(map(tuple, files.read_partitioned(spark, root, schema=spark.createDataFrame([], schema).schema,
                                                   glob="*.parquet").collect()))
    assert got == [("T1", 1.0, "2024", "01", "05"), ("T2", 2.0, "2024", "02", "29")]
    ranged = files.read_date_range(spark, root, dt.date(2024, 1, 31), dt.date(2024, 3, 1),
                                   schema=spark.createDataFrame([], schema).schema)
    assert [r.transaction_id for r in ranged.collect()] == ["T2"]
    assert files.read_date_range(spark, root, dt.date(2024, 3, 1), dt.date(2024, 1, 1),
                                 schema=spark.createDataFrame([], schema).schema).count() == 0


def test_merged_reader_unions_added_columns(spark):
    root = tempfile.mkdtemp(prefix="saleslake-merge-")
    spark.createDataFrame([("C1", "a@x")], "customer_id string, email string").write.parquet(os.path.join(root, "v1"))
    spark.createDataFrame([("C2", "b@x", "gold")], "customer_id string, email string, customer_tier string") \
        .write.parquet(os.path.join(root, "v2"))
    got = {r.customer_id: r.customer_tier for r in files.read_merged(spark, os.path.join(root, "*")).collect()}
    assert got == {"C1": None, "C2": "gold"}


def sales_on(spark, days):
    rows = [(f"T{i}", "US-EAST" if i % 2 else None, d, 10.0 * (i + 1)) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, "transaction_id string, region string, transaction_date date, total_amount double")


def test_period_filters_bounds(spark):
    as_of = dt.date(2025, 4, 10)
    days = [as_of, as_of - dt.timedelta(days=6), as_of - dt.timedelta(days=7), as_of - dt.timedelta(days=29),
            as_of - dt.timedelta(days=30), dt.date(2025, 1, 1), dt.date(2025, 3, 31), dt.date(2024, 12, 31),
            as_of + dt.timedelta(days=1), None]
    df = sales_on(spark, days).withColumn("region", F.lit("US-EAST"))
    ids = lambda p: sorted(r.transaction_id for r in dashboards.filter_period(df, as_of, p).collect())
    assert ids("7d") == ["T0", "T1"]
    assert ids("30d") == ["T0", "T1", "T2", "T3", "T6"]
    assert ids("quarter") == ["T3", "T4", "T5", "T6"]
    assert len(ids(None)) == len(days)
    assert dashboards.filter_period(df, as_of, None, region="us-east").count() == 0


def test_rolling_window_spans_31_calendar_days(spark):
    base = dt.date(2024, 3, 31)
    days = [base, base, base - dt.timedelta(days=30), base - dt.timedelta(days=31), base - dt.timedelta(days=1)]
    df = sales_on(spark, days).withColumn("region", F.lit("R"))
    df = df.unionByName(sales_on(spark, [base]).withColumn("transaction_id", F.lit("N0")).withColumn("region", F.lit(None).cast("string")))
    df = df.unionByName(sales_on(spark, [None]).withColumn("transaction_id", F.lit("U")).withColumn("region", F.lit("R")))
    out = {r.transaction_id: r for r in timeseries.rolling_revenue(df).collect()}
    assert "U" not in out
    # T0, T1 on base see T0, T1, T2 (30 days back) and T4; T3 (31 days back) is outside.
    assert out["T0"].rolling_count_30d == 4 and out["T0"].rolling_sum_30d == 10 + 20 + 30 + 50
    assert out["T1"].rolling_sum_30d == out["T0"].rolling_sum_30d
    assert out["T3"].rolling_count_30d == 1
    assert out["N0"].rolling_count_30d == 1 and out["N0"].region is None
