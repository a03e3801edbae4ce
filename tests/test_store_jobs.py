"""Jobs over stored tables: day reports, previews, catalogue refresh and the customer dimension."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslake import schemas
from saleslake.operators import active, quality
from saleslake.plans import customers as customer_jobs
from saleslake.plans import modeling, sales, store_jobs
from saleslake.session import scratch_dir
from saleslake.sources import compaction, dimension, lake, scans, transaction_index, writers


def test_day_reports_add_up_and_read_one_partition(spark, sf_small):
    day = sales.enriched(spark, sf_small).where("year = '2025' and month = '11' and day = '18'")
    count, revenue = day.agg(F.count("*"), F.round(F.sum("total_amount"), 2)).first()
    found = store_jobs.ingestion_day_reports(spark, sf_small)
    totals = {r.report: (r.n, r.revenue) for r in found.groupBy("report").agg(F.sum("transactions").alias("n"), F.round(F.sum("revenue"), 2).alias("revenue")).collect()}
    assert count and set(totals) == set(store_jobs.DAY_REPORTS)
    assert all(total == (count, revenue) for name, total in totals.items() if name != "top_customers")
    assert found.where("report = 'top_customers'").count() == min(5, day.select("customer_id").distinct().count())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(day#" in plan


def test_preview_rows_are_stored_sales(spark, sf_small):
    rows = store_jobs.preview_enriched_sales(spark, sf_small).collect()
    stored = {tuple(r) for r in sales.enriched(spark, sf_small).select(*store_jobs.PREVIEW_COLUMNS).collect()}
    assert len({r.transaction_id for r in rows}) == 10 and {tuple(r) for r in rows} <= stored


def test_catalogue_takes_the_last_upload(spark):
    # Made-up product files for the test.
    old = spark.createDataFrame([("P1", "Lamp", "Home", 5.0, True, "Acme"), ("P2", "Cup", "Home", 1.0, True, None)], schemas.PRODUCTS)
    csv = 'product_id,name,category,price,in_stock\nP1,"Lamp, ""big""",Home,7.5,TRUE\nP3,Pen,,two,no\nP1,Last,,,false\n,None,,,\n'
    json = '[{"product_id": "P2", "name": "Cup", "manufacturer": "Bell"}, {"product_id": "P4", "price": 3}]'
    day = dt.datetime(2025, 1, 1)
    files = [(1, "a.csv", "products", "csv", day, csv), (2, "b.json", "products", "json", day + dt.timedelta(days=1), json),
             (3, "c.json", "products", "json", day, json[:30]), (4, "d.csv", "sales", "csv", day, "product_id\nP9\n")]
    landed = spark.createDataFrame(files, "file_id long, path string, source string, format string, landed_at timestamp, body string")
    out = tempfile.mkdtemp(prefix="saleslake-catalog-")
    catalog = store_jobs.refresh_catalog(spark, old, landed, out)
    assert sorted(map(tuple, catalog.collect())) == [
        ("P1", "Last", None, None, False, None, "a.csv"), ("P2", "Cup", None, None, None, "Bell", "b.json"),
        ("P3", "Pen", None, None, None, None, "a.csv"), ("P4", None, None, 3.0, None, None, "b.json")]
    assert [r.path for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == ["c.json"]
    again = store_jobs.refresh_catalog(spark, catalog.drop("source_path"), landed, tempfile.mkdtemp(prefix="saleslake-catalog-"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, catalog.collect()))


def test_repeated_merges_leave_the_dimension(spark, sf_small):
    versions, store = lake.read_table(spark, sf_small, "customers"), tempfile.mkdtemp(prefix="saleslake-dimension-")
    assert dimension.read_customers(spark, store) is None
    first = sorted(map(str, dimension.merge_customers(spark, store, versions).collect()))
    assert sorted(map(str, dimension.merge_customers(spark, store, versions.where("country is not null")).collect())) == first
    assert dimension.latest_version(spark, store) == 2


def test_the_report_lists_exactly_the_partitions_that_were_read(spark, sf_small):
    stored = store_jobs.stored_sales(spark, sf_small, scratch_dir(spark, "test-pruning"))
    rows = store_jobs.pruning_report(spark, stored).collect()
    days = {(r.year, r.month, r.day): r["count"] for r in stored.groupBy("year", "month", "day").count().collect()}
    for name, values in store_jobs.PRUNING_FILTERS.items():
        assert {(r.year, r.month, r.day): r.partition_rows for r in rows if r.report_filter == name} == {d: n for d, n in days.items() if d[: len(values)] == values}
    assert all(r.files_read > 0 and r.bytes_read > 0 for r in rows)
    assert store_jobs.pruning_report(spark, stored, {"none": ("1999",)}).count() == 0
    # A filter on text that Spark cannot push down reads every partition, and the report shows it.
    needless = stored.where(F.concat("region", "year") == "x2025").groupBy("region").count()
    needless.collect()
    assert scans.partitions_read(spark, needless).count() == len(days)


def rows_of(table):
    return sorted(map(str, table.collect()))


def test_compaction_keeps_all_rows_and_is_done_once(spark, sf_small, monkeypatch):
    raw = lake.read_table(spark, sf_small, "purchases").where("year = '2025' and month in ('03', '04')")
    path = f"{scratch_dir(spark, 'test-compaction')}/sales"
    for _ in range(2):
        writers.write_partitioned(raw, path, schemas.PARTITION_COLUMNS, mode="append")
    before = rows_of(writers.read_partitioned_parquet(spark, path, schemas.PURCHASES))

    def stopped(*_):
        raise RuntimeError("stopped for the test")

    replace = compaction._replace
    monkeypatch.setattr(compaction, "_replace", stopped)
    with pytest.raises(RuntimeError):
        compaction.compact(spark, path)
    assert rows_of(writers.read_partitioned_parquet(spark, path, schemas.PURCHASES)) == before
    monkeypatch.setattr(compaction, "_replace", replace)
    assert compaction.finish_interrupted(spark, path) == 1
    found = compaction.compact(spark, path).collect()
    assert rows_of(writers.read_partitioned_parquet(spark, path, schemas.PURCHASES)) == before
    assert {r.files_after for r in found} == {1} and sum(r.row_count for r in found) == len(before)


def test_large_days_get_several_files(spark, monkeypatch):
    monkeypatch.setattr(compaction, "LEAST_BYTES", 20_000)
    monkeypatch.setattr(compaction, "GOOD_BYTES", 30_000)
    path = f"{scratch_dir(spark, 'test-compaction')}/sales"
    rows = spark.range(60_000).select(F.md5(F.col("id").cast("string")).alias("transaction_id"), F.lit("2025").alias("year"), F.lit("01").alias("month"),
                                      F.when(F.col("id") % 10 == 0, "02").otherwise("01").alias("day"))
    rows.repartition(400).write.partitionBy("year", "month", "day").parquet(path)
    found = {r.day: r for r in compaction.compact(spark, path).collect()}
    assert found["01"].row_count == 54_000 and found["01"].files_before == 400 and 10 < found["01"].files_after < 200
    again = {r.day: r for r in compaction.compact(spark, path).collect()}
    assert all(again[d].files_before == again[d].files_after == found[d].files_after for d in again)


def test_loads_open_only_the_days_that_hold_their_transactions(spark, sf_small):
    accepted, store = quality.clean_sales(lake.read_table(spark, sf_small, "purchases")), scratch_dir(spark, "test-deliveries")
    months = sorted({(r.year, r.month) for r in accepted.select("year", "month").distinct().collect()})[:6]
    for year, month in [*months, months[3]]:  # the fourth one again
        store_jobs.load_deliveries(spark, accepted.where((F.col("year") == year) & (F.col("month") == month)), store, f"{year}-{month}")
    rows = accepted.select("transaction_id", "year", "month", "day").toPandas()
    report = {r.load_month: r for r in store_jobs.delivery_report(spark, store).collect()}
    repeated = 0
    for year, month in months:
        own = rows[(rows.year == year) & (rows.month == month)]
        held = rows[(rows.year + rows.month < year + month) & rows.transaction_id.isin(own.transaction_id)]
        days = len(held[["year", "month", "day"]].drop_duplicates())
        assert tuple(report[f"{year}-{month}"]) == (f"{year}-{month}", len(own), own.transaction_id.nunique(), held.transaction_id.nunique(), days, days)
        repeated += days
    assert repeated
    assert writers.read_partitioned_parquet(spark, f"{store}/sales").count() == len(rows[(rows.year + rows.month).isin([y + m for y, m in months])])


def test_customers_over_ranges_are_counted_within_a_tenth(spark, sf_mid):
    tx = sales.enriched(spark, sf_mid)
    first, last = dt.date(2025, 2, 1), dt.date(2025, 2, 9)
    found = active.active_customers(active.daily_customers(tx), first, last, (1, 7, 60, 400))
    error = active.measured_error(found, tx).toPandas()
    assert len(error) == found.count() and set(error.range_end) == {first + dt.timedelta(days=k) for k in range(9)}
    assert error.error_pct.max() < 10 and error.customers.max() > 500


def test_an_export_reads_back_as_written(spark):
    # Made-up text for the test: quotes, line breaks, outer spaces, and null beside the empty string.
    rows = [('a "b", c', 1), ("two\nlines", None), ("", 3), (None, 4), (" x ", 5), ("back\\slash", 6)]
    path = f"{scratch_dir(spark, 'test-export')}/rows"
    writers.export_csv(spark.createDataFrame(rows, "name string, n int"), path)
    back = spark.read.schema("name string, n int").options(**{**writers.EXACT_CSV, "nullValue": None, "multiLine": True}).csv(path)
    assert sorted(map(str, map(tuple, back.collect()))) == sorted(map(str, rows))


def test_basic_segments_hold_every_dated_customer_once(spark, sf_small):
    found = modeling.segment_customers_basic(spark, sf_small).toPandas()
    profile = customer_jobs.customer_profile(spark, sf_small).where("days_since_purchase is not null").toPandas()
    assert sorted(found.customer_id) == sorted(profile.customer_id) and set(found.prediction) == {0, 1, 2}
    columns = ["total_spent", "num_purchases", "days_since_purchase"]
    centres = found.groupby("prediction")[columns].mean()
    distance = np.stack([((found[columns] - centres.loc[k]) ** 2).sum(axis=1) for k in range(3)])
    assert (distance.argmin(axis=0) == found.prediction).mean() > 0.97


def test_index_is_searched_without_sending_a_load_to_the_driver(spark):
    index = transaction_index.TransactionIndex(spark, f"{scratch_dir(spark, 'test-index')}/index")
    stored = spark.createDataFrame([("T1", "2025", "01", "01"), ("T2", "2025", "01", "02")], "transaction_id string, year string, month string, day string")
    index.add(stored, "2025-01")
    ids = spark.createDataFrame([("T2",), ("T3",)], "transaction_id string")
    assert index.days(ids, "2025-02") == ["2025/01/02"]
    assert "Broadcast" not in index.holding(ids, "2025-02")._jdf.queryExecution().executedPlan().toString()
