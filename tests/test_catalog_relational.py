"""Catalog registration with later partitions, and the generic relational helpers."""

import logging
import os
import tempfile

from pyspark.sql import functions as F

from saleslake.operators import relational
from saleslake.sources import catalog

SCHEMA = "transaction_id string, total_amount double, year string, month string, day string"


def test_registered_table_sees_partitions_added_later(spark, caplog):
    root = os.path.join(tempfile.mkdtemp(prefix="saleslake-cat-"), "sales")
    first = spark.createDataFrame([("T1", 1.0, "2024", "01", "05")], SCHEMA)
    first.write.partitionBy("year", "month", "day").parquet(root)
    schema = spark.createDataFrame([], SCHEMA).schema
    with caplog.at_level(logging.WARNING):
        catalog.register_table(spark, "sales_test", root, schema, ["year", "month", "day"], database="saleslake_test")
    assert not [r for r in caplog.records if "drift" in r.getMessage()]
    assert spark.table("saleslake_test.sales_test").count() == 1
    later = spark.createDataFrame([("T2", 2.0, "2024", "02", "07"), ("T3", 3.0, "2024", "02", "07")], SCHEMA)
    later.write.mode("append").partitionBy("year", "month", "day").parquet(root)
    catalog.refresh_partitions(spark, "sales_test", "saleslake_test")
    summary = catalog.table_summary(spark, "sales_test", ["year", "month", "day"], "saleslake_test").first()
    assert (summary.row_count, summary.partition_count, summary.column_count) == (3, 2, 5)
    months = {r.month for r in spark.table("saleslake_test.sales_test").collect()}
    assert months == {"01", "02"}


def test_schema_drift_is_logged(spark, caplog):
    root = tempfile.mkdtemp(prefix="saleslake-drift-")
    spark.createDataFrame([("C1", 5)], "customer_id string, visits long").write.mode("overwrite").parquet(root)
    declared = spark.createDataFrame([], "customer_id string, visits double, tier string").schema
    with caplog.at_level(logging.WARNING):
        drift = catalog.log_schema_drift(spark, "customers_test", root, declared)
    assert sorted(drift) == ["missing in files: tier", "type of visits: files bigint, table double"]


def test_relational_helpers(spark):
    a = spark.createDataFrame([("x", 1)], "k string, v long")
    b = spark.createDataFrame([("y", 2, "extra")], "k string, v long, w string")
    u = relational.union_by_name([a, b, a])
    assert u.count() == 3 and u.filter(F.col("w").isNull()).count() == 2
    sizes = spark.createDataFrame([("bulk",), ("single",), ("medium",), (None,), ("small",)], "s string")
    ordered = [r.s for r in relational.sort_by_ordinal(sizes, "s", ["single", "small", "medium", "bulk"]).collect()]
    assert ordered == ["single", "small", "medium", "bulk", None]
    shares = relational.share_of_total(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long"), "n", "pct")
    assert {r.k: r.pct for r in shares.collect()} == {"a": 33.33, "b": 66.67}
    top = relational.ranked_top_k(spark.createDataFrame([(i, i % 3) for i in range(10)], "id long, g long"),
                                  [F.col("g").desc(), F.col("id").asc()], 3)
    assert [(r["rank"], r.id) for r in top.collect()] == [(1, 2), (2, 5), (3, 8)]
    assert relational.preview(u, ["k"], n=2, order_by=["k"]).count() == 2
