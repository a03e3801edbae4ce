"""Customer dimension upserts on the small lake tables."""

import re

from pyspark.sql import functions as F

from saleslake.operators import companions, customers
from saleslake.sources import lake


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_upsert_in_batches_equals_latest_versions(spark, sf_small):
    versions = lake.read_table(spark, sf_small, "customers")
    whole = customers.current_customers(versions)
    cut = versions.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    early = versions.filter(F.unix_micros("ingested_at") <= cut)
    late = versions.filter(F.unix_micros("ingested_at") > cut)
    dim = customers.upsert_customers(None, early)
    dim = customers.upsert_customers(dim, late)
    assert rows(dim) == rows(whole)
    again = customers.upsert_customers(dim, versions)
    assert rows(again) == rows(whole)
    assert whole.count() == versions.select("customer_id").distinct().count()


def test_pairs_of_products_are_counted_by_numbers(spark):
    sales = spark.createDataFrame([("C1", "P10"), ("C1", "P9"), ("C2", "P9"), ("C2", "P10"), ("C2", "P1"), ("C3", None)], "customer_id string, product_id string")
    found = companions.bought_together(sales)
    assert sorted((r.product_id, r["rank"], r.companion_id, r.shared_customers, r.lift) for r in found.collect()) == [
        ("P1", 1, "P10", 1, 1.5), ("P1", 2, "P9", 1, 1.5), ("P10", 1, "P9", 2, 1.5), ("P10", 2, "P1", 1, 1.5), ("P9", 1, "P10", 2, 1.5), ("P9", 2, "P1", 1, 1.5)]
    assert re.search(r"Aggregate \[product#\d+L, companion#\d+L\]", found._jdf.queryExecution().optimizedPlan().toString())
