"""Forecasts, recommendations and segment moves: their laws, and that the future has no influence."""

import datetime as dt
import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saleslake.operators import customers, recommendations, segmentation
from saleslake.plans import outlook_jobs, sales
from saleslake.session import scratch_dir

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def tx(spark, sf_mid):
    path = scratch_dir(spark, "test-sales")
    sales.enriched(spark, sf_mid).write.parquet(path)
    return spark.read.parquet(path)


def test_churn_ranks_customers_and_ignores_the_future(spark, tx):
    as_of, out = outlook_jobs.CHURN_AS_OF, scratch_dir(spark, "test-churn")
    found = spark.read.parquet(outlook_jobs.run_churn(tx, out)).toPandas().set_index("customer_id")
    later = {r[0] for r in tx.where(F.col("transaction_date").between(F.lit(as_of + DAY), F.lit(as_of + 90 * DAY))).select("customer_id").distinct().collect()}
    churned = np.array([c not in later for c in found.index])
    chance = found.churn_probability.to_numpy()
    pairs = chance[churned][:, None] - chance[~churned][None]
    assert ((0 <= chance) & (chance <= 1)).all() and (pairs > 0).mean() > 0.6
    assert abs(chance.mean() - churned.mean()) < 0.1  # chances mean what they say
    rfm = customers.rfm_features(tx.where(F.col("transaction_date") <= F.lit(as_of)), as_of).toPandas().set_index("customer_id")
    assert len(rfm) == len(found)
    for name in ("total_spent", "purchase_count", "days_since_purchase"):
        assert (found[name] == rfm[name].reindex(found.index)).all()
    assert {r.split for r in spark.read.parquet(f"{out}/quality").collect()} == {"train", "test"}
    past = spark.read.parquet(outlook_jobs.run_churn(tx.where(F.col("transaction_date") <= F.lit(as_of)), scratch_dir(spark, "test-churn")))
    assert np.allclose(past.toPandas().set_index("customer_id").churn_probability.reindex(found.index), chance)


def test_next_year_revenue_beats_the_mean(spark, tx):
    found = spark.read.parquet(outlook_jobs.run_next_year_revenue(tx, scratch_dir(spark, "test-revenue"))).toPandas()
    train, test = found[found.split == "train"], found[found.split == "test"]
    cap = np.quantile(train.actual_revenue, 0.95)
    assert found.predicted_revenue.between(0, cap + 1e-6).all()
    real = test.actual_revenue.clip(upper=cap)
    mean = train.actual_revenue.clip(upper=cap).mean()
    assert ((test.predicted_revenue - real) ** 2).mean() < 0.9 * ((mean - real) ** 2).mean()
    total = tx.where("transaction_date between '2025-01-01' and '2025-12-31'").join(spark.createDataFrame(found[["customer_id"]]), "customer_id", "left_semi")
    assert round(found.actual_revenue.sum(), 2) == round(total.agg(F.sum("total_amount")).first()[0], 2)


def test_recommendations_are_new_and_better_than_chance(spark, tx):
    out = scratch_dir(spark, "test-recommendations")
    found = spark.read.parquet(outlook_jobs.run_recommendations(tx, out))
    known = tx.where(F.col("transaction_date") <= F.lit(outlook_jobs.RECOMMEND_AS_OF))
    assert found.join(known, ["customer_id", "product_id"]).isEmpty() and found.join(known, "product_id", "left_anti").isEmpty()
    assert found.select("customer_id", "product_id").distinct().count() == found.count()
    rows = found.toPandas().sort_values(["customer_id", "rank"])
    owned = {r[0]: r[1] for r in known.groupBy("customer_id").agg(F.count_distinct("product_id")).collect()}
    products = known.select("product_id").distinct().count()
    sizes = rows.groupby("customer_id")["rank"].agg(["size", "max"])
    assert all(sizes["size"] == sizes["max"]) and {c: min(5, products - n) for c, n in owned.items() if n < products} == sizes["size"].to_dict()
    assert (rows.groupby("customer_id").score.diff().dropna() <= 0).all()
    figures = spark.read.parquet(f"{out}/quality").first()
    assert figures.hits > 1.5 * figures.random_hits


def test_products_in_several_blocks_give_the_same_recommendations(spark, monkeypatch):
    rows = [(c, p, 1.0) for c in range(40) for p in range(30) if (c * 7 + p * p) % 5 == 0]
    strengths = spark.createDataFrame(rows, "customer int, product int, strength double")
    model = recommendations.train_preferences(strengths, rank=4)

    def best():
        rows = recommendations.best_products(model, strengths).toPandas().sort_values(["customer", "rank"])
        assert not rows.merge(strengths.toPandas(), on=["customer", "product"]).size
        return rows.score.to_numpy()

    whole = best()
    monkeypatch.setattr(recommendations, "BLOCK_PRODUCTS", 7)
    assert len(whole) == 5 * strengths.select("customer").distinct().count() and np.allclose(best(), whole)


def test_nobody_moves_between_equal_dates(spark, tx):
    as_of = outlook_jobs.MIGRATION_AS_OF
    same = spark.read.parquet(outlook_jobs.run_segment_migration(tx, scratch_dir(spark, "test-moves"), as_of, as_of)).collect()
    assert same and all(r.from_label == r.to_label and r.pct_of_from == 100 for r in same)
    out = scratch_dir(spark, "test-moves")
    moves = spark.read.parquet(outlook_jobs.run_segment_migration(tx, out)).collect()
    first = tx.groupBy("customer_id").agg(F.min("transaction_date").alias("first")).where(F.col("first") <= F.lit(as_of))
    assert sum(r.customers for r in moves) == first.count()
    assert sum(r.customers for r in moves if r.from_label is None) == first.where(F.col("first") > F.lit(outlook_jobs.MIGRATION_SINCE)).count()
    rfm = customers.rfm_features(tx.where(F.col("transaction_date") <= F.lit(as_of)), as_of)
    direct = segmentation.segment_customers(rfm)[0].select("customer_id", "segment_label")
    placed = segmentation.Yardstick.load(f"{out}/model").place(rfm).select("customer_id", "segment_label")
    assert placed.exceptAll(direct).isEmpty()


@pytest.mark.parametrize("job", [outlook_jobs.run_churn, outlook_jobs.run_next_year_revenue, outlook_jobs.run_recommendations])
def test_jobs_run_on_few_or_no_sales(spark, tx, job):
    one = tx.limit(1).withColumn("transaction_date", F.lit(dt.date(2024, 5, 5)))
    few = one.withColumn("customer_id", F.explode(F.array(F.lit("a"), F.lit("b"), F.lit("b")))).withColumn("total_amount", F.ascii("customer_id").cast("double"))
    found = spark.read.parquet(job(few, scratch_dir(spark, "test-small")))
    assert found.count() == (0 if job is outlook_jobs.run_recommendations else 2)
    assert spark.read.parquet(job(tx.where("false"), scratch_dir(spark, "test-small"))).count() == 0


def test_no_sales_give_no_moves(spark, tx):
    assert spark.read.parquet(outlook_jobs.run_segment_migration(tx.where("false"), scratch_dir(spark, "test-small"))).count() == 0


def test_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for job in (outlook_jobs.churn_prediction, outlook_jobs.next_year_revenue, outlook_jobs.product_recommendations, outlook_jobs.segment_migration):
        assert job(spark, folder).count() >= 0


def test_customers_are_scored_only_against_products_that_can_reach_them():
    # A few long vectors lead, and each customer likes them; the many short ones cannot compete.
    rng = np.random.default_rng(1)
    vectors = np.abs(rng.normal(size=(5000, 4))).astype(np.float32)
    vectors[20:] /= 100
    norms = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-norms, kind="stable")

    class Counted(np.ndarray):
        seen = 0

        def __getitem__(self, at):
            if isinstance(at, slice):
                Counted.seen += len(range(*at.indices(len(self))))
            return np.asarray(super().__getitem__(at))

    who = np.abs(rng.normal(size=(30, 4))).astype(np.float32)
    owned = [sorted(rng.choice(5000, 5, replace=False).tolist()) + [int(order[0])] for _ in who]
    block = SimpleNamespace(value=(order, vectors[order].view(Counted), norms[order]))
    batch = pa.RecordBatch.from_arrays([pa.array(range(30), pa.int32()), pa.array(who.tolist(), pa.list_(pa.float32())), pa.array(owned, pa.list_(pa.int32()))],
                                       ["customer", "features", "owned"])
    found = pa.Table.from_batches(recommendations._best(block, 0, 5)(iter([batch]))).to_pandas()
    scores = who @ vectors.T
    for customer, own in enumerate(owned):
        scores[customer, own] = -np.inf
        assert set(found[found.customer == customer]["product"]) == set(np.argsort(-scores[customer])[:5].tolist())
    assert Counted.seen == recommendations.SCORED_PRODUCTS
