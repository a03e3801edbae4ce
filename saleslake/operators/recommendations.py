"""Products that customers are likely to buy next, from a factorisation of who bought what.

Customers and products become short vectors whose product says how much a customer prefers a product.
The products of one block are sent to all tasks, which score their customers against it and keep the
best few that the customer does not own. Long vectors come first: a customer is done as soon as no
shorter one can reach the scores found. No table of customers times products is ever made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRODUCTS = 5
#: Products whose vectors are sent to the tasks at once, scores that a task holds at once, and products that it scores at once.
BLOCK_PRODUCTS, BLOCK_SCORES, SCORED_PRODUCTS = 200_000, 4_000_000, 1_000


def numbered(values: DataFrame, name: str, path: str) -> DataFrame:
    """Distinct values of a one-column table with whole numbers from 0, written under ``path``.

    The numbers follow the parts that the values are stored in, so no task sees them all."""
    spark = values.sparkSession
    values.distinct().withColumn("_at", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    parts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))  # one row for each task
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("_part", (before - F.col("_first")).alias("_shift"))
    return stored.join(parts, "_part").withColumn(name, (F.col("_at") + F.col("_shift")).cast("int")).drop("_at", "_part", "_shift")


def purchase_strengths(tx: DataFrame) -> DataFrame:
    """Per customer and product how often it was bought, on a logarithmic scale."""
    return tx.groupBy("customer_id", "product_id").agg(F.log2(1 + F.count(F.lit(1))).alias("strength"))


def train_preferences(strengths: DataFrame, rank: int = 12, seed: int = 42) -> ALSModel:
    """Factorise purchases (customer, product, strength) by alternating least squares on implicit feedback."""
    return ALS(userCol="customer", itemCol="product", ratingCol="strength", implicitPrefs=True, rank=rank, regParam=0.1, alpha=10.0,
               maxIter=8, seed=seed, nonnegative=False).fit(strengths)


def _best(block, first: int, number: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each customer's best products of one block among those that they do not own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, vectors, norms = block.value
        place = np.full(int(products.max()) - first + 1, -1)
        place[products - first] = np.arange(len(products))
        step = BLOCK_SCORES // SCORED_PRODUCTS
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            who = np.stack(batch.column("features").to_numpy(zero_copy_only=False))
            reach = np.linalg.norm(who, axis=1) * (1 + 1e-5)  # more than rounding can add to a score
            owned = batch.column("owned")
            row = np.repeat(np.arange(batch.num_rows), owned.value_lengths().to_numpy())
            own = owned.flatten().to_numpy() - first
            inside = (own >= 0) & (own < len(place))
            row, own = row[inside], place[own[inside]]
            order = np.argsort(own)
            row, own = row[order], own[order]
            best, which = np.full((batch.num_rows, number), -np.inf, who.dtype), np.zeros((batch.num_rows, number), np.int64)
            for low in range(0, len(products), SCORED_PRODUCTS):
                # No later product can score more than the product of both lengths.
                live = np.flatnonzero(reach * norms[low] > best.min(axis=1))
                if not len(live):
                    break
                scores = who[live] @ vectors[low: low + SCORED_PRODUCTS].T
                at = slice(*np.searchsorted(own, [low, low + SCORED_PRODUCTS]))
                line = np.full(batch.num_rows, -1)
                line[live] = np.arange(len(live))
                some = line[row[at]] >= 0
                scores[line[row[at]][some], own[at][some] - low] = -np.inf
                top = np.argpartition(-scores, min(number, scores.shape[1]) - 1, axis=1)[:, :number]
                score = np.concatenate([best[live], np.take_along_axis(scores, top, 1)], axis=1)
                kept = np.argpartition(-score, number - 1, axis=1)[:, :number]
                best[live] = np.take_along_axis(score, kept, 1)
                which[live] = np.take_along_axis(np.concatenate([which[live], top + low], axis=1), kept, 1)
            customer, found = np.repeat(np.arange(batch.num_rows), number), np.isfinite(best).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column("customer").take(pa.array(customer[found])), pa.array(products[which.ravel()[found]].astype(np.int32)),
                 pa.array(best.ravel()[found].astype(np.float64))], ["customer", "product", "score"])

    return run


def best_products(model: ALSModel, strengths: DataFrame, number: int = PRODUCTS) -> DataFrame:
    """The ``number`` preferred products that each customer has not bought: customer, rank, product, score.

    Customers with fewer products left get just those. Equal scores come in any order."""
    spark = strengths.sparkSession
    owned = strengths.groupBy("customer").agg(F.collect_list("product").alias("owned"))  # at most the catalogue for each
    customers = model.userFactors.withColumnRenamed("id", "customer").join(owned, "customer").select("customer", "features", "owned")
    most, found = model.itemFactors.agg(F.max("id")).first()[0], None
    for first in range(0, (most if most is not None else -1) + 1, BLOCK_PRODUCTS):
        vectors = model.itemFactors.where(F.col("id").between(first, first + BLOCK_PRODUCTS - 1)).orderBy("id").toArrow()  # BLOCK_PRODUCTS at most
        if not vectors.num_rows:
            continue
        features = np.stack(vectors.column("features").to_numpy())
        norms = np.linalg.norm(features, axis=1)
        order = np.argsort(-norms, kind="stable")
        block = spark.sparkContext.broadcast((vectors.column("id").to_numpy()[order], features[order], norms[order]))
        rows = customers.mapInArrow(_best(block, first, number), "customer int, product int, score double")
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        found = spark.createDataFrame([], "customer int, product int, score double")
    order = Window.partitionBy("customer").orderBy(F.desc("score"), "product")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number).select("customer", "rank", "product", "score")


def hit_rate(recommended: DataFrame, owned: DataFrame, later: DataFrame) -> DataFrame:
    """How many recommendations were bought later, and how many of as many random products would have been.

    ``recommended``, ``owned`` and ``later`` hold customer_id and product_id; only products that some customer
    owned count, and only customers with recommendations."""
    products = owned.select("product_id").distinct()
    count = products.count()
    new = later.select("customer_id", "product_id").distinct().join(products, "product_id", "left_semi").join(owned, ["customer_id", "product_id"], "left_anti")
    per = recommended.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    per = per.join(owned.groupBy("customer_id").agg(F.count_distinct("product_id").alias("own")), "customer_id")
    per = per.join(new.groupBy("customer_id").agg(F.count(F.lit(1)).alias("bought")), "customer_id", "left")
    hits = recommended.join(new, ["customer_id", "product_id"], "left_semi").agg(F.count(F.lit(1))).scalar()
    return per.agg(F.sum("n").alias("recommended"), F.sum(F.col("n") * F.coalesce("bought", F.lit(0)) / (count - F.col("own"))).alias("random_hits")).select(
        "recommended", hits.alias("hits"), "random_hits")
