"""Referral graph analytics as DataFrame iterations: degrees, PageRank, label propagation.

Each iteration is a join of the edge list with the current vertex values and a grouped
aggregation on the destination, so a vertex with millions of neighbours is reduced by partial
aggregation rather than gathered in one task. Lineage is cut with ``checkpoint()`` after every
iteration (into the session's checkpoint folder), so a lost executor recomputes at most one
iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake import session


def referral_graph(customers: DataFrame, referrals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges). Edges are distinct (src, dst) pairs with the earliest referral date;
    vertices are all customers plus every edge endpoint."""
    edges = (referrals.filter(F.col("referrer_id").isNotNull() & F.col("referred_id").isNotNull())
             .groupBy(F.col("referrer_id").alias("src"), F.col("referred_id").alias("dst"))
             .agg(F.min("referral_date").alias("referral_date")))
    ends = edges.select(F.col("src").alias("customer_id")).unionByName(
        edges.select(F.col("dst").alias("customer_id")))
    known = customers.select("customer_id", "signup_date")
    vertices = (known.select("customer_id").unionByName(ends).distinct()
                .join(known, "customer_id", "left"))
    return vertices, edges


def vertex_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    out_deg = edges.groupBy(F.col("src").alias("customer_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = edges.groupBy(F.col("dst").alias("customer_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (vertices.join(out_deg, "customer_id", "left").join(in_deg, "customer_id", "left")
            .select("customer_id", "signup_date",
                    F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree")))


def _cut(df: DataFrame) -> DataFrame:
    session.checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.15, max_iter: int = 10,
             reverse: bool = False) -> DataFrame:
    """Fixed-iteration PageRank: r(v) = reset + (1 - reset) * sum r(u) / outdeg(u) over u -> v.

    Every vertex starts at 1; vertices without out-edges pass nothing on; ranks are rescaled to
    sum to the vertex count at the end. ``reverse`` ranks along dst -> src instead.
    """
    e = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")) if reverse \
        else edges.select("src", "dst")
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    links = _cut(e.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("_w")))
    ids = _cut(vertices.select("customer_id").distinct())
    ranks = ids.select("customer_id", F.lit(1.0).alias("pagerank"))
    for _ in range(max_iter):
        contrib = (links.join(ranks.withColumnRenamed("customer_id", "src"), "src")
                   .groupBy(F.col("dst").alias("customer_id"))
                   .agg(F.sum(F.col("pagerank") * F.col("_w")).alias("_in")))
        ranks = _cut(ids.join(contrib, "customer_id", "left").select(
            "customer_id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("_in", F.lit(0.0))).alias("pagerank")))
    total = ranks.agg(F.struct(F.sum("pagerank").alias("s"), F.count(F.lit(1)).alias("n")).alias("t")).scalar()
    return ranks.select("customer_id",
                        (F.col("pagerank") * total.getField("n").cast("double") / total.getField("s")).alias("pagerank"))


def label_propagation(vertices: DataFrame, edges: DataFrame, max_iter: int = 5) -> DataFrame:
    """Synchronous label propagation over the undirected graph (self-loops ignored).

    Each vertex takes the label most frequent among its neighbours' labels (a neighbour linked
    in both directions counts twice), ties to the smallest label; isolated vertices keep theirs.
    """
    directed = edges.filter(F.col("src") != F.col("dst")).select("src", "dst")
    nbrs = _cut(directed.unionAll(directed.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    labels = _cut(vertices.select("customer_id").distinct().select(
        "customer_id", F.col("customer_id").alias("community")))
    for _ in range(max_iter):
        votes = (nbrs.join(labels.withColumnRenamed("customer_id", "src"), "src")
                 .groupBy(F.col("dst").alias("customer_id"), "community")
                 .agg(F.count(F.lit(1)).alias("_n")))
        best_n = votes.groupBy("customer_id").agg(F.max("_n").alias("_best"))
        winners = (votes.join(best_n, "customer_id").filter(F.col("_n") == F.col("_best"))
                   .groupBy("customer_id").agg(F.min("community").alias("_new")))
        labels = _cut(labels.join(winners, "customer_id", "left").select(
            "customer_id", F.coalesce("_new", "community").alias("community")))
    return labels
