"""Referral graph jobs over the lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake import session
from saleslake.operators import graph, referral_network
from saleslake.plans import sales
from saleslake.plans.customers import latest_customers
from saleslake.sources import lake


def _graph(spark: SparkSession, data_dir: str):
    return graph.referral_graph(latest_customers(spark, data_dir),
                                lake.read_table(spark, data_dir, "referrals"))


def referral_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vertex and edge tables and return the vertices with their degrees."""
    vertices, edges = _graph(spark, data_dir)
    root = session.scratch_dir(spark, "referral-graph")
    edges.write.mode("overwrite").parquet(f"{root}/edges")
    stored_edges = spark.read.parquet(f"{root}/edges")
    graph.vertex_degrees(vertices, stored_edges).write.mode("overwrite").parquet(f"{root}/vertices")
    return spark.read.parquet(f"{root}/vertices")


def referral_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = _graph(spark, data_dir)
    return graph.pagerank(vertices, edges, reset=0.15, max_iter=10)


def referral_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = _graph(spark, data_dir)
    return graph.label_propagation(vertices, edges, max_iter=5)


def referral_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue that each customer has brought in through referrals, directly and further down the chain."""
    return referral_network.referral_revenue(lake.read_table(spark, data_dir, "referrals"), sales.enriched(spark, data_dir))
