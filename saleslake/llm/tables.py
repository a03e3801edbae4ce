"""Reading corpus tables, lineage cuts and connected components for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.session import checkpoint_root, scratch_dir


#: Rows that Spark hands to Python at once. Texts are long, so it is less than Spark's own 10,000.
BATCH_ROWS = 2000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table of a data folder; sets the session's batches for long rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Store rows in the shared checkpoint folder, so that a lost executor repeats no earlier step."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like cut(), for large tables: compressed columns in a new folder of the shared checkpoint folder."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def text_key(text: str = "text") -> F.Column:
    """A 64-bit key of a text; with the id it tells apart rows that repeat an id."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): columns node and component, its smallest node.

    Every round links the larger neighbours of a node, then its smaller ones, to the smallest
    neighbour. Only minima are gathered per node, so a node with very many links is no burden,
    and the rounds grow with the logarithm of the longest path. Nodes without links to others
    are left out.
    """
    ends = edges.where("a is not null and b is not null and a != b")
    links = cut(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = mark
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = cut(small.union(least).distinct())


def groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """The groups of rows with equal `key` columns (no nulls) in batches that are sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows, bool)
        for name in key:
            column = batch.column(name)
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            new[0] |= bool(held) and column[0] != held[-1].column(name)[-1]
        starts = [0, *(np.flatnonzero(new[1:]) + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            if held and new[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)
