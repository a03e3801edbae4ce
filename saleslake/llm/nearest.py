"""Nearest neighbours by cosine over balanced posting lists.

Vectors are posted in the list of their nearest centroid, and those near a border in the lists of
the other centroids there as well. The centroids are few enough for every worker's memory, where a
graph that links each to its neighbours leads a query to the nearest ones. Of these, the query
visits the lists that are hardly farther away than the nearest. Long lists and lists that many
queries visit are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table, stored

#: Centroids are fitted on so many vectors at most, chosen by a hash of their id.
TRAINING_VECTORS = 20_000
#: There are as many lists as the square root of the number of vectors, but no more than this.
MOST_LISTS = 4096
#: A vector is posted in every list up to this many times the distance of the nearest centroid.
BORDER_RATIO = 1.05
#: A query visits every list up to this ratio, and further ones until they held so many vectors.
VISIT_RATIO, LEAST_VISITED = 1.4, 500
#: Centroids that a search of the graph keeps in view, links of each, and starting points.
VIEW, LINKS, STARTS = 64, 16, 32
#: Vectors and queries that meet in one task.
PART_VECTORS, PART_QUERIES = 4096, 4096


class CentroidGraph:
    """Finds the nearest centroids of many vectors at once by walking a neighbour graph."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, n = centroids, len(centroids)
        likeness = centroids @ centroids.T
        np.fill_diagonal(likeness, -2)
        near = np.argsort(-likeness, axis=1, kind="stable")[:, : min(LINKS, n)]
        far = np.random.default_rng(0).integers(0, n, (n, 4))  # keeps separate groups within reach
        self.links = np.concatenate([near, far], axis=1)
        self.starts = np.unique(np.linspace(0, n - 1, min(STARTS, n)).astype(int))

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids of each vector, nearest first, and their distances; -1 where none is left."""
        rows, width = np.arange(len(vectors))[:, None], min(VIEW, len(self.centroids))
        ids = np.repeat(self.starts[None], len(vectors), axis=0)
        near = vectors @ self.centroids[self.starts].T
        seen = np.zeros((len(vectors), len(self.centroids)), bool)
        seen[:, self.starts] = True
        walked = np.zeros(ids.shape, bool)
        while True:
            order = np.argsort(-near, axis=1, kind="stable")[:, :width]
            ids, near, walked = ids[rows, order], near[rows, order], walked[rows, order]
            next_ = np.argmin(walked, axis=1)
            if walked[rows[:, 0], next_].all():
                break
            walked[rows[:, 0], next_] = True
            links = np.sort(self.links[ids[:, 0] * 0 + ids[rows[:, 0], next_]], axis=1)
            new = ~seen[rows, links] & np.concatenate([np.ones((len(links), 1), bool), links[:, 1:] != links[:, :-1]], axis=1)
            seen[rows, links] = True
            value = np.where(new, np.einsum("nld,nd->nl", self.centroids[links], vectors), -3)
            ids, near = np.concatenate([ids, links], axis=1), np.concatenate([near, value], axis=1)
            walked = np.concatenate([walked, ~new], axis=1)
        return np.where(near > -2.5, ids, -1), np.sqrt(np.maximum(0, 2 - 2 * near))


def centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Balanced spherical k-means: full clusters repel further vectors."""
    random = np.random.default_rng(0)
    found = sample[random.choice(len(sample), lists, replace=False)]
    load = np.zeros(lists)
    for _ in range(12):
        nearest = np.argmax(sample @ found.T - 0.02 * load, axis=1)
        size = np.bincount(nearest, minlength=lists)
        load = 0.5 * load + 0.5 * size * lists / len(sample)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        empty = size == 0
        sums[empty] = sample[random.choice(len(sample), int(empty.sum()))]
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 0, sums / np.where(length > 0, length, 1), found)
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _posted(model, ratio: float, sizes: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector once for every list within `ratio` of the nearest; with `sizes`, until those held enough vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = CentroidGraph(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids, distance = graph.search(_unit(_matrix(rows.column("vector"))))
                chosen = distance <= ratio * distance[:, :1] + 1e-9
                if sizes is not None:
                    held = np.cumsum(sizes[ids], axis=1) - sizes[ids]
                    chosen |= held < LEAST_VISITED
                row, place = np.nonzero(chosen & (ids >= 0))
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in rows.columns), pa.array(ids[row, place])],
                                                 [*rows.schema.names, "list"])

    return run


def _best(top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The nearest vectors of each query of a task, by exact cosine, ties to the smaller id."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        query_ids, ids = queries.column("vec_id").to_numpy(), vectors.column("vec_id").to_numpy()
        if not len(query_ids) or not len(ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        q, v = (_unit(_matrix(t.column("vector").combine_chunks())) for t in (queries, vectors))
        out = []
        for at in range(0, len(q), 256):
            score = q[at: at + 256] @ v.T
            score[query_ids[at: at + 256, None] == ids] = -3
            least = np.partition(score, -top, axis=1)[:, -top] if len(ids) > top else np.full(len(score), -2.0)
            row, column = np.nonzero((score >= least[:, None] - 1e-12) & (score > -2))
            exact = (q[at + row] * v[column]).sum(axis=1)
            order = np.lexsort((ids[column], -exact, row))
            row, column, exact = row[order], column[order], exact[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < top
            out.append((query_ids[at + row[first]], ids[column[first]], exact[first]))
        return pa.table({n: np.concatenate(x) for n, x in zip(("query_id", "vec_id", "score"), zip(*out))})

    return run


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and no null or infinite component."""
    number = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(number & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, top: int = 5) -> DataFrame:
    """The `top` nearest `vectors` (vec_id, vector) of each of `queries` (the same columns), by cosine.

    Returns query_id, rank (from 1), vec_id and score. A query never finds its own id. Vectors
    without a direction or an id take no part, nor do those of another length than the most common."""
    own, asked = (t.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).select("vec_id", "vector") for t in (vectors, queries))
    counts = own.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if counts is None:
        return own.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    own, asked = (t.where(F.size("vector") == counts["size"]) for t in (own, asked))
    sample = own.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS).toArrow()
    sample = _unit(_matrix(sample.column("vector").combine_chunks()))
    lists = min(int(np.ceil(np.sqrt(counts["count"]))), MOST_LISTS, len(sample))
    model = own.sparkSession.sparkContext.broadcast(centroids(sample, lists))
    kind = "vec_id long, vector array<{}>, list long".format(own.schema["vector"].dataType.elementType.simpleString())
    posted = stored(own.mapInArrow(_posted(model, BORDER_RATIO, None), kind), "lists")
    sizes = np.zeros(lists, np.int64)
    for row in posted.groupBy("list").count().collect():  # one row for each list
        sizes[row["list"]] = row["count"]
    visits = stored(asked.mapInArrow(_posted(model, VISIT_RATIO, sizes), kind), "visits")
    parts = posted.groupBy("list").agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts")).join(
        visits.groupBy("list").agg(F.ceil(F.count("*") / PART_QUERIES).cast("int").alias("query_parts")), "list")
    split = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    query_split = F.pmod(F.xxhash64("vec_id"), F.col("query_parts")).cast("int")
    left = visits.join(parts, "list").select("vec_id", "vector", "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), query_split.alias("query_part"))
    right = posted.join(parts, "list").select("vec_id", "vector", "list", split.alias("part"), F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1)).alias("query_part"))
    keys = ["list", "part", "query_part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_best(top), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
