"""Text quality scores from trusted good texts and unlabelled ones, by positive-unlabelled learning.

Good texts are easy to name, but nobody can list all that is bad. So the classifier learns from texts
that are labelled good and from the whole corpus, of which an estimated share is good. The risk of
calling good texts bad is measured on the trusted ones. The risk of calling bad texts good is that of
the whole corpus less the part that good texts add to it; as a real risk it cannot be negative, and a
fit that makes it so is pushed back. With a squared loss both risks depend only on the average products
of the features, so one pass over the corpus gathers all that the fit needs, however large it is.

Features are the shares of the kinds of characters in a text and of their runs of three: they see
shouting, symbols between words, tables and number dumps, but not the topic or the language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashing import mix, pieces
from .tables import read_table

#: Kind of each byte: letters, capitals, digits, spaces, line ends, and every ASCII symbol for itself.
KINDS = np.zeros(256, np.int64)
for number, group in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\t ", "\n\r", *"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"), 1):
    KINDS[[ord(c) for c in group]] = number
N_KINDS = int(KINDS.max()) + 1
#: Runs of three kinds share so many features; the last feature is 1 for every text.
RUNS = 256
SIZE = N_KINDS + RUNS + 1
#: Trusted good texts that the fit uses at most, chosen by a hash of their id.
TRUSTED_ROWS = 16_000
#: Weight of the penalty on large coefficients, steps of the fit and their size.
PENALTY, STEPS, RATE = 1e-4, 300, 0.1
#: A text is good from this score on.
GOOD = 0.7
#: One in FOLDS ids, the one with this remainder, is held out of the labels that the fit sees.
FOLDS, HELD_OUT = 4, 2


def features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of features per text: square roots of the shares of kinds and of their runs."""
    texts, sizes = len(bounds) - 1, np.diff(bounds)
    kind, text = KINDS[data], np.repeat(np.arange(len(bounds) - 1), sizes)
    out = np.ones((texts, SIZE))
    out[:, :N_KINDS] = np.bincount(text * N_KINDS + kind, minlength=texts * N_KINDS).reshape(texts, N_KINDS)
    run = np.arange(N_KINDS**3, dtype=np.uint64)
    place = (mix(run) % np.uint64(RUNS)).astype(np.int64)[(kind[:-2] * N_KINDS + kind[1:-1]) * N_KINDS + kind[2:]]
    inside = text[:-2] == text[2:]
    out[:, N_KINDS:-1] = np.bincount((text[:-2] * RUNS + place)[inside], minlength=texts * RUNS).reshape(texts, RUNS)
    out[:, :-1] /= np.maximum(sizes, 1)[:, None]
    return np.sqrt(out)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of every two features over a task's texts, and over its trusted ones."""
    sums = np.zeros((2, SIZE, SIZE))
    for rows, data, bounds in pieces(batches):
        found = features(data, bounds)
        sums[0] += found.T @ found
        found = found[rows.column("trusted").to_numpy(zero_copy_only=False)]
        sums[1] += found.T @ found
    if sums[0].any():
        flat = pa.ListArray.from_arrays(pa.array(np.arange(0, 2 * SIZE * SIZE + 1, SIZE, dtype=np.int32)), pa.array(sums.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(2 * SIZE, dtype=np.int32)), flat], ["row", "sums"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the same rows of several tasks."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        values = batch.column("sums").flatten().to_numpy().reshape(-1, SIZE)
        for row, value in zip(batch.column("row").to_pylist(), values):
            sums[row] = sums[row] + value if row in sums else value
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["row", "sums"])


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether an id belongs to the part whose labels the classifier never sees."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS == HELD_OUT


def minimum(everything: np.ndarray, good: np.ndarray, prior: float) -> np.ndarray:
    """Weights with the least non-negative risk, from the mean products of all texts and of good ones.

    The last feature is always 1, so the last row of the products holds the features' means."""
    ridge = PENALTY * np.eye(SIZE)
    scale = np.linalg.inv(everything / 2 + ridge)
    weights = np.zeros(SIZE)
    for _ in range(STEPS):
        # Mean of (1 + f)^2 / 4, what it costs to take texts for good that are not.
        cost = [(1 + 2 * weights @ m[-1] + weights @ m @ weights) / 4 for m in (everything, good)]
        slope = [(m[-1] + m @ weights) / 2 for m in (everything, good)]
        if cost[0] < prior * cost[1]:
            step = prior * slope[1] - slope[0]  # back to where the risk of bad texts is not negative
        else:
            step = slope[0] - prior * slope[1] + prior * (good @ weights - good[-1]) / 2 + ridge @ weights
        weights = weights - RATE * scale @ step
    return weights


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Feature weights learnt from `docs` (doc_id, text) and `labels` (doc_id, quality 0 or 1).

    Labels of held-out ids are not used. The share of good texts is estimated by that among the labels.
    An id labelled twice counts with its larger label; null labels say nothing. Without a good text
    every score is 0, without a bad one 1."""
    known = labels.where("quality is not null and doc_id is not null").where(~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    prior = known.agg(F.avg("quality")).first()[0] or 0.0
    trusted = known.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS).select("doc_id", F.lit(True).alias("trusted"))
    # At most TRUSTED_ROWS ids are sent to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left").select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    sums = (texts.mapInArrow(_products, "row int, sums array<double>").repartition("row")
            .mapInArrow(_added, "row int, sums array<double>").toArrow())  # 2 * SIZE rows
    found = np.zeros((2 * SIZE, SIZE))
    if sums.num_rows:
        found[sums.column("row").to_numpy()] = sums.column("sums").combine_chunks().flatten().to_numpy().reshape(-1, SIZE)
    everything, good = found[:SIZE], found[SIZE:]
    if prior in (0.0, 1.0) or not good[-1, -1]:
        return np.append(np.zeros(SIZE - 1), 1.0 if prior == 1 else -1.0)
    return minimum(everything / everything[-1, -1], good / good[-1, -1], prior)


def _scored(weights) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in pieces(batches):
            scores = np.clip((1 + features(data, bounds) @ weights.value) / 2, 0, 1)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return run


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score of every row of `docs`, the estimated chance that its text is good; a null text counts as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_scored(docs.sparkSession.sparkContext.broadcast(weights)), f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out of the fit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score(docs, fit(docs, read_table(spark, data_dir, "labels"))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
