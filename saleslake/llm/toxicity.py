"""Toxicity scores from a linear classifier over character n-grams with naive Bayes features.

A text is described by its hashed lower-cased character n-grams and the logarithm of their counts.
Each n-gram is scaled by its naive Bayes log-count ratio: how much more often toxic training texts
hold it than others. A logistic regression over these features gives the score. N-grams that both classes hold about
equally often carry no weight, so scoring looks only at the few that do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashing import mix, pieces
from .tables import cut, read_table
from .words import LOWER

#: Bytes in an n-gram; all lengths share one table of 2**BITS features.
NGRAMS = (4, 6, 8)
BITS = 20
#: Labelled rows that the classifier is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 16_000
#: Features have at least this log-count ratio, either way, and are in so many training texts.
LEAST_RATIO, LEAST_TEXTS = 1.5, 5
#: One in FOLDS ids is held out of the fit.
FOLDS = 5


def features(data: np.ndarray, bounds: np.ndarray, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, log2(1 + count)) of each distinct n-gram of each text; only `used` features, if given."""
    lower = LOWER[data].astype(np.uint64)
    found = []
    for size in NGRAMS:
        n = len(lower) - size + 1
        if n <= 0:
            continue
        code = np.zeros(n, np.uint64)
        for k in range(size):
            code = (code << np.uint64(8)) | lower[k: k + n]
        feature = (mix(code + np.uint64(size)) >> np.uint64(64 - BITS)).astype(np.int64)
        at = np.arange(n) if used is None else np.flatnonzero(used[feature])
        text = np.searchsorted(bounds, at, "right") - 1
        inside = at + size <= bounds[text + 1]
        found.append((text[inside] << BITS) | feature[at[inside]])
    both, count = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
    return both >> BITS, both & ((1 << BITS) - 1), np.log2(1 + count)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts, and how many toxic ones, hold each feature; one row per feature and task."""
    held, toxic = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
    for rows, data, bounds in pieces(batches):
        text, feature, _ = features(data, bounds)
        held += np.bincount(feature, minlength=1 << BITS)
        toxic += np.bincount(feature[rows.column("label").to_numpy()[text] > 0], minlength=1 << BITS)
    some = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(toxic[some]), pa.array(held[some])], ["feature", "toxic", "held"])


def _listed(used) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The used features of each text, numbered from 0, and their amounts, as arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.cumsum(used.value != 0) - 1
        for rows, data, bounds in pieces(batches):
            text, feature, value = features(data, bounds, used.value != 0)
            ends = pa.array(np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows.column("label"), pa.ListArray.from_arrays(ends, pa.array(number[feature].astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array((value * used.value[feature]).astype(np.float32)))],
                ["label", "features", "amounts"])

    return run


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether an id belongs to the part that no classifier learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS == 0


def log_count_ratios(texts: DataFrame) -> np.ndarray:
    """Naive Bayes log-count ratio of every feature; 0 where it says little."""
    positive, rows = texts.agg(F.sum("label"), F.count("*")).first()
    counts = texts.mapInArrow(_counted, "feature long, toxic long, held long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("held").alias("held"))
    ratio = F.log((F.col("toxic") + 1) / (positive + 1)) - F.log((F.col("held") - F.col("toxic") + 1) / (rows - positive + 1))
    strong = counts.where(F.col("held") >= LEAST_TEXTS).select("feature", ratio.alias("ratio")).where(F.abs("ratio") >= LEAST_RATIO).toPandas()
    out = np.zeros(1 << BITS)
    out[strong["feature"]] = strong["ratio"]
    return out


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Feature weights and intercept, learnt from the labelled documents that are not held out.

    Rows without a label are no examples; an id labelled twice counts with its larger label.
    Without two classes the weights are 0 and the score is the share of toxic examples."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    chosen = known.where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    # At most TRAINING_ROWS ids are sent to every task.
    texts = cut(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("label").cast("double"), "text"))
    share = texts.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return np.zeros(1 << BITS), float(np.log(share + 1e-6) - np.log(1 - share + 1e-6))
    ratio = log_count_ratios(texts)
    used = np.flatnonzero(ratio)
    size = len(used)
    # Stored between the two Python steps, so that a task needs one Python worker at a time.
    listed = cut(texts.mapInArrow(_listed(texts.sparkSession.sparkContext.broadcast(ratio)), "label double, features array<int>, amounts array<float>"))
    vector = F.udf(lambda features, amounts: Vectors.sparse(size, features, amounts), VectorUDT())
    examples = cut(listed.select("label", vector("features", "amounts").alias("features")))
    model = LogisticRegression(regParam=0.003, maxIter=40, standardization=False).fit(examples)
    weights = np.zeros(1 << BITS)
    weights[used] = model.coefficients.toArray() * ratio[used]
    return weights, float(model.intercept)


class Scorer:
    """Scores batches of texts with a fitted classifier; only the weights that are not 0 are sent."""

    def __init__(self, spark: SparkSession, weights: np.ndarray, intercept: float):
        used = np.flatnonzero(weights)
        self.model, self.intercept = spark.sparkContext.broadcast((used, weights[used])), intercept

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        weight = np.zeros(1 << BITS)
        weight[self.model.value[0]] = self.model.value[1]
        for rows, data, bounds in pieces(batches):
            text, feature, value = features(data, bounds, weight != 0)
            total = np.bincount(text, weights=weight[feature] * value, minlength=rows.num_rows) + self.intercept
            yield rows, 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def score(docs: DataFrame, weights: np.ndarray, intercept: float) -> DataFrame:
    """doc_id and score of every row of `docs`; a null text scores as an empty one."""
    scorer = Scorer(docs.sparkSession, weights, intercept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, scores in scorer(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` with all its columns, without the rows whose score is 0.5 or more."""
    scorer = Scorer(docs.sparkSession, *fit(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, scores in scorer(batches):
            yield rows.filter(pa.array(scores < 0.5))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its id was held out of the fit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights, intercept = fit(docs, read_table(spark, data_dir, "labels"))
    return score(docs, weights, intercept).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
