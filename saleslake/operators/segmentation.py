"""Customer segmentation: standardised RFM features, K-Means, business labels, quality.

Global statistics (means, deviations, cluster summaries) are computed as one small aggregate
and read back as a scalar subquery, so per-customer rows are never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.functions import money

SEGMENT_FEATURES = ["total_spent", "purchase_count", "avg_basket_size", "days_since_purchase"]
Z_COLUMNS = [f"{c}_z" for c in SEGMENT_FEATURES]

# Business labels of the renumbered segments; any further segment is 'Moderate'.
SEGMENT_LABELS = {0: "High-Value Frequent", 1: "At-Risk", 2: "New/Low-Spend"}
DEFAULT_LABEL = "Moderate"


def segment_label(segment: Column) -> Column:
    expr = F.when(segment.isNull(), F.lit(None).cast("string"))
    for k, v in SEGMENT_LABELS.items():
        expr = expr.when(segment == k, F.lit(v))
    return expr.otherwise(F.lit(DEFAULT_LABEL))


def label_segments(df: DataFrame, col: str = "segment") -> DataFrame:
    return df.withColumn("segment_label", segment_label(F.col(col)))


def scale_features(rfm: DataFrame, cols: Sequence[str] = SEGMENT_FEATURES) -> DataFrame:
    """z-scores (sample deviation) of ``cols`` over customers with a recency.

    A constant column, or a single customer, gives 0.
    """
    rows = rfm.filter(F.col("days_since_purchase").isNotNull())
    stats = rows.agg(F.struct(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                              *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)])
                     .alias("st")).scalar()
    out = [F.col("customer_id")]
    for i, c in enumerate(cols):
        sd = stats.getField(f"s{i}")
        z = (F.col(c).cast("double") - stats.getField(f"m{i}")) / sd
        out.append(F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise(z).alias(f"{c}_z"))
    return rows.select(*out)


# Rows in a partition that models are fitted on: few while there is work for less than FIT_TASKS tasks, then many.
SMALL_FIT_ROWS, LARGE_FIT_ROWS, FIT_TASKS = 2_000, 200_000, 64


def fit_partitions(rows: int, tasks: int = FIT_TASKS) -> int:
    """Partitions for a fit; they follow from the number of rows alone, so the same data has the same layout.

    Above ``tasks`` they are a multiple of it: every pass of a fit waits for its last task, so none should run on its own."""
    return max(1, min(rows // SMALL_FIT_ROWS, tasks), rows // LARGE_FIT_ROWS // tasks * tasks)


def fixed_layout(rows: DataFrame, tasks: int = FIT_TASKS, order: Sequence[str] = ()) -> DataFrame:
    """Rows dealt out by a hash of customer_id and sorted by ``order`` and customer_id, however they were stored before.

    Seeded model fits sample by partition and position, so the same customers give the same model."""
    return rows.repartition(fit_partitions(rows.count(), tasks), "customer_id").sortWithinPartitions(*order, "customer_id")


def fit_kmeans(features: DataFrame, cols: Sequence[str], k: int, seed: int, max_iter: int) -> PipelineModel:
    """Fit assembler + K-Means on rows in a layout that depends on nothing but the customers."""
    ordered = fixed_layout(features)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(cols), outputCol="_features"),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="_cluster"),
    ])
    return pipeline.fit(ordered)


def renumber_by_spend(clustered: DataFrame, cluster_col: str = "_cluster",
                      spend_col: str = "total_spent") -> DataFrame:
    """Renumber clusters by mean spend: highest 0, lowest 1, second lowest 2, the rest 3 up.

    Only the per-cluster means (one row per cluster) reach the driver.
    """
    means = (clustered.groupBy(cluster_col).agg(F.avg(spend_col).alias("m"))
                      .orderBy(F.col("m").asc(), F.col(cluster_col).asc()).collect())
    order = [r[cluster_col] for r in means]
    mapping = {}
    if order:
        mapping[order[-1]] = 0
        rest = order[:-1]
        for i, cl in enumerate(rest):
            mapping[cl] = i + 1
    expr = None
    for cl, seg in mapping.items():
        cond = F.col(cluster_col) == cl
        expr = F.when(cond, F.lit(seg)) if expr is None else expr.when(cond, F.lit(seg))
    return clustered.withColumn("segment", expr.cast("int") if expr is not None else F.lit(None).cast("int"))


def segment_customers(rfm: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 20) -> tuple[DataFrame, PipelineModel]:
    """K-Means on the standardised RFM features; returns labelled segments and the model."""
    scaled = scale_features(rfm)
    model = fit_kmeans(scaled, Z_COLUMNS, k, seed, max_iter)
    clustered = model.transform(scaled).select("customer_id", *Z_COLUMNS, "_cluster")
    base = rfm.select("customer_id", "total_spent", "purchase_count", "days_since_purchase",
                      "primary_region", "preferred_payment")
    joined = clustered.join(base, "customer_id")
    seg = label_segments(renumber_by_spend(joined))
    return seg.select("customer_id", "segment", "segment_label", "total_spent", "purchase_count",
                      "days_since_purchase", "primary_region", "preferred_payment", *Z_COLUMNS), model


class Yardstick:
    """A fitted segmentation that can be applied to other dates: scaling constants, cluster centres and labels."""

    def __init__(self, scaling: dict[str, tuple[float, float]], model: PipelineModel, segments: dict[int, int]):
        self.scaling, self.model, self.segments = scaling, model, segments

    @classmethod
    def fit(cls, rfm: DataFrame, **settings: int) -> Yardstick:
        """Segment the customers of ``rfm`` as :func:`segment_customers` does and keep what it takes to repeat it.

        There must be more customers than segments."""
        segmented, model = segment_customers(rfm, **settings)
        row = rfm.filter(F.col("days_since_purchase").isNotNull()).agg(
            *(f(F.col(c).cast("double")) for c in SEGMENT_FEATURES for f in (F.avg, F.stddev_samp))).first()
        numbers = model.transform(segmented).select("_cluster", "segment").distinct().collect()  # one row for each segment
        return cls({c: (row[2 * i], row[2 * i + 1] or 0.0) for i, c in enumerate(SEGMENT_FEATURES)}, model, {r["_cluster"]: r["segment"] for r in numbers})

    def place(self, rfm: DataFrame) -> DataFrame:
        """customer_id, segment and segment_label of every customer with a recency, by the stored centres."""
        rows = rfm.filter(F.col("days_since_purchase").isNotNull()).select("customer_id", *(
            ((F.col(c).cast("double") - mean) / deviation if deviation else F.lit(0.0)).alias(f"{c}_z") for c, (mean, deviation) in self.scaling.items()))
        segment = F.element_at(F.create_map(*(F.lit(x) for pair in self.segments.items() for x in pair)), F.col("_cluster"))
        return label_segments(self.model.transform(rows).select("customer_id", segment.cast("int").alias("segment")))

    def save(self, path: str) -> str:
        spark = SparkSession.getActiveSession()
        self.model.write().overwrite().save(f"{path}/centres")
        spark.createDataFrame([(c, float(m), float(d)) for c, (m, d) in self.scaling.items()], "feature string, mean double, deviation double") \
            .write.mode("overwrite").parquet(f"{path}/scaling")
        spark.createDataFrame(list(self.segments.items()), "cluster int, segment int").write.mode("overwrite").parquet(f"{path}/segments")
        return path

    @classmethod
    def load(cls, path: str) -> Yardstick:
        spark = SparkSession.getActiveSession()
        return cls({r.feature: (r["mean"], r.deviation) for r in spark.read.parquet(f"{path}/scaling").collect()}, PipelineModel.load(f"{path}/centres"),
                   {r.cluster: r.segment for r in spark.read.parquet(f"{path}/segments").collect()})


def migration(customers: DataFrame) -> DataFrame:
    """Customers per pair of labels (from_label, to_label), and their share of all with that from_label."""
    moves = customers.groupBy("from_label", "to_label").agg(F.count(F.lit(1)).alias("customers"))
    everyone = F.sum("customers").over(Window.partitionBy("from_label"))  # a few rows for each label
    return moves.withColumn("_all", everyone).select("from_label", "to_label", "customers", money.pct2("customers", "_all").alias("pct_of_from"))


def segment_customers_basic(profile: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 20) -> DataFrame:
    """Three-cluster K-Means on unscaled spend, purchase count and recency of the profile."""
    rows = profile.filter(F.col("days_since_purchase").isNotNull()).select(
        "customer_id", "total_spent", "num_purchases", "days_since_purchase")
    cols = ["total_spent", "num_purchases", "days_since_purchase"]
    model = fit_kmeans(rows, cols, k, seed, max_iter)
    return model.transform(rows).select("customer_id", *cols, F.col("_cluster").cast("int").alias("prediction"))


def silhouette(points: DataFrame, cols: Sequence[str] = Z_COLUMNS, cluster_col: str = "segment") -> DataFrame:
    """Mean silhouette with squared Euclidean distance, exactly, without pairing points.

    The mean squared distance from x to a cluster C is |x|^2 - 2 x.mu_C + mean(|y|^2) over C, so
    each point needs only the per-cluster size, mean vector and mean squared norm. Those are one
    row per cluster, passed to every row as a scalar array. A point's own cluster excludes the
    point itself (size / (size - 1)); a singleton cluster gives s = 0. One cluster gives NULL.
    """
    pts = points.select(F.col(cluster_col).alias("_c"), *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)])
    sq = sum((F.col(f"_x{i}") * F.col(f"_x{i}") for i in range(len(cols))), F.lit(0.0))
    pts = pts.withColumn("_sq", sq)
    clusters = pts.groupBy("_c").agg(F.count(F.lit(1)).alias("n"),
                                     *[F.avg(f"_x{i}").alias(f"mu{i}") for i in range(len(cols))],
                                     F.avg("_sq").alias("m2"))
    summary = clusters.agg(F.collect_list(F.struct("_c", "n", *[f"mu{i}" for i in range(len(cols))], "m2")).alias("cl")).scalar()

    def mean_dist(s):
        dot = sum((F.col(f"_x{i}") * s.getField(f"mu{i}") for i in range(len(cols))), F.lit(0.0))
        return F.col("_sq") - 2 * dot + s.getField("m2")

    # The summary becomes a column first: subqueries may not appear inside lambdas.
    pts = pts.filter(F.col("_c").isNotNull()).withColumn("_cl", summary)
    cl = F.col("_cl")
    own = F.filter(cl, lambda s: s.getField("_c") == F.col("_c"))[0]
    n_own = own.getField("n")
    a = mean_dist(own) * n_own / (n_own - 1)
    others = F.transform(F.filter(cl, lambda s: s.getField("_c") != F.col("_c")), mean_dist)
    b = F.array_min(others)
    s_val = F.when(n_own <= 1, F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    per_point = pts.select(s_val.alias("s"), F.size(cl).alias("k"))
    return per_point.agg(
        F.when(F.max("k") > 1, F.avg("s")).alias("silhouette"),
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.max("k"), F.lit(0)).cast("long").alias("segments"))


def segment_stats(segmented: DataFrame) -> DataFrame:
    """Per segment: customers and mean spend, purchases and recency (unrounded)."""
    agg = segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        money.sum_cents("total_spent").alias("_cents"),
        F.sum("purchase_count").alias("_p"),
        F.sum("days_since_purchase").alias("_d"))
    n = F.col("customer_count").cast("double")
    return (agg.select("segment", "customer_count", (money.dollars("_cents") / n).alias("avg_spent"),
                       (F.col("_p").cast("double") / n).alias("avg_purchases"),
                       (F.col("_d").cast("double") / n).alias("avg_recency"))
               .orderBy("segment"))


def segment_distribution(segmented: DataFrame) -> DataFrame:
    """Customers and revenue per segment label with their shares; customers descending."""
    from saleslake.operators import relational
    agg = segmented.groupBy("segment_label").agg(F.count(F.lit(1)).alias("customers"),
                                                 money.sum_cents("total_spent").alias("_cents"))
    agg = relational.share_of_total(agg, "customers", "customer_pct")
    agg = relational.share_of_total(agg, "_cents", "revenue_pct")
    return (agg.select("segment_label", "customers", money.dollars("_cents").alias("revenue"),
                       "customer_pct", "revenue_pct")
               .orderBy(F.col("customers").desc(), "segment_label"))
