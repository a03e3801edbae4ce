"""Customer lifetime value: model features, target, split, random forest, metrics, actions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions import stats
from saleslake.operators import segmentation

# Indicator columns of the model: exact region and payment spellings, none dropped.
REGION_VALUES = ["US-EAST", "US-WEST", "EU-WEST", "AP-SOUTH"]
PAYMENT_VALUES = ["credit_card", "paypal", "debit_card"]
SCORE_COLUMNS = ["avg_order_value", "recency_score", "frequency_score", "monetary_score",
                 "engagement_score"]


def indicator_name(prefix: str, value: str) -> str:
    return f"{prefix}_{value.lower().replace('-', '_')}"


REGION_COLUMNS = [indicator_name("region", v) for v in REGION_VALUES]
PAYMENT_COLUMNS = [indicator_name("payment", v) for v in PAYMENT_VALUES]
MODEL_FEATURES = (["total_spent", "purchase_count", "days_since_purchase"] + SCORE_COLUMNS
                  + ["segment_encoded"] + REGION_COLUMNS + PAYMENT_COLUMNS)

# Each partition sums up its rows for every node of every tree and sends that on, which costs more than the
# rows themselves while partitions are small. So the forest is fitted on fewer of them than other models.
FOREST_TASKS = 12
# Memory for the sums of the nodes that are split in one pass: enough for the widest level of the forest (about 340 MB).
FOREST_MEMORY_MB = 512
# Customers sorted by these are followed by similar ones, which take the same branches in most trees. So the nodes they
# meet are still in the processor's cache, both when the forest is fitted and when it scores.
SIMILAR_ORDER = ["days_since_purchase", "total_spent"]

# Recommendation tiers: (lower bound exclusive, name) checked in order, then the At-Risk rule.
RECOMMENDATION_TIERS = ["VIP Treatment", "Premium Care", "Growth Potential"]
AT_RISK_ACTION = "Retention Focus"
DEFAULT_ACTION = "Standard Care"


def rfm_scores(rfm: DataFrame) -> DataFrame:
    """Normalised recency, frequency and monetary scores and the weighted engagement score.

    Maxima are one aggregate row read as a scalar subquery.
    """
    rows = rfm.filter(F.col("days_since_purchase").isNotNull())
    mx = rows.agg(F.struct(F.max("days_since_purchase").alias("d"), F.max("purchase_count").alias("p"),
                           F.max("total_spent").alias("t")).alias("m")).scalar()
    max_d, max_p, max_t = mx.getField("d"), mx.getField("p"), mx.getField("t")
    recency = F.when(max_d == 0, F.lit(1.0)).otherwise(
        F.lit(1.0) - F.col("days_since_purchase").cast("double") / max_d.cast("double"))
    frequency = F.col("purchase_count").cast("double") / max_p.cast("double")
    monetary = F.when(max_t != 0, F.col("total_spent") / max_t)
    out = rows.select(
        "customer_id",
        (F.col("total_spent") / F.col("purchase_count").cast("double")).alias("avg_order_value"),
        recency.alias("recency_score"), frequency.alias("frequency_score"),
        monetary.alias("monetary_score"),
        *[c for c in rows.columns if c not in ("customer_id",)])
    return out.withColumn("engagement_score",
                          F.lit(0.3) * F.col("recency_score") + F.lit(0.3) * F.col("frequency_score")
                          + F.lit(0.4) * F.col("monetary_score"))


def one_hot(df: DataFrame, col: str, values: Sequence[str], prefix: str) -> DataFrame:
    """An int indicator per value of a fixed vocabulary; other spellings and NULL give zeros."""
    return df.withColumns({indicator_name(prefix, v): F.coalesce((F.col(col) == v).cast("int"), F.lit(0))
                           for v in values})


def label_encode(df: DataFrame, col: str, out: str) -> DataFrame:
    """Zero-based position of ``col`` among the values present, sorted by code point.

    The vocabulary is the distinct values (a handful of labels), read as a scalar array.
    """
    vocab = df.agg(F.array_sort(F.collect_set(col)).alias("v")).scalar()
    return df.withColumn(out, (F.array_position(vocab, F.col(col)) - 1).cast("int"))


def clv_feature_table(rfm: DataFrame, segments: DataFrame) -> DataFrame:
    """Model-ready features: scores, segment code and region/payment indicators per customer."""
    scored = rfm_scores(rfm).join(segments.select("customer_id", "segment_label"), "customer_id", "left")
    enc = label_encode(scored, "segment_label", "segment_encoded")
    enc = one_hot(enc, "primary_region", REGION_VALUES, "region")
    enc = one_hot(enc, "preferred_payment", PAYMENT_VALUES, "payment")
    return enc


def clv_target(rfm: DataFrame, cap: float = 0.95) -> DataFrame:
    """Annualised spend, capped at its ``cap`` quantile (linear interpolation).

    A formula of model features, so it is a proxy for value rather than a forecast.
    """
    rows = rfm.filter(F.col("days_since_purchase").isNotNull())
    days_active = F.greatest(F.col("days_since_purchase"), F.lit(1))
    rows = rows.withColumns({
        "days_active": days_active.cast("int"),
        "clv_uncapped": F.col("total_spent") / days_active.cast("double") * F.lit(365.0),
    })
    cap_value = stats.exact_quantile_value(rows, "clv_uncapped", cap)
    return rows.withColumns({"clv_cap": cap_value,
                             "clv_12_months": F.least(F.col("clv_uncapped"), cap_value)})


def train_test_split(df: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Layout-independent split: bucket = first 8 hex digits of md5('<seed>:<id>') mod 100."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("customer_id")))
    bucket = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")
    return df.withColumns({"bucket": bucket,
                           "split": F.when(bucket < int(round(test_fraction * 100)), "test").otherwise("train")})


def train_clv_model(train: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                    label: str = "clv_12_months", seed: int = 42, num_trees: int = 100,
                    max_depth: int = 10, order: Sequence[str] = ()) -> PipelineModel:
    """Random forest regression on the customer features (all features tried at every split).

    The fit is faster on many customers if ``order`` names columns that put similar ones next to each other."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep"),
        RandomForestRegressor(featuresCol="_features", labelCol=label, predictionCol="predicted_clv",
                              numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=1,
                              featureSubsetStrategy="all", seed=seed,
                              # Customers keep their place in each tree, instead of walking down from its root at every level.
                              cacheNodeIds=True, maxMemoryInMB=FOREST_MEMORY_MB),
    ])
    return pipeline.fit(segmentation.fixed_layout(train, FOREST_TASKS, order))


def predict_clv(model: PipelineModel, customers: DataFrame) -> DataFrame:
    return model.transform(customers).drop("_features")


def regression_metrics(scored: DataFrame, label: str = "clv_12_months",
                       prediction: str = "predicted_clv") -> DataFrame:
    """Per split: rows, R squared, RMSE and MAE."""
    y, p = F.col(label), F.col(prediction)
    agg = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        F.sum(F.abs(y - p)).alias("_sae"),
        F.var_pop(y).alias("_var"))
    n = F.col("rows").cast("double")
    return agg.select("split", "rows",
                      (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * n)).alias("r2"),
                      F.sqrt(F.col("_sse") / n).alias("rmse"),
                      (F.col("_sae") / n).alias("mae"))


def feature_importance(spark: SparkSession, model: PipelineModel,
                       features: Sequence[str] = MODEL_FEATURES, n: int = 10) -> DataFrame:
    """The ``n`` most important features (ties by name) with their impurity-based importance."""
    forest = model.stages[-1]
    imp = forest.featureImportances.toArray().tolist()
    rows = sorted(zip(features, imp), key=lambda t: (-t[1], t[0]))[:n]
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


def recommend(df: DataFrame, thresholds: Sequence[float] = (500, 300, 150)) -> DataFrame:
    """Marketing tier: first match of value thresholds, then the At-Risk rule, else standard."""
    p = F.col("predicted_clv")
    expr = None
    for bound, name in zip(thresholds, RECOMMENDATION_TIERS):
        expr = F.when(p > bound, F.lit(name)) if expr is None else expr.when(p > bound, F.lit(name))
    expr = expr.when(F.col("segment_label") == "At-Risk", F.lit(AT_RISK_ACTION)).otherwise(F.lit(DEFAULT_ACTION))
    return df.withColumn("recommendation", expr)


def clv_by_segment(df: DataFrame) -> DataFrame:
    """Per label: customers and mean, min, max and total prediction, rounded to two places."""
    agg = df.groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("predicted_clv").alias("_sum"),
        F.min("predicted_clv").alias("_min"), F.max("predicted_clv").alias("_max"))
    return agg.select("segment_label", "customers",
                      F.round(F.col("_sum") / F.col("customers"), 2).alias("avg_clv"),
                      F.round("_min", 2).alias("min_clv"), F.round("_max", 2).alias("max_clv"),
                      F.round("_sum", 2).alias("total_clv"))


def clv_vs_segment(df: DataFrame) -> DataFrame:
    """Each prediction against its label's mean; the few means reach every row as a scalar map."""
    label = F.struct("segment_label")
    means = df.groupBy("segment_label").agg(F.avg("predicted_clv").alias("_mean"))
    table = means.agg(F.map_from_entries(F.collect_list(F.struct(label.alias("k"), "_mean")))).scalar()
    joined = df.withColumn("_means", table).withColumn("segment_avg_clv", F.element_at("_means", label))
    return joined.select("customer_id", "segment_label", "predicted_clv", "segment_avg_clv",
                         F.when(F.col("segment_avg_clv") != 0,
                                F.col("predicted_clv") / F.col("segment_avg_clv")).alias("clv_vs_segment_avg"))


def save_model(model: PipelineModel, path: str) -> str:
    """Persist a fitted model for later batch scoring (overwrites ``path``)."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
