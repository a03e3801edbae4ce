"""Forecasts per customer: the chance that they stop buying, and their revenue of the next year."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions import money, stats
from saleslake.operators import clv, history, segmentation

#: A customer churns who buys nothing for so many days; and past dates that the churn model learns from.
CHURN_DAYS, SNAPSHOTS = 90, 4
#: Revenue above this quantile of the training customers counts as that quantile.
CAP = 0.95


def _chance_model(rows: DataFrame, label: str) -> PipelineModel:
    """Logistic regression on the logarithms of the history features; its chances need no further calibration."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=history.LOG_FEATURES, outputCol="_logs"),
        LogisticRegression(featuresCol="_logs", labelCol=label, regParam=0.001, maxIter=100, probabilityCol="_chances",
                           rawPredictionCol="_raw", predictionCol="_class"),
    ]).fit(segmentation.fixed_layout(rows))


def _chance(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the chance of the label 1. A model that saw one class only has a single entry or a certain one."""
    chances = vector_to_array("_chances")
    return model.transform(rows).withColumn(name, F.coalesce(F.try_element_at(chances, F.lit(2)), F.lit(0.0))).drop("_logs", "_chances", "_raw", "_class")


def churn_examples(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers at several dates, the last one ``CHURN_DAYS`` before ``as_of``, and whether they churned then."""
    known, examples = days.where(F.col("date") <= F.lit(as_of)), None
    for number in range(1, SNAPSHOTS + 1):
        rows = history.snapshot(known, as_of - dt.timedelta(days=CHURN_DAYS * number), CHURN_DAYS)
        examples = rows if examples is None else examples.unionByName(rows)
    return clv.train_test_split(history.with_logs(examples)).withColumn("churned", (F.col("next_sales") == 0).cast("double"))


def train_churn_model(examples: DataFrame) -> PipelineModel | None:
    """Fit on the training customers; None where there is no example yet."""
    train = examples.where("split = 'train'")
    return None if train.isEmpty() else _chance_model(train, "churned")


def churn_scores(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """``rows`` (see history.snapshot) with churn_probability; without a model both outcomes are as likely."""
    return rows.withColumn("churn_probability", F.lit(0.5)) if model is None else _chance(model, history.with_logs(rows), "churn_probability")


def chance_quality(scored: DataFrame, chance: str, label: str, steps: int = 200) -> DataFrame:
    """Per split: rows, share of the label, mean chance, Brier score, and in how many pairs of a row with
    the label and one without the first has the higher chance (ties count half).

    Chances are counted in ``steps`` equal bins, so no pairs are formed."""
    bins = scored.groupBy("split", F.least(F.floor(F.col(chance) * steps), F.lit(steps - 1)).alias("bin")).agg(
        F.sum(label).alias("_yes"), F.count(F.lit(1)).alias("_n"), F.sum(chance).alias("_chance"),
        F.sum(F.pow(F.col(chance) - F.col(label), F.lit(2))).alias("_error")).withColumn("_no", F.col("_n") - F.col("_yes"))
    below = F.coalesce(F.sum("_no").over(Window.partitionBy("split").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pairs = F.sum(F.col("_yes") * (F.col("_below") + F.col("_no") / 2))
    return bins.withColumn("_below", below).groupBy("split").agg(
        F.sum("_n").alias("rows"), (F.sum("_yes") / F.sum("_n")).alias("share"), (F.sum("_chance") / F.sum("_n")).alias("mean_chance"),
        (F.sum("_error") / F.sum("_n")).alias("brier"), F.try_divide(pairs, F.sum("_yes") * F.sum("_no")).alias("ranked_pairs"))


def revenue_cap(rows: DataFrame) -> Column:
    """The CAP quantile of the training customers' revenue, interpolated linearly (a scalar subquery)."""
    return stats.exact_quantile_value(rows.where("split = 'train'"), "actual_revenue", CAP)


def year_examples(days: DataFrame, cutoff: dt.date) -> DataFrame:
    """Customers at ``cutoff`` with their features, split and revenue of the following twelve months."""
    horizon = (cutoff.replace(year=cutoff.year + 1) - cutoff).days
    rows = clv.train_test_split(history.with_logs(history.snapshot(days, cutoff, horizon)))
    return rows.withColumns({"actual_revenue": money.dollars("next_cents"), "buys": (F.col("next_sales") > 0).cast("double")})


class RevenueModel:
    """Revenue in two parts: the chance that a customer buys at all, and how much buyers then spend."""

    def __init__(self, chance: PipelineModel, amount: PipelineModel):
        self.chance, self.amount = chance, amount

    @classmethod
    def fit(cls, examples: DataFrame) -> RevenueModel | None:
        """Fit on the training customers' ``capped_revenue``; None if none of them bought."""
        train = examples.where("split = 'train'")
        buyers = train.where("buys = 1")
        if buyers.isEmpty():
            return None
        forest = RandomForestRegressor(featuresCol="_features", labelCol="capped_revenue", predictionCol="_amount",
                                       numTrees=60, maxDepth=6, minInstancesPerNode=10, seed=42)
        amount = Pipeline(stages=[VectorAssembler(inputCols=history.FEATURES, outputCol="_features"), forest]).fit(segmentation.fixed_layout(buyers))
        return cls(_chance_model(train, "buys"), amount)

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with predicted_revenue, which never leaves the range of the capped revenues."""
        rows = self.amount.transform(_chance(self.chance, rows, "_buys"))
        return rows.withColumn("predicted_revenue", F.col("_buys") * F.greatest("_amount", F.lit(0.0))).drop("_features", "_amount", "_buys")

    def save(self, path: str) -> str:
        clv.save_model(self.chance, f"{path}/chance")
        clv.save_model(self.amount, f"{path}/amount")
        return path

    @classmethod
    def load(cls, path: str) -> RevenueModel:
        return cls(clv.load_model(f"{path}/chance"), clv.load_model(f"{path}/amount"))
