"""Column profiles and descriptive statistics of customer tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions import stats


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: its SQL type name, NULL count and the table's row count.

    All counts come from a single aggregation pass.
    """
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_n{i}").alias("null_count")) for i, f in enumerate(fields)]
    return agg.select(F.inline(F.array(*entries)), F.col("_rows").alias("row_count"))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per feature: count, mean, sample deviation, min, exact quartiles and max (NULLs ignored)."""
    quart = stats.exact_quantiles(df, list(cols), [0.25, 0.5, 0.75])
    agg = df.agg(*[F.struct(
        F.count(c).alias("count"), F.avg(F.col(c).cast("double")).alias("mean"),
        F.stddev_samp(F.col(c).cast("double")).alias("std"),
        F.min(F.col(c).cast("double")).alias("min"), F.max(F.col(c).cast("double")).alias("max"),
    ).alias(f"_s{i}") for i, c in enumerate(cols)])
    rows = agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"_s{i}.count").alias("count"),
                 F.col(f"_s{i}.mean").alias("mean"), F.col(f"_s{i}.std").alias("std"),
                 F.col(f"_s{i}.min").alias("min"), F.col(f"_s{i}.max").alias("max"))
        for i, c in enumerate(cols)])))
    return rows.join(quart, "feature", "left").select(
        "feature", F.col("count").cast("long").alias("count"), "mean", "std", "min",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``, long form.

    NULL when either column is constant or there are fewer than two rows.
    """
    pairs = [(a, b) for a in cols for b in cols]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        corr = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
        aggs.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                             F.when(F.count(F.lit(1)) > 1, corr).alias("correlation")).alias(f"_p{i}"))
    agg = df.agg(*aggs)
    out = agg.select(F.inline(F.array(*[F.col(f"_p{i}") for i in range(len(pairs))])))
    c = F.col("correlation")
    # Clamp rounding excursions just beyond [-1, 1]; the diagonal is exactly 1.
    return out.select("feature_a", "feature_b",
                      F.when(c.isNull(), c).when(F.col("feature_a") == F.col("feature_b"), F.lit(1.0))
                       .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c))).alias("correlation"))


def histogram(df: DataFrame, col: str, bins: int = 10, spark: SparkSession | None = None) -> DataFrame:
    """Equal-width bins from min to max with their counts; empty bins included.

    Bin i covers [lo + (i - 1) w, lo + i w); the last bin also holds the maximum.
    """
    spark = spark or df.sparkSession
    x = F.col(col).cast("double")
    rng = df.agg(F.struct(F.min(x).alias("lo"), F.max(x).alias("hi")).alias("r")).scalar()
    lo, hi = rng.getField("lo"), rng.getField("hi")
    w = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((x - lo) / w).cast("int") + 1, F.lit(bins)))
    counts = df.filter(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("customers"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(counts, "bin", "left")
                 .select("bin", (lo + (F.col("bin") - 1) * w).alias("lower"),
                         (lo + F.col("bin") * w).alias("upper"),
                         F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"))
                 .orderBy("bin"))


def boxplot_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Per group: exact quartiles, IQR, 1.5 IQR whiskers and outlier count of ``value``."""
    q = stats.exact_quantiles(df, [value], [0.25, 0.5, 0.75], by=[by]).select(
        by, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    x = F.col(value).cast("double")
    # The few groups' quartiles reach every row as a scalar map; a join would gather each group.
    table = q.agg(F.map_from_entries(F.collect_list(F.struct(by, F.struct("q1", "median", "q3"))))).scalar()
    joined = df.select(F.col(by), x.alias("_v")).filter(F.col("_v").isNotNull() & F.col(by).isNotNull()) \
        .withColumn("_q", table).select(by, "_v", F.element_at("_q", F.col(by)).alias("_q")).select(by, "_v", "_q.*")
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    return joined.groupBy(by, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min(F.when(F.col("_v") >= lo_f, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi_f, F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < lo_f) | (F.col("_v") > hi_f)).alias("outliers"),
    ).select(by, "customers", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
             "lower_whisker", "upper_whisker", "outliers")


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about n / accuracy) from a mergeable sketch."""
    agg = df.agg(F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy).alias("_v"))
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(float(p)).alias("quantile"), F.col("_v")[i].alias("value"))
        for i, p in enumerate(probs)])))
