"""Rolling time-series measures over the sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions import money


def rolling_revenue(tx: DataFrame, days: int = 30) -> DataFrame:
    """Per dated sale: sum, mean and count of its region's sales over ``days + 1`` calendar days.

    The window runs from ``date - days`` to ``date``, both inclusive, with every sale on those
    dates. Sales are first reduced to one row per region and day, the range window runs over
    those daily totals, and the result is joined back to the sales. A region holding a large
    share of all sales therefore never forms one huge window partition; only its daily totals
    do. Adaptive execution broadcasts the daily table when it is small.
    """
    dated = tx.filter(F.col("transaction_date").isNotNull()).select(
        "transaction_id", "region", "transaction_date", "total_amount")
    daily = dated.groupBy("region", "transaction_date").agg(
        money.sum_cents("total_amount").alias("_cents"), F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy("region").orderBy(F.unix_date("transaction_date"))
               .rangeBetween(-days, 0))
    rolled = daily.select(
        F.col("region").alias("_region"), F.col("transaction_date").alias("_date"),
        F.sum("_cents").over(w).alias("_roll_cents"), F.sum("_n").over(w).alias("_roll_n"))
    joined = dated.join(rolled, dated["region"].eqNullSafe(rolled["_region"])
                        & (dated["transaction_date"] == rolled["_date"]), "inner")
    total = money.dollars("_roll_cents")
    return joined.select(
        "transaction_id", "region", "transaction_date", "total_amount",
        (total / F.col("_roll_n")).alias("rolling_avg_30d"),
        total.alias("rolling_sum_30d"),
        F.col("_roll_n").alias("rolling_count_30d"))
