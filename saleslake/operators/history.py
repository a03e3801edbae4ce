"""What was known of each customer on a past date, for models that predict what they do next."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions import money

#: Days before the date over which recent sales and spend are counted.
PERIODS = (30, 90, 180)
FEATURES = ["days_since_purchase", "days_known", "purchase_count", "total_spent", "buying_days",
            *(f"{what}_{days}d" for days in PERIODS for what in ("purchases", "spent"))]
LOG_FEATURES = [f"log_{c}" for c in FEATURES]


def customer_days(tx: DataFrame) -> DataFrame:
    """Sales and cents per customer and business day: the small table that all dates are answered from.

    Undated sales are left out."""
    return tx.where("transaction_date is not null").groupBy("customer_id", F.col("transaction_date").alias("date")).agg(
        F.count(F.lit(1)).alias("sales"), money.sum_cents("total_amount").alias("cents"))


def snapshot(days: DataFrame, at: dt.date, horizon: int = 0) -> DataFrame:
    """Features of every customer with a sale up to ``at``, from sales up to ``at`` alone.

    ``next_sales`` and ``next_cents`` are what the following ``horizon`` days brought.
    """
    ago = F.datediff(F.lit(at), "date")

    def total(column: str, within: Column) -> Column:
        return F.coalesce(F.sum(F.when(within, F.col(column))), F.lit(0))

    past = F.col("_ago") >= 0
    recent = {}
    for period in PERIODS:
        within = past & (F.col("_ago") < period)
        recent |= {f"purchases_{period}d": total("sales", within), f"spent_{period}d": money.dollars(total("cents", within))}
    return (days.withColumn("_ago", ago).where(F.col("_ago") >= -horizon).groupBy("customer_id").agg(
        F.min(F.when(past, F.col("_ago"))).alias("days_since_purchase"), F.max("_ago").alias("days_known"),
        total("sales", past).alias("purchase_count"), money.dollars(total("cents", past)).alias("total_spent"), F.count_if(past).alias("buying_days"),
        *(c.alias(name) for name, c in recent.items()), total("sales", ~past).alias("next_sales"), total("cents", ~past).alias("next_cents"))
        .where("purchase_count > 0"))


def with_logs(rows: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Counts and amounts are spread over several orders of magnitude; models see their logarithms too."""
    return rows.withColumns({f"log_{c}": F.log1p(F.col(c).cast("double")) for c in columns})
