"""Distinct customers over any range of days, from one small sketch per day and region.

Sketches of single days merge into that of a range, so no range ever reads the sales again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Logarithm of a sketch's size: 4096 registers, for an error of about 1.6 %.
SKETCH_BITS = 12


def daily_customers(tx: DataFrame) -> DataFrame:
    """A sketch of the customers of each region and business day; undated sales are left out."""
    return tx.where("transaction_date is not null").groupBy("region", F.col("transaction_date").alias("date")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def active_customers(daily: DataFrame, first: dt.date, last: dt.date, lengths: Sequence[int]) -> DataFrame:
    """Estimated distinct customers per region in the ranges of ``lengths`` days that end from ``first`` to ``last``."""
    days = F.explode(F.array(*map(F.lit, lengths)))
    ranges = daily.withColumn("range_days", days)
    start, end = F.greatest("date", F.lit(first)), F.least(F.date_add("date", F.col("range_days") - 1), F.lit(last))
    ranges = ranges.where(start <= end).withColumn("range_end", F.explode(F.sequence(start, end)))
    return ranges.groupBy("region", "range_end", "range_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("approx_customers"))


def measured_error(answers: DataFrame, tx: DataFrame) -> DataFrame:
    """Estimated and exact customers of the given ranges, and the error in percent. It reads the sales; use few ranges."""
    wanted = answers.select("region", "range_end", "range_days", "approx_customers")
    ranges = wanted.select("range_end", "range_days").distinct()
    sales = tx.select("region", "customer_id", F.col("transaction_date").alias("date")).distinct()
    inside = F.col("date").between(F.date_sub("range_end", F.col("range_days") - 1), F.col("range_end"))
    exact = sales.join(F.broadcast(ranges), inside).groupBy(F.col("region").alias("_region"), F.col("range_end").alias("_end"), F.col("range_days").alias("_days")).agg(
        F.count_distinct("customer_id").alias("customers"))
    same = F.col("region").eqNullSafe(F.col("_region")) & (F.col("range_end") == F.col("_end")) & (F.col("range_days") == F.col("_days"))
    return wanted.join(exact, same).select("region", "range_end", "range_days", "approx_customers", "customers",
                                           (F.abs(F.col("approx_customers") - F.col("customers")) * 100 / F.col("customers")).alias("error_pct"))
