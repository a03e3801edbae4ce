"""Revenue of everybody whom a customer has brought in, directly or through others.

Each customer is credited to one referrer, so the credits form trees, some of which hang on a circle.
Sums over whole trees come from doubling: after k rounds every customer knows its network up to 2**k
steps down, and who stands 2**k steps above it. A chain of a million referrals takes twenty rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake import session
from saleslake.functions import money


def _cut(df: DataFrame) -> DataFrame:
    session.checkpoint_root(df.sparkSession)
    return df.checkpoint()


def credits(referrals: DataFrame) -> DataFrame:
    """The one referrer of each referred customer: that of the earliest date, ties to the smallest id.

    Referrals without a date or an id, and those of oneself, do not count. Columns: node, above, since."""
    first = F.min(F.struct(F.col("referral_date").alias("since"), F.col("referrer_id").alias("above")))
    return (referrals.where("referral_date is not null and referrer_id != referred_id")
            .groupBy(F.col("referred_id").alias("node")).agg(first.alias("first")).select("node", "first.above", "first.since"))


def _doubled(up: DataFrame) -> DataFrame:
    """Who stands twice as many steps above each node; nodes with nobody there are left out."""
    return _cut(up.join(up.select(F.col("node").alias("above"), F.col("above").alias("next")), "above")
                .select("node", F.col("next").alias("above")))


def circle_members(up: DataFrame) -> DataFrame:
    """Nodes (`node`) on circles: the only ones that still stand above others any number of steps away."""
    size = up.select("above").distinct().count()
    while size:
        up = _doubled(up)
        size, before = up.select("above").distinct().count(), size
        if size == before:
            break
    return _cut(up.select(F.col("above").alias("node")).distinct())


def _circle_names(up: DataFrame) -> DataFrame:
    """For each node on a circle, the smallest node of it."""
    names = up.select("node", F.col("node").alias("circle"))
    while True:
        ahead = names.select(F.col("node").alias("above"), F.col("circle").alias("ahead"))
        joined = _cut(up.join(names, "node").join(ahead, "above").select("node", "circle", "ahead"))
        if not joined.where("ahead < circle").limit(1).count():
            return names
        names, up = joined.select("node", F.least("circle", "ahead").alias("circle")), _doubled(up)


def referral_revenue(referrals: DataFrame, sales: DataFrame) -> DataFrame:
    """Number and revenue of the customers credited to each referrer, and of its whole network.

    ``sales`` needs customer_id, transaction_date and total_amount. A customer's revenue counts from the day of the credited referral on."""
    credit = _cut(credits(referrals))
    daily = sales.groupBy(F.col("customer_id").alias("node"), "transaction_date").agg(money.sum_cents("total_amount").alias("cents"))
    revenue = (daily.join(credit, "node").where(F.col("transaction_date") >= F.col("since").cast("date"))
               .groupBy("node").agg(F.sum("cents").alias("cents")))
    own = _cut(credit.join(revenue, "node", "left").select("node", "above", F.lit(1).cast("long").alias("n"), F.coalesce("cents", F.lit(0)).alias("cents")))
    direct = own.groupBy(F.col("above").alias("node")).agg(F.sum("n").alias("direct_n"), F.sum("cents").alias("direct_cents"))

    circles = circle_members(own.select("node", "above"))
    top = direct.join(own, "node", "left_anti").select("node", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("cents"))
    below = _cut(own.select("node", "n", "cents").unionByName(top))
    up = _cut(own.join(circles, "node", "left_anti").select("node", "above"))
    while up.limit(1).count():
        more = up.join(below, "node").groupBy(F.col("above").alias("node")).agg(F.sum("n").alias("more_n"), F.sum("cents").alias("more_cents"))
        below = _cut(below.join(more, "node", "left").select(
            "node", (F.col("n") + F.coalesce("more_n", F.lit(0))).alias("n"), (F.col("cents") + F.coalesce("more_cents", F.lit(0))).alias("cents")))
        up = _doubled(up)

    # On a circle everybody reaches everybody, and all trees that hang on it.
    names = _circle_names(own.join(circles, "node", "left_semi").select("node", "above"))
    totals = names.join(below, "node").groupBy("circle").agg(F.sum("n").alias("circle_n"), F.sum("cents").alias("circle_cents"))
    itself = own.select("node", F.col("n").alias("own_n"), F.col("cents").alias("own_cents"))
    joined = (direct.join(below, "node").join(itself, "node", "left").join(names.join(totals, "circle"), "node", "left"))
    return joined.select(
        F.col("node").alias("referrer_id"), F.col("direct_n").alias("direct_customers"), money.dollars("direct_cents").alias("direct_revenue"),
        (F.coalesce("circle_n", "n") - F.coalesce("own_n", F.lit(0))).alias("network_customers"),
        money.dollars(F.coalesce("circle_cents", "cents") - F.coalesce("own_cents", F.lit(0))).alias("network_revenue"))
