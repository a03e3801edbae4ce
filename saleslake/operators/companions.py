"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake import session
from saleslake.functions import money

#: The account of everybody who checks out without one: no single buyer.
GUEST_ACCOUNT = "CUST0000000000"


def bought_together(sales: DataFrame, top: int = 5) -> DataFrame:
    """For each product, the ``top`` others that most of its buyers bought as well.

    ``sales`` needs customer_id and product_id; those of the guest account are left out. How often and
    when somebody bought counts for nothing. Each pair of a customer's products is made once, and
    counted before it is shuffled; a customer has no more of them than the catalogue. There are far more
    pairs than sales, so products are numbered in the order of their ids, and pairs hold only numbers.
    Ties go to the companion with fewer buyers, then to the smaller id.
    """
    session.checkpoint_root(sales.sparkSession)
    bought = sales.where(F.col("customer_id") != GUEST_ACCOUNT).select("customer_id", "product_id").distinct().checkpoint()
    products = (bought.where("product_id is not null").groupBy("product_id").agg(F.count("*").alias("buyers"))
                .orderBy("product_id").withColumn("product", F.monotonically_increasing_id()).checkpoint())
    customers = bought.agg(F.count_distinct("customer_id")).scalar()
    owned = bought.join(products, "product_id").select("customer_id", "product")
    pairs = (owned.join(owned.withColumnRenamed("product", "companion"), "customer_id").where("product < companion")
             .groupBy("product", "companion").agg(F.count("*").alias("shared_customers")))
    both = F.explode(F.array(F.struct("product", "companion"),
                             F.struct(F.col("companion").alias("product"), F.col("product").alias("companion"))))
    companions = products.select(F.col("product").alias("companion"), F.col("buyers").alias("companion_buyers"))
    found = pairs.select(both.alias("pair"), "shared_customers").select("pair.*", "shared_customers").join(companions, "companion")
    order = Window.partitionBy("product").orderBy(F.desc("shared_customers"), "companion_buyers", "companion")
    names = products.select(F.col("product").alias("companion"), F.col("product_id").alias("companion_id"))
    best = (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(products, "product").join(names, "companion"))
    return best.select("product_id", "rank", "companion_id", "shared_customers",
                       money.pct2(F.col("shared_customers"), F.col("buyers")).alias("share_pct"),
                       (F.col("shared_customers") * customers / (F.col("buyers") * F.col("companion_buyers"))).alias("lift"))
