"""What each buyer is likely to want next, learned from all past orders.

Products are grouped by kind (department and category).  A product's score for a buyer is its share
among the buyers of its kind, weighted by how much of the kind the buyer has bought, plus its share
among all buyers.  The less a buyer has bought, the more the second part counts.  Within a
kind, products rank alike for every buyer, so a buyer's best ten are among the most popular
ten, not yet bought, of their kinds and of the whole shop; no other products are looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.plans.reports import distinct_orders
from shopmart.sources.tables import read_source

# So many purchases weigh as much as what all buyers like.
SHOP_WEIGHT = 3.0


def recommend(orders: DataFrame, items: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` best products per buyer that the buyer has not bought, ranked from 1.

    ``orders`` has one row per order.  Orders of unknown buyers and lines of products outside
    the catalogue teach nothing.  Equal scores go by smaller product id.
    """
    kind = F.concat_ws("/", F.coalesce("department", F.lit("")), F.coalesce("category", F.lit("")))
    catalogue = products.select(F.col("id").alias("product_id"), kind.alias("kind"))
    placed = orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id")
    bought = (
        items.select("order_id", "product_id").join(placed, "order_id").join(catalogue, "product_id")
        .select("user_id", "product_id", "kind").distinct().checkpoint()
    )
    of_kind = bought.groupBy("user_id", "kind").agg(F.count(F.lit(1)).alias("own"))
    buyers = of_kind.groupBy("user_id").agg(F.sum("own").alias("all"))
    liked = bought.groupBy("product_id", "kind").agg(F.count(F.lit(1)).alias("buyers"))
    totals = liked.groupBy("kind").agg(F.sum("buyers").alias("kind_buyers"))
    best_first = [F.desc("buyers"), "product_id"]

    # A buyer of n products finds the ten best others among the first n + 10.
    places = lambda n: F.explode(F.sequence(F.lit(1), (F.col(n) + count).cast("int"))).alias("place")
    in_kind = liked.withColumn("place", F.row_number().over(Window.partitionBy("kind").orderBy(*best_first)))
    most = (buyers.agg(F.max("all")).first()[0] or 0) + count
    in_shop = liked.withColumn("place", F.row_number().over(Window.orderBy(*best_first))).where(F.col("place") <= most)
    candidates = (
        of_kind.select("user_id", "kind", places("own")).join(in_kind, ["kind", "place"]).select("user_id", "product_id")
        .union(buyers.select("user_id", places("all")).join(in_shop, "place").select("user_id", "product_id"))
        .distinct()
        .join(bought, ["user_id", "product_id"], "left_anti")
    )
    everything = bought.count()
    of_shop = F.lit(SHOP_WEIGHT) * F.col("buyers") / F.lit(float(max(everything, 1)))
    of_own = F.coalesce("own", F.lit(0)) * F.col("buyers") / F.col("kind_buyers")
    scored = (
        candidates.join(liked, "product_id").join(totals, "kind").join(buyers, "user_id")
        .join(of_kind, ["user_id", "kind"], "left")
        .withColumn("score", (of_own + of_shop) / (F.col("all") + SHOP_WEIGHT))
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("user_id", "rank", "product_id", "score")


def buyer_recommendations(spark: SparkSession, source_root: str) -> DataFrame:
    """Ten products for every buyer."""
    tables = (read_source(spark, source_root, name) for name in ("order_items", "products"))
    return recommend(distinct_orders(spark, source_root), *tables)
