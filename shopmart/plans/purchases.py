"""What leads to purchases: the last visit before an order, brands looked at, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators import sessions
from shopmart.operators.asof import latest_before
from shopmart.plans.reports import distinct_orders, staged_events
from shopmart.session import configure
from shopmart.sources.tables import read_source


# ---- visits before orders ------------------------------------------------------

def revenue_by_last_visit(orders: DataFrame, items: DataFrame, visits: DataFrame) -> DataFrame:
    """Orders and revenue by the traffic source of the buyer's last visit before each order.

    ``orders`` has one row per order.  Of visits that start at the same time, the one with the
    smallest session id gets the credit.  Orders of unknown buyers, and those before any visit
    of their buyer, are credited to NULL.
    """
    placed = orders.select("order_id", "user_id", "created_at")
    sources = visits.select("user_id", F.col("started_at").alias("created_at"), "session_id", "traffic_source")
    credited = latest_before(placed, sources, "user_id", "created_at", tie="session_id")
    revenue = items.groupBy("order_id").agg(F.sum("sale_price").alias("revenue"))
    return (
        credited.join(revenue, "order_id", "left")
        .groupBy("traffic_source")
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    )


def revenue_by_last_visit_source(spark: SparkSession, source_root: str) -> DataFrame:
    """Which traffic sources bring revenue, by the last visit before each order."""
    visits = sessions.visit_starts(staged_events(spark, source_root))
    items = read_source(spark, source_root, "order_items")
    return revenue_by_last_visit(distinct_orders(spark, source_root), items, visits)


# ---- brands looked at ----------------------------------------------------------

# An analyst's text: get_brand_name is there in every session that has started a job.  Brands are
# taken from the links before the latest deliveries are found, so whole links are not shuffled.
BRAND_VISITS = """
WITH events AS (
  SELECT max_by(struct(session_id, event_type, get_brand_name(uri) AS brand_name), ingested_at) AS event
  FROM {deliveries}
  GROUP BY id
), visits AS (
  SELECT event.session_id, event.brand_name, bool_or(event.event_type = 'purchase') AS purchased
  FROM events
  GROUP BY ALL
), purchasing AS (
  SELECT session_id FROM visits GROUP BY session_id HAVING bool_or(purchased)
)
SELECT brand_name, count(*) AS visits, count(p.session_id) AS purchasing_visits,
  count(p.session_id) / count(*) AS conversion_rate
FROM visits v LEFT JOIN purchasing p ON v.session_id = p.session_id
WHERE brand_name IS NOT NULL
GROUP BY brand_name
"""


def brand_visit_conversion(spark: SparkSession, source_root: str) -> DataFrame:
    """Share of each brand's visits that end in a purchase."""
    configure(spark)
    return spark.sql(BRAND_VISITS, deliveries=read_source(spark, source_root, "web_events"))


# ---- baskets -------------------------------------------------------------------

# Products per part of an order.  A larger order is paired part by part, each in a task of its own.
BASKET_PART = 200


def bought_together(items: DataFrame, part_size: int = BASKET_PART) -> DataFrame:
    """Pairs of products with at least one common order, and their lift.

    Lift is how much more often the two are bought together than if orders held them by chance.
    Lines without a product are left out; further lines of the same product change nothing.
    """
    held = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    sizes = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / part_size).alias("parts"))
    placed = held.join(sizes, "order_id").withColumns({
        "own": F.pmod(F.xxhash64("product_id"), F.col("parts")),
        "other": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)),
    })
    first = placed.select("order_id", F.col("own").alias("a"), F.col("other").alias("b"), F.col("product_id").alias("product_a"))
    second = placed.select("order_id", F.col("other").alias("a"), F.col("own").alias("b"), F.col("product_id").alias("product_b"))
    pairs = (
        first.join(second, ["order_id", "a", "b"])
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for side in ("a", "b"):
        orders = held.groupBy(F.col("product_id").alias(f"product_{side}")).agg(F.count(F.lit(1)).alias(f"orders_{side}"))
        pairs = pairs.join(orders, f"product_{side}")
    n = sizes.count()
    lift = F.col("orders_together") * F.lit(float(n)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, source_root: str) -> DataFrame:
    """Which products are bought in the same order, and how much more often than by chance."""
    configure(spark)
    return bought_together(read_source(spark, source_root, "order_items"))
