"""Estimated reports: distinct users and visits, order-value quantiles, top brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.scalars import month_start, utc_date
from shopmart.operators import sketches
from shopmart.plans.reports import order_totals, staged_events
from shopmart.session import configure
from shopmart.sources.tables import read_source


def approx_daily_unique_users(spark: SparkSession, source_root: str) -> DataFrame:
    """Estimated distinct signed-in users per day over every delivery."""
    configure(spark)
    raw = read_source(spark, source_root, "web_events")
    return raw.groupBy(utc_date("created_at").alias("event_date")).agg(
        sketches.approx_distinct("user_id").cast("bigint").alias("approx_users")
    )


def approx_sessions_by_source(spark: SparkSession, source_root: str) -> DataFrame:
    """Estimated distinct visits per day and traffic source."""
    configure(spark)
    raw = read_source(spark, source_root, "web_events")
    return raw.groupBy(utc_date("created_at").alias("event_date"), "traffic_source").agg(
        sketches.approx_distinct("session_id").cast("bigint").alias("approx_sessions")
    )


def approx_order_value_quantiles(spark: SparkSession, source_root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order value per month."""
    orders = order_totals(spark, source_root).where(F.col("total_sale_price").isNotNull())
    q = orders.groupBy(month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        sketches.approx_quantiles("total_sale_price", (0.5, 0.9, 0.99)).alias("_q"),
    )
    return q.select(
        "month", "orders",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


# Brands reported: at least this share of all department-page views.
TOP_BRAND_SHARE = 0.01


def approx_top_brands(spark: SparkSession, source_root: str) -> DataFrame:
    """Brands of department pages holding at least 1% of all such views."""
    views = staged_events(spark, source_root).where(
        (F.col("event_type") == "department") & F.col("brand_name").isNotNull()
    )
    hitters = sketches.heavy_hitters(views.select("brand_name"), "brand_name", TOP_BRAND_SHARE)
    return hitters.select("brand_name", F.col("count").alias("approx_views"))
