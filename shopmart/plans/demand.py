"""Demand for products: the effect of price changes, and a forecast by category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.operators.asof import latest_before
from shopmart.plans.histories import KEY, product_price_history
from shopmart.session import configure
from shopmart.sources.tables import read_source

MICROS_PER_DAY = 86_400_000_000


# ---- price changes ---------------------------------------------------------------

def price_periods(prices: DataFrame) -> DataFrame:
    """Runs of a product's versions with the same retail price: ``starts_at`` and ``ends_at``.

    A change of cost alone does not end a period.  Open periods have no end.
    """
    by_time = Window.partitionBy(KEY).orderBy("valid_from")
    changed = F.lag("valid_from").over(by_time).isNull() | ~F.col("retail_price").eqNullSafe(F.lag("retail_price").over(by_time))
    starts = prices.withColumn("_changed", changed).where("_changed")
    return starts.select(
        F.col(KEY).alias("product_id"),
        "retail_price",
        F.col("valid_from").alias("starts_at"),
        F.lead("valid_from").over(by_time).alias("ends_at"),
    )


def sales_around_price_changes(prices: DataFrame, items: DataFrame) -> DataFrame:
    """Lines sold per day before and after each change of a product's retail price.

    The last period ends with the newest line.  A period without length has no rate.
    """
    newest = items.agg(F.max("created_at")).first()[0]
    periods = price_periods(prices)
    starts = periods.select("product_id", F.col("starts_at").alias("created_at"), F.col("starts_at").alias("started"))
    sold = (
        latest_before(items.select("product_id", "created_at"), starts, "product_id", "created_at")
        .where(F.col("started").isNotNull())
        .groupBy("product_id", F.col("started").alias("starts_at"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    micros = lambda c: F.unix_micros(c.cast("timestamp"))
    end = F.coalesce("ends_at", F.lit(newest).cast("timestamp_ntz"))
    length = (micros(end) - micros(F.col("starts_at"))) / F.lit(MICROS_PER_DAY)
    rates = periods.join(sold, ["product_id", "starts_at"], "left").withColumn("_days", length).withColumn(
        "rate", F.when(F.col("_days") > 0, F.coalesce("lines", F.lit(0)) / F.col("_days"))
    )
    by_time = Window.partitionBy("product_id").orderBy("starts_at")
    return rates.select(
        "product_id",
        F.col("starts_at").alias("changed_at"),
        F.lag("retail_price").over(by_time).alias("old_price"),
        F.col("retail_price").alias("new_price"),
        F.lag("rate").over(by_time).alias("old_lines_per_day"),
        F.col("rate").alias("new_lines_per_day"),
        F.lag("starts_at").over(by_time).alias("_previous"),
    ).where(F.col("_previous").isNotNull()).drop("_previous")


def price_change_effect(spark: SparkSession, source_root: str) -> DataFrame:
    """How much more or less each product sold after its retail price changed."""
    prices = product_price_history(spark, source_root)
    return sales_around_price_changes(prices, read_source(spark, source_root, "order_items"))


# ---- forecast --------------------------------------------------------------------

FORECAST_FROM = dt.date(2026, 4, 17)
FORECAST_DAYS = 14
# Whole weeks, so that every weekday weighs the same.
LEVEL_DAYS, WEEKDAY_DAYS = 28, 56


def forecast_daily_lines(daily: DataFrame, first: dt.date, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected lines per category on each of ``days`` dates from ``first`` on.

    ``daily`` holds ``lines`` per ``category`` and ``sale_date``; only earlier dates count.  A
    category's level is its daily mean over the last weeks.  Weekdays differ by the same
    factors in all categories, since a single category has too few lines to tell them.
    """
    past = daily.where(F.col("sale_date") < F.lit(first))
    since = lambda n: F.col("sale_date") >= F.lit(first - dt.timedelta(days=n))
    recent = F.sum(F.when(since(LEVEL_DAYS), F.col("lines")).otherwise(0))
    levels = past.groupBy("category").agg((recent / LEVEL_DAYS).alias("level"))
    # Seven rows at most.
    weekdays = past.where(since(WEEKDAY_DAYS)).groupBy(F.weekday("sale_date")).agg(F.sum("lines")).collect()
    total = sum(n for _, n in weekdays)
    factors = {weekday: 7 * n / total for weekday, n in weekdays}
    dates = [first + dt.timedelta(days=n) for n in range(days)]
    ahead = F.array(*[
        F.struct(F.lit(d).alias("sale_date"), F.lit(float(factors.get(d.weekday(), 0))).alias("factor")) for d in dates
    ])
    return levels.withColumn("_day", F.explode(ahead)).select(
        "category", "_day.sale_date", (F.col("level") * F.col("_day.factor")).alias("forecast_lines")
    )


def with_actual_lines(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """The forecast beside what was sold on the same dates, 0 where nothing was."""
    sold = daily.select(F.col("category").alias("_category"), F.col("sale_date").alias("_date"), "lines")
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("sale_date") == F.col("_date"))
    actual = F.coalesce("lines", F.lit(0)).cast("long").alias("actual_lines")
    return forecast.join(sold, same, "left").select("category", "sale_date", actual, "forecast_lines")


def category_demand_forecast(spark: SparkSession, source_root: str) -> DataFrame:
    """Forecast and actual order lines per product category for two weeks."""
    configure(spark)
    products = read_source(spark, source_root, "products").select(F.col("id").alias("product_id"), "category")
    daily = (
        read_source(spark, source_root, "order_items")
        .join(products, "product_id", "left")
        .groupBy("category", F.to_date("created_at").alias("sale_date"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return with_actual_lines(forecast_daily_lines(daily, FORECAST_FROM), daily)
