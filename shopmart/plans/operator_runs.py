"""One job per building block, applied to the whole shop tables.

These jobs expose each operator on its own: a scan, a staging projection, a
join, an aggregate, a scalar function, a merge step or a single check, so each
can be run, inspected (``explain``) and tested by itself.  Sinks return the
data read back from what they wrote; checks return the offending rows or
values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.scalars import brand_name, elapsed_days, is_weekend
from shopmart.operators import incremental, marts, quality, staging
from shopmart.plans import contracts, events, suites
from shopmart.session import configure, new_work_dir
from shopmart.sources.day_table import DayTable
from shopmart.sources.tables import read_source, write_table


def _src(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return read_source(spark, root, name)


def _orders(spark, root):
    return staging.stage_orders(_src(spark, root, "shop_orders"))


def _items(spark, root):
    return staging.stage_order_items(_src(spark, root, "order_items"))


def _enriched(spark, root):
    products = staging.stage_products(_src(spark, root, "products"))
    return marts.enrich_items(_items(spark, root), products)


def _departments(enriched: DataFrame) -> list:
    """Departments found in the lines, in name order so the column order of
    these stand-alone outputs does not change with sales volumes."""
    return sorted(marts.discover_values(enriched, "product_department"))


# ---- scans and sinks ---------------------------------------------------------

def source_scan(spark: SparkSession, root: str) -> DataFrame:
    """The raw orders source as stored."""
    return _src(spark, root, "shop_orders")


def table_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders written over a table that holds the raw orders; the
    write replaces the whole previous content."""
    path = new_work_dir(spark, "table_overwrite") + "/staged_orders"
    write_table(_src(spark, root, "shop_orders"), path, "Raw orders.")
    write_table(_orders(spark, root), path, "Staged orders.", staging.ORDER_DESCRIPTIONS)
    return spark.read.parquet(path)


def day_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Every staged delivery stored by UTC day of ``created_at``."""
    table = DayTable(spark, new_work_dir(spark, "day_write") + "/events")
    table.stage(staging.stage_events(_src(spark, root, "web_events")), "write", None)
    table.publish("write")
    return table.read()


# ---- projections -------------------------------------------------------------

def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    return _orders(spark, root)


def stage_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _items(spark, root)


def stage_products_v1(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_products(_src(spark, root, "products"), 1)


def stage_products_v2(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_products(_src(spark, root, "products"), 2)


def stage_events(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery in staged form, brand included (no de-duplication)."""
    return staging.stage_events(_src(spark, root, "web_events"))


def item_margins(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root).select("order_item_id", "item_profit", "item_discount")


# ---- joins and aggregates ----------------------------------------------------

def order_items_products(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root)


def order_item_measures(spark: SparkSession, root: str) -> DataFrame:
    enriched = _enriched(spark, root)
    return marts.order_measures(enriched, _departments(enriched))


def department_pivot(spark: SparkSession, root: str) -> DataFrame:
    enriched = _enriched(spark, root)
    return enriched.groupBy("order_id").agg(
        *marts.pivot_sums("product_department", "item_sale_price", _departments(enriched))
    )


def items_per_order(spark: SparkSession, root: str) -> DataFrame:
    return marts.items_per_order(_items(spark, root))


def first_order_created(spark: SparkSession, root: str) -> DataFrame:
    return marts.first_order_created(_orders(spark, root))


def orders_with_measures(spark: SparkSession, root: str) -> DataFrame:
    enriched = _enriched(spark, root)
    measures = marts.order_measures(enriched, _departments(enriched))
    return marts.attach_measures(_orders(spark, root), measures)


def orders_with_first_order(spark: SparkSession, root: str) -> DataFrame:
    orders = _orders(spark, root)
    return marts.attach_first_order(orders, marts.first_order_created(orders))


def dim_orders(spark: SparkSession, root: str) -> DataFrame:
    """The mart under its contract, without storing it."""
    mart = marts.dim_orders(_orders(spark, root), _enriched(spark, root))
    return quality.enforce_contract(mart, contracts.ORDERS_MART)


# ---- scalar functions --------------------------------------------------------

def brand_name_udf(spark: SparkSession, root: str) -> DataFrame:
    ev = _src(spark, root, "web_events")
    return ev.select(F.col("id").alias("event_id"), "ingested_at", brand_name("uri").alias("brand_name"))


def weekend_flag(spark: SparkSession, root: str) -> DataFrame:
    orders = _orders(spark, root)
    return orders.select("order_id", is_weekend("created_at").alias("order_was_created_on_weekend"))


def days_since_first_order(spark: SparkSession, root: str) -> DataFrame:
    orders = orders_with_first_order(spark, root)
    return orders.select(
        "order_id", elapsed_days("first_order_created_at", "created_at").alias("days_since_first_order")
    )


# ---- incremental -------------------------------------------------------------

def incremental_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries newer than the stored maximum minus 3 days, for the table
    loaded with deliveries before 2026-04-01."""
    deliveries = _src(spark, root, "web_events")
    path = new_work_dir(spark, "lookback") + "/staged_events"
    load = events.EventsLoad(spark, path)
    load.run(deliveries, events.INCREMENTAL_START)
    cutoff = load.table.latest_ts() - load.lookback
    return incremental.lookback_filter(deliveries, "created_at", cutoff)


# ---- checks ------------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.violations(_orders(spark, root), quality.not_null("status")).drop("check")


def check_scoped(spark: SparkSession, root: str) -> DataFrame:
    """Orders that should have shipped (status Shipped or delivered) but have
    no ship time."""
    chk = quality.not_null(
        "shipped_at", name="shipped_at_required",
        where=F.col("delivered_at").isNotNull() | (F.col("status") == "Shipped"),
    )
    return quality.violations(_orders(spark, root), chk).drop("check")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.offending_values(_orders(spark, root), quality.unique("order_id"))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.offending_values(_orders(spark, root), quality.primary_key("order_id"))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.offending_values(
        _orders(spark, root), quality.accepted_values("status", suites.ORDER_STATUSES)
    )


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    products = staging.stage_products(_src(spark, root, "products"))
    chk = quality.relationships("product_id", products, "product_id")
    return quality.offending_values(_items(spark, root), chk)


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    chk = quality.expression_is_true(F.col("retail_price") >= F.col("cost"), "retail_price_ge_cost")
    return quality.violations(staging.stage_products(_src(spark, root, "products")), chk).drop("check")


def check_between(spark: SparkSession, root: str) -> DataFrame:
    return quality.violations(
        _items(spark, root), quality.between("item_sale_price", min_value=0)
    ).drop("check")


def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.offending_values(_src(spark, root, "new_centers"), quality.row_count_equals(2))


def enforce_contract(spark: SparkSession, root: str) -> DataFrame:
    return quality.enforce_contract(_items(spark, root), contracts.STAGED_ORDER_ITEMS)


def enforce_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged lines written through the not-null guard on the line key."""
    path = new_work_dir(spark, "not_null_guard") + "/staged_order_items"
    write_table(quality.require_not_null(_items(spark, root), ["order_item_id"]), path)
    return spark.read.parquet(path)
