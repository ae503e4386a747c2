"""Table builds of the order mart and its staging layer, with their checks.

A ``Warehouse`` couples a folder of raw sources with a folder of built tables.
Each ``build_*`` step writes its table in full (staged, then swapped in), reads
it back, runs the table's declared checks and records the verdict.  The job
functions at the bottom build one table each over a source folder, building
the upstream tables they read first.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators import marts, quality, staging
from shopmart.plans import contracts, suites
from shopmart.session import configure, new_work_dir
from shopmart.sources.fs import FileSystem
from shopmart.sources.tables import read_source, table_exists, write_table

MART_DESCRIPTION = (
    "One row per order: lifecycle times, weekend flag, line totals, sales per "
    "department and days since the buyer's first order."
)

MART_COLUMNS = {
    "order_id": "Order key.",
    "order_created_at": "When the order was placed (UTC).",
    "order_was_created_on_weekend": "Placed on a Saturday or Sunday (UTC).",
    "order_shipped_at": "When the order was shipped.",
    "order_delivered_at": "When the order was delivered.",
    "order_returned_at": "When the order was returned.",
    "order_status": "Order status as exported.",
    "num_items_ordered": "Number of lines the order declares.",
    "total_sale_price": "Sum of prices paid over the order's lines.",
    "total_product_cost": "Sum of product costs over the order's lines.",
    "total_profit": "Sum of line profits.",
    "total_discount": "Sum of line discounts from retail price.",
    "total_sold_menswear": "Sales of Men department products.",
    "total_sold_womenswear": "Sales of Women department products.",
    "days_since_first_order": "Whole days since the buyer's first order.",
}


@dataclass
class BuildResult:
    """A built table, its check results and whether an error check failed."""

    name: str
    table: DataFrame
    checks: DataFrame | None
    error_checks: int

    @property
    def failed(self) -> bool:
        return self.error_checks > 0


class Warehouse:
    """Raw sources below ``source_root``; built tables below ``out_root``.

    ``given`` holds raw sources that come from elsewhere, by name.
    """

    def __init__(
        self, spark: SparkSession, source_root: str, out_root: str | None = None, given: dict | None = None
    ):
        self.spark = configure(spark)
        self.source_root = source_root
        self.given = given or {}
        self.out_root = (out_root or new_work_dir(spark, "warehouse")).rstrip("/")

    def source(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        return read_source(self.spark, self.source_root, name)

    def path(self, name: str) -> str:
        return f"{self.out_root}/{name}"

    def exists(self, name: str) -> bool:
        return table_exists(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, df: DataFrame, name: str, description: str | None = None,
              columns: dict | None = None) -> DataFrame:
        write_table(df, self.path(name), description, columns)
        return self.table(name)

    def record_checks(self, name: str, checks: DataFrame) -> tuple[DataFrame, int]:
        """Evaluate a check report (one small row per check), keep it beside
        the tables as JSON and count the error-level failures."""
        rows = checks.collect()
        FileSystem(self.spark).write_json(
            self.path(f"_quality/{name}.json"), [r.asDict() for r in rows]
        )
        report = self.spark.createDataFrame(rows, checks.schema)
        return report, sum(1 for r in rows if r["status"] == "error")

    def ensure(self, name: str, build) -> DataFrame:
        if not self.exists(name):
            build(self)
        return self.table(name)


# ---- model builds ------------------------------------------------------------

def build_staged_orders(wh: Warehouse) -> BuildResult:
    table = wh.write(
        staging.stage_orders(wh.source("shop_orders")),
        "staged_orders",
        "Raw orders, eight columns, values as exported.",
        staging.ORDER_DESCRIPTIONS,
    )
    checks, errors = wh.record_checks(
        "staged_orders", quality.run_checks(table, suites.orders_suite())
    )
    return BuildResult("staged_orders", table, checks, errors)


def build_staged_order_items(wh: Warehouse) -> BuildResult:
    staged = quality.enforce_contract(
        staging.stage_order_items(wh.source("order_items")), contracts.STAGED_ORDER_ITEMS
    )
    guarded = quality.require_not_null(staged, ["order_item_id"])
    table = wh.write(guarded, "staged_order_items", "Order lines under a fixed contract.")
    orders = wh.ensure("staged_orders", build_staged_orders)
    products = wh.ensure("staged_products_v2", lambda w: build_staged_products(w, 2))
    checks, errors = wh.record_checks(
        "staged_order_items",
        quality.run_checks(table, suites.order_items_suite(orders, products)),
    )
    return BuildResult("staged_order_items", table, checks, errors)


# Version 1 of staged products is kept beside version 2 until this date.
PRODUCTS_V1_DEPRECATED_FROM = "2026-12-31"


def build_staged_products(wh: Warehouse, version: int = 2) -> BuildResult:
    if version == 1:
        warnings.warn(
            f"staged products version 1 is deprecated from {PRODUCTS_V1_DEPRECATED_FROM}; "
            "read version 2",
            DeprecationWarning,
            stacklevel=2,
        )
    name = f"staged_products_v{version}"
    table = wh.write(
        staging.stage_products(wh.source("products"), version),
        name,
        f"Staged products, version {version}"
        + (" (default)." if version == 2 else f" (deprecated from {PRODUCTS_V1_DEPRECATED_FROM})."),
    )
    checks, errors = wh.record_checks(name, quality.run_checks(table, suites.products_suite()))
    return BuildResult(name, table, checks, errors)


def staged_products(wh: Warehouse, version: int | None = None) -> DataFrame:
    """Staged products; a reader that names no version gets version 2."""
    v = 2 if version is None else version
    return wh.ensure(f"staged_products_v{v}", lambda w: build_staged_products(w, v))


def build_enriched_items(wh: Warehouse) -> BuildResult:
    items = wh.ensure("staged_order_items", build_staged_order_items)
    products = staged_products(wh)
    table = wh.write(
        marts.enrich_items(items, products),
        "enriched_items",
        "Order lines with product department, cost, retail price, profit and discount.",
    )
    checks, errors = wh.record_checks(
        "enriched_items", quality.run_checks(table, suites.enriched_suite())
    )
    return BuildResult("enriched_items", table, checks, errors)


def build_orders_mart(wh: Warehouse) -> BuildResult:
    orders = wh.ensure("staged_orders", build_staged_orders)
    enriched = wh.ensure("enriched_items", build_enriched_items)
    mart = quality.enforce_contract(marts.dim_orders(orders, enriched), contracts.ORDERS_MART)
    table = wh.write(mart, "orders_mart", MART_DESCRIPTION, MART_COLUMNS)
    checks, errors = wh.record_checks(
        "orders_mart", quality.run_checks(table, suites.mart_suite(orders))
    )
    return BuildResult("orders_mart", table, checks, errors)


# ---- job functions over a source folder --------------------------------------

def staged_orders_build(spark: SparkSession, source_root: str) -> DataFrame:
    """Stage raw orders, overwrite the staged table and run its checks."""
    return build_staged_orders(Warehouse(spark, source_root)).table


def staged_order_items_build(spark: SparkSession, source_root: str) -> DataFrame:
    """Stage order lines under their contract, write them and run their checks."""
    return build_staged_order_items(Warehouse(spark, source_root)).table


def staged_products_v1_build(spark: SparkSession, source_root: str) -> DataFrame:
    return build_staged_products(Warehouse(spark, source_root), 1).table


def staged_products_v2_build(spark: SparkSession, source_root: str) -> DataFrame:
    return build_staged_products(Warehouse(spark, source_root), 2).table


def enriched_items_build(spark: SparkSession, source_root: str) -> DataFrame:
    return build_enriched_items(Warehouse(spark, source_root)).table


def orders_mart_build(spark: SparkSession, source_root: str) -> DataFrame:
    """The order mart, built with its upstream tables, under its contract."""
    return build_orders_mart(Warehouse(spark, source_root)).table


def first_order_per_user(spark: SparkSession, source_root: str) -> DataFrame:
    """Earliest order per buyer over all statuses (NULL buyer is one group)."""
    configure(spark)
    orders = staging.stage_orders(read_source(spark, source_root, "shop_orders"))
    return marts.first_order_created(orders)


def column_values(spark: SparkSession, source_root: str) -> DataFrame:
    """Distinct order statuses with counts and frequency rank."""
    configure(spark)
    orders = staging.stage_orders(read_source(spark, source_root, "shop_orders"))
    return marts.column_values(orders, "status")


def select_by_prefix(spark: SparkSession, source_root: str) -> DataFrame:
    """The mart's ``total*`` columns, upper-cased."""
    mart = orders_mart_build(spark, source_root)
    return staging.select_by_prefix(mart, "total")


def stage_generic(spark: SparkSession, source_root: str) -> DataFrame:
    """Order lines staged by the generic rule (``id`` -> ``order_item_id``)."""
    configure(spark)
    return staging.stage_table(read_source(spark, source_root, "order_items"), "order_items")
