"""Staging projections: keep, rename and pass through source columns.

Staging never filters or fixes values; raw text, case and NULLs pass through so
the checks downstream see the source as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.functions.scalars import brand_name

STAGED_ORDER_COLUMNS = [
    "order_id",
    "user_id",
    "created_at",
    "returned_at",
    "delivered_at",
    "shipped_at",
    "status",
    "num_items_ordered",
]

STAGED_EVENT_COLUMNS = [
    "event_id",
    "user_id",
    "sequence_number",
    "session_id",
    "created_at",
    "ip_address",
    "city",
    "state",
    "postal_code",
    "browser",
    "traffic_source",
    "web_link",
    "event_type",
    "brand_name",
]

ORDER_DESCRIPTIONS = {
    "order_id": "Order key.",
    "user_id": "Buyer who placed the order.",
    "created_at": "When the order was placed (UTC).",
    "returned_at": "When the order was returned, if it was.",
    "delivered_at": "When the order was delivered, if it was.",
    "shipped_at": "When the order was shipped, if it was.",
    "status": "Order status as exported: Processing, Cancelled, Shipped, Complete or Returned.",
    "num_items_ordered": "Number of lines the order declares.",
}


def stage_orders(orders: DataFrame) -> DataFrame:
    """Eight order columns; the declared line count becomes ``num_items_ordered``."""
    return orders.select(
        "order_id",
        "user_id",
        "created_at",
        "returned_at",
        "delivered_at",
        "shipped_at",
        "status",
        F.col("num_of_item").alias("num_items_ordered"),
    )


def stage_order_items(items: DataFrame) -> DataFrame:
    """Five line columns: line key, order, buyer, product and price paid."""
    return items.select(
        F.col("id").alias("order_item_id"),
        "order_id",
        "user_id",
        "product_id",
        F.col("sale_price").alias("item_sale_price"),
    )


def stage_products(products: DataFrame, version: int = 2) -> DataFrame:
    """Staged products.  Version 2 (the default) adds ``brand`` to version 1."""
    cols = [F.col("id").alias("product_id"), "cost", "retail_price", "department"]
    if version == 2:
        cols.append("brand")
    elif version != 1:
        raise ValueError(f"unknown staged products version {version}")
    return products.select(*cols)


def stage_events(events: DataFrame, extra_columns: list[str] | tuple = ()) -> DataFrame:
    """Staged clickstream rows with the brand taken from each link.

    ``extra_columns`` are source columns appended after the staged ones, which
    is how the staged select gains a column without touching the others.
    """
    cols = [
        F.col("id").alias("event_id"),
        "user_id",
        "sequence_number",
        "session_id",
        "created_at",
        "ip_address",
        "city",
        "state",
        "postal_code",
        "browser",
        "traffic_source",
        F.col("uri").alias("web_link"),
        "event_type",
        brand_name("uri").alias("brand_name"),
    ]
    return events.select(*cols, *extra_columns)


def stage_table(df: DataFrame, table_name: str) -> DataFrame:
    """Stage any table: ``id`` becomes ``<table name minus last char>_id`` and
    moves first; every other column follows unchanged in its original order."""
    key = f"{table_name[:-1]}_id"
    if "id" not in df.columns:
        raise ValueError(f"{table_name} has no id column")
    rest = [c for c in df.columns if c != "id"]
    if key in rest:
        raise ValueError(f"{table_name} already has a column {key}")
    return df.select(F.col("id").alias(key), *rest)


def select_by_prefix(df: DataFrame, prefix: str, upper: bool = True) -> DataFrame:
    """Columns whose names start with ``prefix`` (case-sensitive), in table
    order, renamed to upper case."""
    chosen = [c for c in df.columns if c.startswith(prefix)]
    return df.select(*[F.col(c).alias(c.upper() if upper else c) for c in chosen])
