"""Declared schemas of the tables whose shape is part of their contract."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


STAGED_ORDER_ITEMS = _schema(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("user_id", LongType()),
    ("product_id", LongType()),
    ("item_sale_price", DoubleType()),
)

ORDERS_MART = _schema(
    ("order_id", LongType()),
    ("order_created_at", TimestampNTZType()),
    ("order_was_created_on_weekend", BooleanType()),
    ("order_shipped_at", TimestampNTZType()),
    ("order_delivered_at", TimestampNTZType()),
    ("order_returned_at", TimestampNTZType()),
    ("order_status", StringType()),
    ("num_items_ordered", LongType()),
    ("total_sale_price", DoubleType()),
    ("total_product_cost", DoubleType()),
    ("total_profit", DoubleType()),
    ("total_discount", DoubleType()),
    ("total_sold_menswear", DoubleType()),
    ("total_sold_womenswear", DoubleType()),
    ("days_since_first_order", LongType()),
)

NEW_CENTERS_SEED = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)
