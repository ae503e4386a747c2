"""The declared check suites of the shop tables, as data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.operators import quality as q
from shopmart.operators.quality import ERROR, WARN

# Order statuses the order system is allowed to export.
ORDER_STATUSES = ("Processing", "Cancelled", "Shipped", "Complete", "Returned")

# Product departments the mart has columns for.
DEPARTMENTS = ("Men", "Women")

MART_MEASURES = (
    "total_sale_price",
    "total_product_cost",
    "total_profit",
    "total_discount",
    "total_sold_menswear",
    "total_sold_womenswear",
    "days_since_first_order",
)

ENRICHED_COLUMNS = (
    "order_id",
    "user_id",
    "product_id",
    "item_sale_price",
    "product_department",
    "product_cost",
    "product_retail_price",
    "item_profit",
    "item_discount",
)


def _is_set(c: str):
    return F.col(c).isNotNull()


def orders_suite() -> list[q.Check]:
    """Key, completeness, status list and the six order lifecycle rules."""
    status = F.col("status")
    return [
        q.primary_key("order_id", ERROR),
        q.not_null("user_id", ERROR),
        q.not_null("created_at", ERROR),
        q.not_null("status", WARN),
        q.not_null("num_items_ordered", WARN),
        q.accepted_values("status", ORDER_STATUSES, WARN, name="unexpected_order_status"),
        q.between("num_items_ordered", min_value=0, name="num_items_ordered_min_0"),
        q.not_null("returned_at", name="returned_at_required", where=status == "Returned"),
        q.expression_is_true(
            F.col("returned_at") >= F.col("delivered_at"), "returned_after_delivered",
            where=_is_set("returned_at") & _is_set("delivered_at"),
        ),
        q.not_null(
            "delivered_at", name="delivered_at_required",
            where=_is_set("returned_at") | (status == "Complete"),
        ),
        q.expression_is_true(
            F.col("delivered_at") >= F.col("shipped_at"), "delivered_after_shipped",
            where=_is_set("delivered_at") & _is_set("shipped_at"),
        ),
        q.not_null(
            "shipped_at", name="shipped_at_required",
            where=_is_set("delivered_at") | (status == "Shipped"),
        ),
        q.expression_is_true(
            F.col("shipped_at") >= F.col("created_at"), "shipped_after_created",
            where=_is_set("shipped_at"),
        ),
    ]


def order_items_suite(orders: DataFrame, products: DataFrame) -> list[q.Check]:
    """Line key, completeness, references to orders and products, price >= 0."""
    return [
        q.not_null("order_item_id", ERROR),
        q.unique("order_item_id", ERROR),
        q.not_null("order_id"),
        q.not_null("user_id"),
        q.not_null("product_id"),
        q.not_null("item_sale_price"),
        q.relationships("order_id", orders, "order_id", name="order_id_in_orders"),
        q.relationships("product_id", products, "product_id", name="product_id_in_products"),
        q.between("item_sale_price", min_value=0, name="item_sale_price_min_0"),
    ]


def products_suite() -> list[q.Check]:
    return [
        q.not_null("product_id", ERROR),
        q.unique("product_id", ERROR),
        q.not_null("cost"),
        q.not_null("retail_price"),
        q.not_null("department"),
        q.between("cost", min_value=0, name="cost_min_0"),
        q.between("retail_price", min_value=0, name="retail_price_min_0"),
        q.expression_is_true(F.col("retail_price") >= F.col("cost"), "retail_price_ge_cost"),
        q.accepted_values("department", DEPARTMENTS, ERROR, name="department_accepted"),
    ]


def enriched_suite() -> list[q.Check]:
    """Key, completeness of every column and the exact margin identities."""
    return [
        q.not_null("order_item_id", ERROR),
        q.unique("order_item_id", ERROR),
        *[q.not_null(c) for c in ENRICHED_COLUMNS],
        q.expression_is_true(
            F.col("item_profit") == F.col("item_sale_price") - F.col("product_cost"),
            "item_profit_identity",
        ),
        q.expression_is_true(
            F.col("item_discount") == F.col("product_retail_price") - F.col("item_sale_price"),
            "item_discount_identity",
        ),
    ]


def mart_suite(orders: DataFrame) -> list[q.Check]:
    checks = [
        q.primary_key("order_id", ERROR),
        q.relationships("order_id", orders, "order_id", ERROR, name="order_id_in_orders"),
        q.not_null("order_was_created_on_weekend"),
    ]
    for c in MART_MEASURES:
        checks.append(q.not_null(c))
        checks.append(q.between(c, min_value=0, name=f"{c}_min_0"))
    return checks


def first_order_suite() -> list[q.Check]:
    return [q.not_null("user_id")]


def seed_suite() -> list[q.Check]:
    return [q.row_count_equals(2), q.not_null("id"), q.unique("id")]


def events_suite() -> list[q.Check]:
    return [q.not_null("event_id", ERROR), q.unique("event_id", ERROR)]
