"""Order-mart operators: line enrichment, per-order measures, first orders.

The mart follows one shape: aggregate lines to one row per order first, then
join the (much smaller) per-order and per-user results to the orders.  Joins are
plain equi-joins; Catalyst and adaptive execution choose broadcast or
sort-merge from the measured sizes, and skewed keys (a best-selling product) are
split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.functions.scalars import elapsed_days, is_weekend


def with_item_margins(df: DataFrame) -> DataFrame:
    """Line profit (price paid - cost) and discount (retail - price paid)."""
    return df.withColumns(
        {
            "item_profit": F.col("item_sale_price") - F.col("product_cost"),
            "item_discount": F.col("product_retail_price") - F.col("item_sale_price"),
        }
    )


def enrich_items(items: DataFrame, products: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Staged lines with product department, cost, retail price and margins.

    Lines whose product is unknown are kept with NULL product columns.  ``keep``
    names further columns of ``items`` to carry along.
    """
    prod = products.select(
        "product_id",
        F.col("department").alias("product_department"),
        F.col("cost").alias("product_cost"),
        F.col("retail_price").alias("product_retail_price"),
    )
    joined = items.join(prod, "product_id", "left").select(
        "order_item_id",
        "order_id",
        "user_id",
        "product_id",
        "item_sale_price",
        "product_department",
        "product_cost",
        "product_retail_price",
        *keep,
    )
    return with_item_margins(joined)


def first_order_created(orders: DataFrame) -> DataFrame:
    """Earliest ``created_at`` per user over orders of every status."""
    return orders.groupBy("user_id").agg(F.min("created_at").alias("first_order_created_at"))


def column_values(df: DataFrame, col: str, limit: int | None = None) -> DataFrame:
    """Distinct values of ``col`` with counts, most frequent first.

    Ties are broken by value (code-point order, NULL last).  ``rank`` numbers
    the values from 1.  With a ``limit``, a ranking window keeps each task's
    top values before the final ordering; without one, the counted values are
    sorted in range partitions and a value's rank is its place in its partition
    plus the sizes of the partitions before, so no single task ever holds every
    distinct value.
    """
    counted = df.groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
    order = [F.desc("occurrences"), F.asc_nulls_last(col)]
    if limit:
        ranked = counted.select(
            col, "occurrences", F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank")
        )
        return ranked.where(F.col("rank") <= limit)
    # Stored, so that a value keeps its partition when tasks are repeated.
    placed = (
        counted.orderBy(*order)
        .withColumns({"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
        .checkpoint()
    )
    # One row per partition.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    starts = parts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return placed.join(starts, "_part").select(col, "occurrences", rank.alias("rank"))


def discover_values(df: DataFrame, col: str) -> list:
    """Non-NULL distinct values of ``col``, most frequent first, as a list.

    The values become column names, so ``col`` should be one with few of them;
    a table's contract then rejects columns it does not know.
    """
    counted = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(col))
        .collect()
    )
    return [r[0] for r in counted]


def department_column(value: str) -> str:
    """Mart column name for a department: ``Men`` gives ``total_sold_menswear``."""
    return f"total_sold_{value.lower()}swear"


def pivot_sums(on: str, value: str, values: list, name=department_column) -> list[Column]:
    """One conditional sum per value: ``sum(if(on = v, value, 0))``.

    Unlike ``pivot().sum()``, a group with rows but none matching gets 0, not
    NULL; values are passed as literals, never spliced into SQL text.
    """
    names = [name(v) for v in values]
    if len(set(n.lower() for n in names)) != len(names):
        raise ValueError(f"values of {on} collide as column names: {names}")
    return [
        F.sum(F.when(F.col(on) == F.lit(v), F.col(value)).otherwise(F.lit(0.0))).alias(n)
        for v, n in zip(values, names)
    ]


def order_measures(enriched: DataFrame, departments: list) -> DataFrame:
    """Per-order sums of price, cost, profit and discount, plus one sales sum
    per department, computed in a single aggregation."""
    return enriched.groupBy("order_id").agg(
        F.sum("item_sale_price").alias("total_sale_price"),
        F.sum("product_cost").alias("total_product_cost"),
        F.sum("item_profit").alias("total_profit"),
        F.sum("item_discount").alias("total_discount"),
        *pivot_sums("product_department", "item_sale_price", departments),
    )


def items_per_order(items: DataFrame) -> DataFrame:
    """Number of lines per order as ``num_of_items_in_order``."""
    return items.groupBy("order_id").agg(F.count(F.lit(1)).alias("num_of_items_in_order"))


def attach_measures(orders: DataFrame, measures: DataFrame) -> DataFrame:
    return orders.join(measures, "order_id", "left")


def attach_first_order(orders: DataFrame, first: DataFrame) -> DataFrame:
    return orders.join(first, "user_id", "left")


def dim_orders(
    orders: DataFrame,
    enriched: DataFrame,
    departments: list | None = None,
    first: DataFrame | None = None,
) -> DataFrame:
    """The order mart: one row per staged order row.

    ``orders`` are staged orders, ``enriched`` the enriched lines.  Department
    columns follow ``departments``, discovered from the enriched lines when not
    given.  Orders without lines keep NULL totals.  ``first`` holds the first order time
    per user; it is needed where ``orders`` are not all orders of their users.
    """
    if departments is None:
        departments = discover_values(enriched, "product_department")
    measures = order_measures(enriched, departments)
    if first is None:
        first = first_order_created(orders)
    joined = attach_first_order(attach_measures(orders, measures), first)
    return joined.select(
        "order_id",
        F.col("created_at").alias("order_created_at"),
        is_weekend("created_at").alias("order_was_created_on_weekend"),
        F.col("shipped_at").alias("order_shipped_at"),
        F.col("delivered_at").alias("order_delivered_at"),
        F.col("returned_at").alias("order_returned_at"),
        F.col("status").alias("order_status"),
        "num_items_ordered",
        "total_sale_price",
        "total_product_cost",
        "total_profit",
        "total_discount",
        *[department_column(d) for d in departments],
        elapsed_days("first_order_created_at", "created_at").alias("days_since_first_order"),
    )
