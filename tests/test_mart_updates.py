"""The order mart after updates equals a mart built from scratch."""

import datetime as dt

from pyspark.sql import functions as F

from shopmart.operators import changes, marts, staging
from shopmart.plans import builds, mart_updates

ORDERS = (
    "order_id long, user_id long, status string, gender string, created_at timestamp_ntz, returned_at timestamp_ntz, "
    "shipped_at timestamp_ntz, delivered_at timestamp_ntz, num_of_item long"
)
ITEMS = "id long, order_id long, user_id long, product_id long, status string, created_at timestamp_ntz, sale_price double"
PRODUCTS = "id long, cost double, category string, name string, brand string, retail_price double, department string, sku string, distribution_center_id long"


def order(key, user, day, shipped=None):
    at = lambda d: None if d is None else dt.datetime(2024, 5, d, 10)
    return (key, user, "Shipped", "F", at(day), None, at(shipped), None, 1)


def item(key, of, product, price):
    return (key, of, 1, product, "Shipped", dt.datetime(2024, 5, 1), price)


def product(key, cost, department="Men"):
    return (key, cost, "Jeans", "n", "b", 20.0, department, "s", 1)


def warehouse(spark, path, orders, items, products):
    return builds.Warehouse(spark, path, path, {
        "shop_orders": spark.createDataFrame(orders, ORDERS),
        "order_items": spark.createDataFrame(items, ITEMS),
        "products": spark.createDataFrame(products, PRODUCTS),
    })


def from_scratch(wh):
    enriched = marts.enrich_items(staging.stage_order_items(wh.source("order_items")), staging.stage_products(wh.source("products"), 2))
    return marts.dim_orders(staging.stage_orders(wh.source("shop_orders")), enriched, ["Men", "Women"])


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_updates_follow_orders_lines_products_and_first_orders(spark, tmp_path):
    path = str(tmp_path)
    orders = [order(1, 7, 3), order(2, 7, 5), order(3, 8, 5), order(3, 8, 5), order(4, None, 9), order(5, 9, 12)]
    items = [item(1, 1, 100, 9.0), item(2, 2, 100, 8.0), item(3, 3, 200, 7.0), item(4, 99, 200, 1.0), item(5, 5, 300, 2.0)]
    products = [product(100, 4.0), product(200, 5.0, "Women"), product(300, None)]
    steps = [
        (orders, items, products, None),
        (orders, items, products, set()),  # nothing changed
        ([order(1, 7, 3, shipped=4), *orders[1:]], items, products, {"2024-05-03"}),
        ([order(1, 7, 3, shipped=4), *orders[1:]], [*items, item(6, 4, 200, 3.0)], products, {"2024-05-09"}),
        ([order(6, 7, 1), *orders[1:]], items, products, {"2024-05-01", "2024-05-03", "2024-05-05", "2024-05-09"}),
        ([order(6, 7, 1), *orders[1:]], items, [*products[:2], product(300, 1.0)], {"2024-05-12"}),
        ([order(6, 7, 1), *orders[1:3], *orders[4:]], items, [*products[:2], product(300, 1.0)], {"2024-05-05"}),  # a copy less
    ]
    before = {}
    for step_orders, step_items, step_products, days in steps:
        wh = warehouse(spark, path, step_orders, step_items, step_products)
        mart = mart_updates.OrdersMart(wh)
        assert rows(mart.update().table) == rows(from_scratch(wh))
        now = mart.table.day_folders()
        if days is not None:
            assert {d for d in before.keys() | now.keys() if before.get(d) != now.get(d)} == days
        before = now


def test_fingerprints_tell_where_a_null_is(spark):
    frame = spark.createDataFrame([(1, "a", None), (2, None, "a"), (3, "a", None), (3, "a", None)], "k long, x string, y string")
    found = {r["k"]: r["f"] for r in changes.fingerprints(frame, "k", ["x", "y"], "f").collect()}
    assert found[1] != found[2] and found[3] == 2 * found[1]
    changed = changes.changed_keys(frame.where("k < 3"), frame.where("k = 2").withColumn("x", F.lit("b")), "k").collect()
    assert {(r["k"], r["x"], r["_before_x"]) for r in changed} == {(1, None, "a"), (2, "b", None)}
