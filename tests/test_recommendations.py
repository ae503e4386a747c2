"""Recommendations against scoring every product, and on held-out purchases made up for the test."""

import random

import pytest

from shopmart.plans import recommendations as rec

ORDERS, ITEMS = "order_id long, user_id long", "order_id long, product_id long"
PRODUCTS = "id long, department string, category string"


def shop(seed):
    """Buyers who mostly buy one kind of product each."""
    draw = random.Random(seed)
    products = [(i, ["Men", "Women", None][i % 3], ["Jeans", "Socks"][i % 2]) for i in range(60)]
    orders, items, next_buys = [], [], {}
    for user in range(80):
        favourite = [p[0] for p in products if p[0] % 6 == user % 6]
        wanted = draw.sample(favourite, 5) + draw.sample(range(60), user % 3)
        next_buys[user] = wanted.pop(0)
        for n, product in enumerate(wanted):
            orders.append((user * 100 + n, user))
            items += [(user * 100 + n, product)] * draw.randint(1, 2)
    orders.append((9999, None))
    items += [(9999, 1), (100, None), (100, 777), (8888, 2)]
    return orders, items, products, next_buys


def test_best_products_equal_scoring_all(spark):
    orders, items, products, next_buys = shop(1)
    frames = [spark.createDataFrame(r, s) for r, s in ((orders, ORDERS), (items, ITEMS), (products, PRODUCTS))]
    found = {}
    for row in rec.recommend(*frames).orderBy("user_id", "rank").collect():
        found.setdefault(row["user_id"], []).append((row["product_id"], row["score"]))
    kind, owner = {p[0]: p[1:] for p in products}, dict(orders)
    bought = {(owner[o], p) for o, p in items if owner.get(o) is not None and p in kind}
    liked = {p: sum(b == p for _, b in bought) for p in kind}
    for user in range(80):
        own = [p for u, p in bought if u == user]
        scores = []
        for p in kind:
            same = sum(kind[b] == kind[p] for b in own)
            total = sum(n for b, n in liked.items() if kind[b] == kind[p])
            if p not in own and liked[p]:
                score = (same * liked[p] / total + rec.SHOP_WEIGHT * liked[p] / len(bought)) / (len(own) + rec.SHOP_WEIGHT)
                scores.append((-round(score, 12), p))
        assert [s for _, s in found[user]] == pytest.approx([-s for s, _ in sorted(scores)[:10]])
    hits = sum(next_buys[u] in [p for p, _ in found[u]] for u in found)
    popular = sorted(liked, key=lambda p: -liked[p])[:10]
    assert hits > 2 * sum(p in popular for p in next_buys.values())


def test_every_buyer_gets_ten_new_products(spark, sf001):
    from pyspark.sql import functions as F

    out = rec.buyer_recommendations(spark, sf001)
    users = spark.read.parquet(f"{sf001}/shop_orders.parquet").where("user_id is not null").join(
        spark.read.parquet(f"{sf001}/order_items.parquet").select("order_id", F.col("product_id").alias("id"))
        .join(spark.read.parquet(f"{sf001}/products.parquet"), "id"), "order_id"
    ).select("user_id").distinct().count()
    per_user = out.groupBy("user_id").agg(F.count_distinct("product_id").alias("n"))
    assert per_user.count() == users and per_user.where("n <> 10").count() == 0
