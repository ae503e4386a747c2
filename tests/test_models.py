"""The models beat chance on visits and orders they were not trained on."""

import math
import random

import pytest
from pyspark.sql import functions as F

from shopmart.plans import models


def test_purchase_propensity_ranks_held_out_visits(spark, sf001):
    scored = models.purchase_propensity_model(spark, sf001)
    assert scored.count() == scored.select("session_id").distinct().count()
    auc = models.held_out_auc(scored, "purchased", "purchase_probability", "in_training")
    assert auc > 0.8


def test_return_risk_scores_every_order(spark, sf001):
    scored = models.return_risk_model(spark, sf001)
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet").select("order_id").distinct().count()
    assert scored.count() == orders
    bad = scored.where(
        F.col("return_probability").isNull()
        | (F.col("return_probability") < 0)
        | (F.col("return_probability") > 1)
    ).count()
    assert bad == 0
    undecided = scored.where("returned IS NULL")
    assert undecided.count() > 0 and undecided.where("in_training").count() == 0

    # Held-out log loss no worse than always predicting the training base rate.
    settled = scored.where("returned IS NOT NULL").select("in_training", "returned", "return_probability").collect()
    train = [r for r in settled if r["in_training"]]
    held = [r for r in settled if not r["in_training"]]
    base = sum(r["returned"] for r in train) / len(train)

    def loss(p, y):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(math.log(p) if y else math.log(1 - p))

    model_loss = sum(loss(r["return_probability"], r["returned"]) for r in held) / len(held)
    base_loss = sum(loss(base, r["returned"]) for r in held) / len(held)
    assert model_loss <= base_loss * 1.02


def test_category_rates_use_earlier_months_only(spark):
    lines = spark.createDataFrame(
        [("a", 1, True, True), ("a", 1, False, True), ("a", 2, True, True), ("a", 3, None, False), ("b", 2, True, True)],
        "category string, _month int, returned boolean, in_training boolean",
    )
    got = {(r[0], r[1]): r[2] for r in models.past_category_rates(lines, 0.1).collect()}
    assert got == {
        ("a", 1): pytest.approx(2 / 20), ("a", 2): pytest.approx(3 / 22),
        ("a", 3): pytest.approx(4 / 23), ("b", 2): pytest.approx(2 / 20),
    }


def test_learner_beats_a_constant_where_orders_carry_signal(spark):
    """Made-up orders whose return chance rises with the discount."""
    draw = random.Random(5)
    rows = []
    for i in range(4000):
        depth = draw.random()
        rows.append((i, depth, draw.random() < 0.6 * depth, i % 2 == 0))
    orders = spark.createDataFrame(rows, "order_id long, depth double, returned boolean, in_training boolean")
    scored = models.fit_and_score(orders, ["depth"], [], "returned", "in_training", "p", models.RISK_PENALTIES).collect()
    base = sum(r["returned"] for r in scored if r["in_training"]) / 2000

    def loss(chance):
        held = [r for r in scored if not r["in_training"]]
        return -sum(math.log(chance(r) if r["returned"] else 1 - chance(r)) for r in held) / len(held)

    assert loss(lambda r: r["p"]) < 0.95 * loss(lambda r: base)
