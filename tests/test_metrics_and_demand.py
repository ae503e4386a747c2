"""Shared metric definitions, price changes and the category forecast."""

import datetime as dt

import pytest

from shopmart.plans import demand, metrics
from shopmart.plans.sql import load
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,name", [(metrics.metrics_for_bi, "metrics_for_bi"), (demand.price_change_effect, "price_change_effect")])
def test_job_matches_sql(spark, job, name, scale):
    assert_same_rows(job(spark, data_dir(scale)), load(name), data_dir(scale))


def test_metrics_refuse_what_has_no_meaning(spark):
    orders = spark.createDataFrame([], "created_at timestamp_ntz, status string, total_sale_price double, total_profit double")
    visits = spark.createDataFrame([(dt.datetime(2024, 5, 8), True)], "started_at timestamp_ntz, purchased boolean")
    shop = metrics.ShopMetrics(orders, visits)
    found = shop.answer(["conversion", "orders", "aov"], ["week"]).collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 5, 6), 1.0, 0, None)]
    assert shop.answer(["orders"]).count() == 0
    for asked in (["profit"], []), (["orders"], ["country"]), (["conversion"], ["order_status"]), ([], ["week"]):
        with pytest.raises(ValueError):
            shop.answer(*asked)


def squared(rows, guess):
    return sum((guess(r) - r["actual_lines"]) ** 2 for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_the_same_days_two_weeks_ago(spark, scale):
    rows = demand.category_demand_forecast(spark, data_dir(scale)).collect()
    items = spark.read.parquet(f"{data_dir(scale)}/order_items.parquet").alias("i")
    products = spark.read.parquet(f"{data_dir(scale)}/products.parquet").alias("p")
    sold = {}
    for category, day in items.join(products.withColumnRenamed("id", "product_id"), "product_id", "left").selectExpr("category", "to_date(i.created_at)").collect():
        sold[category, day] = sold.get((category, day), 0) + 1
    assert len(rows) == 14 * len({c for c, d in sold if d < demand.FORECAST_FROM})
    assert all(r["actual_lines"] == sold.get((r["category"], r["sale_date"]), 0) for r in rows)
    assert all(0 <= r["forecast_lines"] < float("inf") for r in rows)
    ago = lambda r: sold.get((r["category"], r["sale_date"] - dt.timedelta(days=14)), 0)
    assert squared(rows, lambda r: r["forecast_lines"]) <= squared(rows, ago)


def test_later_lines_never_change_a_forecast(spark):
    first = dt.date(2024, 5, 1)
    past = [("a", first - dt.timedelta(days=n), 2) for n in range(1, 57)] + [(None, first - dt.timedelta(days=3), 28)]
    later = [("a", first + dt.timedelta(days=n), 900) for n in range(14)] + [("new", first, 5)]
    answers = []
    for rows in (past, past + later):
        daily = spark.createDataFrame(rows, "category string, sale_date date, lines long")
        answers.append(sorted(map(tuple, demand.forecast_daily_lines(daily, first).collect()), key=str))
    assert answers[0] == answers[1] and len(answers[0]) == 28
