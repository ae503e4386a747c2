"""Stored histories, prices at sale and the joins on the latest earlier row."""

import datetime as dt
import os
import random

import pytest

from shopmart.operators.asof import latest_before
from shopmart.plans import histories
from shopmart.plans.sql import load
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

PRICES = "id long, cost double, retail_price double"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["product_price_history", "line_margins_at_sale"])
def test_job_matches_sql(spark, name, scale):
    assert_same_rows(getattr(histories, name)(spark, data_dir(scale)), load(name), data_dir(scale))


def day(n, hour=0):
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=n)


def files(path):
    return {os.path.join(d, n) for d, _, names in os.walk(path) for n in names if n.endswith(".parquet")}


def test_a_run_leaves_closed_versions_and_unchanged_tables_alone(spark, tmp_path):
    table = histories.HistoryTable(spark, str(tmp_path / "prices"), "id", histories.PRICES)
    nan = float("nan")
    captures = [
        [(1, 1.0, 2.0), (2, nan, 5.0), (3, None, 1.0)],
        [(1, 1.5, 2.0), (2, nan, 5.0), (4, 1.0, 1.0)],  # 3 is missing and stays open
        [(1, 1.0, 2.0), (2, None, 5.0), (3, None, 1.0), (4, 1.0, 1.0)],  # 1 reverts, 2 loses its cost
    ]
    for n, rows in enumerate(captures):
        before = table.folders()
        table.run(spark.createDataFrame(rows, PRICES), day(n))
        if before:
            assert table.folders()["closed"][: len(before["closed"])] == before["closed"]
    versions = {}
    for row in table.read().orderBy("id", "valid_from").collect():
        versions.setdefault(row["id"], []).append((row["valid_from"], row["valid_to"], str(row["cost"])))
    assert versions == {
        1: [(day(0), day(1), "1.0"), (day(1), day(2), "1.5"), (day(2), None, "1.0")],
        2: [(day(0), day(2), "nan"), (day(2), None, "None")],
        3: [(day(0), None, "None")],
        4: [(day(1), None, "1.0")],
    }
    stored = table.folders()
    table.run(spark.createDataFrame(captures[-1], PRICES), day(9))
    assert table.folders() == stored


def test_a_later_price_leaves_earlier_lines_unchanged(spark, tmp_path):
    table = histories.HistoryTable(spark, str(tmp_path / "prices"), "id", histories.PRICES)
    items = spark.createDataFrame(
        [(i, 1, 7, day(i), 10.0) for i in range(5)], "id long, order_id long, product_id long, created_at timestamp_ntz, sale_price double"
    )
    table.run(spark.createDataFrame([(7, 4.0, 12.0)], PRICES), day(1))
    first = {r["order_item_id"]: r["item_profit"] for r in histories.margins_at_sale(items, table.read()).collect()}
    assert first == {0: None, 1: 6.0, 2: 6.0, 3: 6.0, 4: 6.0}
    table.run(spark.createDataFrame([(7, 5.0, 12.0)], PRICES), day(3))
    later = {r["order_item_id"]: r["item_profit"] for r in histories.margins_at_sale(items, table.read()).collect()}
    assert later == {0: None, 1: 6.0, 2: 6.0, 3: 5.0, 4: 5.0}


@pytest.mark.parametrize("slice_days", [1, 30, 4000])
def test_latest_before_equals_a_search(spark, slice_days):
    draw = random.Random(slice_days)
    key = lambda: draw.choice([1, 1, 1, 2, 3, None])
    left = [(i, key(), draw.choice([None, day(draw.randint(0, 90), draw.randint(0, 5))])) for i in range(300)]
    right = [(key(), draw.choice([None, day(draw.randint(5, 90), draw.randint(0, 5))]), f"s{draw.randint(0, 99):02}", i) for i in range(120)]
    found = latest_before(
        spark.createDataFrame(left, "row long, k long, at timestamp_ntz"),
        spark.createDataFrame(right, "k long, at timestamp_ntz, name string, value long"),
        "k", "at", tie="name", slice_days=slice_days,
    )
    assert found.columns == ["row", "k", "at", "value"]
    want = {}
    for row, k, at in left:
        fits = [(r[1], r) for r in right if None not in (k, at, r[1]) and r[0] == k and r[1] <= at]
        newest = max((t for t, _ in fits), default=None)
        want[row] = min(((r[2], r[3]) for t, r in fits if t == newest), default=(None, None))[1]
    assert {r["row"]: r["value"] for r in found.collect()} == want
