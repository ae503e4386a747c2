"""Reports on what leads to purchases, and the function that analysts' queries use."""

import pytest

from shopmart.plans import purchases, reports
from shopmart.plans.sql import load
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

JOBS = ["revenue_by_last_visit_source", "brand_visit_conversion", "products_bought_together"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, scale):
    assert_same_rows(getattr(purchases, name)(spark, data_dir(scale)), load(name), data_dir(scale))


def test_large_orders_are_paired_in_parts(spark, sf001):
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    whole = spark.createDataFrame([(1, p) for p in range(23)] + [(2, 5), (2, 5), (2, 7), (3, None)], "order_id long, product_id long")
    pairs = purchases.bought_together(whole, part_size=4).collect()
    assert len(pairs) == len({(r["product_a"], r["product_b"]) for r in pairs}) == 23 * 22 // 2
    assert {r["orders_together"] for r in pairs if (r["product_a"], r["product_b"]) == (5, 7)} == {2}
    assert_same_rows(purchases.bought_together(items, part_size=1), load("products_bought_together"), sf001)


def test_every_job_brings_the_brand_function(spark, sf001):
    session = spark.newSession()
    reports.daily_conversion(session, sf001)
    found = session.sql("SELECT get_brand_name('/department/Men/category/Jeans/brand/Acme')").first()[0]
    assert found == "Acme"
