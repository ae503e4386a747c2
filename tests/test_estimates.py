"""Estimated reports stay inside their error bounds against exact answers."""

import duckdb

from shopmart.plans import estimates
from tests.oracle import duck_rows


def test_daily_unique_users_within_5_percent(spark, sf001):
    got = {r[0]: r[1] for r in estimates.approx_daily_unique_users(spark, sf001).collect()}
    _, exact = duck_rows(
        "SELECT CAST(created_at AS DATE), count(DISTINCT user_id) FROM web_events GROUP BY 1", sf001
    )
    assert len(got) == len(exact)
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_sessions_by_source_within_5_percent(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in estimates.approx_sessions_by_source(spark, sf001).collect()}
    _, exact = duck_rows(
        "SELECT CAST(created_at AS DATE), traffic_source, count(DISTINCT session_id) "
        "FROM web_events GROUP BY 1, 2", sf001
    )
    assert len(got) == len(exact)
    for day, src, n in exact:
        assert abs(got[(day, src)] - n) <= 0.05 * n


def test_order_value_quantiles_within_rank_error(spark, sf001):
    from shopmart.plans.reports import order_totals
    import math

    orders = order_totals(spark, sf001).where("total_sale_price IS NOT NULL")
    by_month = {}
    for r in orders.select("created_at", "total_sale_price").collect():
        by_month.setdefault(r[0].replace(day=1, hour=0, minute=0, second=0, microsecond=0).date(), []).append(r[1])
    rows = estimates.approx_order_value_quantiles(spark, sf001).collect()
    assert len(rows) == len(by_month)

    def exact(values, q):
        q = min(max(q, 0.0), 1.0)
        k = max(1, math.ceil(q * len(values)))
        return values[k - 1]

    for r in rows:
        vals = sorted(by_month[r["month"]])
        assert r["orders"] == len(vals)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert exact(vals, q - 0.01) <= got <= exact(vals, q + 0.01)


def test_top_brands_bounds(spark, sf001):
    from shopmart.plans.reports import staged_events

    views = staged_events(spark, sf001).where("event_type = 'department' AND brand_name IS NOT NULL")
    exact = {r[0]: r[1] for r in views.groupBy("brand_name").count().collect()}
    n = sum(exact.values())
    got = {r[0]: r[1] for r in estimates.approx_top_brands(spark, sf001).collect()}
    for brand, count in exact.items():
        if count >= 0.01 * n:
            assert brand in got
        if count < 0.005 * n:
            assert brand not in got
    for brand, est in got.items():
        assert abs(est - exact[brand]) <= 0.005 * n


def test_small_groups_are_counted_exactly(spark):
    from pyspark.sql import functions as F

    from shopmart.operators import sketches

    rows = spark.range(2000).select("id", F.explode(F.sequence(F.lit(0), F.col("id") % 20)).alias("n"))
    found = rows.withColumn("visit", F.concat_ws("-", "id", "n")).groupBy("id").agg(sketches.approx_distinct("visit").alias("visits"))
    assert found.where("visits <> id % 20 + 1").count() == 0
