"""Carts left behind, from the delivery stream and in hand-made visits."""

import datetime as dt

from shopmart.plans.sql import load
from shopmart.streaming import abandoned_carts as carts
from shopmart.streaming import events_stream
from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from tests.test_loads import COLS


def test_stream_matches_sql(spark):
    for scale in ("sf0.01", "odd"):
        assert_same_rows(carts.abandoned_carts_stream(spark, data_dir(scale)), load("abandoned_carts"), data_dir(scale))


def event(key, session, place, kind, user=7, hour=0, delivered=0):
    """A made-up delivery for the test."""
    at = dt.datetime(2024, 1, 1, hour)
    return (key, user, place, session, at, "ip", "c", "st", "1", "b", "Search", f"/{kind}/{key}", kind, at + dt.timedelta(hours=delivered), None)


def test_a_late_purchase_withdraws_the_cart(spark, tmp_path):
    batches = [
        [event(1, "a", 1, "product"), event(2, "a", 2, "cart", hour=1), event(3, "a", 3, "product"),
         event(4, "b", 1, "cart", user=None), event(5, "c", 1, "cart"), event(6, "d", 1, "home")],
        [event(7, "a", 4, "purchase", hour=1, delivered=30), event(5, "c", 1, "cart"), event(8, "b", 2, "home", user=9)],
    ]
    found = []
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, COLS).coalesce(1).write.parquet(f"{tmp_path}/in/{number}")
        stream = events_stream.delivery_stream(spark, f"{tmp_path}/in/*/*.parquet", spark.createDataFrame([], COLS).schema)
        events_stream.run_events_stream(spark, stream, f"{tmp_path}/events", f"{tmp_path}/progress").awaitTermination()
        rows = carts.abandoned_carts(events_stream.EventsStreamSink(spark, f"{tmp_path}/events").read()).collect()
        found.append({r["session_id"]: (r["user_id"], r["cart_at"].hour, r["product_link"]) for r in rows})
    assert found[0] == {"a": (7, 1, "/product/1"), "c": (7, 0, None)}
    assert found[1] == {"b": (9, 0, None), "c": (7, 0, None)}
