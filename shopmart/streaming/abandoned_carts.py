"""Carts left behind by signed-in visitors, kept current while events arrive.

The stream loads deliveries into the staged events table, in which every event stands as its
latest delivery says.  Each batch becomes visible as a whole, so the carts can be read from the
table at any time; a purchase that arrives late withdraws its visit's cart with the next read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.session import configure, new_work_dir
from shopmart.sources.tables import read_source
from shopmart.streaming.events_stream import EventsStreamSink, delivery_stream, run_events_stream, source_glob


def abandoned_carts(events: DataFrame) -> DataFrame:
    """One row per visit of a known user that has a cart event and no purchase.

    ``cart_at`` is the time of the visit's last cart event and ``product_link`` the link of the
    last product looked at before it.
    """
    is_type = lambda name: F.col("event_type") == name
    place = [F.col("sequence_number"), F.col("event_id")]
    carts = (
        events.groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.max(F.when(is_type("cart"), F.struct(*place, "created_at"))).alias("cart"),
            F.count_if(is_type("purchase")).alias("purchases"),
        )
        .where("user_id is not null and cart is not null and purchases = 0")
    )
    viewed = events.where(is_type("product")).select("session_id", F.struct(*place, "web_link").alias("product"))
    before = F.col("product.sequence_number") < F.col("cart.sequence_number")
    last = (
        viewed.join(carts.select("session_id", "cart"), "session_id")
        .where(before)
        .groupBy("session_id")
        .agg(F.max("product").alias("product"))
    )
    return carts.join(last, "session_id", "left").select(
        "session_id", "user_id", F.col("cart.created_at").alias("cart_at"), F.col("product.web_link").alias("product_link")
    )


def abandoned_carts_stream(spark: SparkSession, source_root: str) -> DataFrame:
    """Carts left behind once the delivery stream has caught up."""
    configure(spark)
    schema = read_source(spark, source_root, "web_events").schema
    work = new_work_dir(spark, "abandoned_carts")
    stream = delivery_stream(spark, source_glob(source_root, "web_events"), schema)
    sink = EventsStreamSink(spark, f"{work}/staged_events")
    run_events_stream(spark, stream, sink.table.path, f"{work}/checkpoint", sink).awaitTermination()
    return abandoned_carts(sink.read())
