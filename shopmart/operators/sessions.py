"""Visit (session) level summaries and gap-based sessionization.

Session summaries are single grouped aggregations: every per-visit value,
including the landing link (the link of the event with the smallest
``(sequence_number, event_id)``), is an aggregate that Spark combines partially
before the shuffle, so a very long visit never has to sit in one task.

``sessionize_by_gap`` splits each user's events into visits at gaps longer than
a threshold.  A plain window over each user would put one user's whole history
in one task, and a single monitoring account can produce a large share of all
events.  Instead events are aggregated per user and time slot; the per-user step
runs over slots, whose number is bounded by time, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _first_by_order(value: str, *order: str) -> Column:
    return F.min_by(F.col(value), F.struct(*[F.col(o) for o in order]))


def session_flags(events: DataFrame, flags: dict[str, Column], session: str = "session_id") -> DataFrame:
    """One row per visit: its start time and one boolean per named condition
    (true when any event of the visit meets it)."""
    return events.groupBy(session).agg(
        F.min("created_at").alias("started_at"),
        *[F.max(F.coalesce(c, F.lit(False))).alias(n) for n, c in flags.items()],
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Who, when, how long, how many events and whether each visit bought."""
    return events.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "product").alias("product_views"),
        F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("purchased"),
        _first_by_order("web_link", "sequence_number", "event_id").alias("landing_link"),
    )


def session_source(events: DataFrame) -> DataFrame:
    """Each visit's traffic source (that of its first event) and purchase flag."""
    return events.groupBy("session_id").agg(
        _first_by_order("traffic_source", "sequence_number", "event_id").alias("traffic_source"),
        F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("purchased"),
    )


def visit_starts(events: DataFrame) -> DataFrame:
    """When each visit began, whose it was (NULL for guests) and its traffic source."""
    return events.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("created_at").alias("started_at"),
        _first_by_order("traffic_source", "sequence_number", "event_id").alias("traffic_source"),
    )


def sessionize_by_gap(
    events: DataFrame,
    user: str = "user_id",
    ts: str = "created_at",
    gap_minutes: int = 30,
) -> DataFrame:
    """Visits per user: a new visit starts at a user's first event and after
    every gap longer than ``gap_minutes`` (exactly the gap continues).

    Returns one row per user and visit: ``visit_number`` (1, 2, ... in time
    order), ``started_at``, ``ended_at`` and ``events``.

    Time is cut into slots as long as the gap.  A user's events in one slot are
    always one visit, so each slot is reduced to its first and last event time
    and its count, partially before the shuffle.  A window per user over these
    slots joins a slot to the previous one when the gap between them is short
    enough, and numbers the visits.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    slot = F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / F.lit(int(gap_minutes) * 60_000_000))
    segments = events.groupBy(user, slot.alias("_slot")).agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_end"), F.count(F.lit(1)).alias("_n")
    )
    by_user = Window.partitionBy(user).orderBy("_slot")
    prev_end = F.lag("_end").over(by_user)
    segments = segments.withColumn(
        "_opens", (prev_end.isNull() | (F.col("_start") > prev_end + gap)).cast("int")
    ).withColumn(
        "visit_number",
        F.sum("_opens").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint"),
    )
    return segments.groupBy(user, "visit_number").agg(
        F.min("_start").alias("started_at"),
        F.max("_end").alias("ended_at"),
        F.sum("_n").cast("bigint").alias("events"),
    )
