"""Streaming jobs end with the same rows as their batch statements."""

from shopmart.plans.sql import load
from shopmart.streaming import events_stream
from tests.oracle import assert_same_rows
from tests.test_loads import kept_plans


def test_stream_load_equals_full_refresh(spark, sf001):
    assert_same_rows(events_stream.events_stream_load(spark, sf001), load("staged_events_full"), sf001)


def test_hourly_counts_stream(spark, sf001):
    assert_same_rows(
        events_stream.hourly_event_counts_stream(spark, sf001), load("hourly_event_counts"), sf001
    )


def test_streamed_visit_scores_equal_batch_scores(spark, sf001):
    from pyspark.sql import functions as F

    from shopmart.plans import models
    from shopmart.streaming import visit_scores

    streamed = visit_scores.visit_scores_stream(spark, sf001)
    batch = models.purchase_propensity_model(spark, sf001)
    # One micro-batch: every visit is emitted once, with all its events.
    assert streamed.count() == streamed.select("session_id").distinct().count()
    joined = streamed.alias("s").join(batch.alias("b"), "session_id")
    assert joined.count() == batch.count()
    # The stream scores the first delivery of each event; the batch model the
    # latest.  Compare the visits whose events were never corrected.
    raw = spark.read.parquet(f"{sf001}/web_events.parquet")
    corrected = (
        raw.drop("ingested_at").distinct().groupBy("id").count().where("count > 1")
        .join(raw.select("id", "session_id"), "id").select("session_id").distinct()
    )
    joined = joined.join(corrected, "session_id", "left_anti")
    diff = joined.where(
        (F.col("s.events_seen") != F.col("b.events_seen"))
        | (F.abs(F.col("s.purchase_probability") - F.col("b.purchase_probability")) > 1e-9)
    )
    assert diff.count() == 0


def test_later_stream_batches_shuffle_whole_rows_once(spark, sf001, tmp_path, monkeypatch):
    raw = spark.read.parquet(f"{sf001}/web_events.parquet").where("created_at < '2026-02-03'")
    sink = events_stream.EventsStreamSink(spark, str(tmp_path / "events"))
    sink(raw, 0)
    plans = kept_plans(monkeypatch)
    sink(raw.limit(50), 1)
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]
    assert sink.read().count() == raw.select("id").distinct().count()


def test_hourly_counts_resume_after_a_stop(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{sf001}/web_events.parquet")
    cut = F.lit("2026-03-15 00:00:00").cast("timestamp_ntz")
    source = str(tmp_path / "deliveries")
    work = str(tmp_path / "work")
    raw.where(F.col("ingested_at") < cut).write.parquet(f"{source}/early")
    glob = f"{source}/*/*.parquet"
    first = events_stream.run_hourly_counts(
        spark, events_stream.delivery_stream(spark, glob, raw.schema, 2), work
    )
    assert first.count() > 0
    raw.where(F.col("ingested_at") >= cut).write.parquet(f"{source}/late")
    resumed = events_stream.run_hourly_counts(
        spark, events_stream.delivery_stream(spark, glob, raw.schema, 2), work
    )
    assert_same_rows(resumed, load("hourly_event_counts"), sf001)


def test_hourly_counts_take_the_first_delivery(spark, tmp_path):
    """Made-up events whose type differs between deliveries, within a batch and over batches."""
    source, work = str(tmp_path / "deliveries"), str(tmp_path / "work")
    schema = "id long, created_at timestamp_ntz, ingested_at timestamp_ntz, event_type string"

    def deliver(name, rows):
        values = ", ".join(f"({i}, timestamp_ntz'2026-01-{c}', timestamp_ntz'2026-01-{g}', '{t}')" for i, c, g, t in rows)
        frame = spark.sql(f"SELECT * FROM VALUES {values} AS t(id, created_at, ingested_at, event_type)")
        frame.selectExpr("cast(id AS long) AS id", "created_at", "ingested_at", "event_type").coalesce(1).write.parquet(f"{source}/{name}")
        stream = events_stream.delivery_stream(spark, f"{source}/*/*.parquet", schema)
        found = events_stream.run_hourly_counts(spark, stream, work).collect()
        return sorted((r["window_start"].strftime("%d %H"), r["event_type"], r["events"]) for r in found)

    first = [
        (1, "01 10:05:00", "01 12:00:00", "cart"),
        (1, "01 10:05:00", "01 11:00:00", "home"),
        (2, "01 10:30:00", "01 11:00:00", "home"),
        (3, "01 10:40:00", "02 11:00:00", "home"),
    ]
    assert deliver("a", first) == [("01 10", "home", 2)]
    again = [(2, "01 10:30:00", "01 13:00:00", "cart"), (4, "01 10:59:00", "01 13:00:00", "cart")]
    assert deliver("b", again) == [("01 10", "cart", 1), ("01 10", "home", 2)]
    assert deliver("c", [(5, "09 10:00:00", "09 10:00:00", "home")]) == [
        ("01 10", "cart", 1), ("01 10", "home", 2), ("09 10", "home", 1)
    ]


def test_visit_scores_continue_over_batches(spark, tmp_path, monkeypatch):
    from shopmart.plans import models
    from shopmart.streaming import visit_scores
    from tests.test_loads import deliveries, delivery

    def event(i, session, created, kind):
        """A made-up event of a visit, delivered when it happened."""
        row = delivery(i, f"2024-01-{created}", f"2024-01-{created}")
        return (*row[:3], session, *row[4:12], kind, *row[13:])

    # Each visit gets its number of cart events as its score.
    monkeypatch.setattr(models, "apply_model", lambda m, rows, n, c, name: rows.withColumn(name, rows["cart_events"]))
    scorer = visit_scores.VisitScorer(spark, None, str(tmp_path / "scores"))
    a = event(1, "a", "10 10:00:00", "cart")
    b = event(2, "b", "10 10:00:00", "cart")
    batches = [
        [a, a, b],
        [a, event(3, "b", "10 10:05:00", "purchase"), event(4, "c", "10 11:00:00", "home")],
        [event(5, "a", "10 10:09:00", "cart"), event(6, "b", "10 10:10:00", "cart")],
        [event(7, "d", "20 10:00:00", "home")],
        [event(8, "a", "10 10:10:00", "cart")],
    ]
    for i, rows in enumerate(batches):
        scorer(deliveries(spark, rows), i)
        scorer(deliveries(spark, rows), i)
    found = sorted((r[0], r["events_seen"], r["purchased"], r["purchase_probability"]) for r in scorer.read().collect())
    assert found == [
        ("a", 1, False, 1), ("a", 2, False, 2), ("b", 1, False, 1), ("b", 1, True, 1), ("c", 1, False, 0), ("d", 1, False, 0),
    ]
