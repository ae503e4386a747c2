"""Structured Streaming jobs over the delivery stream of clickstream events.

``EventsStreamSink`` is a ``foreachBatch`` target that upserts each
micro-batch into the day-partitioned staged events table.  The stored rows keep
``ingested_at``, and a delivery replaces the stored row of its event id only
when it is not older, so the table ends as "latest delivery per id" however the
stream is cut into batches and even if a batch is applied twice.  Each batch is
staged under its batch id and then published day by day (see ``DayTable``):
a batch cut off mid-write is finished when the stream restarts and Spark
re-runs that batch id from its offset log, and a batch already published is
skipped.

``hourly_counts`` counts events per hour window and type.  Deliveries later
than a day are ignored and each event id counts once, by its first delivery.
The watermark (25 hours on event time) bounds both the state per event and the
window state: windows are emitted once, when no later delivery can still count
for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators import incremental
from shopmart.operators.staging import STAGED_EVENT_COLUMNS, stage_events
from shopmart.session import configure, new_work_dir
from shopmart.plans.events import DAY, distinct_days
from shopmart.sources.day_table import DayTable
from shopmart.sources.tables import read_source

KEY = "event_id"
VERSION = "ingested_at"


def delivery_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Deliveries read as a stream of Parquet files below ``path`` (a folder
    or a glob), in file order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class EventsStreamSink:
    """Applies micro-batches of deliveries to the staged events table."""

    def __init__(self, spark: SparkSession, path: str, checkpoint: str | None = None):
        self.spark = spark
        self.table = DayTable(spark, path)
        self.checkpoint = checkpoint

    def token(self, batch_id: int) -> str:
        """Run id of a batch.  Batch numbers start anew with every checkpoint,
        so the id that the stream keeps there is part of it."""
        kept = self.checkpoint and self.table.fs.read_json(f"{self.checkpoint}/metadata")
        return f"batch-{kept['id'] if kept else 'stream'}-{batch_id:010d}"

    def stage(self, deliveries: DataFrame, batch_id: int) -> str:
        token = self.token(batch_id)
        if self.table.run_state(token) is not None:
            return token
        rows = stage_events(deliveries, extra_columns=[VERSION])
        days = None
        if self.table.exists() and self.table.days():
            # An event keeps its created_at over all deliveries, so the rows to
            # replace lie in the batch's own days.
            days = distinct_days(rows.select(F.to_date("created_at").alias("d")))
            rows = self.table.read_days(days).unionByName(rows)
        latest = incremental.latest_per_key_by_day(rows, KEY, VERSION, "created_at", "session_id", DAY)
        self.table.stage(latest, token, days, dealt_by_day=True)
        return token

    def __call__(self, deliveries: DataFrame, batch_id: int) -> None:
        token = self.stage(deliveries, batch_id)
        self.table.publish(token)

    def read(self) -> DataFrame:
        return self.table.read().select(*STAGED_EVENT_COLUMNS)


def run_events_stream(
    spark: SparkSession,
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    sink: EventsStreamSink | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the load; with ``available_now`` it stops once caught up."""
    sink = sink or EventsStreamSink(spark, table_path)
    sink.checkpoint = checkpoint
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def source_glob(source_root: str, name: str) -> str:
    return f"{source_root.rstrip('/')}/{{{name}.parquet}}"


def events_stream_load(spark: SparkSession, source_root: str) -> DataFrame:
    """Staged events loaded from the delivery stream, latest delivery per id."""
    configure(spark)
    schema = read_source(spark, source_root, "web_events").schema
    work = new_work_dir(spark, "events_stream_load")
    stream = delivery_stream(spark, source_glob(source_root, "web_events"), schema)
    sink = EventsStreamSink(spark, f"{work}/staged_events")
    query = run_events_stream(spark, stream, sink.table.path, f"{work}/checkpoint", sink)
    query.awaitTermination()
    return sink.read()


# ---- hourly counts -----------------------------------------------------------

LATE_LIMIT = "INTERVAL 24 HOURS"
WATERMARK_DELAY = "25 hours"


def hourly_counts(deliveries: DataFrame) -> DataFrame:
    """Events per hour window of ``created_at`` and type, each id once,
    deliveries more than a day late ignored.  An event has the type of its
    first counting delivery.  Works on streams and tables."""
    counted = deliveries.where(
        F.col("ingested_at") <= F.col("created_at") + F.expr(LATE_LIMIT)
    ).withColumn("_event_time", F.col("created_at").cast("timestamp"))
    if deliveries.isStreaming:
        counted = counted.withWatermark("_event_time", WATERMARK_DELAY)
    first = counted.groupBy("id", "_event_time").agg(
        F.min_by("event_type", "ingested_at").alias("event_type")
    )
    return first.groupBy(F.window("_event_time", "1 hour").alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def _as_rows(counts: DataFrame) -> DataFrame:
    return counts.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"), "event_type", "events"
    )


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows that are not final yet: events counted so far, and events whose
    first delivery may still change."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    # One row per stateful operator of the query.
    saved = operators.where("operatorName = 'stateStoreSave'").select("operatorId").distinct().collect()
    states = [
        spark.read.format("statestore").option("operatorId", row[0]).load(checkpoint) for row in saved
    ]
    [windows] = [s for s in states if "window" in s.schema["key"].dataType.names]
    [firsts] = [s for s in states if "_event_time" in s.schema["key"].dataType.names]
    counted = windows.select(
        F.col("key.window").alias("w"), "key.event_type", F.col("value.count").alias("events")
    )
    # The state of min_by holds the value first, then what it is ordered by.
    event_type = firsts.schema["value"].dataType.names[0]
    waiting = firsts.select(
        F.window("key._event_time", "1 hour").alias("w"),
        F.col(f"value.{event_type}").alias("event_type"),
        F.lit(1).alias("events"),
    )
    return counted.unionByName(waiting).groupBy("w", "event_type").agg(F.sum("events").alias("events"))


def run_hourly_counts(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Run the hourly count over what the stream has delivered so far.

    Progress and state live in ``work/checkpoint``: running again with the same
    folder after more deliveries arrived continues where the last run stopped.
    Returns the windows emitted as final plus those still open.
    """
    query = (
        _as_rows(hourly_counts(stream))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{work}/final_windows")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    final = spark.read.schema(
        "window_start timestamp_ntz, event_type string, events bigint"
    ).parquet(f"{work}/final_windows")
    return final.unionByName(_as_rows(open_windows(spark, f"{work}/checkpoint")))


def hourly_event_counts_stream(spark: SparkSession, source_root: str) -> DataFrame:
    """Hourly counts from the delivery stream: windows emitted once final, plus
    the windows still open when the stream has caught up."""
    configure(spark)
    schema = read_source(spark, source_root, "web_events").schema
    work = new_work_dir(spark, "hourly_event_counts")
    stream = delivery_stream(spark, source_glob(source_root, "web_events"), schema)
    return run_hourly_counts(spark, stream, work)
