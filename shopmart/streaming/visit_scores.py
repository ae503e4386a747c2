"""Score visits while they happen with the purchase-propensity model.

Deliveries stream in; each event id counts once, by its first delivery.  ``VisitScorer`` keeps the
events of the visits that are still open.  Every micro-batch joins them with its new events, builds
the features of each visit it touched with the same aggregates that the model was fitted on, and
adds one scored row per such visit to the output.  A visit that has bought is scored once more with
``purchased`` set and then left alone.  A visit is closed a day after its last event, behind the
watermark: 25 hours before the newest event of earlier batches, and later events are ignored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators import incremental
from shopmart.plans import models
from shopmart.session import configure, new_work_dir
from shopmart.sources.fs import FileSystem
from shopmart.sources.tables import read_source
from shopmart.streaming.events_stream import delivery_stream, source_glob

WATERMARK = dt.timedelta(hours=25)
IDLE = dt.timedelta(hours=24)
SCORES = (
    "session_id string, started_at timestamp_ntz, events_seen double, purchased boolean, "
    "purchase_probability double"
)


def _after(instant: dt.datetime):
    return F.col("created_at") > F.lit(instant).cast("timestamp_ntz")


class VisitScorer:
    """Applies micro-batches of deliveries to the scores below ``out``.

    A batch writes its scores and the open visits into a folder of its own and counts once its
    record names that folder, so a batch that was cut off is done again and none counts twice.
    """

    def __init__(self, spark: SparkSession, model, out: str):
        self.spark = spark
        self.model = model
        self.out = out
        self.fs = FileSystem(spark)

    def _record_path(self, batch_id: int) -> str:
        return f"{self.out}/_batches/{batch_id:010d}/record.json"

    def __call__(self, deliveries: DataFrame, batch_id: int) -> None:
        if self.fs.exists(self._record_path(batch_id)):
            return
        before = self.fs.read_json(self._record_path(batch_id - 1)) if batch_id else None
        events = deliveries.select(
            F.col("id").alias("event_id"), "session_id", "user_id", "sequence_number", "created_at",
            "event_type", "traffic_source", "browser", "ingested_at", F.lit(True).alias("is_new"),
        )
        newest = events.agg(F.max("created_at")).first()[0]
        if before:
            seen = dt.datetime.fromisoformat(before["newest"])
            newest = max(newest or seen, seen)
            known = self.spark.read.schema(events.schema).parquet(f"{self.out}/{before['data']}/open")
            events = known.unionByName(events.where(_after(seen - WATERMARK)))
        if newest is None:
            return
        data = f"_data/{uuid.uuid4().hex[:12]}"
        self.scores(events, bool(before)).write.parquet(f"{self.out}/{data}/scores")
        active = events.where(_after(newest - WATERMARK - IDLE))
        still_open = events.join(active.select("session_id").distinct(), "session_id", "left_semi")
        first_deliveries(still_open).withColumn("is_new", F.lit(False)).write.parquet(f"{self.out}/{data}/open")
        self.fs.write_json(self._record_path(batch_id), {"data": data, "newest": newest.isoformat()})

    def scores(self, events: DataFrame, continued: bool) -> DataFrame:
        """A scored row for each visit with new events that had not bought before."""
        events = first_deliveries(events)
        visits = models.features_of_visits(events)
        if continued:
            had_bought = ~F.col("is_new") & F.col("event_type").eqNullSafe("purchase")
            due = events.groupBy("session_id").agg(
                F.bool_or("is_new").alias("touched"), F.bool_or(had_bought).alias("had_bought")
            )
            visits = visits.join(due.where("touched and not had_bought"), "session_id", "left_semi")
        scored = models.apply_model(
            self.model, visits, models.VISIT_NUMERIC, models.VISIT_CATEGORICAL, "purchase_probability"
        )
        return scored.select("session_id", "started_at", "events_seen", "purchased", "purchase_probability")

    def read(self) -> DataFrame:
        """Every scored row so far."""
        batches = [int(name) for name in self.fs.list_dirs(f"{self.out}/_batches")]
        records = [self.fs.read_json(self._record_path(b)) for b in sorted(batches)]
        folders = [f"{self.out}/{r['data']}/scores" for r in records if r]
        return self.spark.read.schema(SCORES).parquet(*folders) if folders else self.spark.createDataFrame([], SCORES)


def first_deliveries(events: DataFrame) -> DataFrame:
    """The first delivery of each event; of equal ones, that of an earlier batch."""
    arrival = F.struct("ingested_at", "is_new")
    return incremental.earliest_per_key(events.withColumn("_arrival", arrival), "event_id", "_arrival").drop("_arrival")


def score_visits_stream(stream: DataFrame, scorer: VisitScorer, checkpoint: str):
    """Start scoring; the query stops once it has caught up."""
    return (
        stream.writeStream.foreachBatch(scorer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def visit_scores_stream(spark: SparkSession, source_root: str) -> DataFrame:
    """Visits scored as their events arrive, with the model fitted on the past."""
    configure(spark)
    model = models.fit_propensity(spark, source_root)
    schema = read_source(spark, source_root, "web_events").schema
    work = new_work_dir(spark, "visit_scores")
    stream = delivery_stream(spark, source_glob(source_root, "web_events"), schema)
    scorer = VisitScorer(spark, model, f"{work}/scores")
    score_visits_stream(stream, scorer, f"{work}/checkpoint").awaitTermination()
    return scorer.read()
