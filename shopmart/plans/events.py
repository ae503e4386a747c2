"""The staged events table: full refresh, incremental runs and backfills.

The table is stored by UTC day of ``created_at`` (see ``DayTable``).  A run
is a pure function of the deliveries it can see (``ingested_at`` before the
run's ``as_of``) and of the stored table, so running it again with the same
``as_of`` gives the same table.  A run without ``as_of`` takes the current time (UTC) and
every delivery there is; each such run is a run of its own.

Incremental run, with the default windows:

* batch: visible deliveries with ``created_at`` strictly after the stored
  maximum minus 3 days (the lookback), latest delivery per event id;
* merge on ``event_id``: only stored rows with ``created_at`` at or after
  ``as_of`` minus 7 days (the match window) can be replaced; other batch
  rows are inserted, so a row whose stored copy is older than the window is
  stored twice (the unique-key check reports it);
* only the days of batch rows and of replaced rows are rewritten; new batch
  columns are appended to the stored schema.

Events at or before the lookback cutoff are not picked up until a full
refresh.  A missing or empty table makes the run a full load.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators import incremental, quality
from shopmart.operators.changes import fingerprint
from shopmart.operators.staging import STAGED_EVENT_COLUMNS, stage_events
from shopmart.plans import suites
from shopmart.session import configure, new_work_dir
from shopmart.sources.day_table import NULL_DAY, DayTable
from shopmart.sources.tables import write_table
from shopmart.sources.tables import read_source

LOOKBACK_DAYS = 3
MATCH_DAYS = 7
KEY = "event_id"
DAY = "event_date"
VERSION = "_version"


def as_timestamp(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def current_time() -> dt.datetime:
    """Now, as a UTC instant without a zone, like the table's timestamps."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def distinct_days(days: DataFrame) -> list[str]:
    """The distinct values of a one-column date DataFrame as day names
    (NULL as the NULL day), collected; callers keep the list small."""
    return sorted(
        NULL_DAY if r[0] is None else r[0].isoformat() for r in days.distinct().collect()
    )


def staged_latest(deliveries: DataFrame, extra_columns=()) -> DataFrame:
    """Staged form of each event's latest delivery (largest ``ingested_at``)."""
    return stage_events(
        incremental.latest_per_key(deliveries, "id", "ingested_at"), extra_columns
    )


def staged_latest_by_day(deliveries: DataFrame, extra_columns=()) -> DataFrame:
    """``staged_latest`` with the rows of a day together and their ``DAY``, for a table written in full."""
    latest = incremental.latest_per_key_by_day(deliveries, "id", "ingested_at", "created_at", "session_id", DAY)
    return stage_events(latest, [*extra_columns, DAY])


class EventsLoad:
    """Loads of the staged events table at ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookback_days: int = LOOKBACK_DAYS,
        match_days: int = MATCH_DAYS,
        extra_columns=(),
    ):
        self.spark = spark
        self.table = DayTable(spark, path)
        self.lookback = dt.timedelta(days=lookback_days)
        self.match = dt.timedelta(days=match_days)
        self.extra_columns = tuple(extra_columns)

    def token(self, as_of, full_refresh: bool) -> str:
        """Run id: one per ``as_of`` and added columns, so a run started again
        after a stop finds and finishes its staged output.  A full refresh
        ignores what is stored, and a run without ``as_of`` loads what is due whenever it
        runs; both get an id of their own each time."""
        stamp = as_of.strftime("%Y%m%dT%H%M%S%f") if as_of else "all"
        if full_refresh or as_of is None:
            stamp += f"-{uuid.uuid4().hex[:12]}"
        extra = ("+" + "+".join(self.extra_columns)) if self.extra_columns else ""
        return f"{'refresh' if full_refresh else 'run'}-{stamp}{extra}"

    def visible(self, deliveries: DataFrame, as_of) -> DataFrame:
        if as_of is None:
            return deliveries
        return deliveries.where(F.col("ingested_at") < F.lit(as_of).cast("timestamp_ntz"))

    def stage(self, deliveries: DataFrame, as_of=None, full_refresh: bool = False) -> str:
        """Compute and stage the run's new day contents; returns the run token.

        A run already staged or finished under the same token is not
        computed again.  One that is older than what the table has seen reads
        its source as of the newest run, so it never brings back old deliveries.
        """
        as_of = as_timestamp(as_of)
        token = self.token(as_of, full_refresh)
        if self.table.run_state(token) is not None:
            return token
        full = full_refresh or not self.table.exists() or not self.table.days()
        seen = as_timestamp((self.table.manifest() or {}).get("as_of"))
        if not full and seen is not None and as_of is not None:
            as_of = max(as_of, seen)
        visible = self.visible(deliveries, as_of)
        if as_of is None and not full_refresh:
            as_of = current_time()
        stamp = as_of.isoformat(sep=" ") if as_of else None
        if full:
            content = staged_latest_by_day(visible, self.extra_columns)
            self.table.stage(content, token, None, stamp, dealt_by_day=True)
            return token
        cutoff = self.table.latest_ts() - self.lookback
        recent = incremental.lookback_filter(visible, "created_at", cutoff)
        bound = as_of - self.match
        rows = stage_events(recent.withColumn(VERSION, F.col("ingested_at")), [*self.extra_columns, VERSION])
        days, in_place = self.touched_days(rows, bound)
        target = self.table.read_days(days)
        if in_place and set(target.columns) <= set(rows.columns):
            content = incremental.merge_by_day(target, rows, KEY, VERSION, "created_at", bound, "session_id", DAY)
        else:
            batch = staged_latest(recent, self.extra_columns)
            content = incremental.merge(target, batch, KEY, "created_at", bound)
        self.table.stage(content, token, days, stamp, dealt_by_day=DAY in content.columns)
        return token

    def touched_days(self, rows: DataFrame, bound) -> tuple[list[str], bool]:
        """Days of the batch's rows and of the stored rows it replaces, and whether every event of the
        batch has kept its day and visit and is stored at most once.

        Only keys and places are moved, and only stored days from the match window onwards are read.
        The list is small: it is bounded by the lookback and match windows.
        """
        recent_days = [d for d in self.table.days() if d >= bound.date().isoformat()]
        stored = self.table.read_days(recent_days).where(
            F.col("created_at") >= F.lit(bound).cast("timestamp_ntz")
        )
        place = [
            KEY,
            F.to_date("created_at").alias("day"),
            incremental.place_of("created_at", "session_id").alias("place"),
        ]
        places = stored.select(*place, F.lit(1).alias("stored")).unionByName(
            rows.select(*place, F.lit(0).alias("stored"))
        )
        events = (
            places.groupBy(KEY)
            .agg(
                F.min("day").alias("day"),
                ((F.min("place") == F.max("place")) & (F.sum("stored") < 2)).alias("in_place"),
                F.min("stored").alias("untouched"),
            )
            .where("untouched = 0")
        )
        found = events.groupBy("day").agg(F.bool_and("in_place").alias("in_place")).collect()
        if all(r["in_place"] for r in found):
            return sorted(NULL_DAY if r["day"] is None else r["day"].isoformat() for r in found), True
        replaced = stored.join(rows.select(KEY), KEY, "left_semi")
        day = F.to_date("created_at").alias("day")
        return distinct_days(replaced.select(day).unionByName(rows.select(day))), False

    def apply(self, deliveries: DataFrame, as_of=None, full_refresh: bool = False) -> str:
        """Stage and publish one run without reading the table back."""
        token = self.stage(deliveries, as_of, full_refresh)
        self.table.publish(token)
        return token

    def run(self, deliveries: DataFrame, as_of=None, full_refresh: bool = False) -> DataFrame:
        """Stage and publish one run; returns the whole table afterwards."""
        self.apply(deliveries, as_of, full_refresh)
        return self.table.read()

    def run_checked(self, deliveries: DataFrame, as_of=None) -> DataFrame:
        """One scheduled run followed by its key checks; returns the whole table."""
        out = self.run(deliveries, as_of)
        self.record_checks()
        return out

    def record_checks(self) -> DataFrame:
        """Run the event key checks on the stored table and keep the report
        beside it (``_quality``, which table readers skip)."""
        report = quality.run_checks(self.table.read(), suites.events_suite())
        write_table(report, f"{self.table.path}/_quality")
        return self.spark.read.parquet(f"{self.table.path}/_quality")


def run_schedule(
    spark: SparkSession, deliveries: DataFrame, path: str, run_times, **load_args
) -> DataFrame:
    """Run the load once per instant of ``run_times``, in order.

    The first run on an empty table is a full load; each later run is one
    incremental step that sees the deliveries made before its instant.
    """
    load = EventsLoad(spark, path, **load_args)
    for at in run_times:
        load.apply(deliveries, at)
    return load.table.read()


def daily_run_times(first: str, last: str, hour: int = 1) -> list[dt.datetime]:
    start = dt.date.fromisoformat(first)
    end = dt.date.fromisoformat(last)
    return [
        dt.datetime.combine(start + dt.timedelta(days=i), dt.time(hour))
        for i in range((end - start).days + 1)
    ]


# ---- job functions over a source folder --------------------------------------

def _deliveries(spark: SparkSession, source_root: str) -> DataFrame:
    configure(spark)
    return read_source(spark, source_root, "web_events")


def _events_path(spark: SparkSession, name: str) -> str:
    return new_work_dir(spark, name) + "/staged_events"


def events_full_refresh(spark: SparkSession, source_root: str) -> DataFrame:
    """Rebuild the staged events table from every delivery, stored by day."""
    load = EventsLoad(spark, _events_path(spark, "events_full_refresh"))
    out = load.run(_deliveries(spark, source_root), None, full_refresh=True)
    load.record_checks()
    return out.select(*STAGED_EVENT_COLUMNS)


# Start state and run of the documented incremental step.
INCREMENTAL_START = "2026-04-01 00:00:00"
INCREMENTAL_RUN = "2026-04-03 00:00:00"

# Last load before and first load after the eight-day outage.
OUTAGE_START = "2026-03-01 01:00:00"
OUTAGE_RUN = "2026-03-09 01:00:00"

# Before and after the staged select gains the campaign column.
NEW_COLUMN_START = "2026-03-25 01:00:00"
NEW_COLUMN_RUN = "2026-03-27 01:00:00"

# Daily backfill schedule (01:00 UTC, inclusive).
REPLAY_FIRST_DAY = "2026-02-02"
REPLAY_LAST_DAY = "2026-05-01"


def events_incremental_load(spark: SparkSession, source_root: str) -> DataFrame:
    """One incremental run (as of 2026-04-03) on the table as of 2026-04-01."""
    path = _events_path(spark, "events_incremental_load")
    out = run_schedule(
        spark, _deliveries(spark, source_root), path, [INCREMENTAL_START, INCREMENTAL_RUN]
    )
    EventsLoad(spark, path).record_checks()
    return out


def events_load_after_outage(spark: SparkSession, source_root: str) -> DataFrame:
    """The run after an eight-day outage; stored ids can be inserted twice."""
    path = _events_path(spark, "events_load_after_outage")
    out = run_schedule(spark, _deliveries(spark, source_root), path, [OUTAGE_START, OUTAGE_RUN])
    EventsLoad(spark, path).record_checks()
    return out


def events_key_checks(spark: SparkSession, source_root: str) -> DataFrame:
    """Event key checks on the table left by the run after the outage."""
    path = _events_path(spark, "events_key_checks")
    run_schedule(spark, _deliveries(spark, source_root), path, [OUTAGE_START, OUTAGE_RUN])
    return EventsLoad(spark, path).record_checks()


def events_new_column_load(spark: SparkSession, source_root: str) -> DataFrame:
    """A run whose staged select gained ``utm_campaign``: the column is appended."""
    deliveries = _deliveries(spark, source_root)
    path = _events_path(spark, "events_new_column_load")
    EventsLoad(spark, path).run(deliveries, NEW_COLUMN_START)
    return EventsLoad(spark, path, extra_columns=["utm_campaign"]).run(deliveries, NEW_COLUMN_RUN)


def events_load_replay(spark: SparkSession, source_root: str) -> DataFrame:
    """Daily runs at 01:00 from 2026-02-02 to 2026-05-01, as production ran them."""
    path = _events_path(spark, "events_load_replay")
    return run_schedule(
        spark,
        _deliveries(spark, source_root),
        path,
        daily_run_times(REPLAY_FIRST_DAY, REPLAY_LAST_DAY),
    )


# Upsert example: the table as loaded on 1 April, then the deliveries of two weeks.
UPSERT_TARGET_BEFORE = "2026-04-01 00:00:00"
UPSERT_BATCH_UNTIL = "2026-04-15 00:00:00"


def upsert_batch(table: DayTable, batch: DataFrame) -> DataFrame:
    """Apply ``batch`` to the stored table with an unbounded keyed upsert.

    An event keeps its ``created_at`` over all deliveries, so its stored row,
    however old, lies in the day of the new one: only the batch's days are read
    and rewritten.
    """
    incremental.assert_unique_keys(batch, KEY)
    days = distinct_days(batch.select(F.to_date("created_at").alias("d")))
    merged = incremental.upsert(table.read_days(days), batch, KEY)
    token = f"upsert-{uuid.uuid4().hex[:12]}"
    table.stage(merged, token, days)
    table.publish(token)
    return table.read()


def merge_upsert(spark: SparkSession, source_root: str) -> DataFrame:
    """Unbounded upsert of a two-week batch of latest deliveries."""
    deliveries = _deliveries(spark, source_root)
    path = _events_path(spark, "merge_upsert")
    EventsLoad(spark, path).run(deliveries, UPSERT_TARGET_BEFORE)
    window = deliveries.where(
        (F.col("ingested_at") >= F.lit(UPSERT_TARGET_BEFORE).cast("timestamp_ntz"))
        & (F.col("ingested_at") < F.lit(UPSERT_BATCH_UNTIL).cast("timestamp_ntz"))
    )
    batch = staged_latest(window)
    return upsert_batch(DayTable(spark, path), batch)


# ---- audit of the stored table ---------------------------------------------------

# Runs of the audited table: at 01:00 UTC on every eighth day.
AUDIT_EVERY_DAYS = 8


def audit_table(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per day: events of the source, and how many the stored table lacks, holds outdated or twice.

    An event's true row is the staged form of its latest delivery.  Rows are compared by
    fingerprint, taken before the latest delivery is chosen, so only short rows are moved.
    """
    row = fingerprint(STAGED_EVENT_COLUMNS)
    staged = stage_events(deliveries, ["ingested_at"]).select(
        KEY, "ingested_at", F.to_date("created_at").alias("event_date"), row.alias("true_row")
    )
    true_rows = incremental.latest_per_key(staged, KEY, "ingested_at").drop("ingested_at")
    copies = stored.groupBy(KEY, row.alias("stored_row")).agg(F.count(F.lit(1)).alias("copies"))
    per_event = (
        true_rows.join(copies, KEY, "left")
        .groupBy(KEY, "event_date")
        .agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("copies"),
            F.coalesce(F.max(F.col("stored_row") == F.col("true_row")), F.lit(False)).alias("current"),
        )
    )
    return per_event.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("source_events"),
        F.count_if(F.col("copies") == 0).alias("missing_events"),
        F.count_if((F.col("copies") > 0) & ~F.col("current")).alias("outdated_events"),
        F.count_if(F.col("copies") > 1).alias("repeated_events"),
    )


def events_load_audit(spark: SparkSession, source_root: str) -> DataFrame:
    """Faults, per day, of a table that was loaded every eighth day only."""
    deliveries = _deliveries(spark, source_root)
    run_times = daily_run_times(REPLAY_FIRST_DAY, REPLAY_LAST_DAY)[::AUDIT_EVERY_DAYS]
    stored = run_schedule(spark, deliveries, _events_path(spark, "events_load_audit"), run_times)
    return audit_table(stored, deliveries)
