"""Runs by the clock and the audit of the stored events table."""

import datetime as dt
import re

from pyspark.sql import functions as F

from shopmart.plans import events
from tests.test_loads import deliveries, delivery
from tests.test_plans import formatted


def at(now, **ago):
    return str((now - dt.timedelta(**ago)).replace(microsecond=0))


def test_runs_by_the_clock_load_what_is_due(spark, tmp_path):
    now = events.current_time()
    rows = [delivery(i, at(now, hours=12 * (9 - i)), at(now, hours=12 * (9 - i))) for i in range(8)]
    load = events.EventsLoad(spark, str(tmp_path / "ev"))
    assert load.run(deliveries(spark, rows[:4])).count() == 4
    assert load.run(deliveries(spark, rows[:5])).count() == 5
    assert load.run(deliveries(spark, rows[:6]), full_refresh=True).count() == 6
    assert load.run(deliveries(spark, rows[:7])).count() == 7
    assert load.run_checked(deliveries(spark, rows + rows)).count() == 8


def test_audit_counts_missing_outdated_and_repeated(spark, tmp_path):
    first = [delivery(i, "2024-01-01 00:00:00", "2024-01-01 00:01:00") for i in range(1, 6)]
    later = [delivery(2, "2024-01-01 00:00:00", "2024-01-05 00:00:00", source="Email"), delivery(9, "2024-01-02 00:00:00", "2024-01-05 00:00:00")]
    source = deliveries(spark, first + later)
    stored = events.staged_latest(deliveries(spark, first[1:]))
    stored = stored.unionByName(stored.where("event_id = 3"))
    found = {str(r[0]): tuple(r)[1:] for r in events.audit_table(stored, source).collect()}
    assert found == {"2024-01-01": (5, 1, 1, 1), "2024-01-02": (1, 1, 0, 0)}
    load = events.EventsLoad(spark, str(tmp_path / "ev"))
    fresh = events.audit_table(load.run(source, full_refresh=True), source)
    assert fresh.agg(F.sum(F.col("missing_events") + F.col("outdated_events") + F.col("repeated_events"))).first()[0] == 0


def test_audit_moves_short_rows_only(spark):
    source = deliveries(spark, [delivery(1, "2024-01-01 00:00:00", "2024-01-01 00:01:00")])
    text = formatted(events.audit_table(events.staged_latest(source).limit(0), source))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text)
    assert any("true_row" in columns for columns in moved)
    assert not any("uri" in columns for columns in moved)
