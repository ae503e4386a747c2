"""Incremental loads, merges and type-2 history on small hand-made rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopmart.operators import history, incremental
from shopmart.plans import events
from shopmart.session import configure
from shopmart.sources.day_table import DayTable

COLS = (
    "id long, user_id long, sequence_number long, session_id string, created_at timestamp_ntz, "
    "ip_address string, city string, state string, postal_code string, browser string, "
    "traffic_source string, uri string, event_type string, ingested_at timestamp_ntz, utm_campaign string"
)


def t(s):
    return dt.datetime.fromisoformat(s)


def delivery(i, created, ingested, source="Search", utm=None):
    """A made-up clickstream delivery for the tests."""
    return (i, 1, 1, f"s{i}", t(created), "ip", "c", "st", "1", "b", source, "/cart", "cart", t(ingested), utm)


def deliveries(spark, rows):
    return spark.createDataFrame(rows, COLS)


def table_rows(df):
    return {r["event_id"]: r for r in df.collect()}


def test_lookback_and_match_edges(spark, tmp_path):
    path = str(tmp_path / "ev")
    first = [
        delivery(1, "2024-01-10 00:00:00", "2024-01-10 00:01:00"),
        delivery(2, "2024-01-13 00:00:00", "2024-01-13 00:01:00"),
        delivery(3, "2024-01-16 00:00:00", "2024-01-16 00:01:00"),
    ]
    load = events.EventsLoad(spark, path)
    load.run(deliveries(spark, first), "2024-01-17 00:00:00")
    # Max is 01-16 00:00, so the cutoff is 01-13 00:00 (excluded); as_of
    # 01-20 00:00 puts the match bound at 01-13 00:00 (included).
    later = first + [
        delivery(2, "2024-01-13 00:00:00", "2024-01-18 00:00:00", source="Email"),
        delivery(3, "2024-01-16 00:00:00", "2024-01-18 00:00:00", source="Email"),
        delivery(4, "2024-01-13 00:00:01", "2024-01-18 00:00:00", source="Email"),
    ]
    out = table_rows(load.run(deliveries(spark, later), "2024-01-20 00:00:00"))
    assert out[2]["traffic_source"] == "Search"  # at the cutoff: not picked up
    assert out[3]["traffic_source"] == "Email"   # updated
    assert out[4]["traffic_source"] == "Email"   # inserted
    assert len(out) == 4


def test_bound_inclusive_and_duplicate_after_outage(spark, tmp_path):
    path = str(tmp_path / "ev")
    base = [delivery(1, "2024-01-10 00:00:00", "2024-01-10 00:01:00"),
            delivery(2, "2024-01-12 00:00:00", "2024-01-12 00:01:00")]
    load = events.EventsLoad(spark, path)
    load.run(deliveries(spark, base), "2024-01-13 00:00:00")
    # Cutoff 01-09, so both are in the batch; bound = 01-12 00:00 matches id 2
    # exactly at the bound, while id 1 is older and is inserted again.
    again = base + [delivery(1, "2024-01-10 00:00:00", "2024-01-18 00:00:00", source="Email"),
                    delivery(2, "2024-01-12 00:00:00", "2024-01-18 00:00:00", source="Email")]
    out = load.run(deliveries(spark, again), "2024-01-19 00:00:00").collect()
    ids = sorted(r["event_id"] for r in out)
    assert ids == [1, 1, 2]
    assert {r["traffic_source"] for r in out if r["event_id"] == 2} == {"Email"}


def test_empty_target_is_a_full_load(spark, tmp_path):
    path = str(tmp_path / "ev")
    rows = [delivery(1, "2024-01-10 00:00:00", "2024-01-10 00:01:00")]
    load = events.EventsLoad(spark, path)
    load.run(deliveries(spark, rows), "2024-01-05 00:00:00")  # sees nothing: empty table
    assert load.table.exists() and load.table.days() == []
    out = load.run(deliveries(spark, rows), "2024-01-11 00:00:00")
    assert out.count() == 1


def test_full_load_takes_the_latest_delivery_of_moved_events(spark):
    rows = [
        delivery(1, "2024-01-10 00:00:00", "2024-01-10 01:00:00"),
        delivery(1, "2024-01-12 00:00:00", "2024-01-13 00:00:00", source="Email"),
        delivery(2, "2024-01-10 00:00:00", "2024-01-10 01:00:00", source="Email"),
        delivery(2, "2024-01-09 00:00:00", "2024-01-10 00:00:00"),
        delivery(3, "2024-01-10 00:00:00", "2024-01-10 01:00:00"),
        delivery(3, "2024-01-10 00:00:00", "2024-01-11 01:00:00", source="Email"),
        delivery(3, "2024-01-10 00:00:00", "2024-01-11 01:00:00", source="Email"),
    ]
    out = events.staged_latest_by_day(deliveries(spark, rows)).collect()
    assert sorted((r["event_id"], r["created_at"].day, r["traffic_source"]) for r in out) == [
        (1, 12, "Email"), (2, 10, "Email"), (3, 10, "Email"),
    ]


def test_full_load_shuffles_whole_rows_once(spark, tmp_path, monkeypatch):
    rows = [delivery(i, "2024-01-10 00:00:00", "2024-01-10 01:00:00") for i in range(5)]
    plans = []
    stage = DayTable.stage

    def keep_plan(self, df, *args, dealt_by_day=False, **kwargs):
        written = df if dealt_by_day else df.hint("rebalance", "created_at")
        plans.append(written._jdf.queryExecution().executedPlan().toString())
        return stage(self, df, *args, dealt_by_day=dealt_by_day, **kwargs)

    monkeypatch.setattr(DayTable, "stage", keep_plan)
    events.EventsLoad(spark, str(tmp_path / "ev")).run(deliveries(spark, rows), None, full_refresh=True)
    assert [plan.count("Exchange ") for plan in plans] == [1]


def kept_plans(monkeypatch):
    """Plans of all table writes from now on."""
    plans = []
    stage = DayTable.stage

    def keep_plan(self, df, *args, dealt_by_day=False, **kwargs):
        written = df if dealt_by_day else df.hint("rebalance", "created_at")
        plans.append(written._jdf.queryExecution().executedPlan().toString())
        return stage(self, df, *args, dealt_by_day=dealt_by_day, **kwargs)

    monkeypatch.setattr(DayTable, "stage", keep_plan)
    return plans


def test_later_run_shuffles_whole_rows_once(spark, tmp_path, monkeypatch):
    rows = [delivery(i, "2024-01-10 00:00:00", "2024-01-10 01:00:00") for i in range(5)]
    load = events.EventsLoad(spark, str(tmp_path / "ev"))
    load.run(deliveries(spark, rows), "2024-01-11 00:00:00")
    plans = kept_plans(monkeypatch)
    rows.append(delivery(4, "2024-01-10 00:00:00", "2024-01-11 01:00:00", source="Email"))
    out = table_rows(load.run(deliveries(spark, rows), "2024-01-12 00:00:00"))
    assert [plan.count("Exchange ") for plan in plans] == [1]
    assert [out[i]["traffic_source"] for i in range(5)] == ["Search"] * 4 + ["Email"]


def test_shuffles_start_with_more_parts_than_the_session_sets(spark):
    rows = configure(spark).range(5).repartition("id")
    assert ", 200)" in rows._jdf.queryExecution().executedPlan().toString()


def test_full_load_sorts_whole_rows_once(spark):
    rows = [delivery(i, "2024-01-10 00:00:00", "2024-01-10 01:00:00") for i in range(5)]
    latest = events.staged_latest_by_day(deliveries(spark, rows))
    by_day = latest.sortWithinPartitions("event_date")
    assert by_day._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_merge_shuffles_each_side_once(spark):
    target = spark.range(5).selectExpr("id AS k", "'old' AS v")
    batch = spark.range(3, 8).selectExpr("id AS k", "'new' AS v")
    merged = incremental.merge(target, batch, "k")
    assert merged._jdf.queryExecution().executedPlan().toString().count("Range (") == 2
    assert sorted(map(tuple, merged.collect())) == [(k, "old" if k < 3 else "new") for k in range(8)]


def test_moved_row_empties_its_day_and_untouched_days_keep_files(spark, tmp_path):
    path = str(tmp_path / "ev")
    table = DayTable(spark, path)
    start = deliveries(spark, [delivery(1, "2024-01-10 00:00:00", "2024-01-10 00:01:00"),
                                delivery(2, "2024-01-11 00:00:00", "2024-01-11 00:01:00"),
                                delivery(3, "2024-01-01 00:00:00", "2024-01-01 00:01:00")])
    events.EventsLoad(spark, path).run(start, "2024-01-12 00:00:00")
    old_folder = table.day_folders()["2024-01-01"]
    old_files = sorted(os.listdir(os.path.join(path, old_folder)))
    moved = events.staged_latest(deliveries(spark, [delivery(1, "2024-01-11 06:00:00", "2024-01-12 00:00:00")]))
    target = table.read_days(["2024-01-10", "2024-01-11"])
    merged = incremental.merge(target, moved, "event_id")
    table.stage(merged, "move", ["2024-01-10", "2024-01-11"])
    assert table.publish("move")
    assert "2024-01-10" not in table.days()
    assert table.day_folders()["2024-01-01"] == old_folder
    assert sorted(os.listdir(os.path.join(path, old_folder))) == old_files
    assert sorted(r["event_id"] for r in table.read().collect()) == [1, 2, 3]


def test_interrupted_publish_resumes(spark, tmp_path):
    path = str(tmp_path / "ev")
    rows = [delivery(i, f"2024-01-{10 + i} 00:00:00", f"2024-01-{10 + i} 00:01:00") for i in range(5)]
    load = events.EventsLoad(spark, path)
    load.run(deliveries(spark, rows[:2]), "2024-01-12 00:01:00")
    before = load.table.day_folders()
    load.stage(deliveries(spark, rows), "2024-01-15 00:00:00")
    assert load.table.day_folders() == before  # staged, not yet visible
    assert sorted(r["event_id"] for r in load.table.read().collect()) == [0, 1]
    out = load.run(deliveries(spark, rows), "2024-01-15 00:00:00")
    assert sorted(r["event_id"] for r in out.collect()) == [0, 1, 2, 3, 4]


def test_several_batch_rows_for_one_key_raise(spark):
    batch = spark.createDataFrame([(1, "a"), (1, "b")], "event_id long, v string")
    with pytest.raises(ValueError):
        incremental.assert_unique_keys(batch, "event_id")


def test_upsert_semantics_and_idempotence(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (None, "n", "z")], "k long, v string, only_t string")
    batch = spark.createDataFrame([(2, "B", "new"), (3, "C", "new"), (None, "N", "new")], "k long, v string, only_b string")
    once = incremental.upsert(target, batch, "k")
    assert once.columns == ["k", "v", "only_t", "only_b"]
    rows = sorted((tuple(r) for r in once.collect()), key=str)
    assert rows == sorted([
        (1, "a", "x", None), (2, "B", "y", "new"), (None, "n", "z", None),
        (3, "C", None, "new"), (None, "N", None, "new"),
    ], key=str)
    keyed = once.where("k IS NOT NULL")
    twice = incremental.upsert(keyed, batch.where("k IS NOT NULL"), "k")
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, keyed.collect()), key=str)


def test_newer_wins_ignores_older_and_repeated_batches(spark):
    target = spark.createDataFrame([(1, "new", 5)], "k long, v string, ver long")
    batch = spark.createDataFrame([(1, "old", 3), (2, "x", 1)], "k long, v string, ver long")
    out = incremental.newer_wins(target, batch, "k", "ver")
    assert sorted(map(tuple, out.collect())) == [(1, "new", 5), (2, "x", 1)]
    again = incremental.newer_wins(out, batch, "k", "ver")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


# Distribution centers in these tests are made up.
CENTER = "id long, name string, latitude double, longitude double"


def test_scd2_three_runs(spark):
    run1 = spark.createDataFrame([(i, f"c{i}", 10.0 + i, -70.0) for i in range(1, 13)], CENTER)
    h1 = history.scd2(None, run1, "id", ["name", "latitude", "longitude"], t("2024-01-01 00:00:00"))
    changed = run1.where("id % 11 <> 0").select(
        "id",
        F.when(F.col("id") % 5 == 0, F.concat("name", F.lit("!"))).otherwise(F.col("name")).alias("name"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("latitude")).alias("latitude"),
        "longitude",
    ).unionByName(spark.createDataFrame([(20, "new", 1.0, 2.0)], CENTER))
    at2 = t("2024-01-02 00:00:00")
    h2 = history.scd2(h1, changed, "id", ["name", "latitude", "longitude"], at2).cache()
    h3 = history.scd2(h2, changed, "id", ["name", "latitude", "longitude"], t("2024-01-03 00:00:00"))
    rows = h2.collect()
    assert len(rows) == 12 + 3 + 1  # ids 5, 7, 10 changed; 20 new
    closed = [r for r in rows if r["valid_to"] is not None]
    assert sorted(r["id"] for r in closed) == [5, 7, 10]
    assert all(r["valid_to"] == at2 for r in closed)
    opened = [r for r in rows if r["valid_to"] is None]
    assert len({r["id"] for r in opened}) == len(opened) == 13  # 11 stays open though missing
    assert len({r["scd_id"] for r in rows}) == len(rows)
    assert sorted(map(tuple, h3.collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_run_by_run_history_equals_one_pass(spark):
    caps = spark.createDataFrame(
        [(1, "a", 1.0, 0.0, t("2024-01-01 00:00:00")), (1, "b", 1.0, 0.0, t("2024-01-02 00:00:00")),
         (1, "a", 1.0, 0.0, t("2024-01-03 00:00:00")), (2, "x", None, 0.0, t("2024-01-01 00:00:00")),
         (2, "x", None, 0.0, t("2024-01-03 00:00:00")), (3, "n", 2.0, 0.0, t("2024-01-02 00:00:00")),
         (3, "n", 2.0, 0.0, t("2024-01-02 00:00:00"))],
        CENTER + ", captured_at timestamp_ntz",
    )
    hist = None
    for at in sorted({r[0] for r in caps.select("captured_at").collect()}):
        hist = history.scd2(hist, caps.where(F.col("captured_at") == at), "id", ["name", "latitude", "longitude"], at)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    one_pass = history.history_from_captures(caps, "id", ["name", "latitude", "longitude"], "captured_at")
    key = lambda r: (r["id"], r["valid_from"])
    assert sorted(map(tuple, hist.collect()), key=str) == sorted(map(tuple, one_pass.select(*hist.columns).collect()), key=str)


def _day_rows(last_day):
    """Made-up deliveries, one a day."""
    return [
        delivery(i, f"2024-01-{i:02d} 00:00:00", f"2024-01-{i:02d} 00:01:00") for i in range(1, last_day + 1)
    ]


def test_second_full_refresh_replaces_the_table(spark, tmp_path):
    load = events.EventsLoad(spark, str(tmp_path / "ev"))
    assert load.run(deliveries(spark, _day_rows(2)), None, full_refresh=True).count() == 2
    assert load.run(deliveries(spark, _day_rows(5)), None, full_refresh=True).count() == 5
    assert load.run(deliveries(spark, _day_rows(1)), None, full_refresh=True).count() == 1


def test_rerunning_an_old_run_loses_nothing(spark, tmp_path):
    load = events.EventsLoad(spark, str(tmp_path / "ev"))
    source = deliveries(spark, _day_rows(26)).persist()
    for day in range(2, 28):
        load.apply(source, f"2024-01-{day:02d} 00:00:00")
    assert load.table.read().count() == 26
    assert load.run(source, "2024-01-02 00:00:00").count() == 26


def test_run_staged_before_a_later_run_is_staged_again(spark, tmp_path):
    load = events.EventsLoad(spark, str(tmp_path / "ev"))
    rows = _day_rows(4)
    load.run(deliveries(spark, rows), "2024-01-03 00:00:00")
    load.stage(deliveries(spark, rows), "2024-01-04 00:00:00")
    late = rows + [delivery(9, "2024-01-03 05:00:00", "2024-01-04 05:00:00", source="Email"),
                   delivery(3, "2024-01-03 00:00:00", "2024-01-04 06:00:00", source="Email")]
    load.run(deliveries(spark, late), "2024-01-05 00:00:00")
    out = table_rows(load.run(deliveries(spark, late), "2024-01-04 00:00:00"))
    assert sorted(out) == [1, 2, 3, 4, 9]
    assert out[3]["traffic_source"] == "Email"


def test_new_stream_checkpoint_on_an_old_table_loses_nothing(spark, tmp_path):
    from shopmart.streaming import events_stream

    table = str(tmp_path / "ev")
    for number, rows in enumerate((_day_rows(3), _day_rows(5)[3:])):
        source = str(tmp_path / f"in{number}")
        deliveries(spark, rows).coalesce(1).write.parquet(source)
        stream = events_stream.delivery_stream(spark, source, deliveries(spark, []).schema)
        events_stream.run_events_stream(spark, stream, table, str(tmp_path / f"cp{number}")).awaitTermination()
    assert events_stream.EventsStreamSink(spark, table).read().count() == 5


def test_table_survives_a_write_stopped_between_its_moves(spark, tmp_path, monkeypatch):
    from shopmart.sources import tables

    path = str(tmp_path / "t")
    tables.write_table(spark.range(2), path)
    rename, moves = tables.FileSystem.rename, []

    def stop_at_second(self, src, dst):
        moves.append(src)
        if len(moves) == 2:
            raise OSError("stopped for the test")
        rename(self, src, dst)

    monkeypatch.setattr(tables.FileSystem, "rename", stop_at_second)
    with pytest.raises(OSError):
        tables.write_table(spark.range(3), path)
    monkeypatch.setattr(tables.FileSystem, "rename", rename)
    assert tables.table_exists(spark, path)
    assert spark.read.parquet(path).count() == 3
