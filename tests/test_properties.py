"""Distributed operators agree with plain Python versions on generated rows."""

import datetime as dt
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopmart.operators import sessions
from shopmart.operators.stats import exact_median
from shopmart.plans import centers

BASE = dt.datetime(2026, 3, 1, 22, 0, 0)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def naive_visits(rows, gap=dt.timedelta(minutes=30)):
    out = {}
    by_user = {}
    for user, ts, eid in rows:
        by_user.setdefault(user, []).append((ts, eid))
    for user, evs in by_user.items():
        evs.sort()
        n, prev = 0, None
        for ts, eid in evs:
            if prev is None or ts - prev > gap:
                n += 1
                out[(user, n)] = [ts, ts, 0]
            v = out[(user, n)]
            v[1] = ts
            v[2] += 1
            prev = ts
    return {k: tuple(v) for k, v in out.items()}


# Offsets in minutes around an hour edge, with repeats and exact 30-minute gaps.
minutes = st.sampled_from([0, 1, 29, 30, 31, 45, 59, 60, 61, 90, 120, 121, 180, 600, 1439, 1440, 1471])
event_rows = st.lists(st.tuples(st.sampled_from([1, 2, 3]), minutes), min_size=1, max_size=40)


@SETTINGS
@given(event_rows)
def test_gap_sessionization_matches_naive(spark, rows):
    data = [(u, BASE + dt.timedelta(minutes=m), i) for i, (u, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "user_id long, created_at timestamp_ntz, event_id long")
    got = {
        (r["user_id"], r["visit_number"]): (r["started_at"], r["ended_at"], r["events"])
        for r in sessions.sessionize_by_gap(df).collect()
    }
    assert got == naive_visits(data)


values = st.lists(
    st.one_of(st.none(), st.floats(min_value=-50, max_value=500, allow_nan=False, width=32)),
    min_size=1, max_size=60,
)


@SETTINGS
@given(values, st.sampled_from([0.5, 1.0, 7.0]))
def test_exact_median_matches_python(spark, vals, width):
    data = [(i % 3, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(data, "g long, v double")
    got = {r["g"]: (r["n"], r["median"]) for r in exact_median(df, ["g"], "v", width).collect()}
    want = {}
    for g in {g for g, _ in data}:
        xs = [v for gg, v in data if gg == g and v is not None]
        if xs:
            want[g] = (len(xs), statistics.median(xs))
    assert set(got) == set(want)
    for g, (n, m) in want.items():
        assert got[g][0] == n
        assert abs(got[g][1] - m) <= 1e-9 * max(1.0, abs(m))


def test_replayed_history_obeys_type2_laws(spark, sf001):
    hist = centers.centers_history_replay(spark, sf001)
    rows = hist.collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], []).append(r)
    tracked = ("name", "latitude", "longitude")
    for versions in by_id.values():
        versions.sort(key=lambda r: r["valid_from"])
        assert sum(1 for v in versions if v["valid_to"] is None) <= 1
        assert versions[-1]["valid_to"] is None
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"]
            assert tuple(a[c] for c in tracked) != tuple(b[c] for c in tracked)
    assert len({r["scd_id"] for r in rows}) == len(rows)


def test_snapshot_rerun_changes_nothing(spark, sf001, tmp_path):
    captures = spark.read.parquet(f"{sf001}/center_captures.parquet")
    runs = centers.capture_times(captures)[:2]
    path = str(tmp_path / "history")
    first = centers.replay_history(spark, captures, path, runs=runs)
    before = sorted(map(tuple, first.collect()), key=str)
    again = centers.center_history(spark, path).run(captures.where(F.col("captured_at") == runs[1]), runs[1])
    assert sorted(map(tuple, again.collect()), key=str) == before
