"""Gap sessions equal a brute-force loop, and merging stored sessions with
later points gives the sessions of all points together, whatever the split
into earlier and later points."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationflow.operators.sessions import gap_sessions, merge_intervals

GAP = 1200
BASE = dt.datetime(2025, 3, 10)

points_strategy = st.lists(
    st.tuples(
        st.integers(0, 2),  # key
        st.integers(0, 40),  # time in 5-minute steps, so gaps of 1200 s occur exactly
        st.booleans(),  # delivered later
    ),
    min_size=1,
    max_size=40,
)


def _ts(step):
    return BASE + dt.timedelta(seconds=300 * step)


def _brute_force(points):
    """Sessions per key from a sorted walk over the points (repeats kept)."""
    out = set()
    for key in {k for k, _ in points}:
        times = sorted(t for k, t in points if k == key)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev) * 300 > GAP:
                out.add((key, _ts(start), _ts(prev), n))
                start, n = t, 0
            prev = t
            n += 1
        out.add((key, _ts(start), _ts(prev), n))
    return out


def _rows(df):
    return {(r.k, r.session_start, r.session_end, r.events) for r in df.collect()}


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(points_strategy)
def test_sessions_match_brute_force_and_merge_incrementally(spark, rows):
    all_points = [(k, t) for k, t, _ in rows]
    expected = _brute_force(all_points)
    df = spark.createDataFrame([(k, _ts(t), late) for k, t, late in rows], "k int, ts timestamp, late boolean")

    assert _rows(gap_sessions(df, ["k"], "ts", GAP)) == expected

    earlier = gap_sessions(df.where(~F.col("late")), ["k"], "ts", GAP)
    later = (
        df.where(F.col("late"))
        .groupBy("k", "ts")
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
        .select("k", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), "events")
    )
    merged = merge_intervals(
        earlier.unionByName(later), ["k"], "session_start", "session_end", "events", GAP
    )
    assert _rows(merged) == expected
