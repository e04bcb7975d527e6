"""Gap-based sessions over event times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    weight: str,
    max_gap_seconds: int,
) -> DataFrame:
    """Merge each key's ``[start, end]`` intervals into sessions: sorted by
    start, an interval joins the current session when it begins at most
    ``max_gap_seconds`` after the latest end seen so far.

    Returns the keys, ``session_start``, ``session_end`` and ``events`` (the
    summed ``weight``).  Points are intervals with ``start == end``, and a
    session is itself an interval whose points lie at most the gap apart,
    so merging stored sessions with new points gives the sessions of all
    points together: new points can only join or merge sessions, never
    split one.  The running end is a frame ending one row before the
    current one, which Spark maintains incrementally.
    """
    w = Window.partitionBy(*keys).orderBy(start, end)
    latest_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros(F.col(start)) - F.unix_micros(latest_end)
    opened = intervals.withColumn(
        "_new", F.when(latest_end.isNull() | (gap > F.lit(max_gap_seconds * 1_000_000)), 1).otherwise(0)
    )
    numbered = opened.withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "_session").agg(
        F.min(start).alias("session_start"),
        F.max(end).alias("session_end"),
        F.sum(weight).cast("bigint").alias("events"),
    ).drop("_session")


def gap_sessions(
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    max_gap_seconds: int,
    weight: str | None = None,
) -> DataFrame:
    """Group each key's events into sessions: consecutive events at most
    ``max_gap_seconds`` apart share a session.

    Returns ``session_start``, ``session_end`` and ``events`` (the summed
    ``weight``, or the number of rows).  Events are first collapsed to one
    row per key and time with their count, so a key with many copies of the
    same moment sorts one row per moment.
    """
    count = F.sum(weight) if weight else F.count(F.lit(1))
    moments = events.groupBy(*keys, ts).agg(count.alias("_n"))
    points = moments.select(*keys, F.col(ts).alias("_start"), F.col(ts).alias("_end"), "_n")
    return merge_intervals(points, keys, "_start", "_end", "_n", max_gap_seconds)
