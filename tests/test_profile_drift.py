"""The drift report on a hand-made series: two weeks split at the end day,
only slots present in both weeks compared, rows with null bikes ignored."""

import datetime as dt
import math

import pytest

from stationflow.jobs.reports import profile_drift

SCHEMA = "station_id bigint, bucket_ts timestamp, mechanical double, ebike double, docks double"


def test_two_weeks_compared_slot_by_slot(spark):
    end = dt.date(2025, 3, 17)

    def at(days_back, hh, mm):
        return dt.datetime.combine(end - dt.timedelta(days=days_back), dt.time(hh, mm))

    rows = [
        # station 1: slot 08:00 in both weeks, slot 09:00 only this week
        (1, at(0, 8, 0), 4.0, 2.0, 1.0),  # this week, 6 bikes
        (1, at(3, 8, 0), 2.0, 0.0, 1.0),  # this week, 2 bikes
        (1, at(7, 8, 0), 1.0, 0.0, 1.0),  # last week, 1 bike
        (1, at(0, 9, 0), 9.0, 0.0, 1.0),  # this week only: not compared
        (1, at(8, 8, 0), None, 1.0, 1.0),  # null bikes: ignored
        (1, at(14, 8, 0), 50.0, 0.0, 1.0),  # older than two weeks: ignored
        (1, at(-1, 8, 0), 50.0, 0.0, 1.0),  # after the end day: ignored
        # station 2: two slots in both weeks
        (2, at(1, 0, 0), 3.0, 0.0, 0.0),
        (2, at(9, 0, 0), 5.0, 0.0, 0.0),
        (2, at(1, 0, 10), 1.0, 1.0, 0.0),
        (2, at(13, 0, 10), 2.0, 0.0, 0.0),
        # station 3: last week only: no row
        (3, at(10, 8, 0), 1.0, 1.0, 1.0),
    ]
    series = spark.createDataFrame(rows, SCHEMA)
    got = {r.station_id: r for r in profile_drift(series, end.isoformat()).collect()}

    assert set(got) == {1, 2}
    s1 = got[1]
    assert (s1.slots, s1.this_week_bikes, s1.last_week_bikes) == (1, 4.0, 1.0)
    assert s1.mean_abs_change == pytest.approx(3.0)
    assert s1.rms_change == pytest.approx(3.0)
    s2 = got[2]
    assert (s2.slots, s2.this_week_bikes, s2.last_week_bikes) == (2, 2.5, 3.5)
    assert s2.mean_abs_change == pytest.approx(1.0)
    assert s2.rms_change == pytest.approx(math.sqrt((4 + 0) / 2))
