"""Forecast features and nightly revisions on small series worked out by hand."""

import datetime as dt

from stationflow.operators import features
from stationflow.plans import nightly


def at(day, hour=0, minute=0):
    return dt.datetime(2025, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def test_features_hold_what_was_known_then(spark):
    seen = [(1, at(1), 4.0, 1.0), (1, at(2), 8.0, 1.0), (1, at(2, 1), 5.0, None), (1, at(8), 2.0, 1.0), (2, at(2, 1), 9.0, 1.0)]
    buckets = spark.createDataFrame(seen, "station_id long, bucket_ts timestamp, bikes double, docks double")
    stations = spark.createDataFrame(
        [(1, at(1, 12), 20), (1, at(1, 12), 30), (1, at(1, 12), None), (1, at(5), None)], "station_id long, loaded_at timestamp, capacity long"
    )
    found = features.with_capacity_then(features.known_then(buckets), stations).orderBy("station_id", "bucket_ts").collect()
    columns = ("bikes_1h_ago", "bikes_1d_ago", "bikes_7d_ago", "usual_bikes", "capacity", "bikes_next_hour")
    assert [tuple(r[c] for c in columns) for r in found] == [
        (None, None, None, None, None, None),
        (None, 4.0, None, 4.0, 30, 5.0),
        (8.0, None, None, None, 30, None),
        (None, None, 4.0, 6.0, None, None),
        (None, None, None, None, None, None),
    ]


def test_a_late_file_revises_what_was_published(spark):
    # Bikes at 0:00 and 0:20 are loaded at once; 0:10 and 0:30 come a day late.
    rows = [(1, at(1), 2, 0, 5, at(1)), (1, at(1, 0, 20), 4, 0, 5, at(1)), (1, at(1, 0, 10), 9, 0, 5, at(2, 1)), (1, at(1, 0, 30), 4, 0, 5, at(2, 1))]
    staged = spark.createDataFrame(rows, "station_id long, bucket_ts timestamp, mechanical long, ebike long, docks long, loaded_at timestamp")
    found = nightly.revisions_by_night(staged, [at(3), at(1), at(2)]).orderBy("run_at").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 0, 0, None), (3, 1, 1, 2.0), (4, 0, 0, 0.0)]


def test_published_series_are_never_shuffled(spark, capsys):
    staged = spark.createDataFrame([], "station_id long, bucket_ts timestamp, mechanical long, ebike long, docks long, loaded_at timestamp")
    nightly.revisions_by_night(staged, [at(1), at(2)], parts=4).explain()
    # Only the sums are: to add them up, and to deal them out by station.
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line and "station_id" in line]
    assert len(shuffles) == 2
