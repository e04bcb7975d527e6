"""Tables at a fixed place, partial refreshes and inputs without odd or with
only equal rows.  All rows are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow.functions import payload_count
from stationflow.jobs import quality, series
from stationflow.operators import timeseries
from stationflow.operators.learning import kmeans_fixed_point
from stationflow.plans import incremental, staging
from stationflow.schemas import INPUT_TABLES
from stationflow.sources.tableset import TableSet
from tests.test_stream_state import readings

STATIONS = INPUT_TABLES["station_info"]


def stations(spark, *rows, loaded=dt.datetime(2025, 3, 2)):
    """Stations given as (station_id, name)."""
    return spark.createDataFrame([(i, "00001", name, 48.8, 2.3, 4, None, loaded) for i, name in rows], STATIONS)


@pytest.fixture()
def folder(spark, scratch_dir):
    readings(spark, 600, 1_200).write.parquet(f"{scratch_dir}/status_readings.parquet")
    stations(spark, (1, "One")).write.parquet(f"{scratch_dir}/station_info.parquet")
    return scratch_dir


def test_a_second_run_replaces_the_marts(spark, folder):
    out = f"{folder}/marts"
    series.refresh_marts(spark, folder, out=out)
    readings(spark, 600).write.mode("overwrite").parquet(f"{folder}/status_readings.parquet")
    counts = series.refresh_marts(spark, folder, out=out)
    assert {r.table_name: r.row_count for r in counts.collect()} == {"availability_series": 1, "daily_profile": 1}
    assert TableSet(spark, out).read("availability_series").count() == 1


def test_a_refresh_leaves_other_stations_rows(spark, scratch_dir):
    old = readings(spark, 600, station=1).union(readings(spark, 600, station=2))
    new, path = readings(spark, 1_800, station=1), f"{scratch_dir}/series"
    incremental.write_series_buckets(
        series.marts.availability_series(staging.stage_status(old), stations(spark, (1, "a"), (2, "b"))), path, 1
    )
    renamed = stations(spark, (1, "A"), (2, "B"))
    assert incremental.refresh_series_table(spark, path, old.union(new), new, renamed, 1) == [0]
    rows = incremental.read_series_table(spark, path).collect()
    assert [(r.station_id, r.name) for r in rows] == [(1, "A")] * 3 + [(2, "b")]


def test_clean_readings_leave_the_quarantine_empty(spark, folder):
    assert quality.quarantine_rejected_readings(spark, folder).count() == 0


def test_capacity_counts_every_dock(spark, folder):
    found = quality.capacity_violations(spark, folder).collect()
    assert [(r.occupied, r.capacity) for r in found] == [(12, 4)] * 2


def test_marts_failures_are_counted(spark):
    at = lambda minute: dt.datetime(2025, 3, 6, 0, minute)
    rows = [(1, at(0)), (1, at(0)), (1, at(30)), (2, None), (None, at(0))]
    marts = spark.createDataFrame(rows, "station_id long, bucket_ts timestamp")
    profile = spark.createDataFrame([(1, "00:00:00"), (1, "00:00:00")], "station_id long, time_of_day string")
    found = quality.mart_failures(marts, profile, stations(spark, (1, "One")))
    assert {r.test_name: r.failures for r in found.collect()} == {
        "series_null_key": 2, "series_repeated_key": 1, "series_missing_bucket": 2, "series_unknown_station": 2,
        "profile_repeated_key": 1, "profile_missing_slot": 143,
    }
    nothing = quality.mart_failures(marts.limit(0), profile.limit(0), stations(spark, (1, "One")))
    assert [r.failures for r in nothing.collect()] == [0] * 6


@pytest.mark.parametrize(("profiles", "k"), [(6, 8), (1, 3), (9, 8), (0, 8)])
def test_equal_profiles_fill_all_clusters(spark, profiles, k):
    rows = [(s, [float(s % profiles)] * 144) for s in range(2 * profiles)]
    table = spark.createDataFrame(rows, "station_id long, features array<double>")
    found = kmeans_fixed_point(table, k).collect()
    assert len(found) == 2 * profiles
    assert {r.cluster for r in found} == set(range(min(k, 2 * profiles)))
    if profiles <= k:
        assert all(r.distance == 0 for r in found)


def test_text_after_a_payload_voids_it(spark):
    good = '[{"mechanical": 3}, {"ebike": 2}]'
    texts = [good, good + " ", good + "x", good + "]", good + ", 1", good + "], [0"]
    found = spark.createDataFrame([(t,) for t in texts], "p string").select(payload_count("p", 0, "mechanical")).collect()
    assert [r[0] for r in found] == [3, 3, None, None, None, None]


def test_given_bounds_trim_rows(spark):
    rows = spark.createDataFrame([(1, 5), (1, 7), (2, 1), (None, 1)], "station_id long, bucket_ts long")
    bounds = spark.createDataFrame([(1, 5)], "station_id long, last_bucket long")
    assert [tuple(r) for r in timeseries.trim_to_bounds(rows, bounds).collect()] == [(1, 5)]
    assert timeseries.trim_to_bounds(rows).where(F.col("station_id").isNull()).count() == 0
