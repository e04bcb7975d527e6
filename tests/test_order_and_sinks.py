"""Row order of the marts, and writers that must round-trip or replace."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from stationflow.jobs import quality, series
from stationflow.session import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/odd"


def test_series_is_ordered_by_station_then_bucket(spark, sf):
    rows = [(r.station_id, r.bucket_ts) for r in series.build_availability_series(spark, sf).collect()]
    assert rows == sorted(rows)


def test_profile_is_ordered_latest_slot_first(spark, sf):
    tods = [r.time_of_day for r in series.build_daily_profile(spark, sf).collect()]
    assert tods == sorted(tods, reverse=True)


def test_profile_by_station_is_ordered(spark, sf):
    rows = [(r.station_id, r.time_of_day) for r in series.profile_sorted_by_station(spark, sf).collect()]
    assert rows == sorted(rows)


def test_refresh_marts_rebuilds_in_full(spark, sf):
    counts = {r.table_name: r.row_count for r in series.refresh_marts(spark, sf).collect()}
    assert counts["availability_series"] == series.build_availability_series(spark, sf).count()
    assert counts["daily_profile"] == series.build_daily_profile(spark, sf).count()


def _local(path):
    return path[5:] if path.startswith("file:") else path


def test_quarantine_and_staged_lanes_partition_the_input(spark, sf):
    quarantine = quality.quarantine_rejected_readings(spark, sf)
    root = quarantine.inputFiles()[0].split("/lane=")[0]
    staged = quality.read_staged_lane(spark, root)
    raw = read_table(spark, sf, "status_readings")
    assert quarantine.count() + staged.count() == raw.count()
    assert quarantine.join(staged, "record_id").count() == 0
    assert staged.where(F.col("station_id").isNull() | F.col("reported_at").isNull()).count() == 0
