"""Forecasts of a whole day: no look ahead, complete, and better than the typical day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow.jobs import learning
from stationflow.operators import day_ahead
from stationflow.sources.tables import read_materialized


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_forecasts_are_complete_and_beat_the_typical_day(spark, data_root, scratch_dir, size):
    found = learning.forecast_next_day(spark, f"{data_root}/{size}", out=scratch_dir)
    per_day = found.groupBy("station_id", F.to_date("bucket_ts")).agg(F.count_distinct("bucket_ts").alias("n"), F.count(F.lit(1)).alias("m"))
    assert per_day.where("n <> 144 OR m <> 144").count() == 0
    assert found.where("predicted_bikes IS NULL OR predicted_bikes < 0").count() == 0
    errors = read_materialized(spark, f"{scratch_dir}/errors").collect()
    assert len(errors) == 5
    # Days have about as many observations each.
    assert sum(r.error for r in errors) <= sum(r.typical_day_error for r in errors)


def test_later_readings_change_no_forecast(spark):
    start = dt.datetime(2025, 3, 1)
    rows = [(s, start + dt.timedelta(minutes=10 * k), float((k * s) % 17)) for s in (1, 2) for k in range(0, 144 * 8, 5)]
    observed = spark.createDataFrame(rows, "station_id long, bucket_ts timestamp, bikes double")
    days = ["2025-03-05", "2025-03-06", "2025-03-07"]

    def forecasts(known):
        replays = day_ahead.replay_days(known, days)
        found = day_ahead.forecast_days(replays, day_ahead.choose(replays, days[1:]))
        return {(r.station_id, r.bucket_ts): r.predicted_bikes for r in found.where("day = '2025-03-06'").collect()}

    all_known = forecasts(observed)
    assert len(all_known) == 288
    assert forecasts(observed.where("bucket_ts < '2025-03-06'")) == pytest.approx(all_known)


def test_usual_values_by_hand(spark):
    at = lambda day, hour: dt.datetime(2025, 3, day, hour)
    observed = spark.createDataFrame([(1, at(1, 0), 4.0), (1, at(2, 0), 8.0), (1, at(2, 6), 3.0), (1, at(3, 0), 99.0)], "station_id long, bucket_ts timestamp, bikes double")
    rows = {r.bucket_ts.hour * 6 + r.bucket_ts.minute // 10: r for r in day_ahead.replay_days(observed, ["2025-03-03"]).collect()}
    assert (rows[0].usual, rows[0].off, rows[0].hours, rows[0].actual) == (6.0, 0.0, 18.0, 99.0)
    assert (rows[36].usual, rows[1].usual, rows[1].actual) == (3.0, 5.0, None)
