"""Column expressions on hand-made values, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from stationflow.functions import (
    anchor_time_of_day,
    bucket_floor,
    flag_value,
    hour_of_time,
    location_label,
    time_of_day,
    whole_number,
)


def test_bucket_floor_rounds_down_to_ten_minutes(spark):
    df = spark.createDataFrame([(0,), (599,), (600,), (1741600799,), (-1,), (None,)], "e long")
    got = [r.b for r in df.select(bucket_floor("e").alias("b")).collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert got == [
        epoch,
        epoch,
        epoch + dt.timedelta(seconds=600),
        dt.datetime(2025, 3, 10, 9, 50),
        epoch - dt.timedelta(seconds=600),
        None,
    ]


def test_flags_accept_both_encodings(spark):
    values = ["1", "0", "true", "false", " TRUE ", "False", "yes", "", None]
    df = spark.createDataFrame([(v,) for v in values], "f string")
    got = [r.b for r in df.select(flag_value("f").alias("b")).collect()]
    assert got == [True, False, True, False, True, False, None, None, None]


def test_whole_numbers_from_text(spark):
    values = ["3", "-2", "2.0", "2.5", "-2.5", "1e2", "x", "", None, "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.n for r in df.select(whole_number("t").alias("n")).collect()]
    assert got == [3, -2, 2, 3, -3, 100, None, None, None, None]


def test_time_of_day_hour_and_anchor(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 10, 23, 50),)], "ts timestamp")
    row = df.select(time_of_day("ts").alias("tod")).select(
        "tod",
        hour_of_time("tod").alias("hour"),
        anchor_time_of_day("2025-03-17", "tod").alias("anchored"),
        anchor_time_of_day(None, "tod").alias("today"),
        F.current_date().alias("run_date"),
    ).first()
    assert (row.tod, row.hour) == ("23:50:00", 23)
    assert row.anchored == dt.datetime(2025, 3, 17, 23, 50)
    assert row.today == dt.datetime.combine(row.run_date, dt.time(23, 50))


def test_location_label_prints_plain_decimals(spark):
    rows = [(48.0, 2.35), (48.856614, 2.3522219), (0.0001, -0.00005), (None, 2.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    got = [r.loc for r in df.select(location_label("lat", "lon").alias("loc")).collect()]
    assert got == ["48.0,2.35", "48.856614,2.3522219", "0.0001,-0.00005", None]
