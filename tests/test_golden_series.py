"""A small hand-worked case for staging, the series and the typical day.

All rows are made up for the test.  Times are UTC on 2024-01-01 unless a
date is given; every flag is 1.
"""

import datetime as dt

import pytest

from stationflow.operators.timeseries import fill_gaps, bucket_average
from stationflow.plans import marts, staging

RAW = [
    # station, epoch, mechanical, ebike, docks, payload swapped
    (1, 1704096060, 2, 1, 17, False),  # 08:01:00, two readings in a bucket
    (1, 1704096599, 4, 2, 14, False),  # 08:09:59, last second of a bucket
    (1, 1704097200, 7, 3, 10, False),  # 08:20:00, one-slot gap
    (2, 1704096000, 0, 8, 12, False),
    (2, 1704098400, 8, 0, 12, False),  # 08:40:00, three-slot gap
    (3, 1704096000, 0, 0, 9, False),  # unknown station
    (3, 1704096000, 0, 0, 9, False),  # exact duplicate
    (3, 1704096300, 9, 0, 0, False),  # single-bucket series
    (4, 1704096000, 1, 1, None, False),  # leading null docks
    (4, 1704096600, 2, 2, 10, False),
    (4, 1704097200, 3, 3, None, False),  # interior null docks
    (4, 1704097800, 4, 4, 20, False),
    (4, 1704098400, 5, 5, 5, True),  # swapped payload: dropped
    (5, 1704153000, 10, 0, 0, False),  # 23:50
    (5, 1704239400, 20, 4, 2, False),  # 01-02 23:50 after a day-long gap
    (5, 1704240000, 30, 6, 4, False),  # 01-03 00:00
]

STATIONS = [
    (1, "Alder", 48.85, 2.35),
    (2, "Birch", 48.86, 2.36),
    (4, "Cedar", 48.87, 2.37),
    (5, "Érable", 48.88, 2.38),
    (6, "Fir", 48.89, 2.39),
]


def _payload(m, e, swapped):
    if swapped:
        return f'[{{"ebike": {e}}}, {{"mechanical": {m}}}]'
    return f'[{{"mechanical": {m}}}, {{"ebike": {e}}}]'


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(s, t, d, _payload(m, e, sw), "1", "1", "1") for s, t, m, e, d, sw in RAW]
    return spark.createDataFrame(
        rows,
        "station_id bigint, last_reported bigint, num_docks_available bigint, "
        "num_bikes_available_types string, is_installed string, is_renting string, is_returning string",
    )


@pytest.fixture(scope="module")
def stations(spark):
    return spark.createDataFrame(STATIONS, "station_id bigint, name string, lat double, lon double")


def _t(h, m, day=1):
    return dt.datetime(2024, 1, day, h, m)


def test_staging_drops_only_the_swapped_payload(raw):
    staged = staging.stage_status(raw)
    assert staged.count() == 15
    assert staged.where("station_id = 4 and mechanical = 5").count() == 0


def test_series_values(raw, stations):
    series = marts.availability_series(staging.stage_status(raw), stations)
    rows = {(r.station_id, r.bucket_ts): r for r in series.collect()}
    assert len(rows) == series.count() == 159
    expect = {
        (1, _t(8, 0)): (3, 1.5, 15.5),
        (1, _t(8, 10)): (5, 2.25, 12.75),
        (1, _t(8, 20)): (7, 3, 10),
        (2, _t(8, 0)): (0, 8, 12),
        (2, _t(8, 10)): (4, 4, 12),
        (2, _t(8, 20)): (4, 4, 12),
        (2, _t(8, 30)): (4, 4, 12),
        (2, _t(8, 40)): (8, 0, 12),
        (3, _t(8, 0)): (3, 0, 6),
        (4, _t(8, 0)): (1, 1, None),
        (4, _t(8, 10)): (2, 2, 10),
        (4, _t(8, 20)): (3, 3, 15),
        (4, _t(8, 30)): (4, 4, 20),
        (5, _t(23, 50)): (10, 0, 0),
        (5, _t(12, 0, day=2)): (15, 2, 1),
        (5, _t(23, 50, day=2)): (20, 4, 2),
        (5, _t(0, 0, day=3)): (30, 6, 4),
    }
    for key, (m, e, d) in expect.items():
        r = rows[key]
        assert (r.mechanical, r.ebike, r.docks) == (m, e, d), key
    assert sum(1 for k in rows if k[0] == 5) == 146
    assert rows[(3, _t(8, 0))].name is None


def test_linear_method_ramps_across_a_gap(raw):
    filled = fill_gaps(bucket_average(staging.stage_status(raw)), method="linear")
    got = {r.bucket_ts: (r.mechanical, r.ebike) for r in filled.where("station_id = 2").collect()}
    assert [got[_t(8, m)] for m in (10, 20, 30)] == [(2, 6), (4, 4), (6, 2)]


def test_profile(raw, stations):
    series = marts.availability_series(staging.stage_status(raw), stations)
    profile = marts.daily_profile(series, "2024-02-01")
    rows = {(r.station_id, r.time_of_day): r for r in profile.collect()}
    assert len(rows) == 157
    five = [r for k, r in rows.items() if k[0] == 5]
    assert len(five) == 144
    midnight = rows[(5, "00:00:00")]
    assert (midnight.mechanical_avg, midnight.ebike_avg, midnight.docks_avg) == (22.5, 4, 2.5)
    assert all(
        (r.mechanical_avg, r.ebike_avg, r.docks_avg) == (15, 2, 1)
        for r in five
        if r.time_of_day not in ("00:00:00", "23:50:00")
    )
    one = rows[(1, "08:10:00")]
    assert one.hour == 8
    assert one.display_ts == dt.datetime(2024, 2, 1, 8, 10)
    assert one.location == "48.85,2.35"
    three = rows[(3, "08:00:00")]
    assert three.name is None and three.location is None
    fast = marts.daily_profile_from_stations(
        marts.station_series(staging.stage_status(raw)), stations, "2024-02-01"
    )
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, profile.collect()))
