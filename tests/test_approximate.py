"""Approximate statistics stay within their stated error of exact ones."""

import numpy as np
import pytest

from stationflow.jobs import reports, series


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/odd"


def _rank_ok(values: np.ndarray, got: float, q: float) -> bool:
    v = np.sort(values)
    n = len(v)
    tol = max(1.0, 0.01 * n)
    positions = np.nonzero(v == got)[0] + 1
    return any(abs(r - q * n) <= tol for r in positions)


def test_distinct_stations_per_day_within_five_percent(spark, sf):
    got = reports.approx_stations_reporting_daily(spark, sf).toPandas().set_index("day")
    staged = series.stage_status(spark, sf).toPandas()
    staged = staged[staged.station_id.notna() & staged.reported_at.notna()]
    exact = staged.groupby(staged.reported_at.dt.date).station_id.nunique()
    readings = staged.groupby(staged.reported_at.dt.date).size()
    for day, n in exact.items():
        assert abs(got.loc[day, "stations"] - n) <= 0.05 * n
        assert got.loc[day, "readings"] == readings[day]


def test_bike_quantiles_within_rank_error(spark, sf):
    got = reports.approx_availability_quantiles(spark, sf).toPandas()
    staged = series.stage_status(spark, sf).toPandas()
    staged = staged[staged.station_id.notna()]
    staged["bikes"] = staged.mechanical + staged.ebike
    groups = dict(tuple(staged.groupby("station_id")))
    assert set(got.station_id) == set(groups)
    for row in got.itertuples():
        values = groups[row.station_id].bikes.to_numpy()
        assert row.readings == len(values)
        assert _rank_ok(values, row.bikes_p50, 0.5)
        assert _rank_ok(values, row.bikes_p90, 0.9)


def test_profile_bands_within_rank_error(spark, sf):
    got = reports.approx_profile_bands(spark, sf).toPandas()
    filled = reports._series(spark, sf).toPandas()
    filled["bikes"] = filled.mechanical + filled.ebike
    filled = filled[filled.bikes.notna()]
    filled["time_of_day"] = filled.bucket_ts.dt.strftime("%H:%M:%S")
    groups = dict(tuple(filled.groupby(["station_id", "time_of_day"])))
    assert len(got) == len(groups)
    for row in got.itertuples():
        values = groups[(row.station_id, row.time_of_day)].bikes.to_numpy()
        assert row.buckets == len(values)
        assert _rank_ok(values, row.bikes_p10, 0.1)
        assert _rank_ok(values, row.bikes_p90, 0.9)
