"""Learning jobs: the clusters are a k-means fixed point; the forecast and
the empty probability meet their baselines on held-out targets."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationflow.jobs import learning, series
from stationflow.operators import learning as ops
from stationflow.plans import marts, staging
from stationflow.session import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_clusters_are_a_fixed_point(spark, sf):
    result = learning.cluster_station_profiles(spark, sf).toPandas()
    staged = staging.stage_status(read_table(spark, sf, "status_readings"))
    profiles = ops.slot_profiles(
        marts.station_series(staged), F.col("mechanical") + F.col("ebike")
    ).toPandas()
    merged = profiles.merge(result, on="station_id")
    assert len(merged) == len(profiles) == len(result)
    k = min(8, len(profiles))
    assert sorted(merged.cluster.unique()) == list(range(k))
    X = np.stack(merged.features.map(np.asarray).values)
    centres = np.stack([X[merged.cluster.values == c].mean(axis=0) for c in range(k)])
    d = np.sqrt(((X[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    own = d[np.arange(len(X)), merged.cluster.values]
    assert np.allclose(own, merged.distance.values, atol=1e-6)
    assert (own <= d.min(axis=1) + 1e-9).all()


def _observed(spark, sf) -> pd.DataFrame:
    b = series.bucket_average(spark, sf).toPandas()
    b["bikes"] = b.mechanical + b.ebike
    return b[["station_id", "bucket_ts", "bikes"]]


def _with_targets(pred: pd.DataFrame, obs: pd.DataFrame) -> pd.DataFrame:
    ahead = obs.assign(bucket_ts=obs.bucket_ts - pd.Timedelta(hours=1)).rename(columns={"bikes": "target"})
    now = obs.rename(columns={"bikes": "now"})
    return pred.merge(now, on=["station_id", "bucket_ts"]).merge(ahead, on=["station_id", "bucket_ts"])


def test_forecast_beats_repeating_the_current_value(spark, sf):
    pred = learning.forecast_bikes_next_hour(spark, sf).toPandas()
    obs = _observed(spark, sf)
    day = obs[(obs.bucket_ts >= "2025-03-16") & (obs.bucket_ts < "2025-03-17") & obs.bikes.notna()]
    assert len(pred) == len(day)
    scored = _with_targets(pred, obs).dropna(subset=["target"])
    assert len(scored) > 0
    model_mae = (scored.target - scored.predicted_bikes).abs().mean()
    naive_mae = (scored.target - scored.now).abs().mean()
    assert model_mae <= naive_mae


def test_empty_probability_beats_the_station_share(spark, sf):
    pred = learning.predict_station_empty(spark, sf).toPandas()
    obs = _observed(spark, sf)
    assert pred.p_empty.between(0, 1).all()
    train = obs[obs.bucket_ts < "2025-03-16"].assign(is_empty=lambda d: (d.bikes == 0).astype(float))
    share = train.groupby("station_id")["is_empty"].mean()
    network = train["is_empty"].mean()
    scored = _with_targets(pred, obs).dropna(subset=["target"])
    scored["y"] = (scored.target == 0).astype(float)
    base = scored.station_id.map(share).fillna(network)
    assert ((scored.y - scored.p_empty) ** 2).mean() <= ((scored.y - base) ** 2).mean()
