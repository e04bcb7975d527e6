"""Learning jobs: station clusters, bike forecast, empty probability."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import day_ahead, features, learning
from stationflow.operators.elevation import enrich_with_elevation
from stationflow.operators.timeseries import bucket_average
from stationflow.plans import marts, staging
from stationflow.session import read_fact_table, read_table, run_dir, shared_dir, use_utc
from stationflow.sources.tables import kept, materialize_table

log = logging.getLogger("stationflow")

TRAIN_CUTOFF = "2025-03-16 00:00:00"
SCORE_END = "2025-03-17 00:00:00"
FORECAST_DAYS = ("2025-03-12", "2025-03-16")
FEATURES = [
    "station_id", "bucket_ts", "bikes", "docks", "bikes_1h_ago", "bikes_1d_ago", "bikes_7d_ago", "usual_bikes",
    "capacity", "elevation_m", "bikes_next_hour",
]


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return staging.stage_status(read_fact_table(spark, data_dir, "status_readings"))


def cluster_station_profiles(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Eight clusters of stations with similar typical days (k-means on the
    144-slot mean bikes of the filled series)."""
    shared_dir(spark)
    series = marts.station_series(_staged(spark, data_dir))
    profiles = learning.slot_profiles(series, F.col("mechanical") + F.col("ebike")).checkpoint()
    return learning.kmeans_fixed_point(profiles, k)


def _observed_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed bikes per station and bucket, checkpointed once to the
    shared folder: fitting and scoring read them in several passes and
    joins, which would otherwise each re-read and re-parse the readings."""
    shared_dir(spark)
    b = bucket_average(_staged(spark, data_dir), count_col=None)
    bikes = b.select("station_id", "bucket_ts", (F.col("mechanical") + F.col("ebike")).alias("bikes"))
    return bikes.checkpoint()


def forecast_bikes_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes one hour ahead for every observed bucket of the last day,
    learned from the days before."""
    bikes = _observed_bikes(spark, data_dir)
    slots, weights = learning.fit_forecast(bikes, TRAIN_CUTOFF)
    log.info("forecast weights: %s", weights)
    return learning.forecast(bikes, slots, weights, TRAIN_CUTOFF, SCORE_END)


def forecast_next_day(spark: SparkSession, data_dir: str, first: str = FORECAST_DAYS[0], last: str = FORECAST_DAYS[1], out: str | None = None) -> DataFrame:
    """Every station's bikes for each 10 minutes of a day, forecast as the day
    begins and replayed for the days from ``first`` to ``last``.

    ``out`` (a new folder by default) receives ``errors``: how far each day's
    forecast was off on average, beside what the typical day would have missed by.
    """
    out = out or run_dir(spark, "forecast_next_day")
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    days = [str(start + dt.timedelta(n)) for n in range((end - start).days + 1)]
    # Two earlier days are replayed as well, for the first choice to go by.
    earlier = [str(start - dt.timedelta(n)) for n in (1, 2)]
    replays = kept(day_ahead.replay_days(_observed_bikes(spark, data_dir), earlier + days), f"{out}/replays-{uuid.uuid4().hex}")
    choices = day_ahead.choose(replays, days)
    forecasts = day_ahead.forecast_days(replays, choices)
    errors = materialize_table(day_ahead.errors_by_day(forecasts).orderBy("day"), f"{out}/errors")
    log.info("forecast errors by day: %s", [tuple(r) for r in errors.collect()])
    return forecasts.select("station_id", "bucket_ts", "predicted_bikes")


def forecast_features(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The table from which forecasts are learned: per station and observed 10 minutes,
    what was known then and the bikes one hour later.

    Filled values look ahead, so only observed ones are used.  ``out`` is the table's
    place, which each run overwrites; by default it is a new folder."""
    buckets = bucket_average(_staged(spark, data_dir), count_col=None)
    observed = buckets.select("station_id", "bucket_ts", (F.col("mechanical") + F.col("ebike")).alias("bikes"), "docks")
    stations = read_table(spark, data_dir, "station_info")
    placed = enrich_with_elevation(stations.select("station_id", "lat", "lon"), read_table(spark, data_dir, "elevation_points"))
    elevation = placed.groupBy("station_id").agg(F.avg("elevation_m").alias("elevation_m"))
    known = features.with_capacity_then(features.known_then(observed), stations).join(elevation, "station_id", "left")
    return materialize_table(known.select(*FEATURES), out or run_dir(spark, "forecast_features") + "/table")


def predict_station_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a station has no bike one hour ahead, for every
    observed bucket of the last day."""
    bikes = _observed_bikes(spark, data_dir)
    model, weights = learning.fit_empty_model(bikes, TRAIN_CUTOFF)
    log.info("empty-model weights: %s", weights)
    return learning.predict_empty(bikes, model, weights, TRAIN_CUTOFF, SCORE_END)
