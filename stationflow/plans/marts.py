"""The two marts: the gap-filled availability series and the typical day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import MEASURES
from stationflow.functions import anchor_time_of_day, hour_of_time, location_label, time_of_day
from stationflow.operators.timeseries import bucket_average, fill_gaps
from stationflow.sources.tableset import TableSet

SERIES_COLUMNS = ["station_id", "name", "lat", "lon", "bucket_ts", *MEASURES]
PROFILE_COLUMNS = [
    "station_id",
    "name",
    "lat",
    "lon",
    "time_of_day",
    "mechanical_avg",
    "ebike_avg",
    "docks_avg",
    "hour",
    "display_ts",
    "location",
]
STATION_ATTRIBUTES = ["station_id", "name", "lat", "lon"]


def station_series(staged: DataFrame, method: str = "midpoint") -> DataFrame:
    """The filled 10-minute series per station, without station attributes.

    One row per station and bucket from its first to its last observed
    bucket; reports built on the series use this form, which has exactly one
    row per station and bucket.
    """
    return fill_gaps(bucket_average(staged, count_col=None), method=method)


def enrich_with_station(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join adding ``name``, ``lat`` and ``lon``.

    Stations without information keep their rows with null attributes; a
    station listed k times gets k rows.  The dimension is small next to the
    series; the planner broadcasts it when its size is under the broadcast
    threshold and shuffles both sides on ``station_id`` otherwise.
    """
    dim = stations.select(*STATION_ATTRIBUTES)
    return df.join(dim, "station_id", "left")


def availability_series(
    staged: DataFrame, stations: DataFrame, method: str = "midpoint"
) -> DataFrame:
    """Gap-filled series of mechanical bikes, e-bikes and free docks per
    station and 10-minute bucket, with the station's name and coordinates."""
    return enrich_with_station(station_series(staged, method), stations).select(*SERIES_COLUMNS)


SERIES_ORDER = ("station_id", "bucket_ts")


def sort_series(series: DataFrame) -> DataFrame:
    return series.orderBy(*SERIES_ORDER)


def _profile_columns(grouped: DataFrame, as_of: str | None) -> DataFrame:
    return grouped.select(
        *STATION_ATTRIBUTES,
        "time_of_day",
        "mechanical_avg",
        "ebike_avg",
        "docks_avg",
        hour_of_time("time_of_day").alias("hour"),
        anchor_time_of_day(as_of, "time_of_day").alias("display_ts"),
        location_label("lat", "lon").alias("location"),
    )


def _slot_means(df: DataFrame, keys: list[str]) -> DataFrame:
    # Grouped by number; only the few slots left are formatted as text.
    second = F.pmod(F.unix_seconds("bucket_ts"), F.lit(86_400))
    means = df.groupBy(*keys, second.alias("_second")).agg(*[F.avg(m).alias(f"{m}_avg") for m in MEASURES])
    return means.withColumn("time_of_day", time_of_day(F.timestamp_seconds("_second"))).drop("_second")


def daily_profile(series: DataFrame, as_of: str | None = None) -> DataFrame:
    """Each station's typical day from the availability series.

    One row per station, name, lat, lon and 10-minute time of day, the mean
    of the series over all days, observed and filled buckets weighing the
    same.  ``hour`` labels the slot, ``display_ts`` anchors it on ``as_of``
    (the run date when None) for charts and ``location`` is ``"lat,lon"``
    for maps.
    """
    return _profile_columns(_slot_means(series, STATION_ATTRIBUTES), as_of)


def daily_profile_from_stations(
    filled: DataFrame, stations: DataFrame, as_of: str | None = None
) -> DataFrame:
    """The same typical day, computed before the dimension join.

    Repeated dimension rows only repeat a station's series, so averaging per
    station and slot first and then joining the station's distinct attribute
    versions gives the profile of ``daily_profile(availability_series(...))``
    while the join handles 144 rows per station instead of the whole series.
    """
    return profile_of_stations(_slot_means(filled, ["station_id"]), stations, as_of)


def profile_of_stations(means: DataFrame, stations: DataFrame, as_of: str | None = None) -> DataFrame:
    """The typical day from each station's slot means, once per distinct version
    of the station's attributes."""
    versions = stations.select(*STATION_ATTRIBUTES).distinct()
    return _profile_columns(means.join(versions, "station_id", "left"), as_of)


def sort_profile_latest_first(profile: DataFrame) -> DataFrame:
    return profile.orderBy(F.desc("time_of_day"), "station_id")


def sort_profile_by_station(profile: DataFrame) -> DataFrame:
    return profile.orderBy("station_id", "time_of_day")


def publish(
    spark: SparkSession, staged: DataFrame, stations: DataFrame, as_of: str | None, out: str
) -> TableSet:
    """Rebuild ``availability_series`` and, from the stored series, ``daily_profile``
    in ``out``.  Both switch to their new rows together, once both are whole."""
    tables = TableSet(spark, out)
    series = availability_series(staged, stations)
    tables.stage(series, "availability_series", order=SERIES_ORDER)
    profile = daily_profile(tables.read("availability_series", series.schema), as_of)
    tables.stage(sort_profile_latest_first(profile), "daily_profile")
    tables.commit()
    return tables
