"""Jobs for staging, the availability series, the typical day and the
time-series building blocks under them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import timeseries as ts
from stationflow.plans import marts, staging
from stationflow.schemas import RAW_STATUS_FIELDS
from stationflow.session import read_fact_table, read_table, run_dir, use_utc
from stationflow.sources.files import read_station_file, scan_jsonl
from stationflow.sources.tables import materialize_table, materialize_view
from stationflow.sources.tableset import TableSet

PROFILE_AS_OF = "2025-03-17"


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return staging.stage_status(read_fact_table(spark, data_dir, "status_readings"))


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_info")


def _buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.bucket_average(_staged(spark, data_dir))


def stage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, bucketed readings with both bike counts, published as the
    ``stage_status`` view."""
    return materialize_view(_staged(spark, data_dir), "stage_status")


def bucket_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bikes, e-bikes and docks per station and bucket, with the
    number of readings."""
    return _buckets(spark, data_dir)


def station_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last bucket per station and the length of its series."""
    return ts.time_bounds(_buckets(spark, data_dir))


def time_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 10-minute bucket of each station's span."""
    return ts.time_spine(_buckets(spark, data_dir))


def status_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense grid with observed, previous and next known values."""
    return ts.status_grid(_buckets(spark, data_dir))


def forward_fill_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series carrying the last known bucket mean forward."""
    return ts.forward_fill(_buckets(spark, data_dir))


def next_known_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of the next known bucket mean strictly after each bucket."""
    return ts.next_known(_buckets(spark, data_dir))


def fill_gaps_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with gaps filled by time-weighted straight lines."""
    return ts.fill_gaps(_buckets(spark, data_dir), method="linear")


def trim_to_station_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged readings at or before their station's last bucket."""
    return ts.trim_to_bounds(_staged(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing buckets inside each station's series."""
    return ts.series_gaps(_buckets(spark, data_dir))


def series_fill_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and filled parts of each station's series."""
    b = _buckets(spark, data_dir)
    bounds = b.groupBy("station_id").agg(
        F.min("bucket_ts").alias("first_bucket"),
        F.max("bucket_ts").alias("last_bucket"),
        F.count(F.lit(1)).alias("observed_buckets"),
    )
    spine = (
        (F.unix_seconds("last_bucket") - F.unix_seconds("first_bucket")) / F.lit(600)
    ).cast("bigint") + 1
    return bounds.select(
        "station_id",
        spine.alias("spine_buckets"),
        "observed_buckets",
        (F.lit(1.0) - F.col("observed_buckets") / spine).alias("filled_share"),
    )


def write_series(spark: SparkSession, series: DataFrame, path: str) -> DataFrame:
    """Overwrite the series table at ``path``, each file in station and bucket
    order, and return it read back in that order."""
    return marts.sort_series(materialize_table(series.sortWithinPartitions(*marts.SERIES_ORDER), path))


def write_profile(spark: SparkSession, profile: DataFrame, path: str) -> DataFrame:
    """Overwrite the profile table at ``path``, latest time of day first."""
    return marts.sort_profile_latest_first(materialize_table(marts.sort_profile_latest_first(profile), path))


def build_availability_series(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The flagship mart: the gap-filled series with station attributes,
    rebuilt in full and ordered by station and bucket.

    ``out`` is the table's place, which each run overwrites; without it the
    run gets a folder of its own."""
    series = marts.availability_series(_staged(spark, data_dir), _stations(spark, data_dir))
    return write_series(spark, series, out or run_dir(spark, "availability_series") + "/table")


def build_daily_profile(
    spark: SparkSession, data_dir: str, as_of: str = PROFILE_AS_OF, out: str | None = None
) -> DataFrame:
    """Each station's typical day, rebuilt in full, latest slot first.  ``out``
    is the table's place, which each run overwrites."""
    filled = marts.station_series(_staged(spark, data_dir))
    profile = marts.daily_profile_from_stations(filled, _stations(spark, data_dir), as_of)
    return write_profile(spark, profile, out or run_dir(spark, "daily_profile") + "/table")


def profile_sorted_by_station(
    spark: SparkSession, data_dir: str, as_of: str = PROFILE_AS_OF
) -> DataFrame:
    """The typical day ordered by station, then time of day."""
    filled = marts.station_series(_staged(spark, data_dir))
    profile = marts.daily_profile_from_stations(filled, _stations(spark, data_dir), as_of)
    return marts.sort_profile_by_station(profile)


def rebuild_marts(
    spark: SparkSession, data_dir: str, as_of: str = PROFILE_AS_OF, out: str | None = None
) -> TableSet:
    """Publish the staged readings and the stations as views, then rebuild both
    marts in ``out``, by default a new folder."""
    staged = materialize_view(_staged(spark, data_dir), "stage_status")
    stations = materialize_view(_stations(spark, data_dir), "stg_stations")
    return marts.publish(spark, staged, stations, as_of, out or run_dir(spark, "marts"))


def landed_files_to_marts(
    spark: SparkSession, landed: str, station_file: str, out: str, as_of: str | None = None
) -> DataFrame:
    """Both marts from files: the ``.jsonl`` status files at any depth under
    ``landed`` and the station file.  Other files are ignored.

    The tables in ``out``, ``availability_series`` and ``daily_profile``, are
    replaced by each run.  ``as_of`` is the day the profile's chart times lie
    on, by default today.  Returns the profile."""
    use_utc(spark)
    staged = staging.stage_status(scan_jsonl(spark, landed, RAW_STATUS_FIELDS))
    built = marts.publish(spark, staged, read_station_file(spark, station_file), as_of, out)
    return marts.sort_profile_latest_first(built.read("daily_profile"))


def refresh_marts(
    spark: SparkSession, data_dir: str, as_of: str = PROFILE_AS_OF, out: str | None = None
) -> DataFrame:
    """Transform-only run: rebuild both marts (see ``rebuild_marts``) and
    return each table's row count."""
    built = rebuild_marts(spark, data_dir, as_of, out)
    counts = [(name, built.read(name).count()) for name in ("availability_series", "daily_profile")]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
