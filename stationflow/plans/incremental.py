"""Incremental refresh of the stored availability series.

The series table is partitioned into station buckets (a hash of the
station id).  When new readings arrive, only stations with new readings are
recomputed, from all their readings.  Their buckets are replaced with dynamic
partition overwrite, in which the other stations' stored rows are carried
over as they are; all other buckets' files stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.plans import marts, staging
from stationflow.session import run_dir
from stationflow.sources.tables import kept, read_back

SERIES_BUCKETS = 64


def station_bucket(buckets: int = SERIES_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64("station_id"), F.lit(buckets))


def write_series_buckets(series: DataFrame, path: str, buckets: int = SERIES_BUCKETS) -> None:
    """Write (or replace buckets of) the series table partitioned by bucket.

    Rows are rebalanced on the bucket first, so each bucket folder gets
    files in proportion to its size rather than one from every task.
    """
    (
        series.withColumn("station_bucket", station_bucket(buckets))
        .hint("rebalance", "station_bucket")
        .sortWithinPartitions("station_bucket", "station_id", "bucket_ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("station_bucket")
        .parquet(path)
    )


def build_series_table(staged: DataFrame, stations: DataFrame, path: str) -> None:
    write_series_buckets(marts.availability_series(staged, stations), path)


def refresh_series_table(
    spark: SparkSession,
    path: str,
    readings: DataFrame,
    new_readings: DataFrame,
    stations: DataFrame,
    buckets: int = SERIES_BUCKETS,
) -> list[int]:
    """Recompute the stations in ``new_readings`` from ``readings`` (raw status
    lines; all of them, new ones included) and replace their stored rows.

    Raw lines are cut to the touched stations before staging, so only their
    payloads are parsed.  Returns the buckets rewritten; the list is at
    most ``buckets`` long.
    """
    ids = new_readings.where(F.col("station_id").isNotNull()).select("station_id").distinct()
    # Stored first: knowing the list's size, Spark can broadcast it or split hot stations.
    renewed = kept(ids, run_dir(spark, "touched_stations"))
    touched = [r[0] for r in renewed.select(station_bucket(buckets)).distinct().collect()]
    if touched:
        in_touched = station_bucket(buckets).isin(touched)
        own = readings.where(in_touched).join(renewed, "station_id", "left_semi")
        series = marts.availability_series(staging.stage_status(own), stations)
        stored = read_back(spark, path).where(F.col("station_bucket").isin(touched)).select(*series.columns)
        carried = stored.join(renewed, "station_id", "left_anti")
        write_series_buckets(series.unionByName(carried), path, buckets)
    return sorted(touched)


def read_series_table(spark: SparkSession, path: str) -> DataFrame:
    return marts.sort_series(read_back(spark, path).select(*marts.SERIES_COLUMNS))
