"""What was known of a station at each moment, for models that look ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HOUR, DAY = 3600, 86_400


def known_then(buckets: DataFrame) -> DataFrame:
    """Each observed bucket (``station_id``, ``bucket_ts``, ``bikes``, ``docks``) with
    the bikes 1 hour, 1 day and 7 days before and their usual number at this time of
    day, and beside them the bikes 1 hour later, the value to learn.

    Other moments are found by their distance in seconds, so an unobserved one gives
    null.  The rows are dealt once, by station.
    """
    second = F.unix_seconds("bucket_ts")
    history = Window.partitionBy("station_id").orderBy(second)
    same_time = Window.partitionBy("station_id", F.pmod(second, F.lit(DAY))).orderBy(second)

    def bikes_at(distance: int) -> Column:
        return F.first("bikes").over(history.rangeBetween(distance, distance))

    return buckets.select(
        "station_id", "bucket_ts", "bikes", "docks",
        bikes_at(-HOUR).alias("bikes_1h_ago"), bikes_at(-DAY).alias("bikes_1d_ago"), bikes_at(-7 * DAY).alias("bikes_7d_ago"),
        F.avg("bikes").over(same_time.rowsBetween(Window.unboundedPreceding, -1)).alias("usual_bikes"),
        bikes_at(HOUR).alias("bikes_next_hour"),
    )


def with_capacity_then(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """``rows`` with the ``capacity`` that the latest load of station information at
    or before ``bucket_ts`` gives, the greatest if it gives several."""
    loads = stations.groupBy("station_id", "loaded_at").agg(F.max("capacity").alias("capacity"))
    # One row per station, with as many entries as there were loads.
    per_station = loads.groupBy("station_id").agg(F.collect_list(F.struct("loaded_at", "capacity")).alias("_loads"))
    joined = rows.join(per_station, "station_id", "left")
    earlier = F.filter("_loads", lambda load: load.loaded_at <= F.col("bucket_ts"))
    return joined.withColumn("capacity", F.array_max(earlier).capacity).drop("_loads")
