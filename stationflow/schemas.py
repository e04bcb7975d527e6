"""Declared schemas for the feed documents, landed lines and typed tables.

JSON readers always get one of these, so scans never infer types and
Catalyst can prune what a job does not use.
"""

from pyspark.sql import types as T

# One landed status line: the fields a station entry of the status feed
# carries once flattened.  Counts stay text in the payload column; flags stay
# text because the feed has sent both 0/1 and true/false.
RAW_STATUS_FIELDS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("last_reported", T.LongType()),
        T.StructField("num_bikes_available", T.LongType()),
        T.StructField("num_docks_available", T.LongType()),
        T.StructField("num_bikes_available_types", T.StringType()),
        T.StructField("is_installed", T.StringType()),
        T.StructField("is_renting", T.StringType()),
        T.StructField("is_returning", T.StringType()),
    ]
)

# One station entry of a status snapshot document.  The payload array is
# declared as text, so the reader hands over its JSON verbatim.
SNAPSHOT_STATION = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("stationCode", T.StringType()),
        T.StructField("num_bikes_available", T.LongType()),
        T.StructField("numBikesAvailable", T.LongType()),
        T.StructField("num_bikes_available_types", T.StringType()),
        T.StructField("num_docks_available", T.LongType()),
        T.StructField("numDocksAvailable", T.LongType()),
        T.StructField("is_installed", T.LongType()),
        T.StructField("is_renting", T.LongType()),
        T.StructField("is_returning", T.LongType()),
        T.StructField("last_reported", T.LongType()),
    ]
)

# One line of the station information feed.
STATION_FIELDS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("stationCode", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("rental_methods", T.ArrayType(T.StringType())),
    ]
)

# Typed tables declared by the project: stations and station_status.
STATIONS_TABLE_DDL = (
    "station_id BIGINT NOT NULL, station_code BIGINT NOT NULL, "
    "station_name STRING NOT NULL, station_latitude DOUBLE NOT NULL, "
    "station_longitude DOUBLE NOT NULL, station_capacity BIGINT NOT NULL"
)

STATION_STATUS_TABLE_DDL = (
    "station_id BIGINT NOT NULL, last_reported TIMESTAMP NOT NULL, "
    "num_bikes_available BIGINT NOT NULL, num_docks_available BIGINT NOT NULL, "
    "num_bikes_available_mechanical BIGINT NOT NULL, "
    "num_bikes_available_ebike BIGINT NOT NULL, is_installed BOOLEAN NOT NULL, "
    "is_renting BOOLEAN NOT NULL, is_returning BOOLEAN NOT NULL"
)

STATION_STATUS_COLUMNS = [
    "station_id",
    "last_reported",
    "num_bikes_available",
    "num_docks_available",
    "num_bikes_available_mechanical",
    "num_bikes_available_ebike",
    "is_installed",
    "is_renting",
    "is_returning",
]

# The input tables, as Parquet.  Reading with a declared schema skips a
# footer-reading job per scan and fails fast on a table of another shape.
INPUT_TABLES = {
    "status_readings": T.StructType(
        [
            T.StructField("record_id", T.StringType()),
            *RAW_STATUS_FIELDS.fields,
            T.StructField("source_file", T.StringType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    "status_snapshots": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "station_info": T.StructType(
        [*STATION_FIELDS.fields, T.StructField("loaded_at", T.TimestampType())]
    ),
    "elevation_points": T.StructType(
        [
            T.StructField("point_id", T.LongType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("elevation_m", T.DoubleType()),
            T.StructField("source", T.StringType()),
        ]
    ),
}
