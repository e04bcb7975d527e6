"""Staging: raw status lines to typed, bucketed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import bucket_floor, epoch_to_timestamp, flag_value, payload_count

STAGED_COLUMNS = [
    "station_id",
    "reported_at",
    "bucket_ts",
    "docks",
    "mechanical",
    "ebike",
    "is_installed",
    "is_renting",
    "is_returning",
]


def typed_readings(raw: DataFrame) -> DataFrame:
    """Every raw status line typed, before any row is dropped.

    ``reported_at`` is ``last_reported`` (epoch seconds) as a UTC timestamp
    and ``bucket_ts`` its 10-minute bucket.  The bike counts come from the
    payload by position: ``mechanical`` from element 0, ``ebike`` from
    element 1.  Columns other than the staged ones pass through, so callers
    can keep ids such as ``record_id``.
    """
    epoch = F.col("last_reported").cast("bigint")
    payload = F.col("num_bikes_available_types")
    return raw.withColumns(
        {
            "station_id": F.col("station_id").cast("bigint"),
            "reported_at": epoch_to_timestamp(epoch),
            "bucket_ts": bucket_floor(epoch),
            "docks": F.col("num_docks_available").cast("bigint"),
            "mechanical": payload_count(payload, 0, "mechanical"),
            "ebike": payload_count(payload, 1, "ebike"),
            "is_installed_flag": flag_value("is_installed"),
            "is_renting_flag": flag_value("is_renting"),
            "is_returning_flag": flag_value("is_returning"),
        }
    )


def complete_counts() -> F.Column:
    """Rows usable for the series: both bike counts present (docks untested)."""
    return F.col("mechanical").isNotNull() & F.col("ebike").isNotNull()


def stage_status(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed, bucketed readings with both bike counts.

    Repeated readings stay (each counts in the bucket means).  A null
    ``station_id`` or ``last_reported`` passes through; the series drops
    such rows later.  ``keep`` names extra raw columns to carry along.
    """
    typed = typed_readings(raw).where(complete_counts())
    return typed.select(
        "station_id",
        "reported_at",
        "bucket_ts",
        "docks",
        "mechanical",
        "ebike",
        F.col("is_installed_flag").alias("is_installed"),
        F.col("is_renting_flag").alias("is_renting"),
        F.col("is_returning_flag").alias("is_returning"),
        *(keep or []),
    )
