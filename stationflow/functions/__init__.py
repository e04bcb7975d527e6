"""Column expressions shared by the operators; all Spark built-ins."""

from stationflow.functions.columns import (
    anchor_time_of_day,
    bucket_floor,
    epoch_to_timestamp,
    flag_value,
    hour_of_time,
    location_label,
    payload_count,
    payload_elements,
    plain_decimal,
    snapshot_label,
    time_of_day,
    whole_number,
)

__all__ = [
    "anchor_time_of_day",
    "bucket_floor",
    "epoch_to_timestamp",
    "flag_value",
    "hour_of_time",
    "location_label",
    "payload_count",
    "payload_elements",
    "plain_decimal",
    "snapshot_label",
    "time_of_day",
    "whole_number",
]
