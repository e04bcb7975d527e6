"""Runnable jobs.

Each job takes a Spark session and the folder holding the input tables
(``status_readings``, ``status_snapshots``, ``station_info`` and
``elevation_points`` as Parquet) and returns its result as a DataFrame.
Jobs that publish tables write them under the cluster's shared folder.
"""

from stationflow.jobs import learning, quality, reports, series

# Jobs with a reference statement in ``reference_sql``, by result name.
REFERENCE_JOBS = {
    "stage_status": series.stage_status,
    "bucket_average": series.bucket_average,
    "station_time_bounds": series.station_time_bounds,
    "time_spine": series.time_spine,
    "status_grid": series.status_grid,
    "forward_fill_series": series.forward_fill_series,
    "next_known_series": series.next_known_series,
    "fill_gaps_linear": series.fill_gaps_linear,
    "trim_to_station_bounds": series.trim_to_station_bounds,
    "series_gaps": series.series_gaps,
    "series_fill_share": series.series_fill_share,
    "build_availability_series": series.build_availability_series,
    "build_daily_profile": series.build_daily_profile,
    "profile_sorted_by_station": series.profile_sorted_by_station,
    "load_typed_status": quality.load_typed_status,
    "load_keyed_status": quality.load_keyed_status,
    "check_not_null_status": quality.check_not_null_status,
    "check_reading_keys": quality.check_reading_keys,
    "check_station_keys": quality.check_station_keys,
    "check_unknown_stations": quality.check_unknown_stations,
    "check_name_length": quality.check_name_length,
    "data_quality_summary": quality.data_quality_summary,
    "quarantine_rejected_readings": quality.quarantine_rejected_readings,
    "duplicate_file_loads": quality.duplicate_file_loads,
    "load_latency_report": quality.load_latency_report,
    "station_dimension_conflicts": quality.station_dimension_conflicts,
    "bike_count_mismatches": quality.bike_count_mismatches,
    "capacity_violations": quality.capacity_violations,
    "current_station_status": reports.current_station_status,
    "availability_as_of": reports.availability_as_of,
    "daily_station_summary": reports.daily_station_summary,
    "network_totals_10min": reports.network_totals_10min,
    "empty_full_slots": reports.empty_full_slots,
    "station_turnover": reports.station_turnover,
    "busiest_stations_daily": reports.busiest_stations_daily,
    "station_occupancy_daily": reports.station_occupancy_daily,
    "service_flag_uptime": reports.service_flag_uptime,
    "outage_sessions": reports.outage_sessions,
    "hourly_profile": reports.hourly_profile,
    "weekday_weekend_profile": reports.weekday_weekend_profile,
    "availability_anomalies": reports.availability_anomalies,
    "empty_spells": reports.empty_spells,
    "zone_totals_10min": reports.zone_totals_10min,
    "ebike_share_daily": reports.ebike_share_daily,
    "station_profile_drift": reports.station_profile_drift,
    "refresh_marts": series.refresh_marts,
    "rebalancing_cells": reports.rebalancing_cells,
    "empty_without_alternative": reports.empty_without_alternative,
    "missing_polls": quality.missing_polls,
    "forecast_features": learning.forecast_features,
    "nightly_series_revisions": quality.nightly_series_revisions,
    "test_marts": quality.check_marts,
}
