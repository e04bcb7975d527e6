"""Run one job from the command line.

    python -m stationflow <job> <data_dir> <output_dir> [--master local[*]] [--ui]
    python -m stationflow <job> <folder> ... [--master local[*]] [--ui]

``python -m stationflow --list`` names the jobs and what they take.  Those of the
first kind read tables ``<name>.parquet`` in ``<data_dir>`` and store their result as
Parquet.  The others load files, follow arriving ones or report on stored tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationflow.jobs import deliveries, learning, quality, reports, series, snapshots, tables
from stationflow.sources.files import read_station_file
from stationflow.streaming import streams

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (
            series,
            [
                "stage_status",
                "bucket_average",
                "station_time_bounds",
                "time_spine",
                "status_grid",
                "forward_fill_series",
                "next_known_series",
                "fill_gaps_linear",
                "trim_to_station_bounds",
                "series_gaps",
                "series_fill_share",
                "build_availability_series",
                "build_daily_profile",
                "profile_sorted_by_station",
                "refresh_marts",
            ],
        ),
        (
            quality,
            [
                "load_typed_status",
                "load_keyed_status",
                "check_not_null_status",
                "check_reading_keys",
                "check_station_keys",
                "check_unknown_stations",
                "check_name_length",
                "data_quality_summary",
                "quarantine_rejected_readings",
                "duplicate_file_loads",
                "load_latency_report",
                "station_dimension_conflicts",
                "bike_count_mismatches",
                "capacity_violations",
                "missing_polls",
                "nightly_series_revisions",
                "check_marts",
            ],
        ),
        (
            reports,
            [
                "current_station_status",
                "availability_as_of",
                "daily_station_summary",
                "network_totals_10min",
                "empty_full_slots",
                "station_turnover",
                "busiest_stations_daily",
                "station_occupancy_daily",
                "service_flag_uptime",
                "outage_sessions",
                "hourly_profile",
                "weekday_weekend_profile",
                "availability_anomalies",
                "approx_stations_reporting_daily",
                "approx_availability_quantiles",
                "approx_profile_bands",
                "empty_spells",
                "zone_totals_10min",
                "ebike_share_daily",
                "station_profile_drift",
                "rebalancing_cells",
                "empty_without_alternative",
            ],
        ),
        (
            snapshots,
            [
                "snapshots_to_profile",
                "series_from_archive_and_files",
                "consolidate_readings",
                "report_lag_by_station",
                "snapshot_field_inventory",
                "backfill_snapshot_archive",
                "dag_snapshots_to_series",
            ],
        ),
        (
            tables,
            [
                "refresh_station_file",
                "bootstrap_station_table",
                "compact_staged_readings",
                "upsert_station_dimension",
                "station_attribute_history",
                "enrich_with_elevation",
                "availability_by_elevation",
            ],
        ),
        (learning, ["cluster_station_profiles", "forecast_bikes_next_hour", "forecast_next_day", "forecast_features", "predict_station_empty"]),
    )
    for name in names
}


def update_marts(spark: SparkSession, landed: str, station_file: str, tables: str) -> None:
    """Bring the tables up to date with the landed status files and the station file."""
    deliveries.resent_files_to_marts(spark, landed, read_station_file(spark, station_file), tables)


def report_days(spark: SparkSession, tables: str, report: str, first: str, last: str, output_dir: str) -> None:
    """Store a report on some days of the series that ``update_marts`` keeps."""
    deliveries.report_days(spark, tables, report, first, last).write.mode("overwrite").parquet(output_dir)


# Jobs on folders; their parameters without a default are the arguments to give.
FOLDER_JOBS = {
    "land_snapshots": snapshots.land_snapshots,
    "load_resent_files": deliveries.load_resent_files,
    "load_status_files": streams.load_status_files,
    "update_marts": update_marts,
    "report_days": report_days,
    "stream_snapshots": streams.stream_snapshots,
    "stream_bucket_average": streams.stream_bucket_average,
    "stream_network_window_stats": streams.stream_network_window_stats,
    "stream_current_status": streams.stream_current_status,
    "stream_outage_sessions": streams.stream_outage_sessions,
}


def arguments_of(job: str) -> list[str]:
    if job in JOBS:
        return ["data_dir", "output_dir"]
    given = list(inspect.signature(FOLDER_JOBS[job]).parameters.values())[1:]
    return [p.name for p in given if p.default is p.empty]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stationflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("arguments", nargs="*")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(" ".join([job, *(f"<{a}>" for a in arguments_of(job))]) for job in sorted([*JOBS, *FOLDER_JOBS])))
        return 0
    if args.job not in JOBS and args.job not in FOLDER_JOBS:
        parser.error("give a job from --list")
    if len(args.arguments) != len(arguments_of(args.job)):
        parser.error(f"{args.job} takes {' '.join(arguments_of(args.job))}")

    builder = SparkSession.builder.appName(f"stationflow-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    if args.job in JOBS:
        data_dir, output_dir = args.arguments
        JOBS[args.job](spark, data_dir).write.mode("overwrite").parquet(output_dir)
    else:
        result = FOLDER_JOBS[args.job](spark, *args.arguments)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
