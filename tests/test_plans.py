"""Physical plans of the main marts have the shape the design relies on."""

import contextlib
import io
import re

import pytest

from stationflow.plans import marts, staging
from stationflow.session import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def series_plan(spark, data_root):
    d = f"{data_root}/sf0.01"
    staged = staging.stage_status(read_table(spark, d, "status_readings"))
    return _plan(marts.availability_series(staged, read_table(spark, d, "station_info")))


def test_no_frame_runs_to_unbounded_following(series_plan):
    assert "unboundedfollowing" not in series_plan.lower()


def test_no_python_evaluation(series_plan):
    assert "EvalPython" not in series_plan and "PythonUDF" not in series_plan


def test_dimension_is_broadcast_not_shuffled(series_plan):
    assert "BroadcastHashJoin" in series_plan
    assert "SortMergeJoin" not in series_plan


def test_two_shuffles_and_one_window(series_plan):
    tree = series_plan.split("\n\n")[0]
    assert len(re.findall(r"(?<!Broadcast)Exchange \(", tree)) == 2
    assert len(re.findall(r"Window \(", tree)) == 1


def test_scan_reads_only_the_columns_it_needs(series_plan):
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", series_plan).group(1)
    assert "record_id" not in schema and "source_file" not in schema and "loaded_at" not in schema
    assert "PushedFilters: [IsNotNull(last_reported), IsNotNull(station_id)]" in series_plan


def test_profile_joins_after_aggregating(spark, data_root):
    d = f"{data_root}/sf0.01"
    staged = staging.stage_status(read_table(spark, d, "status_readings"))
    plan = _plan(
        marts.daily_profile_from_stations(
            marts.station_series(staged), read_table(spark, d, "station_info"), "2025-03-17"
        )
    )
    tree = plan.split("\n\n")[0]
    join_line = next(i for i, l in enumerate(tree.splitlines()) if "Join" in l)
    agg_lines = [i for i, l in enumerate(tree.splitlines()) if "HashAggregate" in l]
    assert any(i > join_line for i in agg_lines)


def test_quality_summary_scans_the_readings_once(spark, data_root):
    from stationflow.jobs.quality import data_quality_summary

    plan = _plan(data_quality_summary(spark, f"{data_root}/sf0.01"))
    # Each scan's details name its location once.
    assert len([l for l in plan.splitlines() if "status_readings.parquet" in l]) == 1


def test_latest_readings_are_picked_before_they_are_added_up(spark, data_root):
    from stationflow.jobs.reports import latest_readings

    tree = _plan(latest_readings(staging.stage_status(read_table(spark, f"{data_root}/sf0.01", "status_readings")))).split("\n\n")[0]
    assert "BroadcastHashJoin" in tree and "SortAggregate" not in tree and "SortMergeJoin" not in tree


def test_lanes_are_written_without_a_sort(spark, data_root, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from stationflow.jobs.quality import quarantine_rejected_readings

    name, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: seen.append(spark.conf.get(name)) or write(self, path))
    before = spark.conf.get(name)
    assert quarantine_rejected_readings(spark, f"{data_root}/sf0.001").count() > 0
    assert seen == ["2"] and spark.conf.get(name) == before
