"""Reports on some days of the stored series, and the command line that keeps it."""

import json

import pytest

from stationflow import __main__ as command_line
from stationflow.jobs import deliveries
from stationflow.plans import revisions
from stationflow.sources.tableset import TableSet
from tests.test_deliveries import reading, rows, send, update


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stored"))
    for d in range(4):
        send(folder, 6 + d, "a", *(reading(s, d * 1440 + 10 * k, (k * s) % 7) for s in (1, 2) for k in range(d, 144, 11)))
    update(spark, folder)
    return f"{folder}/tables"


@pytest.mark.parametrize("report", sorted(deliveries.STORED_REPORTS))
def test_some_days_equal_those_of_the_whole_report(spark, tables, report):
    whole = deliveries.STORED_REPORTS[report](TableSet(spark, tables).read("filled_series", revisions.FILLED_SCHEMA))
    day = "to_date(bucket_ts)" if report == "network_totals_10min" else "day"
    expected = rows(whole.where(f"{day} BETWEEN '2025-03-07' AND '2025-03-08'"))
    assert expected and rows(deliveries.report_days(spark, tables, report, "2025-03-07", "2025-03-08")) == expected
    assert not rows(deliveries.report_days(spark, tables, report, "2024-01-01", "2024-01-02"))


def test_a_day_opens_its_own_files(spark, tables):
    plan = deliveries.report_days(spark, tables, "daily_station_summary", "2025-03-08", "2025-03-08")._jdf.queryExecution().toString()
    assert "PartitionFilters" in plan and "num_bikes_available_types" not in plan
    read = TableSet(spark, tables).read("filled_series", revisions.FILLED_SCHEMA, ["2025-03-08"])
    assert {r[0].split("part=")[1][:10] for r in read.select("_metadata.file_path").distinct().collect()} == {"2025-03-08"}


def test_command_line_loads_files_and_reports(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(type(spark), "stop", lambda self: None)  # other tests use the session
    send(scratch_dir, 6, "a", reading(1, 0, 4), reading(1, 30, 8))
    with open(f"{scratch_dir}/stations.json", "w") as out:
        out.write(json.dumps({"station_id": 1, "name": "One", "lat": 48.5, "lon": 2.0}))
    assert command_line.main(["update_marts", f"{scratch_dir}/landed", f"{scratch_dir}/stations.json", f"{scratch_dir}/tables"]) == 0
    arguments = [f"{scratch_dir}/tables", "daily_station_summary", "2025-03-06", "2025-03-06", f"{scratch_dir}/report"]
    assert command_line.main(["report_days", *arguments]) == 0
    (row,) = spark.read.parquet(f"{scratch_dir}/report").collect()
    assert (row.station_id, row.buckets, row.bikes_min, row.bikes_max) == (1, 4, 5.0, 9.0)
    with pytest.raises(SystemExit):
        command_line.main(["report_days", "only one"])


def test_every_job_lists_its_arguments(capsys):
    assert command_line.main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert "load_status_files <landing> <table> <checkpoint>" in listed
    assert "stage_status <data_dir> <output_dir>" in listed
