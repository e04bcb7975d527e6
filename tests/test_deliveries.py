"""Late and re-sent status files: the tables follow them as a full rebuild would."""

import json
import os
import random
from collections import Counter

import pytest

from stationflow.jobs import deliveries
from stationflow.plans import marts
from stationflow.sources.tableset import TableSet

AS_OF = "2025-03-17"
MIDNIGHT = 1_741_219_200  # 2025-03-06 00:00 UTC


def reading(station, minute, bikes, docks=5):
    payload = json.dumps([{"mechanical": bikes}, {"ebike": 1}])
    return {
        "station_id": station, "last_reported": MIDNIGHT + 60 * minute, "num_bikes_available": bikes + 1, "num_docks_available": docks,
        "num_bikes_available_types": payload, "is_installed": "1", "is_renting": "1", "is_returning": "1",
    }


def send(folder, day, name, *readings):
    path = f"{folder}/landed/zone-000/status_2025-03-{day:02d}_{name}.jsonl"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.writelines(json.dumps(r) + "\n" for r in readings)


def stations(spark, *names):
    return spark.createDataFrame([(i, n, 48.5, 2.0) for i, n in enumerate(names, 1)], "station_id long, name string, lat double, lon double")


def update(spark, folder, names=("One", "Two")):
    return deliveries.resent_files_to_marts(spark, f"{folder}/landed", stations(spark, *names), f"{folder}/tables", AS_OF)


def rows(df):
    rounded = lambda v: round(v, 9) if isinstance(v, float) else v
    return Counter(tuple(map(rounded, r)) for r in df.collect())


def files_of(spark, folder, table, schema):
    found = TableSet(spark, f"{folder}/tables").read(table, schema).select("_metadata.file_path").distinct()
    return {r[0] for r in found.collect()}


def test_a_file_sent_again_replaces_its_lines(spark, scratch_dir):
    send(scratch_dir, 6, "a", reading(1, 0, 4), reading(1, 0, 4), reading(2, 0, 1))
    deliveries.load_resent_files(spark, f"{scratch_dir}/landed", f"{scratch_dir}/raw")
    send(scratch_dir, 6, "a", reading(1, 0, 9))
    raw = deliveries.load_resent_files(spark, f"{scratch_dir}/landed", f"{scratch_dir}/raw")
    assert [(r.station_id, r.num_bikes_available, r.source_file) for r in raw.collect()] == [(1, 10, "zone-000/status_2025-03-06_a.jsonl")]


def test_tables_have_names_in_the_catalog(spark, scratch_dir):
    send(scratch_dir, 6, "a", reading(1, 0, 4), reading(1, 60, 8))
    series = deliveries.resent_files_to_marts(
        spark, f"{scratch_dir}/landed", stations(spark, "One"), f"{scratch_dir}/tables", AS_OF, database="bikes"
    )
    assert rows(spark.table("bikes.availability_series")) == rows(series)
    assert spark.table("bikes.raw_status").count() == 2 and spark.table("bikes.daily_profile").count() == 7
