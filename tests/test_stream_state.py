"""Streams over arriving files: nothing is skipped for its age, empty
batches do no harm, and restarts and replays change nothing."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from stationflow.schemas import INPUT_TABLES
from stationflow.sources.tableset import TableSet
from stationflow.streaming import streams

FIELDS = INPUT_TABLES["status_readings"]
PAYLOAD = '[{"mechanical": 3}, {"ebike": 2}]'


def readings(spark, *times, station=1, payload=PAYLOAD, renting="true"):
    """Raw rows made up for these tests, one per epoch second."""
    rows = [(f"r{t}", station, t, 5, 7, payload, "true", renting, "true", "zone-000/f.jsonl", dt.datetime(2025, 3, 6)) for t in times]
    names = ["record_id", "station_id", "last_reported", "num_bikes_available", "num_docks_available", "num_bikes_available_types",
             "is_installed", "is_renting", "is_returning", "source_file", "loaded_at"]
    df = spark.createDataFrame(rows, "record_id string, station_id long, last_reported long, num_bikes_available long, num_docks_available long,"
                               " num_bikes_available_types string, is_installed string, is_renting string, is_returning string, source_file string, loaded_at timestamp")
    return df.select(*[F.col(f.name) for f in FIELDS.fields if f.name in names])


def age(folder, days):
    for root, _, files in os.walk(folder):
        for name in files:
            then = time.time() - days * 86_400
            os.utime(os.path.join(root, name), (then, then))


def test_old_table_files_are_read(spark, scratch_dir):
    src, out, cp = (f"{scratch_dir}/{x}" for x in ("src", "out", "cp"))
    readings(spark, 1_000).write.parquet(f"{src}/a")
    streams.stream_bucket_average(spark, src, out, cp)
    readings(spark, 2_000).write.parquet(f"{src}/b")
    age(f"{src}/b", 30)
    readings(spark, 3_000, 3_001).write.parquet(f"{src}/c")
    streams.stream_bucket_average(spark, src, out, cp)
    found = streams.read_bucket_average(spark, out).collect()
    assert sorted(r.readings for r in found) == [1, 1, 2]


def test_old_landed_files_and_documents_are_read(spark, scratch_dir):
    def put(name, text, days=0):
        path = f"{scratch_dir}/src/zone-000/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write(text)
        then = time.time() - days * 86_400
        os.utime(path, (then, then))

    # Made-up documents: readable ones, an empty one and one cut short.
    document = lambda t: json.dumps({"lastUpdatedOther": t, "data": {"stations": [{"station_id": 1}]}})
    src, table, out = f"{scratch_dir}/src", f"{scratch_dir}/table", f"{scratch_dir}/out"
    put("a.jsonl", '{"station_id": 1}\n')
    put("a.json", document(100))
    for wave in range(2):
        streams.load_status_files(spark, src, table, f"{scratch_dir}/cp1")
        streams.stream_snapshots(spark, src, out, f"{scratch_dir}/cp2", poll=None)
        if not wave:
            put("b.jsonl", '{"station_id": 2}\n', 30)
            put("c.jsonl", '{"station_id": 3}\n')
            put("b.json", document(200), 30)
            put("c.json", "")
            put("d.json", document(300)[:40])
    assert sorted(r.station_id for r in spark.read.parquet(table).collect()) == [1, 2, 3]
    assert sorted(r.last_reported for r in spark.read.parquet(f"{out}/readings").collect()) == [100, 200]
    counts = spark.read.parquet(f"{out}/documents").agg(F.sum("readable"), F.sum("unreadable")).first()
    assert tuple(counts) == (2, 2)


@pytest.mark.parametrize(
    ("start", "read"),
    [
        (streams.stream_current_status, streams.read_current_status),
        (streams.stream_bucket_average, streams.read_bucket_average),
        (streams.stream_network_window_stats, streams.read_network_window_stats),
        (streams.stream_outage_sessions, streams.read_outage_sessions),
    ],
)
def test_a_first_batch_without_usable_rows(spark, scratch_dir, start, read):
    src, out, cp = (f"{scratch_dir}/{x}" for x in ("src", "out", "cp"))
    readings(spark, 1_000, payload=None, renting="false").write.parquet(f"{src}/a")
    start(spark, src, out, cp)
    assert read(spark, out).count() == 0
    readings(spark, 2_000, renting="false").write.parquet(f"{src}/b")
    start(spark, src, out, cp)
    start(spark, src, out, cp)
    assert read(spark, out).count() == 1


def test_marts_are_rebuilt_after_a_first_batch_without_rows(spark, scratch_dir):
    src, out, cp = (f"{scratch_dir}/{x}" for x in ("src", "out", "cp"))
    stations = spark.createDataFrame([], INPUT_TABLES["station_info"])
    counts = []
    for wave, rows in enumerate([readings(spark, 1_000).limit(0), readings(spark, 1_000, 2_300)]):
        rows.write.parquet(f"{src}/{wave}")
        streams.stream_refresh_marts(spark, src, stations, out, cp, "2025-03-17")
        counts.append([TableSet(spark, out).read(name).count() for name in ("availability_series", "daily_profile")])
    assert counts == [[0, 0], [3, 3]]


def test_late_readings_join_sessions_and_keep_the_current_status(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    # The last wave lies between the first two and connects them.
    for wave, times in enumerate([(10_000,), (12_000, 12_100), (11_000,)]):
        readings(spark, *times, renting="false").write.parquet(f"{src}/{wave}")
        streams.stream_outage_sessions(spark, src, f"{scratch_dir}/s", f"{scratch_dir}/cp1")
        streams.stream_current_status(spark, src, f"{scratch_dir}/c", f"{scratch_dir}/cp2")
    session = streams.read_outage_sessions(spark, f"{scratch_dir}/s").collect()
    assert [(r.session_start.timestamp(), r.session_end.timestamp(), r.down_readings) for r in session] == [(10_000, 12_100, 4)]
    current = streams.read_current_status(spark, f"{scratch_dir}/c").collect()
    assert [(r.reported_at.timestamp(), r.readings) for r in current] == [(12_100, 1)]
    assert sorted(x for x in os.listdir(f"{scratch_dir}/c")) == ["table-0", "table-1"]


def test_a_replayed_batch_counts_once_and_a_day_stays_one_folder(spark, scratch_dir):
    src, out, cp = (f"{scratch_dir}/{x}" for x in ("src", "out", "cp"))
    for batch in range(3):
        readings(spark, 1_000, 90_000).write.parquet(f"{src}/{batch}")
        streams.stream_bucket_average(spark, src, out, cp)
    before = sorted(streams.read_bucket_average(spark, out).collect())
    assert [r.readings for r in before] == [3, 3]
    # Without its commit mark, the last batch runs again after a restart.
    last = max((f for f in os.listdir(f"{cp}/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{cp}/commits/{name}"):
            os.remove(f"{cp}/commits/{name}")
    streams.stream_bucket_average(spark, src, out, cp)
    assert sorted(streams.read_bucket_average(spark, out).collect()) == before
    assert len(TableSet(spark, out).live["bucket_sums"]) == 2
