"""The keyed status table: same rows however its deliveries are split over loads."""

import datetime as dt

from stationflow.jobs import quality
from stationflow.plans import keyed_load
from stationflow.sources.tableset import TableSet

LINES = keyed_load.SCHEMA.replace(" NOT NULL", "") + ", loaded_at timestamp, record_id string"
DAY = dt.datetime(2025, 3, 7)


def line(station, hour, bikes, delivery, record, renting=True):
    reported = None if hour is None else DAY + dt.timedelta(hours=hour)
    return (station, reported, bikes, 5, bikes, 0, True, renting, True, DAY + dt.timedelta(days=delivery), record)


def load(spark, folder, scratch, rows):
    tables = TableSet(spark, folder)
    stations = spark.createDataFrame([(1,), (2,), (2,)], "station_id long")
    keyed_load.add_deliveries(tables, spark.createDataFrame(rows, LINES), stations, scratch)
    tables.commit()
    held = sorted((r.station_id, r.last_reported, r.num_bikes_available) for r in tables.read("station_status", keyed_load.SCHEMA).collect())
    return held, {r.reason: r.lines for r in tables.read("rejected").collect()}


FIRST = [
    line(1, 0, 7, 0, "b"), line(1, 0, 8, 0, "a"), line(1, 0, 9, 0, "B"),  # "B" comes before "a"
    line(2, 1, 3, 0, "c", renting=None), line(9, 1, 3, 0, "d"), line(9, None, 3, 0, "e"),
]
SECOND = [line(1, 0, 1, 1, "A"), line(2, 1, 4, 1, "f"), line(2, 30, 6, 1, "g"), line(2, 30, 6, 1, "h")]


def test_rows_enter_once_and_never_change(spark, scratch_dir):
    folder = f"{scratch_dir}/table"
    held, rejected = load(spark, folder, f"{scratch_dir}/1", FIRST)
    assert held == [(1, DAY, 9)]
    assert rejected == {"null value": 2, "unknown station": 1, "repeated key": 2}
    after, rejected = load(spark, folder, f"{scratch_dir}/2", SECOND)
    assert after == [(1, DAY, 9), (2, DAY + dt.timedelta(hours=1), 4), (2, DAY + dt.timedelta(hours=30), 6)]
    assert rejected == {"null value": 0, "unknown station": 0, "repeated key": 2}
    again, rejected = load(spark, folder, f"{scratch_dir}/3", SECOND)
    assert again == after and rejected["repeated key"] == 4
    at_once, _ = load(spark, f"{scratch_dir}/other", f"{scratch_dir}/4", FIRST + SECOND)
    assert at_once == after


def test_a_load_opens_only_its_days_and_merges_their_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(keyed_load, "MOST_VERSIONS", 2)
    folder, asked, read = f"{scratch_dir}/table", [], TableSet.read
    for n in range(4):
        load(spark, folder, f"{scratch_dir}/{n}", [line(1, n, n, n, "a"), line(1, 24 * (n + 1), n, n, "b")])
    assert TableSet(spark, folder).versions("station_status", "2025-03-07") <= 2
    monkeypatch.setattr(TableSet, "read", lambda self, name, schema=None, parts=None: asked.append((name, parts)) or read(self, name, schema, parts))
    held, _ = load(spark, folder, f"{scratch_dir}/9", [line(1, 50, 1, 9, "a")])
    assert len(held) == 9
    assert asked[0] == ("station_status", ["2025-03-09"])


def test_odd_and_empty_tables(spark, data_root, scratch_dir):
    held, rejected = load(spark, f"{scratch_dir}/table", f"{scratch_dir}/1", [])
    assert held == [] and set(rejected.values()) == {0}
    lines = spark.read.parquet(f"{data_root}/odd/status_readings.parquet").count()
    entered = quality.load_keyed_status(spark, f"{data_root}/odd", f"{scratch_dir}/odd")
    rejected = TableSet(spark, f"{scratch_dir}/odd").read("rejected").groupBy().sum("lines").first()[0]
    assert entered.count() + rejected == lines
    assert quality.load_keyed_status(spark, f"{data_root}/odd", f"{scratch_dir}/odd").count() == entered.count()
