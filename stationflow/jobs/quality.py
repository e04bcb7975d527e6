"""Data-quality jobs: typed loads, constraint checks and load audits."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationflow import STEP_SECONDS
from stationflow.functions import bucket_floor, payload_elements
from stationflow.jobs.series import rebuild_marts
from stationflow.operators import quality as q
from stationflow.operators.dimension import ATTRIBUTES, latest_capacity
from stationflow.operators.timeseries import series_gaps
from stationflow.plans import keyed_load, nightly, staging
from stationflow.schemas import STATION_STATUS_COLUMNS, STATION_STATUS_TABLE_DDL
from stationflow.session import read_fact_table, read_table, run_dir, setting, use_utc
from stationflow.sources.tables import create_database, create_table, insert_select, kept, read_back
from stationflow.sources.tableset import TableSet

log = logging.getLogger("stationflow")

NAME_LIMIT = 255
NIGHTS = ("2025-03-07", "2025-03-17")
#: Tasks per split of the readings for their nightly series: a reading's bucket is in
#: up to a dozen of these, which a task sorts in memory.
NIGHTLY_TASKS = 16


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_fact_table(spark, data_dir, "status_readings")


def typed_status(raw: DataFrame, *keep: str) -> DataFrame:
    """Raw status lines typed into the columns of the ``station_status``
    table (before any rejection), and the raw columns ``keep``."""
    t = staging.typed_readings(raw)
    return t.select(
        "station_id",
        F.col("reported_at").alias("last_reported"),
        F.col("num_bikes_available").cast("bigint").alias("num_bikes_available"),
        F.col("num_docks_available").cast("bigint").alias("num_docks_available"),
        F.col("mechanical").alias("num_bikes_available_mechanical"),
        F.col("ebike").alias("num_bikes_available_ebike"),
        F.col("is_installed_flag").alias("is_installed"),
        F.col("is_renting_flag").alias("is_renting"),
        F.col("is_returning_flag").alias("is_returning"),
        *keep,
    )


def _any_null(cols) -> F.Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def load_typed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed ``station_status`` table if absent and append every
    raw line whose nine typed columns are all present.  Rows with a null are
    counted (logged) and not inserted; the declared key is not enforced."""
    root = run_dir(spark, "typed_status")
    database = f"stationflow_{uuid.uuid4().hex[:12]}"
    create_database(spark, database, f"{root}/db")
    table = f"`{database}`.station_status"
    create_table(spark, table, STATION_STATUS_TABLE_DDL, f"{root}/db/station_status")
    typed = typed_status(_raw(spark, data_dir))
    rejected = _any_null(STATION_STATUS_COLUMNS)
    obs = Observation("typed_status_load")
    observed = typed.observe(obs, F.count_if(rejected).alias("rejected"), F.count(F.lit(1)).alias("rows"))
    insert_select(observed.where(~rejected), table)
    log.info("station_status load: %s", obs.get)
    return spark.table(table)


def load_keyed_status(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The ``station_status`` table with its keys enforced: one row per station and
    report time, and only for listed stations.

    ``out`` is the table's place, by default a new folder; lines that it took in
    before add nothing (see ``plans.keyed_load``).  Rejected lines are counted per
    reason in the table ``rejected`` beside it and logged."""
    out = out or run_dir(spark, "keyed_status")
    tables = TableSet(spark, out)
    lines = typed_status(_raw(spark, data_dir), "loaded_at", "record_id")
    keyed_load.add_deliveries(tables, lines, read_table(spark, data_dir, "station_info"), run_dir(spark, "keyed_load"))
    tables.commit()
    log.info("rejected lines: %s", [tuple(r) for r in tables.read("rejected").collect()])
    return tables.read("station_status", keyed_load.SCHEMA)


def check_not_null_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every required column of the typed status rows."""
    return q.check_not_null(typed_status(_raw(spark, data_dir)), STATION_STATUS_COLUMNS)


def check_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station, report time) pairs held by more than one raw line."""
    raw = _raw(spark, data_dir)
    dup = q.check_primary_key(raw, ["station_id", "last_reported"])
    return dup.select(
        "station_id", F.timestamp_seconds("last_reported").alias("last_reported"), "copies"
    )


def nightly_series_revisions(
    spark: SparkSession, data_dir: str, first: str = NIGHTS[0], last: str = NIGHTS[1]
) -> DataFrame:
    """How far the series published at midnight (UTC) of each day from ``first`` to
    ``last`` was still changed by files loaded later, to tell when figures are final."""
    start, end = (dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc) for day in (first, last))
    nights = [start + dt.timedelta(n) for n in range((end - start).days + 1)]
    parts = NIGHTLY_TASKS * read_table(spark, data_dir, "status_readings").rdd.getNumPartitions()
    return nightly.revisions_by_night(staging.stage_status(_raw(spark, data_dir), ["loaded_at"]), nights, parts)


def check_station_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations listed more than once, with their number of versions."""
    stations = read_table(spark, data_dir, "station_info")
    return (
        stations.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("copies"), q.distinct_versions(ATTRIBUTES).alias("versions"))
        .where(F.col("copies") > 1)
    )


def check_unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting stations without a station information row."""
    raw = _raw(spark, data_dir)
    return q.check_foreign_key(raw, read_table(spark, data_dir, "station_info"), "station_id")


def check_name_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names longer than the typed table allows."""
    stations = read_table(spark, data_dir, "station_info")
    return q.check_max_length(stations, "name", NAME_LIMIT).select(
        "station_id", "name_length", "loaded_at"
    )


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per check with its violation count, zero included.

    The readings are scanned once: a partial aggregation by station and
    report time counts rows, rows with a null required column and rows the
    staging drops; duplicate keys, unknown stations and the per-row checks
    all derive from that aggregate.  Station information is small; it is
    read for its station ids and for its own two checks.
    """
    raw = _raw(spark, data_dir)
    stations = read_table(spark, data_dir, "station_info")
    typed = staging.typed_readings(raw)
    per_key = typed.groupBy("station_id", "last_reported").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_any_null_typed()).alias("null_required"),
        F.count_if(~staging.complete_counts()).alias("rejected_payload"),
    )
    keyed = F.col("station_id").isNotNull() & F.col("last_reported").isNotNull()
    per_station = per_key.groupBy("station_id").agg(
        F.sum("n").alias("n"),
        F.sum("null_required").alias("null_required"),
        F.sum("rejected_payload").alias("rejected_payload"),
        F.sum(F.when(keyed & (F.col("n") > 1), F.col("n") - 1).otherwise(0)).alias("dup"),
    )
    known = stations.select("station_id").distinct().withColumn("known", F.lit(True))
    readings = per_station.join(known, "station_id", "left").agg(
        F.coalesce(F.sum("null_required"), F.lit(0)).alias("null_required"),
        F.coalesce(F.sum("dup"), F.lit(0)).alias("duplicate_reading_key"),
        F.coalesce(
            F.sum(F.when(F.col("station_id").isNotNull() & F.col("known").isNull(), F.col("n"))),
            F.lit(0),
        ).alias("unknown_station"),
        F.coalesce(F.sum("rejected_payload"), F.lit(0)).alias("rejected_payload"),
    )
    info = (
        stations.groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.char_length("name") > NAME_LIMIT).alias("long"),
        )
        .agg(
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_station_key"),
            F.coalesce(F.sum("long"), F.lit(0)).alias("long_name"),
        )
    )
    # Each side is one aggregate row turned into one row per check, so each
    # table is scanned once (a union of per-check selections would prune
    # each branch differently and scan the readings once per check).
    reading_checks = ["null_required", "duplicate_reading_key", "unknown_station", "rejected_payload"]
    info_checks = ["duplicate_station_key", "long_name"]
    return _check_rows(readings, reading_checks).unionByName(_check_rows(info, info_checks))


def _check_rows(totals: DataFrame, names: list[str]) -> DataFrame:
    """A one-row DataFrame of violation counts as one row per check."""
    counts = totals.select(*[F.col(n).cast("bigint").alias(n) for n in names])
    return counts.unpivot([], names, "check_name", "violations")


def _any_null_typed() -> F.Column:
    return (
        F.col("station_id").isNull()
        | F.col("reported_at").isNull()
        | F.col("num_bikes_available").isNull()
        | F.col("num_docks_available").isNull()
        | F.col("mechanical").isNull()
        | F.col("ebike").isNull()
        | F.col("is_installed_flag").isNull()
        | F.col("is_renting_flag").isNull()
        | F.col("is_returning_flag").isNull()
    )


def rejection_reason() -> F.Column:
    """Why a typed raw line cannot feed the series, or null if it can."""
    payload = F.col("num_bikes_available_types")
    elements = payload_elements(payload)
    return (
        F.when(F.col("station_id").isNull(), "null_station")
        .when(F.col("last_reported").isNull(), "null_time")
        .when(payload.isNull(), "null_payload")
        .when(elements.isNull(), "unparsable_payload")
        .when(F.size(elements) < 2, "short_payload")
        .when(~staging.complete_counts(), "missing_count")
    )


def quarantine_rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw lines into staged readings and a quarantine of unusable
    lines with their reason; every line lands in exactly one table.

    Both tables come from one parse and one write: the rows are written
    partitioned by ``lane``, so ``<root>/lane=quarantine`` and
    ``<root>/lane=staged`` are the two tables.  Returns the quarantine.
    """
    root = run_dir(spark, "quarantine")
    typed = staging.typed_readings(_raw(spark, data_dir)).withColumn("reason", rejection_reason())
    lanes = typed.select(
        F.when(F.col("reason").isNull(), "staged").otherwise("quarantine").alias("lane"),
        "record_id",
        "source_file",
        "reason",
        *staging.STAGED_COLUMNS[:6],
        F.col("is_installed_flag").alias("is_installed"),
        F.col("is_renting_flag").alias("is_renting"),
        F.col("is_returning_flag").alias("is_returning"),
    )
    # Each task keeps both lanes' files open; otherwise it would sort its rows by lane.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"):
        lanes.write.mode("overwrite").partitionBy("lane").parquet(root)
    # Clean input writes no quarantine folder, so the schema can't come from one.
    written = spark.read.schema(lanes.schema).parquet(root)
    return written.where(F.col("lane") == "quarantine").select(
        "record_id", "station_id", "source_file", "reason"
    )


def read_staged_lane(spark: SparkSession, root: str) -> DataFrame:
    """The usable rows written by ``quarantine_rejected_readings``."""
    return read_back(spark, f"{root}/lane=staged").select(*staging.STAGED_COLUMNS, "record_id")


def _file_loads(raw: DataFrame) -> DataFrame:
    """Rows per landed file and load time (one row per load)."""
    return raw.groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files appended more than once."""
    loads = _file_loads(_raw(spark, data_dir))
    per_file = loads.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("lines", "loaded_at").alias("first_lines"),
        F.sum("lines").alias("total_lines"),
    )
    return per_file.where(F.col("loads") > 1)


FILE_TIME_PATTERN = r"(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})"


def file_time(name: F.Column, extension: str = "jsonl") -> F.Column:
    """Poll time written in a file's name before its extension (a regular
    expression), or null."""
    stamp = F.regexp_extract(F.regexp_extract(name, r"([^/]*)$", 1), rf"{FILE_TIME_PATTERN}\.{extension}$", 1)
    return F.when(stamp != "", F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd_HH-mm-ss")))


def load_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait between each landed file's poll and its first load."""
    loads = _file_loads(_raw(spark, data_dir))
    per_file = loads.groupBy("source_file").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.min_by("lines", "loaded_at").alias("lines"),
    )
    with_time = per_file.withColumn("file_time", file_time(F.col("source_file")))
    latency = F.unix_seconds("first_loaded_at") - F.unix_seconds("file_time")
    return with_time.select(
        "source_file", "file_time", "first_loaded_at", latency.alias("latency_s"), "lines"
    )


def station_dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose information rows disagree, with their distinct names."""
    stations = read_table(spark, data_dir, "station_info")
    return (
        stations.groupBy("station_id")
        .agg(
            q.distinct_versions(ATTRIBUTES).alias("versions"),
            F.array_sort(F.collect_set("name")).alias("names"),
        )
        .where(F.col("versions") > 1)
    )


def bike_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged readings whose stated total differs from the payload's sum."""
    staged = staging.stage_status(_raw(spark, data_dir), keep=["record_id", "num_bikes_available"])
    total = F.col("mechanical") + F.col("ebike")
    return staged.where(
        F.col("num_bikes_available").isNotNull() & (F.col("num_bikes_available") != total)
    ).select("record_id", "station_id", "num_bikes_available", "mechanical", "ebike")


def capacity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged readings with more bikes plus free docks than the station has
    docks (capacity from its latest station information).

    The capacities are stored first: knowing their size, Spark broadcasts them
    or, if they are many, splits the stations with the most readings."""
    staged = staging.stage_status(_raw(spark, data_dir), keep=["record_id"])
    latest = latest_capacity(read_table(spark, data_dir, "station_info"))
    capacity = kept(latest, run_dir(spark, "station_capacity"))
    occupied = (F.col("mechanical") + F.col("ebike") + F.col("docks")).alias("occupied")
    rows = staged.where(F.col("station_id").isNotNull() & F.col("docks").isNotNull()).select(
        "record_id", "station_id", "reported_at", occupied
    )
    return rows.join(capacity, "station_id").where(F.col("occupied") > F.col("capacity")).select(
        "record_id", "station_id", "reported_at", "occupied", "capacity"
    )


def missing_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of 10-minute buckets in which a zone's feed was not
    collected, between two that were.  Poll times come from the files' names,
    so late and repeated loads make no difference."""
    files = _raw(spark, data_dir).select("source_file").distinct()
    polled = files.select(
        F.substring_index("source_file", "/", 1).alias("zone"),
        bucket_floor(F.unix_seconds(file_time(F.col("source_file")))).alias("bucket_ts"),
    )
    gaps = series_gaps(polled.dropna(subset=["bucket_ts"]).distinct(), "zone")
    return gaps.withColumnRenamed("missing_buckets", "missing_polls")


def _per_key(table: DataFrame, key: str, slot: str, *more: F.Column) -> DataFrame:
    """Per ``key``: its rows, rows beyond the first of each slot, and slots."""
    slots = table.groupBy(key, slot).agg(F.count(F.lit(1)).alias("n"))
    return slots.groupBy(key).agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeated"), F.count(slot).alias("slots"), *more
    )


def mart_failures(series: DataFrame, profile: DataFrame, stations: DataFrame) -> DataFrame:
    """Tests of stored marts, one row each with its number of failures:
    null, repeated and missing keys, and stations without information."""
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    no_bucket = F.sum(F.when(F.col("bucket_ts").isNull(), F.col("n")).otherwise(0)).alias("no_bucket")
    span = (F.unix_seconds(F.max("bucket_ts")) - F.unix_seconds(F.min("bucket_ts"))) / STEP_SECONDS + 1
    known = stations.select("station_id").distinct().withColumn("known", F.lit(True))
    per_station = _per_key(series, "station_id", "bucket_ts", no_bucket, span.alias("span")).join(known, "station_id", "left")
    no_station = F.col("station_id").isNull()
    tests = per_station.agg(
        total(F.when(no_station, F.col("rows")).otherwise(F.col("no_bucket"))).alias("series_null_key"),
        total("repeated").alias("series_repeated_key"),
        total(F.when(~no_station, F.col("span") - F.col("slots"))).alias("series_missing_bucket"),
        total(F.when(F.col("known").isNull(), F.col("rows"))).alias("series_unknown_station"),
    ).crossJoin(  # one row each
        _per_key(profile, "station_id", "time_of_day").agg(
            total("repeated").alias("profile_repeated_key"), total(144 - F.col("slots")).alias("profile_missing_slot")
        )
    )
    counts = tests.select(*[F.col(c).cast("bigint").alias(c) for c in tests.columns])
    return counts.unpivot([], counts.columns, "test_name", "failures")


def check_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both marts, then test the stored tables."""
    built = rebuild_marts(spark, data_dir)
    return mart_failures(
        built.read("availability_series"), built.read("daily_profile"), read_table(spark, data_dir, "station_info")
    )
