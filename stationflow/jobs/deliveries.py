"""Status files that arrive late or are sent again, brought into the raw table and
both marts without rebuilding what they don't affect."""

from __future__ import annotations

import datetime as dt
import logging
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.jobs import reports
from stationflow.plans import marts, revisions, staging
from stationflow.schemas import RAW_STATUS_FIELDS
from stationflow.session import run_dir, use_utc
from stationflow.sources.listing import list_files, read_texts
from stationflow.sources.tableset import TableSet

log = logging.getLogger("stationflow")

RAW_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_STATUS_FIELDS.fields) + ", source_file string"
FILES_SCHEMA = "source_file string, modified timestamp, size long, lines long, digest string"
STATION_SCHEMA = "station_id long, name string, lat double, lon double"


def _poll_day(source_file: str = "source_file") -> Column:
    """The part of the raw table that a file's lines lie in: the day in its name."""
    day = F.regexp_extract(source_file, r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(day == "", "undated").otherwise(day)


def _scratch(spark: SparkSession):
    """Keeps intermediate results in the shared folder, so that no step is done
    twice and a lost executor costs only its own part."""
    root, numbers = run_dir(spark, "deliveries"), count()

    def store(rows: DataFrame) -> DataFrame:
        path = f"{root}/step-{next(numbers)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return store


def load_files(tables: TableSet, landed: str, store, glob: str = "*.jsonl") -> tuple[DataFrame, DataFrame] | None:
    """Stage the raw table (``raw_status``) with the files under ``landed`` that are
    new or were sent again, each in place of its earlier lines.

    Only files whose time or size differs from the last load are opened.  One that
    holds the same lines as before changes nothing; a file that is gone from
    ``landed`` keeps its lines.  Returns the lines added and removed, or None if
    there are none.
    """
    spark = tables.spark
    known = tables.read("files", FILES_SCHEMA)
    found = store(list_files(spark, landed, glob).join(known, ["source_file", "modified", "size"], "left_anti"))
    if found.isEmpty():
        return None
    text = read_texts(found, landed).select("source_file", F.explode(F.split("body", "\n")).alias("line"))
    lines = store(text.where(F.trim("line") != "").select(F.from_json("line", RAW_STATUS_FIELDS).alias("x"), "source_file").select("x.*", "source_file"))
    fields = [f.name for f in RAW_STATUS_FIELDS.fields]
    digests = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.xxhash64(*fields).cast("decimal(20,0)")).cast("string").alias("digest")
    )
    seen = found.join(digests, "source_file", "left").fillna({"lines": 0, "digest": ""})
    before = known.select("source_file", F.col("lines").alias("old_lines"), F.col("digest").alias("old_digest"))
    seen = store(seen.join(before, "source_file", "left"))
    same = F.col("lines").eqNullSafe(F.col("old_lines")) & F.col("digest").eqNullSafe(F.col("old_digest"))
    changed = seen.where(~same).select("source_file")

    days = revisions.days_in(seen, _poll_day())
    ledger = tables.read("files", FILES_SCHEMA, days).join(seen, "source_file", "left_anti")
    tables.stage(ledger.unionByName(seen.select(*ledger.columns)), "files", _poll_day(), days)
    if changed.isEmpty():
        return None
    days = revisions.days_in(changed, _poll_day())
    stored = tables.read("raw_status", RAW_SCHEMA, days)
    added = lines.join(changed, "source_file", "left_semi")
    removed = stored.join(changed, "source_file", "left_semi")
    kept = stored.join(changed, "source_file", "left_anti")
    tables.stage(kept.unionByName(added), "raw_status", _poll_day(), days)
    return added, removed


def load_resent_files(spark: SparkSession, landed: str, out: str) -> DataFrame:
    """Bring the raw table in ``out`` up to date with the files under ``landed`` and
    return it: per file, the lines of its latest copy."""
    use_utc(spark)
    tables = TableSet(spark, out)
    load_files(tables, landed, _scratch(spark))
    if tables.staged:
        tables.commit()
    return tables.read("raw_status", RAW_SCHEMA)


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def resent_files_to_marts(
    spark: SparkSession, landed: str, stations: DataFrame, out: str, as_of: str | None = None, database: str | None = None
) -> DataFrame:
    """Bring the raw table and both marts up to date with the files under ``landed``.

    A file sent again replaces its earlier lines, late files are taken in, and only
    rows that a changed line affects are written (see ``plans.revisions``).  All
    tables in ``out`` switch together at the end: a run that stops earlier changes
    nothing, and the next one does its work.  Unchanged input changes no table.

    ``stations`` gives names and coordinates; ``as_of`` is the day of the profile's
    chart times, by default today.  With ``database``, the tables can be read by name:
    ``raw_status``, ``availability_series`` and ``daily_profile``.  Returns the series.
    """
    use_utc(spark)
    tables, store = TableSet(spark, out), _scratch(spark)
    revised: list[str] = []
    lines = load_files(tables, landed, store)
    if lines:
        added, removed = (revisions.bucket_sums(staging.stage_status(part)) for part in lines)
        changes = revisions.added_up(added, revisions.lowered(removed))
        differs = F.greatest(*[F.abs(c) for c in [*revisions.SUMS, "readings"]]) > 0
        changes = store(changes.where(differs))
        if not changes.isEmpty():
            revised = revisions.revise_series(tables, changes, store)
    log.info("days of the series with other rows: %s", revised)

    named = stations.select(*marts.STATION_ATTRIBUTES)
    new_names = "stations" not in tables or not _same_rows(named, tables.read("stations", STATION_SCHEMA))
    if new_names:
        tables.stage(named, "stations")
    if new_names or revised:
        sums = tables.read("slot_sums", revisions.SLOTS_SCHEMA)
        profile = revisions.profile_from_sums(sums, named, as_of)
        tables.stage(marts.sort_profile_latest_first(profile), "daily_profile")
    if tables.staged:
        tables.commit()
    if database:
        publish(tables, database)
    return read_series(tables)


def read_series(tables: TableSet) -> DataFrame:
    """The stored series with the stations' names and coordinates, in order."""
    filled = tables.read("filled_series", revisions.FILLED_SCHEMA)
    stations = tables.read("stations", STATION_SCHEMA)
    return marts.sort_series(marts.enrich_with_station(filled, stations).select(*marts.SERIES_COLUMNS))


#: Reports that can be drawn from some days of the stored series.
STORED_REPORTS = {
    "daily_station_summary": reports.summary_by_day,
    "network_totals_10min": reports.network_totals,
    "empty_full_slots": reports.empty_full_by_day,
    "station_turnover": reports.turnover,
}


def report_days(spark: SparkSession, tables: str, report: str, first: str, last: str) -> DataFrame:
    """``report``, one of ``STORED_REPORTS``, for the days from ``first`` to ``last``.

    It is drawn from the series that ``resent_files_to_marts`` keeps in ``tables``: no
    reading is parsed, and only these days' files are opened.  Turnover also reads the
    day before, whose last bucket the first one is compared with.
    """
    use_utc(spark)
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    if report == "station_turnover":
        start -= dt.timedelta(1)
    days = [str(start + dt.timedelta(n)) for n in range((end - start).days + 1)]
    found = STORED_REPORTS[report](TableSet(spark, tables).read("filled_series", revisions.FILLED_SCHEMA, days))
    return found.where(F.col("day") >= F.lit(first).cast("date")) if report == "station_turnover" else found


def publish(tables: TableSet, database: str) -> None:
    """Name the raw table and both marts in the catalog.  The series takes names and
    coordinates from the stations when it is read, so a renamed station rewrites none
    of its rows."""
    tables.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    tables.publish("raw_status", f"`{database}`.raw_status", RAW_SCHEMA)
    tables.publish("filled_series", f"`{database}`.filled_series", revisions.FILLED_SCHEMA)
    tables.publish("stations", f"`{database}`.stations", STATION_SCHEMA)
    tables.publish("daily_profile", f"`{database}`.daily_profile")
    columns = ", ".join(f"{'i' if c in ('name', 'lat', 'lon') else 's'}.{c}" for c in marts.SERIES_COLUMNS)
    tables.spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.availability_series AS SELECT {columns} "
        f"FROM `{database}`.filled_series s LEFT JOIN `{database}`.stations i ON s.station_id = i.station_id"
    )
