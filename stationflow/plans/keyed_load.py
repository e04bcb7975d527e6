"""Loads into a table whose keys are enforced.

Parquet tables declare keys without keeping them, so a load compares its rows with
those stored.  A key holds its report time and the table is parted by the day of
that time: only the files of the days that a load reports on may hold its keys, and
no others are opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.plans.revisions import day_of, days_in
from stationflow.schemas import STATION_STATUS_COLUMNS
from stationflow.schemas import STATION_STATUS_TABLE_DDL as SCHEMA
from stationflow.sources.tables import kept
from stationflow.sources.tableset import TableSet

KEY = ["station_id", "last_reported"]
VALUES = [c for c in STATION_STATUS_COLUMNS if c not in KEY]
REASONS = ("null value", "unknown station", "repeated key")
#: A day's rows are written together again once so many loads have added to it.
MOST_VERSIONS = 16


def add_deliveries(tables: TableSet, lines: DataFrame, stations: DataFrame, scratch: str) -> None:
    """Stage ``station_status`` with the rows of ``lines`` that may enter it.

    ``lines`` has the table's columns, ``loaded_at`` and ``record_id``, and holds one
    or more deliveries, none older than those taken in before.  A row enters if it
    has no null, ``stations`` lists its station and its key is new.  Of the rows
    that share a new key the first delivery's stays, and of those the one with the
    least ``record_id``.  Stored rows never change.

    The table ``rejected`` receives how many lines this load left out, by the first
    reason that applies.  ``scratch`` is a new folder for an intermediate result.
    """
    complete = F.lit(True)
    for c in STATION_STATUS_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    # Incomplete lines make one group without a key, which only counts them.
    keys = [F.when(complete, F.col(c)).alias(c) for c in KEY]
    first = F.min(F.when(complete, F.struct("loaded_at", "record_id", *VALUES)))
    per_key = kept(lines.groupBy(*keys).agg(first.alias("first"), F.count(F.lit(1)).alias("lines")), f"{scratch}/keys")

    days = days_in(per_key.where("station_id IS NOT NULL"), day_of("last_reported"))
    listed = stations.select("station_id").distinct().withColumn("listed", F.lit(True))
    stored = tables.read("station_status", SCHEMA, days).select(*KEY).withColumn("stored", F.lit(True))
    checked = per_key.join(listed, "station_id", "left").join(stored, KEY, "left")

    new = checked.where("listed AND stored IS NULL").select(*KEY, *[f"first.{c}" for c in VALUES])
    crowded = [d for d in days if tables.versions("station_status", d) >= MOST_VERSIONS]
    part, order = day_of("last_reported"), tuple(KEY)
    tables.stage(new.where(~part.isin(crowded)), "station_status", part, [d for d in days if d not in crowded], order, add=True)
    if crowded:
        whole = tables.read("station_status", SCHEMA, crowded).unionByName(new.where(part.isin(crowded)))
        tables.stage(whole, "station_status", part, crowded, order)

    unkeyed, unknown = F.col("station_id").isNull(), F.col("listed").isNull()
    counts = {
        REASONS[0]: F.when(unkeyed, F.col("lines")),
        REASONS[1]: F.when(~unkeyed & unknown, F.col("lines")),
        REASONS[2]: F.when(~unkeyed & ~unknown, F.col("lines") - F.when(F.col("stored").isNull(), 1).otherwise(0)),
    }
    totals = checked.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(reason) for reason, n in counts.items()])
    tables.stage(totals.unpivot([], list(REASONS), "reason", "lines"), "rejected")
