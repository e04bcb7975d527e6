"""Stored marts that follow changes in the readings without being rebuilt.

The readings are kept as sums per station and 10-minute bucket.  Added lines
raise these sums and removed lines lower them, so a change is known by the
buckets whose sums differ.  A filled value depends on the nearest known values
around it, so a change reaches only as far as those.  The rows in between are
filled again and compared with the stored ones; rows that differ are replaced, and
the typical day's sums are corrected by the difference.

Sums, series and days with known values are parted by day.  A run reads and
writes the days that its changes reach, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationflow import MEASURES
from stationflow.functions import time_of_day
from stationflow.operators.timeseries import fill_gaps
from stationflow.plans import marts
from stationflow.sources.tableset import TableSet

SUMS = [f"{m}_{what}" for m in MEASURES for what in ("sum", "n")]
SUMS_SCHEMA = "station_id long, bucket_ts timestamp, " + ", ".join(f"{c} long" for c in SUMS) + ", readings long"
# A station's first and last bucket of a day in which every measure is known.
KNOWN_SCHEMA = "station_id long, day date, first_known timestamp, last_known timestamp"
FILLED_SCHEMA = "station_id long, bucket_ts timestamp, " + ", ".join(f"{m} double" for m in MEASURES)
# Values are summed with twelve decimals, so that taking one out again is exact.
VALUE = "decimal(24,12)"
SLOTS_SCHEMA = "station_id long, second long, readings long, " + ", ".join(f"{m}_sum decimal(38,12), {m}_n long" for m in MEASURES)


def day_of(ts: str = "bucket_ts") -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def bucket_sums(staged: DataFrame) -> DataFrame:
    """What staged readings add to each station's 10-minute buckets."""
    keyed = staged.where(F.col("station_id").isNotNull() & F.col("bucket_ts").isNotNull())
    sums = [f(m).alias(f"{m}_{what}") for m in MEASURES for what, f in (("sum", F.sum), ("n", F.count))]
    return keyed.groupBy("station_id", "bucket_ts").agg(*[F.coalesce(s, F.lit(0)).alias(n) for s, n in zip(sums, SUMS)], F.count(F.lit(1)).alias("readings"))


def added_up(*parts: DataFrame) -> DataFrame:
    """Bucket sums of all ``parts`` together."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("station_id", "bucket_ts").agg(*[F.sum(c).alias(c) for c in [*SUMS, "readings"]])


def lowered(sums: DataFrame) -> DataFrame:
    """The same sums with the opposite sign."""
    return sums.select("station_id", "bucket_ts", *[(-F.col(c)).alias(c) for c in [*SUMS, "readings"]])


def bucket_means(sums: DataFrame, *keep: str) -> DataFrame:
    """Each bucket's means, with the columns ``keep`` after them."""
    return sums.select("station_id", "bucket_ts", *[(F.col(f"{m}_sum") / F.nullif(F.col(f"{m}_n"), F.lit(0))).cast("double").alias(m) for m in MEASURES], *keep)


def days_in(rows: DataFrame, *days: Column) -> list[str]:
    """The distinct days in ``rows``: as many as the time span has, not the rows."""
    return sorted(r[0] for r in rows.select(F.explode(F.array(*days)).alias("day")).distinct().collect())


def merge_sums(tables: TableSet, changes: DataFrame) -> list[str]:
    """Apply ``changes``, bucket sums with either sign, to the stored sums.
    Returns the days touched, which are the only ones read and written."""
    days = days_in(changes, day_of())
    merged = added_up(tables.read("bucket_sums", SUMS_SCHEMA, days), changes).where("readings > 0")
    tables.stage(merged, "bucket_sums", day_of(), days, order=marts.SERIES_ORDER)
    return days


def _note_known(tables: TableSet, days: list[str]) -> None:
    known = F.when(F.least(*[F.col(f"{m}_n") for m in MEASURES]) > 0, F.col("bucket_ts"))
    found = tables.read("bucket_sums", SUMS_SCHEMA, days).groupBy("station_id", F.to_date("bucket_ts").alias("day")).agg(
        F.min(known).alias("first_known"), F.max(known).alias("last_known")
    )
    tables.stage(found, "known_days", F.col("day").cast("string"), days)


def reach(known: DataFrame, touched: DataFrame) -> DataFrame:
    """How far changes in the ``touched`` stations' days reach: station_id, since
    and until, in stretches that don't overlap.

    ``known`` has a row per station and day with readings.  A stretch ends at the
    nearest known bucket on another day, or with the station's readings.
    """
    marked = known.join(touched.withColumn("changed", F.lit(True)), ["station_id", "day"], "full")
    days = Window.partitionBy("station_id").orderBy("day")
    earlier = F.last("last_known", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1))
    later = F.expr("lead(first_known) IGNORE NULLS").over(days)
    everything = Window.partitionBy("station_id")
    ends = marked.select(
        "station_id", "changed",
        F.coalesce(earlier, F.min("day").over(everything).cast("timestamp")).alias("since"),
        F.coalesce(later, F.date_add(F.max("day").over(everything), 1).cast("timestamp")).alias("until"),
    ).where("changed")
    in_order = Window.partitionBy("station_id").orderBy("since", "until")
    apart = F.col("since") > F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.sum(F.when(apart, 1).otherwise(0)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return ends.withColumn("stretch", stretch).groupBy("station_id", "stretch").agg(F.min("since").alias("since"), F.max("until").alias("until"))


def _within(rows: DataFrame, stretches: DataFrame) -> DataFrame:
    return rows.join(stretches, "station_id").where(F.col("bucket_ts").between(F.col("since"), F.col("until")))


def revise_series(tables: TableSet, changes: DataFrame, store) -> list[str]:
    """Bring sums, series and slot sums in line with ``changes``, bucket sums to add.

    ``store`` keeps a DataFrame for the steps that follow and returns it.  Nothing
    takes effect before ``tables`` commits.  Returns the days of the series that
    got other rows; without any, no table is written but the sums.
    """
    days = merge_sums(tables, changes)
    _note_known(tables, days)
    touched = changes.select("station_id", F.to_date("bucket_ts").alias("day")).distinct()
    stretches = store(reach(tables.read("known_days", KNOWN_SCHEMA), touched))
    span = F.explode(F.sequence(F.to_date("since"), F.to_date("until")))
    days = days_in(stretches.select(span.alias("day")), F.col("day").cast("string"))
    means = _within(bucket_means(tables.read("bucket_sums", SUMS_SCHEMA, days)), stretches)
    new = fill_gaps(means, keys=["station_id", "stretch"])
    old = _within(tables.read("filled_series", FILLED_SCHEMA, days), stretches)
    values = lambda rows, name: rows.select("station_id", "bucket_ts", F.struct(*MEASURES).alias(name))
    both = values(old, "before").join(values(new, "after"), ["station_id", "bucket_ts"], "full")
    changed = store(both.where(~F.col("before").eqNullSafe(F.col("after"))))
    days = days_in(changed, day_of())
    if days:
        kept = tables.read("filled_series", FILLED_SCHEMA, days).join(changed, ["station_id", "bucket_ts"], "left_anti")
        renewed = changed.where("after IS NOT NULL").select("station_id", "bucket_ts", "after.*")
        tables.stage(kept.unionByName(renewed), "filled_series", day_of(), days, order=marts.SERIES_ORDER)
        _correct_slots(tables, changed)
    return days


def _correct_slots(tables: TableSet, changed: DataFrame) -> None:
    """Take old values out of the typical day's sums and put new ones in."""
    second = F.pmod(F.unix_seconds("bucket_ts"), F.lit(86_400)).alias("second")

    def values(side: str, sign: int) -> DataFrame:
        fields = [
            x for m in MEASURES for x in (
                (F.coalesce(F.col(f"{side}.{m}").cast(VALUE), F.lit(0).cast(VALUE)) * sign).cast("decimal(38,12)").alias(f"{m}_sum"),
                F.when(F.col(f"{side}.{m}").isNotNull(), sign).otherwise(0).cast("long").alias(f"{m}_n"),
            )
        ]
        return changed.where(f"{side} IS NOT NULL").select("station_id", second, F.lit(sign).cast("long").alias("readings"), *fields)

    change = values("after", 1).unionByName(values("before", -1))
    hour = F.floor(F.col("second") / 3600).cast("string")
    hours = [r[0] for r in change.select(hour).distinct().collect()]  # 24 at most
    sums = tables.read("slot_sums", SLOTS_SCHEMA, hours).unionByName(change).groupBy("station_id", "second").agg(
        *[F.sum(c).cast(t).alias(c) for c, t in [("readings", "long")] + [(f"{m}_{x}", t) for m in MEASURES for x, t in (("sum", "decimal(38,12)"), ("n", "long"))]]
    )
    tables.stage(sums.where("readings > 0"), "slot_sums", hour, hours)


def profile_from_sums(sums: DataFrame, stations: DataFrame, as_of: str | None) -> DataFrame:
    """The typical day of ``marts.daily_profile`` from its stored sums."""
    means = sums.select(
        "station_id",
        time_of_day(F.timestamp_seconds("second")).alias("time_of_day"),
        *[(F.col(f"{m}_sum").cast("double") / F.nullif(F.col(f"{m}_n"), F.lit(0))).alias(f"{m}_avg") for m in MEASURES],
    )
    return marts.profile_of_stations(means, stations, as_of)
