"""Forecasts for a whole day ahead, replayed from past days.

A replay of a day sees only what was observed before it began.  The forecast is
the station's usual value at that time of day, plus a share of how far its latest
observation was from the usual, fading with time.  The share and the speed at
which it fades are the ones that would have done best on the replayed days before.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow import STEP_SECONDS

DAY = 86_400
#: Shares and fading times in hours to choose from; without a share, the forecast is the typical day.
CHOICES = [(0.0, 1.0), *product((0.5, 0.75, 1.0), (3.0, 6.0, 12.0))]


def _second() -> Column:
    return F.pmod(F.unix_seconds("bucket_ts"), F.lit(DAY))


def replay_days(observed: DataFrame, days: list[str], value: str = "bikes") -> DataFrame:
    """What was known when each of ``days`` began, for each of its buckets.

    One row per day, station observed before it and bucket: bucket_ts; usual, the
    mean at that time of day, or of all times where that one has none; off, how far
    the latest observation was from usual; hours, the time since then; and actual,
    what was observed later, if anything.

    Observations are first added up by station, time of day and the first replay
    that sees them, so each further day costs a row per time of day, not the history.
    """
    starts = F.array(*[F.to_timestamp(F.lit(d)) for d in sorted(days)])
    seen_from = F.array_min(F.filter(starts, lambda d: d > F.col("bucket_ts")))
    latest = F.max(F.struct("bucket_ts", value)).alias("latest")
    sums = (
        observed.where(F.col(value).isNotNull()).withColumn("since", seen_from).where("since IS NOT NULL")
        .groupBy("station_id", _second().alias("second"), "since").agg(F.sum(value).alias("total"), F.count(F.lit(1)).alias("n"), latest)
        .withColumn("day", F.explode(F.filter(starts, lambda d: d >= F.col("since"))))
        .groupBy("station_id", "day", "second").agg(F.sum("total").alias("total"), F.sum("n").alias("n"), F.max("latest").alias("latest"))
    )
    slots = sums.withColumn("usual", F.col("total") / F.col("n"))
    stations = slots.groupBy("station_id", "day").agg(
        (F.sum("total") / F.sum("n")).alias("mean"), F.max(F.struct("latest", "usual")).alias("last")
    )
    grid = stations.withColumn("second", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DAY - STEP_SECONDS).cast("long"), F.lit(STEP_SECONDS).cast("long"))))
    at = F.timestamp_seconds(F.unix_seconds("day") + F.col("second"))
    known = grid.join(slots.select("station_id", "day", "second", "usual"), ["station_id", "day", "second"], "left").select(
        "day", "station_id", at.alias("bucket_ts"),
        F.coalesce("usual", "mean").alias("usual"),
        (F.col(f"last.latest.{value}") - F.col("last.usual")).alias("off"),
        ((F.unix_seconds(at) - F.unix_seconds("last.latest.bucket_ts")) / 3600).alias("hours"),
    )
    return known.join(observed.select("station_id", "bucket_ts", F.col(value).alias("actual")), ["station_id", "bucket_ts"], "left")


def predicted(share: Column, fading: Column) -> Column:
    """The forecast for a replayed bucket, never below zero."""
    return F.greatest(F.lit(0.0), F.col("usual") + share * F.exp(-F.col("hours") / fading) * F.col("off"))


def choose(replays: DataFrame, days: list[str]) -> dict[str, tuple[float, float]]:
    """For each of ``days``, the choice with the least error on the replays before it."""
    errors = [F.sum(F.abs(F.col("actual") - predicted(F.lit(s), F.lit(f)))).alias(f"e{k}") for k, (s, f) in enumerate(CHOICES)]
    by_day = replays.where("actual IS NOT NULL").groupBy(F.date_format("day", "yyyy-MM-dd").alias("day")).agg(*errors).collect()  # a row per day
    best = {}
    for day in days:
        totals = [sum(r[f"e{k}"] for r in by_day if r.day < day) for k in range(len(CHOICES))]
        best[day] = CHOICES[totals.index(min(totals))]
    return best


def forecast_days(replays: DataFrame, choices: dict[str, tuple[float, float]]) -> DataFrame:
    """``replays`` of the days in ``choices`` with ``predicted_bikes``."""
    table = F.create_map(*[F.lit(x) for day, (s, f) in choices.items() for x in (day, f"{s} {f}")])
    chosen = F.split(F.element_at(table, F.date_format("day", "yyyy-MM-dd")), " ").cast("array<double>")
    rows = replays.where(F.date_format("day", "yyyy-MM-dd").isin(list(choices)))
    return rows.withColumn("predicted_bikes", predicted(F.get(chosen, F.lit(0)), F.get(chosen, F.lit(1))))


def errors_by_day(forecasts: DataFrame) -> DataFrame:
    """Each day's mean absolute error beside that of the typical day."""
    return forecasts.where("actual IS NOT NULL").groupBy(F.to_date("day").alias("day")).agg(
        F.avg(F.abs(F.col("actual") - F.col("predicted_bikes"))).alias("error"),
        F.avg(F.abs(F.col("actual") - F.col("usual"))).alias("typical_day_error"),
    )
