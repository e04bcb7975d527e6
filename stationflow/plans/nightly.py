"""How far a series published each night was changed by what was loaded later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow import MEASURES
from stationflow.operators.timeseries import fill_gaps
from stationflow.plans import revisions

#: Smaller differences are rounding.
LEAST_CHANGE = 0.000001


def published_series(staged: DataFrame, runs: int, first_run: Column, parts: int | None = None) -> DataFrame:
    """The filled series as each of the runs 0 to ``runs`` - 1 publishes it.

    ``first_run`` is the number of the first run that sees a reading.  Readings are
    added up per bucket and first run before they are repeated for the later runs.
    These sums are dealt out by station, to ``parts`` tasks; all that follows from them
    stays where it is, as every step's keys hold the station.
    """
    seen = staged.withColumn("run", first_run).where("station_id IS NOT NULL AND bucket_ts IS NOT NULL")
    amounts = {f"{m}_{what}": f(m) for m in MEASURES for what, f in (("sum", F.sum), ("n", F.count))}
    keys = ["station_id", "bucket_ts"]
    sums = seen.groupBy("run", *keys).agg(*[s.alias(n) for n, s in amounts.items()])
    sums = sums.repartition(parts, "station_id") if parts else sums.repartition("station_id")
    later = sums.withColumn("run", F.explode(F.sequence("run", F.lit(runs - 1))))
    held = later.groupBy("run", *keys).agg(*[F.sum(c).alias(c) for c in revisions.SUMS])
    return fill_gaps(revisions.bucket_means(held, "run"), keys=["run", "station_id"])


def revisions_by_night(staged: DataFrame, nights: list[dt.datetime], parts: int | None = None) -> DataFrame:
    """One row per night, ``run_at``: how many rows its run published, how many of them
    the final series changes and how many it adds before that night, and the mean
    change in bikes.

    ``staged`` holds ``loaded_at``.  A night's run sees what was loaded before it; the
    final series sees everything and is computed along with the others, as one more run.  ``parts`` is the number of tasks
    that the stations are dealt out to; by default Spark chooses it.
    """
    nights, final = sorted(nights), len(nights)
    times = F.array(*[F.lit(n).cast("timestamp") for n in nights])
    first_run = F.size(F.filter(times, lambda night: night <= F.col("loaded_at")))
    series = published_series(staged, final + 1, first_run, parts)

    # A bucket has at most one row per run, so its runs fit in a list.  All of them
    # lie within the final series, which has every reading.
    found = series.groupBy("station_id", "bucket_ts").agg(F.collect_list(F.struct("run", *MEASURES)).alias("found"))
    of_run = lambda run: F.get(F.filter("found", lambda x: x.run == run), F.lit(0))
    each = found.select("bucket_ts", "found", of_run(F.lit(final)).alias("final"), F.posexplode(times).alias("run", "run_at"))
    each = each.withColumn("then", of_run(F.col("run")))
    published = F.col("then").isNotNull()
    differs = F.lit(False)
    for m in MEASURES:
        then, now = F.col(f"then.{m}"), F.col(f"final.{m}")
        differs = differs | (then.isNull() != now.isNull()) | F.coalesce(F.abs(then - now) > LEAST_CHANGE, F.lit(False))
    bikes = lambda row: F.col(f"{row}.mechanical") + F.col(f"{row}.ebike")
    counts = each.groupBy("run_at").agg(
        F.count_if(published).alias("published_buckets"),
        F.count_if(published & differs).alias("revised_buckets"),
        F.count_if(~published & (F.col("bucket_ts") < F.col("run_at"))).alias("missing_buckets"),
        F.avg(F.when(published, F.abs(bikes("final") - bikes("then")))).alias("mean_abs_revision"),
    )
    every = staged.sparkSession.range(1).select(F.explode(times).alias("run_at"))
    return every.join(counts, "run_at", "left").fillna(0, ["published_buckets", "revised_buckets", "missing_buckets"])
