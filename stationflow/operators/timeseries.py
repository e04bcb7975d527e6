"""Regular time series from irregular readings.

The operators take the key columns, the bucket column, the measures and
the step as parameters, so they serve any keyed snapshot feed, not only
stations.

Gap filling never builds the dense grid first.  It windows over the
*observed* buckets only (one ascending sort per key), where each row learns
its next bucket and, per measure, the last known value up to it and the
next known value after it.  Each row is then expanded to the buckets up to
the next observed one.  The plan has one shuffle after the bucket means,
one sort, one window and no join, and a row's expansion is only as long as
its own gap.  Frames that end at unbounded following, which Spark would
evaluate once per row, are avoided: the forward lookup is
``lead(...) IGNORE NULLS``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow import MEASURES, STEP_SECONDS

# Gaps are expanded in two levels, chunks of this many buckets and then the
# buckets of each chunk, so no single generated array holds a whole
# multi-year gap.
EXPAND_CHUNK = 1024


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def bucket_average(
    staged: DataFrame,
    keys: str | Sequence[str] = "station_id",
    ts: str = "bucket_ts",
    measures: Sequence[str] = MEASURES,
    count_col: str | None = "readings",
) -> DataFrame:
    """Mean of each measure per key and bucket, nulls skipped.

    Rows with a null key or bucket are left out.  Repeated readings all
    count.  The aggregation is partial on the map side, so a key that holds
    a large share of the readings collapses to one row per bucket before
    the shuffle.
    """
    ks = _keys(keys)
    valid = staged
    for k in [*ks, ts]:
        valid = valid.where(F.col(k).isNotNull())
    aggs = [F.avg(m).cast("double").alias(m) for m in measures]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return valid.groupBy(*ks, ts).agg(*aggs)


def time_bounds(
    buckets: DataFrame,
    keys: str | Sequence[str] = "station_id",
    ts: str = "bucket_ts",
    step: int = STEP_SECONDS,
) -> DataFrame:
    """First and last bucket per key and the length of the regular series."""
    ks = _keys(keys)
    return (
        buckets.groupBy(*ks)
        .agg(F.min(ts).alias("first_bucket"), F.max(ts).alias("last_bucket"))
        .withColumn(
            "buckets",
            (
                (F.unix_seconds("last_bucket") - F.unix_seconds("first_bucket")) / F.lit(step)
            ).cast("bigint")
            + 1,
        )
    )


def observed_segments(
    buckets: DataFrame,
    keys: str | Sequence[str] = "station_id",
    ts: str = "bucket_ts",
    measures: Sequence[str] = MEASURES,
    with_times: bool = False,
) -> DataFrame:
    """One row per observed bucket with what gap filling needs.

    Columns: the keys, ``ts``, ``_prev_ts`` and ``_next_ts`` (neighbouring
    observed buckets), and per measure ``m_actual`` (the bucket's value),
    ``m_before`` (last non-null value at or before the bucket) and
    ``m_after`` (first non-null value strictly after it).  With
    ``with_times`` also ``m_before_ts`` and ``m_after_ts``, the buckets those
    values come from.  Every expression shares one window specification, so
    Spark sorts each key once.
    """
    ks = _keys(keys)
    w = Window.partitionBy(*ks).orderBy(ts)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols: list[Column] = [
        *[F.col(k) for k in ks],
        F.col(ts),
        F.lag(ts).over(w).alias("_prev_ts"),
        F.lead(ts).over(w).alias("_next_ts"),
    ]
    for m in measures:
        known_ts = F.when(F.col(m).isNotNull(), F.col(ts))
        cols += [
            F.col(m).alias(f"{m}_actual"),
            F.last(m, ignorenulls=True).over(running).alias(f"{m}_before"),
            F.expr(f"lead(`{m}`) IGNORE NULLS").over(w).alias(f"{m}_after"),
        ]
        if with_times:
            cols += [
                F.last(known_ts, ignorenulls=True).over(running).alias(f"{m}_before_ts"),
                F.expr(f"lead(CASE WHEN `{m}` IS NOT NULL THEN `{ts}` END) IGNORE NULLS")
                .over(w)
                .alias(f"{m}_after_ts"),
            ]
    return buckets.select(*cols)


def expand_segments(
    segments: DataFrame, ts: str = "bucket_ts", step: int = STEP_SECONDS
) -> DataFrame:
    """Expand each observed bucket to itself and the missing buckets after it.

    Adds ``_offset`` (0 for the observed bucket itself) and replaces ``ts``
    with the generated bucket.  The last observed bucket of a key yields
    only itself.
    """
    start = F.unix_seconds(F.col(ts))
    n = F.coalesce(
        ((F.unix_seconds("_next_ts") - start) / F.lit(step)).cast("bigint"), F.lit(1).cast("bigint")
    )
    chunk = F.lit(EXPAND_CHUNK).cast("bigint")
    with_n = segments.withColumn("_n", n)
    chunks = with_n.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / chunk)))
    )
    lo = F.col("_chunk") * chunk
    hi = F.least(F.col("_n") - 1, lo + chunk - 1)
    offsets = chunks.withColumn("_offset", F.explode(F.sequence(lo, hi)))
    return offsets.withColumn(
        ts, F.timestamp_seconds(start + F.col("_offset") * F.lit(step))
    ).drop("_n", "_chunk")


def time_spine(
    buckets: DataFrame,
    keys: str | Sequence[str] = "station_id",
    ts: str = "bucket_ts",
    step: int = STEP_SECONDS,
) -> DataFrame:
    """Every bucket from each key's first to its last observed one, both
    included, however long the gaps."""
    ks = _keys(keys)
    w = Window.partitionBy(*ks).orderBy(ts)
    seg = buckets.select(*ks, ts, F.lead(ts).over(w).alias("_next_ts"))
    return expand_segments(seg, ts, step).select(*ks, ts)


def status_grid(
    buckets: DataFrame,
    keys: str | Sequence[str] = "station_id",
    ts: str = "bucket_ts",
    measures: Sequence[str] = MEASURES,
    step: int = STEP_SECONDS,
) -> DataFrame:
    """The dense grid with, per measure, the observed mean (``m_actual``),
    the last known value at or before the bucket (``m_before``) and the next
    known value strictly after it (``m_after``), plus the neighbouring grid
    buckets ``time_before`` and ``time_after`` (null at the ends)."""
    ks = _keys(keys)
    grid = expand_segments(observed_segments(buckets, ks, ts, measures), ts, step)
    own = F.col("_offset") == 0
    cols: list[Column] = [*[F.col(k) for k in ks], F.col(ts)]
    for m in measures:
        cols += [
            F.when(own, F.col(f"{m}_actual")).alias(f"{m}_actual"),
            F.col(f"{m}_before"),
            F.col(f"{m}_after"),
        ]
    shift = F.make_dt_interval(secs=F.lit(step))
    cols += [
        F.when(own & F.col("_prev_ts").isNull(), F.lit(None)).otherwise(F.col(ts) - shift)
        .cast("timestamp")
        .alias("time_before"),
        F.when(F.col("_next_ts").isNull(), F.lit(None)).otherwise(F.col(ts) + shift)
        .cast("timestamp")
        .alias("time_after"),
    ]
    return grid.select(*cols)


def fill_gaps(
    buckets: DataFrame,
    keys: str | Sequence[str] = "station_id",
    ts: str = "bucket_ts",
    measures: Sequence[str] = MEASURES,
    step: int = STEP_SECONDS,
    method: str = "midpoint",
) -> DataFrame:
    """Regular series with each missing value filled from its neighbours.

    ``method="midpoint"`` (the series mart's rule): an unobserved value is
    the mean of the nearest earlier and nearest later known values, flat
    across the whole gap, so ``0, _, _, _, 8`` becomes ``0, 4, 4, 4, 8``.
    ``method="linear"``: a time-weighted straight line between them,
    ``0, 2, 4, 6, 8``.  Without a known value on both sides the result is
    null; each measure finds its own neighbours.
    """
    if method not in ("midpoint", "linear"):
        raise ValueError(f"unknown fill method {method!r}")
    ks = _keys(keys)
    linear = method == "linear"
    grid = expand_segments(
        observed_segments(buckets, ks, ts, measures, with_times=linear), ts, step
    )
    own = F.col("_offset") == 0
    cols: list[Column] = [*[F.col(k) for k in ks], F.col(ts)]
    for m in measures:
        before, after = F.col(f"{m}_before"), F.col(f"{m}_after")
        if linear:
            tb = F.unix_seconds(F.col(f"{m}_before_ts"))
            ta = F.unix_seconds(F.col(f"{m}_after_ts"))
            t = F.unix_seconds(F.col(ts))
            filled = before + (t - tb) * (after - before) / F.nullif(ta - tb, F.lit(0))
        else:
            filled = (before + after) / F.lit(2.0)
        value = F.when(own & F.col(f"{m}_actual").isNotNull(), F.col(f"{m}_actual")).otherwise(filled)
        cols.append(value.cast("double").alias(m))
    return grid.select(*cols)


def forward_fill(
    buckets: DataFrame,
    keys: str | Sequence[str] = "station_id",
    ts: str = "bucket_ts",
    measures: Sequence[str] = MEASURES,
    step: int = STEP_SECONDS,
) -> DataFrame:
    """Regular series carrying each key's last known value forward."""
    ks = _keys(keys)
    grid = expand_segments(observed_segments(buckets, ks, ts, measures), ts, step)
    return grid.select(*ks, ts, *[F.col(f"{m}_before").alias(m) for m in measures])


def next_known(
    buckets: DataFrame,
    keys: str | Sequence[str] = "station_id",
    ts: str = "bucket_ts",
    measures: Sequence[str] = MEASURES,
    step: int = STEP_SECONDS,
) -> DataFrame:
    """Regular series giving, per bucket, the next known value strictly after it."""
    ks = _keys(keys)
    grid = expand_segments(observed_segments(buckets, ks, ts, measures), ts, step)
    return grid.select(*ks, ts, *[F.col(f"{m}_after").alias(m) for m in measures])


def align_to_spine(
    spine: DataFrame,
    buckets: DataFrame,
    keys: str | Sequence[str] = "station_id",
    ts: str = "bucket_ts",
) -> DataFrame:
    """Left join of a grid to observed buckets; missing buckets get nulls."""
    return spine.join(buckets, [*_keys(keys), ts], "left")


def series_gaps(
    buckets: DataFrame,
    keys: str | Sequence[str] = "station_id",
    ts: str = "bucket_ts",
    step: int = STEP_SECONDS,
) -> DataFrame:
    """Each run of missing buckets between two observed buckets of a key.

    Computed from the observed buckets alone, with no grid: a gap follows
    every observed bucket whose successor is more than one step away.
    """
    ks = _keys(keys)
    w = Window.partitionBy(*ks).orderBy(ts)
    nxt = buckets.select(*ks, ts, F.lead(ts).over(w).alias("_next_ts"))
    span = F.unix_seconds("_next_ts") - F.unix_seconds(ts)
    shift = F.make_dt_interval(secs=F.lit(step))
    return nxt.where(span > step).select(
        *ks,
        (F.col(ts) + shift).cast("timestamp").alias("gap_start"),
        (F.col("_next_ts") - shift).cast("timestamp").alias("gap_end"),
        (span / F.lit(step) - 1).cast("bigint").alias("missing_buckets"),
    )


def trim_to_bounds(
    staged: DataFrame,
    bounds: DataFrame | None = None,
    keys: str | Sequence[str] = "station_id",
    ts: str = "bucket_ts",
    last: str = "last_bucket",
) -> DataFrame:
    """Rows at or before their key's last bucket; a null key or bucket has none.

    ``bounds`` gives each key's ``last`` bucket.  Without it the rows' own last
    buckets count, which every row with a key and a bucket meets, so nothing
    is aggregated or joined.
    """
    ks = _keys(keys)
    if bounds is None:
        return staged.dropna(subset=[*ks, ts])
    cond = [staged[k] == bounds[k] for k in ks] + [staged[ts] <= bounds[last]]
    return staged.join(bounds, cond, "left_semi")
