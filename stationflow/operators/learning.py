"""Learning on station series: k-means of typical days, a one-hour bike
forecast and the probability of running empty.

Training and scoring are Spark jobs over the whole series.  Only model
parameters (at most k x 144 centroid values, or a handful of weights)
ever reach the driver.
"""

from __future__ import annotations

import itertools
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 144


# ---------------------------------------------------------------------------
# k-means of 144-slot profiles.


def slot_profiles(series: DataFrame, value: Column) -> DataFrame:
    """Per station, the vector of its mean ``value`` for each of the 144
    10-minute times of day; stations missing any slot are left out."""
    slot = (F.hour("bucket_ts") * 6 + F.floor(F.minute("bucket_ts") / 10)).cast("int")
    means = (
        series.select("station_id", slot.alias("slot"), value.alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("station_id", "slot")
        .agg(F.avg("v").alias("v"))
    )
    per_station = means.groupBy("station_id").agg(
        F.array_sort(F.collect_list(F.struct("slot", "v"))).alias("_s")
    )
    return per_station.where(F.size("_s") == SLOTS).select(
        "station_id", F.transform("_s", lambda s: s["v"]).alias("features")
    )


def _squared_distance(features: Column, centre: list[float]) -> Column:
    c = F.array(*[F.lit(float(x)) for x in centre])
    diffs = F.zip_with(features, c, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d)


def assign(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Nearest centre per profile (lowest index on ties) and the distance."""
    dists = F.array(
        *[
            F.struct(_squared_distance(F.col("features"), c).alias("d"), F.lit(i).alias("i"))
            for i, c in enumerate(centres)
        ]
    )
    best = F.array_min(dists)
    return profiles.withColumns(
        {"cluster": best["i"].cast("bigint"), "distance": F.sqrt(best["d"])}
    )


def _centroids(assigned: DataFrame) -> dict[int, list[float]]:
    exploded = assigned.select("cluster", F.posexplode("features").alias("pos", "v"))
    means = exploded.groupBy("cluster", "pos").agg(F.avg("v").alias("v"))
    rows = means.groupBy("cluster").agg(
        F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("c")
    ).collect()
    return {r["cluster"]: [e["v"] for e in r["c"]] for r in rows}


def kmeans_fixed_point(profiles: DataFrame, k: int, seed: int = 7) -> DataFrame:
    """Cluster profile vectors into ``k`` groups (or as many as there are
    stations) and return ``station_id, cluster, distance`` at a fixed point of
    Lloyd's iteration: every centroid is its members' mean and no profile is
    strictly nearer another centroid.

    MLlib's k-means|| gives the starting centroids; Lloyd rounds then run
    to the exact fixed point, each round one distributed assignment and
    one aggregation, with the centroids as literals.  ``profiles`` should be
    checkpointed by the caller, so no round re-reads its lineage.  An empty
    cluster is re-seeded with the profile farthest from its centroid.
    """
    distinct = profiles.select("features").distinct()
    few = [list(r[0]) for r in distinct.limit(k + 1).collect()]
    if len(few) <= k:
        return _share_out(profiles, sorted(few), k)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0).fit(distinct.select(array_to_vector("features").alias("features")))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    least = math.inf
    while True:
        assigned = assign(profiles, centres)
        means, spread = _centroids(assigned), assigned.agg(F.sum(F.col("distance") ** 2)).first()[0]
        updated = [means[i] for i in sorted(means)]
        if len(updated) < k:
            far = assigned.groupBy("features").agg(F.max("distance").alias("distance")).orderBy(F.desc("distance"), "features")
            centres = updated + [list(r["features"]) for r in far.limit(k - len(updated)).collect()]
            continue
        # Each round brings profiles and centres nearer, until only the order
        # of floating-point sums differs.
        if _moved(centres, updated) <= CONVERGED or spread >= least:
            return assign(profiles, updated).select("station_id", "cluster", "distance")
        centres, least = updated, spread


def _share_out(profiles: DataFrame, distinct: list[list[float]], k: int) -> DataFrame:
    """Clusters of at most ``k`` distinct profiles, each its own centroid.
    Clusters left over take stations whose profile others have too."""
    if not distinct:
        return profiles.select("station_id", F.lit(0).cast("bigint").alias("cluster"), F.lit(0.0).alias("distance"))
    assigned = assign(profiles, distinct).select("station_id", "cluster", F.lit(0.0).alias("distance"))
    first = assigned.groupBy("cluster").agg(F.min("station_id").alias("station_id"))
    others = assigned.join(first, ["cluster", "station_id"], "left_anti").orderBy("station_id").limit(k - len(distinct))
    moved = {r["station_id"]: len(distinct) + i for i, r in enumerate(others.collect())}
    cluster = F.col("cluster")
    for station, number in moved.items():
        cluster = F.when(F.col("station_id") == station, F.lit(number).cast("bigint")).otherwise(cluster)
    return assigned.withColumn("cluster", cluster)


# Largest centre coordinate change, relative to the coordinate, below which
# Lloyd's iteration has stopped: only the order of floating-point sums differs.
CONVERGED = 1e-12


def _moved(old: list[list[float]], new: list[list[float]]) -> float:
    return max(
        abs(a - b) / max(1.0, abs(a)) for oc, nc in zip(old, new) for a, b in zip(oc, nc)
    )


# ---------------------------------------------------------------------------
# Forecast and empty probability.


def _tod(ts: str = "bucket_ts") -> Column:
    return F.date_format(ts, "HH:mm:ss")


def _ahead(buckets: DataFrame, value: str, seconds: int) -> DataFrame:
    """``buckets`` with ``target``, the value ``seconds`` later (null when
    that bucket is unobserved), by an equi-join on the shifted bucket."""
    later = buckets.select(
        "station_id",
        (F.col("bucket_ts") - F.make_dt_interval(secs=F.lit(seconds))).alias("bucket_ts"),
        F.col(value).alias("target"),
    )
    return buckets.join(later, ["station_id", "bucket_ts"], "left")


def slot_means(train: DataFrame, value: str, name: str) -> DataFrame:
    return train.groupBy("station_id", _tod().alias("tod")).agg(F.avg(value).alias(name))


def _with_slot(df: DataFrame, slots: DataFrame, name: str, shift_seconds: int, alias: str) -> DataFrame:
    tod = _tod() if shift_seconds == 0 else F.date_format(
        F.col("bucket_ts") + F.make_dt_interval(secs=F.lit(shift_seconds)), "HH:mm:ss"
    )
    keyed = df.withColumn("_tod", tod)
    joined = keyed.join(
        slots.withColumnRenamed("tod", "_tod").withColumnRenamed(name, alias),
        ["station_id", "_tod"],
        "left",
    )
    return joined.drop("_tod")


def fit_forecast(
    bikes: DataFrame, cutoff: str, horizon_seconds: int = 3600, grid: int = 11
) -> tuple[DataFrame, tuple[float, float]]:
    """Fit ``b + w1 * (slot(t+h) - slot(t)) + w2 * (slot(t+h) - b)`` on buckets
    before ``cutoff``, ``b`` the bikes at t and ``slot`` the station's
    training mean for a time of day.  Weights come from a grid on [0, 1]
    minimising training mean absolute error in one aggregation; (0, 0) is
    repeating the current value, so the fit never does worse on training.
    Returns the slot means and the weights."""
    before = F.col("bucket_ts") < F.to_timestamp(F.lit(cutoff))
    train = bikes.where(before)
    slots = slot_means(train, "bikes", "slot")
    pairs = _ahead(train, "bikes", horizon_seconds).where(F.col("target").isNotNull())
    feats = _with_slot(_with_slot(pairs, slots, "slot", 0, "slot_now"), slots, "slot", horizon_seconds, "slot_next")
    trend = F.coalesce(F.col("slot_next") - F.col("slot_now"), F.lit(0.0))
    pull = F.coalesce(F.col("slot_next") - F.col("bikes"), F.lit(0.0))
    steps = [i / (grid - 1) for i in range(grid)]
    combos = list(itertools.product(steps, steps))
    errors = feats.agg(
        *[
            F.avg(F.abs(F.col("target") - (F.col("bikes") + w1 * trend + w2 * pull))).alias(f"e{j}")
            for j, (w1, w2) in enumerate(combos)
        ]
    ).first()
    best = min(range(len(combos)), key=lambda j: (math.inf if errors[j] is None else errors[j], j))
    return slots, combos[best]


def forecast(
    bikes: DataFrame, slots: DataFrame, weights: tuple[float, float], start: str, end: str,
    horizon_seconds: int = 3600,
) -> DataFrame:
    """Predicted bikes ``horizon_seconds`` after every observed bucket in
    [start, end), from the bikes at that bucket and the slot means only."""
    rows = bikes.where(
        (F.col("bucket_ts") >= F.to_timestamp(F.lit(start)))
        & (F.col("bucket_ts") < F.to_timestamp(F.lit(end)))
        & F.col("bikes").isNotNull()
    )
    feats = _with_slot(_with_slot(rows, slots, "slot", 0, "slot_now"), slots, "slot", horizon_seconds, "slot_next")
    w1, w2 = weights
    trend = F.coalesce(F.col("slot_next") - F.col("slot_now"), F.lit(0.0))
    pull = F.coalesce(F.col("slot_next") - F.col("bikes"), F.lit(0.0))
    return feats.select(
        "station_id", "bucket_ts", (F.col("bikes") + w1 * trend + w2 * pull).cast("double").alias("predicted_bikes")
    )


def fit_empty_model(
    bikes: DataFrame, cutoff: str, horizon_seconds: int = 3600, grid: int = 11, cap: int = 10
):
    """Fit ``p = a * trans(b) + c * slot_empty(t+h) + (1 - a - c) * share`` on
    buckets before ``cutoff``: ``trans`` the training frequency of an empty
    bucket h later given the current bikes (capped at ``cap``),
    ``slot_empty`` the station's empty frequency at that time of day and
    ``share`` the station's empty share (the network's for a station without
    history).  Weights minimise training Brier score over a grid in one
    aggregation; ``a = c = 0`` is the baseline share itself."""
    before = F.col("bucket_ts") < F.to_timestamp(F.lit(cutoff))
    train = bikes.where(before).withColumn("empty", (F.col("bikes") == 0).cast("double"))
    share = train.groupBy("station_id").agg(F.avg("empty").alias("share"))
    network = train.agg(F.avg("empty")).first()[0] or 0.0
    slot_empty = slot_means(train, "empty", "slot_empty")
    pairs = _ahead(train, "empty", horizon_seconds).where(F.col("target").isNotNull())
    trans = pairs.groupBy(_level(cap).alias("level")).agg(F.avg("target").alias("trans"))
    feats = _empty_features(pairs, share, slot_empty, trans, network, horizon_seconds, cap)
    steps = [i / (grid - 1) for i in range(grid)]
    combos = [(a, c) for a in steps for c in steps if a + c <= 1.0 + 1e-9]
    errors = feats.agg(
        *[
            F.avg(F.pow(F.col("target") - _blend(a, c), 2)).alias(f"e{j}")
            for j, (a, c) in enumerate(combos)
        ]
    ).first()
    best = min(range(len(combos)), key=lambda j: (math.inf if errors[j] is None else errors[j], j))
    return (share, slot_empty, trans, network), combos[best]


def _blend(a: float, c: float) -> Column:
    return a * F.col("f_trans") + c * F.col("f_slot") + (1.0 - a - c) * F.col("f_share")


def _level(cap: int) -> Column:
    """Whole bikes at t, capped: at most ``cap + 1`` values (and null)."""
    return F.floor(F.least(F.col("bikes"), F.lit(float(cap)))).cast("bigint")


def _empty_features(rows, share, slot_empty, trans, network, horizon_seconds, cap):
    keyed = rows.withColumn("level", _level(cap))
    # The transition table has at most cap + 2 rows, so it is broadcast; a
    # shuffled join on so few keys would put every row of a level in one task.
    with_share = keyed.join(share, "station_id", "left").join(F.broadcast(trans), "level", "left")
    with_slot = _with_slot(with_share, slot_empty, "slot_empty", horizon_seconds, "slot_next")
    base = F.coalesce(F.col("share"), F.lit(float(network)))
    return with_slot.withColumns(
        {
            "f_share": base,
            "f_trans": F.coalesce(F.col("trans"), base),
            "f_slot": F.coalesce(F.col("slot_next"), base),
        }
    )


def predict_empty(bikes: DataFrame, model, weights, start: str, end: str, horizon_seconds: int = 3600, cap: int = 10) -> DataFrame:
    share, slot_empty, trans, network = model
    rows = bikes.where(
        (F.col("bucket_ts") >= F.to_timestamp(F.lit(start)))
        & (F.col("bucket_ts") < F.to_timestamp(F.lit(end)))
        & F.col("bikes").isNotNull()
    )
    feats = _empty_features(rows, share, slot_empty, trans, network, horizon_seconds, cap)
    a, c = weights
    p = F.least(F.greatest(_blend(a, c), F.lit(0.0)), F.lit(1.0))
    return feats.select("station_id", "bucket_ts", p.cast("double").alias("p_empty"))
