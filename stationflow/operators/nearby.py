"""Places within a given distance of each other, without comparing them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def near_places(places: DataFrame, radius_m: float, key: str = "place") -> DataFrame:
    """Pairs of places at most ``radius_m`` apart: ``key`` and ``other``.

    Each place is paired with itself, and each pair comes in both orders.
    ``places`` has one row per ``key`` with ``lat`` and ``lon``.  Space is cut into
    cubes as wide as the radius, so a place's neighbours lie in its own cube or in one
    of the 26 around it.  This is a plain equality join at any latitude, and
    adaptive execution can split a crowded cube.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    cubes = places.select(key, "lat", "lon", *[F.floor(EARTH_RADIUS_M * a / radius_m).alias(n) for n, a in axes.items()])
    around = cubes
    for n in axes:
        around = around.withColumn(n, F.explode(F.array(*[F.col(n) + step for step in (-1, 0, 1)])))
    others = cubes.select(F.col(key).alias("other"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), *axes)
    close = distance_m(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")) <= radius_m
    return around.join(others, list(axes)).where(close).select(key, "other")
