"""Elevation of stations from user-supplied samples, by coordinate cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grid_cell(coord: Column | str, places: int) -> Column:
    """The coordinate as its shortest round-trip decimal rounded to
    ``places`` decimals, halves away from zero (exact decimal arithmetic)."""
    c = F.col(coord) if isinstance(coord, str) else coord
    return F.round(c.cast("string").cast("decimal(38,18)"), places)


def cell_elevation(points: DataFrame, places: int = 2) -> DataFrame:
    """Mean non-null elevation per cell; every sample counts, repeated
    positions included.  Partially aggregated before its shuffle."""
    return points.groupBy(
        grid_cell("lat", places).alias("_cell_lat"), grid_cell("lon", places).alias("_cell_lon")
    ).agg(F.avg("elevation_m").alias("elevation_m"))


def enrich_with_elevation(stations: DataFrame, points: DataFrame, places: int = 2) -> DataFrame:
    """Every station row with the elevation of its coordinate cell: an
    equi-join on rounded coordinates, null without samples or coordinates."""
    cells = cell_elevation(points, places)
    keyed = stations.withColumns(
        {"_cell_lat": grid_cell("lat", places), "_cell_lon": grid_cell("lon", places)}
    )
    return keyed.join(cells, ["_cell_lat", "_cell_lon"], "left").drop("_cell_lat", "_cell_lon")
