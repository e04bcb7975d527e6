"""Top k rows per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    spread_by: str | None = None,
    spread: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order),
    numbered 1..k in ``rank_col``.

    With ``spread_by`` the ranking runs in two rounds: first within
    ``spread`` hash slices of each group, keeping k rows per slice, then over
    the at most ``k * spread`` survivors.  A group of any size is then never
    sorted whole in one task.
    """
    rows = df
    if spread_by is not None:
        slice_col = F.pmod(F.xxhash64(spread_by), F.lit(spread))
        rows = (
            rows.withColumn("_slice", slice_col)
            .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order)))
            .where(F.col("_r") <= k)
            .drop("_slice", "_r")
        )
    w = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(w).cast("bigint")).where(
        F.col(rank_col) <= k
    )
