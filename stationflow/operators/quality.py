"""Constraint checks.

Spark's built-in Parquet tables accept nulls in NOT NULL columns and do
not enforce keys, so the declared constraints are checked by queries that
return the violations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Null count of each column, zero included: ``column_name, null_count``.

    One aggregation pass computes every count; the single result row is
    unpivoted into one row per column.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], list(cols), "column_name", "null_count")


def check_primary_key(df: DataFrame, keys: Sequence[str], count_col: str = "copies") -> DataFrame:
    """Key values held by more than one row (rows with a null key part are
    not keys and are skipped)."""
    valid = df
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    return valid.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def check_foreign_key(
    df: DataFrame, parent: DataFrame, key: str, count_col: str = "readings"
) -> DataFrame:
    """Non-null keys of ``df`` missing from ``parent``, with their row counts.

    Rows are counted per key before the anti join, so the join sees one row
    per key however skewed the child table is.
    """
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return per_key.join(parent.select(key).distinct(), key, "left_anti")


def check_max_length(df: DataFrame, col: str, limit: int) -> DataFrame:
    """Rows whose text in ``col`` has more than ``limit`` characters (code
    points, white space included), with that length as ``name_length``."""
    return df.withColumn("name_length", F.char_length(col).cast("bigint")).where(
        F.col("name_length") > limit
    )


def distinct_versions(cols: Sequence[str]) -> F.Column:
    """Number of distinct combinations of ``cols`` in a group, nulls equal to
    each other (a struct is never null, so rows with null fields count)."""
    return F.count_distinct(F.struct(*cols))
