"""Deduplicate to one row per key deterministically, regardless of input order or partitioning.

These use aggregations rather than windows to benefit from map-side partial aggregation: even a
heavily skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of `columns` per key, preferring non-null values."""
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*columns)).alias("winner"))
    return max_rows.select(*keys, "winner.*")


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the lexicographic minimum of `columns` per key, preferring non-null values."""
    nulls_last_cols = [
        sort_col
        for name in columns
        for sort_col in (F.col(name).isNull().alias(f"{name}_is_null"), F.col(name))
    ]
    min_rows = df.groupBy(*keys).agg(F.min(F.struct(*nulls_last_cols)).alias("winner"))
    return min_rows.select(*keys, *(f"winner.{name}" for name in columns))
