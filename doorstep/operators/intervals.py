"""Merge time intervals and fill gaps in date series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.rows import flag
from doorstep.functions.times import time_slot
from doorstep.operators.ordered import preceding_window


def merge_intervals(
    intervals: DataFrame,
    group: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta = timedelta(0),
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each group's intervals that overlap or are at most `max_gap` apart, summing `sum_cols`.

    The first pass merges intervals that start in the same hour. This spreads a skewed group across
    many tasks and reduces each hour to disjoint intervals, whose count is bounded by the time
    range rather than the row count. The second pass merges those across hours.
    """

    def merge_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(start_col, end_col)
        merge_cutoff = F.max(end_col).over(preceding_window(window)) + F.lit(max_gap)
        return (
            df.withColumn("_opens", flag(F.col(start_col) > merge_cutoff))
            .withColumn("_stretch", F.sum("_opens").over(window))
            .groupBy(*keys, "_stretch")
            .agg(
                F.min(start_col).alias(start_col),
                F.max(end_col).alias(end_col),
                *(F.sum(name).alias(name) for name in sum_cols),
            )
            .select(*group, start_col, end_col, *sum_cols)
        )

    hourly = merge_by_keys(
        intervals.withColumn("_hour", time_slot(start_col, 60)), [*group, "_hour"]
    )
    return merge_by_keys(hourly, group)


def fill_missing_dates(
    df: DataFrame,
    group: Sequence[str],
    date_col: str,
    until: Column | None = None,
    step: int = 1,
) -> DataFrame:
    """Add each group's missing dates at `step`-day intervals, filling all other columns with 0.

    `df` must have one row per group and date, so group size is bounded by the date range. Each
    group is filled from its first date through `until`, which defaults to its last date.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*group).orderBy(date_col))
    fill_end = F.coalesce(
        F.date_sub(next_date, step), F.col(date_col) if until is None else until
    )
    dates = F.sequence(date_col, "_reaches", F.expr(f"INTERVAL {step} DAYS"))
    exploded = df.withColumn("_reaches", fill_end).withColumn("_day", F.explode(dates))
    metric_cols = [
        F.when(F.col("_day") == F.col(date_col), F.col(field.name))
        .otherwise(F.lit(0).cast(field.dataType))
        .alias(field.name)
        for field in df.schema
        if field.name not in (*group, date_col)
    ]
    return exploded.select(*group, F.col("_day").alias(date_col), *metric_cols)
