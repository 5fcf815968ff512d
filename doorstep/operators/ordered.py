"""Running totals, ranks and lag/lead values for ordered groups of any size.

A window function processes an entire group in one task. These operators split each group into
*slices* (contiguous row ranges) and process them in parallel. Only one or two rows per slice are
shuffled to a single task, to propagate totals and adjacent values across slice boundaries.

A slice column must be non-decreasing in the sort order, such as a time bucket for time-ordered
rows. Without one, slices are sampled ranges of the sort key, which stay balanced despite skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from doorstep.operators.combine import join_null_safe
from doorstep.sources.scratch import materialize

SortOrder = Sequence[Column | str]

RANGE_PARTITION_COLUMN = "_slice"


def cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _partition_by_range(
    df: DataFrame, group: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition rows. Materialize before reuse, as each evaluation resamples the ranges."""
    return df.repartitionByRange(*group, *order).withColumn(
        RANGE_PARTITION_COLUMN, F.spark_partition_id()
    )


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    metrics: Mapping[str, Column],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add a running total `<name>_so_far` and group total `<name>_in_all` per non-null metric.

    `order` must be unique within a group. An empty `group` orders the whole table.
    """
    if slice_by is None:
        sliced = materialize(_partition_by_range(df, group, order))
    else:
        sliced = df.withColumn(RANGE_PARTITION_COLUMN, slice_by)
    group_window = Window.partitionBy(*group)
    preceding_slices_window = preceding_window(
        group_window.orderBy(RANGE_PARTITION_COLUMN)
    )
    slice_window = cumulative_window(
        Window.partitionBy(*group, RANGE_PARTITION_COLUMN).orderBy(*order)
    )

    slice_sums = sliced.groupBy(*group, RANGE_PARTITION_COLUMN).agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    slice_offsets = slice_sums.select(
        *group,
        RANGE_PARTITION_COLUMN,
        *(
            F.sum(name).over(preceding_slices_window).alias(f"{name}_so_far")
            for name in metrics
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_in_all") for name in metrics),
    )
    running_totals = {
        f"{name}_so_far": F.zeroifnull(F.col(f"{name}_so_far"))
        + F.sum(metric).over(slice_window)
        for name, metric in metrics.items()
    }
    return (
        join_null_safe(sliced, slice_offsets, [*group, RANGE_PARTITION_COLUMN])
        .withColumns(running_totals)
        .drop(RANGE_PARTITION_COLUMN)
    )


def with_previous_row(
    df: DataFrame, group: Sequence[str], order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `columns` (null for a group's first row)."""
    row_struct = F.struct(*columns)
    slice_window = Window.partitionBy(*group, RANGE_PARTITION_COLUMN).orderBy(*order)
    lagged = _partition_by_range(df, group, order).withColumns(
        {
            "previous": F.lag(row_struct).over(slice_window),
            "_has_next": F.lead(F.lit(True), default=False).over(slice_window),
        }
    )
    # The first and last rows of all slices share a partition; interior rows stay in their slice.
    interior_slice = F.when(
        F.col("previous").isNotNull() & F.col("_has_next"),
        F.col(RANGE_PARTITION_COLUMN),
    )
    boundary_window = Window.partitionBy(*group, interior_slice).orderBy(*order)
    previous = F.coalesce("previous", F.lag(row_struct).over(boundary_window))
    return lagged.select(*df.columns, previous.alias("previous"))


def collapse_runs(
    df: DataFrame, group: Sequence[str], time_col: str, value_col: str, slice_by: Column
) -> DataFrame:
    """Keep the first row of each run of consecutive rows with the same `value_col`.

    Rows are ordered by `time_col`, then `value_col`; neither may be null. The result includes
    `run_no` (1-based per group) and `next_run`, a struct of the next run's time and value.
    """
    row_struct = F.struct(time_col, value_col)
    slice_partition = Window.partitionBy(*group, RANGE_PARTITION_COLUMN)
    slice_window = slice_partition.orderBy(time_col, value_col)
    run_starts = (
        df.select(*group, time_col, value_col, slice_by.alias(RANGE_PARTITION_COLUMN))
        .repartition(*group, RANGE_PARTITION_COLUMN)
        .withColumn(
            "_repeats", F.lag(value_col).over(slice_window).eqNullSafe(F.col(value_col))
        )
        .where(~F.col("_repeats"))
        .withColumns(
            {
                "_place": F.row_number().over(slice_window),
                "_next": F.lead(row_struct).over(slice_window),
            }
        )
    )

    # A slice's first run is a continuation if the previous slice ended with the same value.
    asc_window = Window.partitionBy(*group).orderBy(RANGE_PARTITION_COLUMN)
    desc_window = Window.partitionBy(*group).orderBy(F.desc(RANGE_PARTITION_COLUMN))
    slice_stats = (
        run_starts.groupBy(*group, RANGE_PARTITION_COLUMN)
        .agg(
            F.count("*").alias("_runs"),
            F.min(row_struct).alias("_first"),
            F.min("_next").alias("_second"),
            F.max(row_struct)[value_col].alias("_last_value"),
        )
        .withColumn(
            "_continued",
            F.lag("_last_value")
            .over(asc_window)
            .eqNullSafe(F.col("_first")[value_col])
            .cast("int"),
        )
    )
    first_new_run = F.when(F.col("_continued") == 1, F.col("_second")).otherwise(
        F.col("_first")
    )
    slice_boundaries = slice_stats.select(
        *group,
        RANGE_PARTITION_COLUMN,
        "_continued",
        F.sum(F.col("_runs") - F.col("_continued"))
        .over(preceding_window(asc_window))
        .alias("_earlier"),
        F.last(first_new_run, ignorenulls=True)
        .over(preceding_window(desc_window))
        .alias("_later"),
    )
    run_no = F.zeroifnull(F.col("_earlier")) + F.col("_place") - F.col("_continued")
    return (
        join_null_safe(run_starts, slice_boundaries, [*group, RANGE_PARTITION_COLUMN])
        .where(F.col("_place") > F.col("_continued"))
        .select(
            *group,
            time_col,
            value_col,
            run_no.alias("run_no"),
            F.coalesce("_next", "_later").alias("next_run"),
        )
    )
