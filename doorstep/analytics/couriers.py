"""Driver workload and handover analytics based on the delivery history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.times import period_start, seconds_between, time_slot
from doorstep.operators.combine import join_skewed
from doorstep.operators.intervals import merge_intervals
from doorstep.operators.ordered import collapse_runs
from doorstep.sources.warehouse import Warehouse


def compute_daily_workload(history: DataFrame) -> DataFrame:
    """Aggregate order counts and busy time per driver and assignment date."""
    group_keys = ["driver_id", "work_date"]
    history = history.withColumn("work_date", period_start("day", "assigned_at"))
    order_counts = (
        history.groupBy(*group_keys, "order_id")
        .agg(F.bool_or("is_final_driver").alias("finished"))
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("orders_assigned"),
            F.count_if("finished").alias("orders_finished"),
        )
    )
    intervals = (
        history.where(F.col("removed_at") > F.col("assigned_at"))
        .groupBy(*group_keys, "assigned_at")
        .agg(F.max("removed_at").alias("removed_at"))
    )
    duration_seconds = seconds_between("assigned_at", "removed_at")
    busy_time = (
        merge_intervals(intervals, group_keys, "assigned_at", "removed_at")
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("stretch_count"),
            F.sum(duration_seconds).cast("double").alias("busy_seconds"),
            F.max(duration_seconds).cast("double").alias("longest_stretch_seconds"),
        )
    )
    return order_counts.join(busy_time, group_keys, "left").fillna(0)


def find_handovers(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per driver change on an order, collapsing consecutive same-driver rows."""
    history = history.select("order_id", "assigned_at", "driver_id").distinct()
    # Few orders have multiple drivers, so filter to those before sorting the history.
    reassigned_orders = (
        history.groupBy("order_id")
        .agg((F.min("driver_id") != F.max("driver_id")).alias("several_drivers"))
        .where("several_drivers")
    )
    assignments = join_skewed(history, reassigned_orders, "order_id", "left_semi")
    hour_bucket = time_slot("assigned_at", 60)
    driver_runs = collapse_runs(
        assignments, ["order_id"], "assigned_at", "driver_id", slice_by=hour_bucket
    )
    handover_time = F.col("next_run.assigned_at")
    return (
        driver_runs.where(F.col("next_run").isNotNull())
        .join(orders, "order_id")
        .select(
            "order_id",
            F.col("run_no").cast("int").alias("handover_no"),
            "store_id",
            F.col("driver_id").alias("from_driver_id"),
            F.col("next_run.driver_id").alias("to_driver_id"),
            handover_time.alias("handed_at"),
            seconds_between("assigned_at", handover_time)
            .cast("double")
            .alias("held_seconds"),
            F.col("delivered_at").isNotNull().alias("order_delivered"),
        )
    )


def driver_daily_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders, deliveries and busy time per driver, counting overlapping time once.

    Drivers carry several orders at once, so summing assignment durations would overstate their
    hours. Overlapping or adjacent assignments are merged into one interval. Each assignment is
    attributed to its start date, even if it runs past midnight.
    """
    return compute_daily_workload(Warehouse(spark, data_dir).history)


def driver_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order handover with both drivers, its timestamp and how long the order was held.

    The orders mart only counts orders with multiple history rows. Here, consecutive assignments to
    the same driver are not a handover, but reassignment back to an earlier driver is.
    """
    warehouse = Warehouse(spark, data_dir)
    return find_handovers(warehouse.orders, warehouse.history)
