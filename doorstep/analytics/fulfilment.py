"""Order fulfilment metrics: funnel, cancellations, delivery times and peak concurrency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions import money, status
from doorstep.functions.rows import stack_rows, integer_divide
from doorstep.functions.times import midnight, period_start, seconds_between, time_slot
from doorstep.marts.facts import with_order_totals
from doorstep.operators.ordered import with_running_totals
from doorstep.sources.warehouse import Warehouse

PERCENTILES = (50, 90, 99)


def compute_funnel(orders: DataFrame) -> DataFrame:
    """Compute the order count and mean time since creation for each funnel step."""

    def mean_seconds_to(step: str) -> Column:
        seconds = F.when(
            F.col(step) >= F.col("created_at"), seconds_between("created_at", step)
        )
        return money.safe_divide(F.sum(seconds), F.count(seconds))

    week = period_start("week", "created_at").alias("week_start")
    return orders.groupBy("store_id", week, "payment_type").agg(
        F.count("*").alias("created_orders"),
        F.count("paid_at").alias("paid_orders"),
        F.count("delivery_started_at").alias("started_orders"),
        F.count("delivered_at").alias("delivered_orders"),
        F.count("canceled_at").alias("canceled_orders"),
        F.count_if(status.order_end().isNull()).alias("open_orders"),
        mean_seconds_to("paid_at").alias("mean_seconds_to_pay"),
        mean_seconds_to("delivery_started_at").alias("mean_seconds_to_start"),
        mean_seconds_to("delivered_at").alias("mean_seconds_to_deliver"),
    )


def summarize_cancellations(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate canceled orders by store, creation month and raw cancellation reason."""
    stage = (
        F.when(status.canceled_after_delivery(), "after_delivery")
        .when(F.col("canceled_at") >= F.col("delivery_started_at"), "on_the_way")
        .otherwise("before_dispatch")
    )
    stages = ("before_dispatch", "on_the_way", "after_delivery")
    canceled_orders = orders.where(F.col("canceled_at").isNotNull())
    return (
        with_order_totals(canceled_orders, lines)
        .groupBy(
            "store_id",
            period_start("month", "created_at").alias("month_start"),
            F.col("order_cancellation_reason").alias("reason"),
            status.is_service_error().alias("is_service_error"),
        )
        .agg(
            F.count("*").alias("canceled_orders"),
            *(F.count_if(stage == name).alias(name) for name in stages),
            money.round_money(F.sum("total"), digits=20).alias("lost_turnover"),
        )
    )


def compute_delivery_percentiles(orders: DataFrame) -> DataFrame:
    """Compute linearly interpolated percentiles of the minutes from creation to delivery.

    Spark's exact percentile holds a whole group in memory. To avoid that, this builds a histogram
    of durations and uses cumulative counts to look up the values at the required ranks.
    """
    group_keys = ["store_id", "month_start"]
    seconds = F.col("seconds")
    count = F.col("count")
    histogram = (
        orders.where(F.col("delivered_at") >= F.col("created_at"))
        .groupBy(
            "store_id",
            period_start("month", "created_at").alias("month_start"),
            seconds_between("created_at", "delivered_at").alias("seconds"),
        )
        .count()
    )
    minute = integer_divide(seconds.cast("long"), 60)
    cumulative = with_running_totals(
        histogram, group_keys, [seconds], {"orders": count}, slice_by=minute
    )
    last_position = F.col("orders_in_all") - 1

    def minutes_at(position: Column) -> Column:
        reaches_position = F.col("orders_so_far") > F.least(position, last_position)
        return F.min(F.when(reaches_position, seconds)).cast("double") / 60

    def percentile(percent: int) -> Column:
        position = integer_divide(percent * last_position, 100)
        lower = minutes_at(position)
        upper = minutes_at(position + 1)
        return lower + (upper - lower) * (percent * last_position % 100) / 100

    within_hour_count = F.sum(F.when(seconds <= 3600, count).otherwise(0))
    return (
        cumulative.groupBy(*group_keys, "orders_in_all")
        .agg(
            *(
                percentile(percent).alias(f"p{percent}_minutes")
                for percent in PERCENTILES
            ),
            money.safe_divide(within_hour_count, "orders_in_all").alias(
                "within_hour_share"
            ),
        )
        .withColumnRenamed("orders_in_all", "delivered_orders")
    )


def compute_peak_deliveries(orders: DataFrame) -> DataFrame:
    """Compute peak concurrent deliveries for each store and date with an active delivery.

    Uses a sweep line with +1 for each start and -1 for each end. Events are summed per timestamp
    first, so a delivery that ends exactly when another starts does not overlap it.
    """
    start = F.col("delivery_started_at")
    end = status.order_end()
    day = F.col("report_date")
    inclusive_end = end - F.lit(timedelta(microseconds=1))
    dates = F.sequence(period_start("day", start), period_start("day", inclusive_end))
    events = [
        {"moment": F.greatest(start, midnight(day)), "change": F.lit(1)},
        {"moment": F.least(end, midnight(F.date_add(day, 1))), "change": F.lit(-1)},
    ]
    group_keys = ["store_id", "report_date"]
    net_changes = (
        orders.where(end > start)
        .withColumn("report_date", F.explode(dates))
        .select(*group_keys, stack_rows(events))
        .groupBy(*group_keys, "moment")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    measures = {"under_way": F.col("change")}
    concurrency = with_running_totals(
        net_changes, group_keys, ["moment"], measures, slice_by=time_slot("moment", 60)
    )
    return concurrency.groupBy(group_keys).agg(
        F.sum("starts").alias("delivery_count"),
        F.max("under_way_so_far").alias("peak_deliveries"),
        F.min(F.struct(-F.col("under_way_so_far"), "moment"))["moment"].alias(
            "peak_at"
        ),
    )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment, dispatch and delivery counts and times per store, week and payment type.

    Shows where orders stall. Steps are counted independently, since payment may follow delivery.
    Steps timestamped before the order's creation are excluded from the mean times.
    """
    return compute_funnel(Warehouse(spark, data_dir).orders)


def cancellation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancellation stages, service errors and lost turnover per store, month and reason.

    Later cancellations cost more. Each canceled order counts in exactly one stage: before dispatch,
    in transit, or after delivery.
    """
    warehouse = Warehouse(spark, data_dir)
    return summarize_cancellations(warehouse.orders, warehouse.lines)


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact delivery time percentiles and the share within an hour per store and month.

    Percentiles expose the slow deliveries that a mean hides. Undelivered orders and orders with a
    delivery timestamp before their creation are excluded.
    """
    return compute_delivery_percentiles(Warehouse(spark, data_dir).orders)


def store_peak_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent deliveries per store and day, and when the peak is first reached.

    Driver demand depends on the peak rather than the daily total. A delivery is active from
    dispatch until delivery (or cancellation, if undelivered) and counts on every date it spans.
    """
    return compute_peak_deliveries(Warehouse(spark, data_dir).orders)
