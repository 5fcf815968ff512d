"""Streaming jobs that sessionize orders and match them to driver assignments by event time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions import money
from doorstep.functions.times import instant, seconds_between, time_slot
from doorstep.operators.combine import union_all
from doorstep.operators.intervals import merge_intervals
from doorstep.operators.merge import replace_rows
from doorstep.operators.winners import min_row_per_key
from doorstep.schemas import DELIVERY_HISTORY, ORDERS
from doorstep.sources.tables import empty_dataframe, resolve_output_dir
from doorstep.streaming.live_table import LiveTable
from doorstep.streaming.runner import DEFAULT_OPTIONS, StreamOptions, read_entity_stream

SESSION_GAP_MINUTES = 30
DISPATCH_DEADLINE = timedelta(minutes=30)

_FIRST, _LAST = "first_order_at", "last_order_at"
_ORDER_COLUMNS = ("order_id", "store_id", "created_at")
_ASSIGNMENT_COLUMNS = ("order_id", "assigned_at", "driver_id")


def _preaggregate_sessions(orders: DataFrame) -> DataFrame:
    """Pre-aggregate by user and gap-sized time bucket, since those orders always share a session."""
    return (
        orders.groupBy(
            "user_id", time_slot("created_at", SESSION_GAP_MINUTES).alias("slot")
        )
        .agg(
            F.min("created_at").alias(_FIRST),
            F.max("created_at").alias(_LAST),
            F.count("*").alias("order_count"),
            money.round_money(
                F.sum(money.zero_if_null("delivery_cost")), digits=20
            ).alias("delivery_cost"),
        )
        .drop("slot")
    )


def stream_customer_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Group each customer's orders into sessions that end after over 30 minutes of inactivity.

    Without a watermark, Spark's session windows would emit every session in every batch. Instead,
    the table holds the state: each batch is merged with its customers' sessions in that time range,
    so a late order can extend a session or merge two.
    """
    orders = read_entity_stream(spark, data_dir, ORDERS, options)
    orders = orders.select("user_id", "created_at", "delivery_cost")
    empty_df = _preaggregate_sessions(empty_dataframe(spark, orders.schema))
    table = LiveTable(
        empty_df, output_dir, "customer_sessions", _LAST, options, split_by="user_id"
    )
    gap = timedelta(minutes=SESSION_GAP_MINUTES)

    def merge_batch(batch: DataFrame, source: str) -> None:
        earliest, latest = map(instant, batch.agg(F.min(_FIRST), F.max(_LAST)).first())
        existing_df = (
            table.rows_between(earliest - gap, instant(datetime.max))
            .where(F.col(_FIRST) <= latest + gap)
            .join(batch, "user_id", "left_semi")
        )
        intervals = existing_df.unionByName(batch)
        sum_cols = ["order_count", "delivery_cost"]
        merged_df = merge_intervals(
            intervals, ["user_id"], _FIRST, _LAST, gap, sum_cols
        )
        table.rewrite(
            intervals,
            lambda df: replace_rows(df, existing_df, merged_df, ["user_id", _FIRST]),
            source,
        )

    return table.follow(orders, "append", merge_batch, reduce=_preaggregate_sessions)


def _select_assignments(events: DataFrame) -> DataFrame:
    return events.where(F.col("assigned_at").isNotNull()).select(*_ASSIGNMENT_COLUMNS)


def _select_earliest_assignment(matches: DataFrame) -> DataFrame:
    """Return each order with its earliest assignment, flagging unassigned orders as delayed."""
    return min_row_per_key(
        matches, _ORDER_COLUMNS, ["assigned_at", "driver_id"]
    ).withColumns(
        {
            "wait_seconds": seconds_between("created_at", "assigned_at").cast("double"),
            "is_delayed": F.col("assigned_at").isNull(),
        }
    )


def stream_dispatch_delays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Join incoming orders to driver assignments and flag orders not assigned within 30 minutes.

    A stream-stream outer join needs a watermark and would drop late matches. Instead, each order is
    written on arrival, as delayed if unmatched, and updated when a first or earlier match arrives.
    Assignments are stored in `dispatch_assignments` to match orders that arrive later.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    created_at = F.col("created_at")
    orders = read_entity_stream(spark, data_dir, ORDERS, options).select(
        *_ORDER_COLUMNS
    )
    history = read_entity_stream(spark, data_dir, DELIVERY_HISTORY, options).select(
        *_ASSIGNMENT_COLUMNS
    )
    events = union_all([orders, history])
    empty_df = empty_dataframe(spark, events.schema)
    delays = LiveTable(
        _select_earliest_assignment(empty_df),
        base_dir,
        "dispatch_delays",
        "created_at",
        options,
        split_by="order_id",
    )
    assignments = LiveTable(
        _select_assignments(empty_df),
        base_dir,
        "dispatch_assignments",
        "assigned_at",
        options,
    )

    def merge_batch(batch: DataFrame, source: str) -> None:
        assignments.append(_select_assignments(batch), source)
        event_time = F.coalesce(created_at, "assigned_at")
        earliest, latest = map(
            instant, batch.agg(F.min(event_time), F.max(event_time)).first()
        )
        candidates = delays.rows_between(earliest - DISPATCH_DEADLINE, latest)
        existing_df = candidates.join(
            batch.select("order_id").distinct(), "order_id", "left_semi"
        )
        affected_df = union_all([existing_df, batch.where(created_at.isNotNull())])
        on_time_df = (
            affected_df.select(*_ORDER_COLUMNS)
            .join(
                assignments.rows_between(earliest, latest + DISPATCH_DEADLINE),
                "order_id",
            )
            .where(
                F.col("assigned_at").between(
                    created_at, created_at + F.lit(DISPATCH_DEADLINE)
                )
            )
        )
        updated_df = _select_earliest_assignment(union_all([affected_df, on_time_df]))
        delays.rewrite(
            affected_df,
            lambda df: replace_rows(df, existing_df, updated_df, ["order_id"]),
            source,
        )

    return delays.follow(
        events, "append", merge_batch, reduce=lambda batch: batch.distinct()
    )
