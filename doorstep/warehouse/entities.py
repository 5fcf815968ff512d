"""Deduplicate the wide feed to one row per user, store, item, driver, order, line and assignment.

The feed repeats every entity many times, often with conflicting values. Conflicts are resolved
using only column values, so the result does not depend on the order in which rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions import status
from doorstep.functions.money import zero_if_null
from doorstep.functions.rows import all_not_null
from doorstep.operators.winners import max_row_per_key
from doorstep.schemas import (
    FEED_TYPES,
    ORDER_VALUE_COLUMNS,
    ORDERS,
    PERCENT,
    PRICE,
    Entity,
)

LINE_KEY = ("order_id", "item_id")
ASSIGNMENT_KEY = ("order_id", "driver_id")

# Prefer the latest version of an order, then a delivered or canceled version over an open one.
_VERSION_COLUMNS = ("created_at", "delivered_at", "canceled_at")
ORDER_PRECEDENCE = (
    *_VERSION_COLUMNS,
    *(name for name in ORDER_VALUE_COLUMNS if name not in _VERSION_COLUMNS),
)


def get_latest_attributes(feed: DataFrame, dimension: Entity) -> DataFrame:
    """Return the latest attributes per dimension key; a null `created_at` ranks as the latest."""
    valid_rows = feed.where(all_not_null(dimension.required))
    flagged_rows = valid_rows.withColumn("undated", F.col("created_at").isNull())
    precedence = ("undated", "created_at", "order_id", *dimension.values)
    return max_row_per_key(flagged_rows, [dimension.key], precedence).select(
        *dimension.columns
    )


def get_latest_orders(feed: DataFrame) -> DataFrame:
    """Return each order's latest complete version, with a canonical payment type and defaults."""
    valid_rows = feed.where(all_not_null(ORDERS.required))
    cleaned_columns = {
        "payment_type": status.canonical_payment_type(),
        "order_discount": zero_if_null("order_discount").cast(PERCENT),
        "delivery_cost": zero_if_null("delivery_cost").cast(PRICE),
    }
    latest_orders = max_row_per_key(valid_rows, ["order_id"], ORDER_PRECEDENCE)
    return latest_orders.withColumns(cleaned_columns).select(*ORDERS.columns)


def folded_lines(feed: DataFrame) -> DataFrame:
    """Aggregate lines by order and item, summing quantities and averaging price and discount."""

    def exact_mean(name: str) -> Column:
        # Spark's avg divides low-precision decimals as doubles, which can misround a half cent.
        # Exact division is slow, so skip it for the common case of a single row.
        total = F.zeroifnull(F.sum(name))
        row_count = F.count("*")
        dtype = FEED_TYPES[name]
        return F.when(row_count == 1, total.cast(dtype)).otherwise(
            (total / row_count).cast(dtype)
        )

    return (
        feed.where(all_not_null(LINE_KEY))
        .groupBy(*LINE_KEY)
        .agg(
            F.sum(zero_if_null("item_quantity")).alias("item_quantity"),
            exact_mean("item_price").alias("item_price"),
            exact_mean("item_discount").alias("item_discount"),
            F.sum(zero_if_null("item_canceled_quantity")).alias(
                "item_canceled_quantity"
            ),
            F.max("item_replaced_id").alias("item_replaced_id"),
        )
    )


def folded_assignments(feed: DataFrame) -> DataFrame:
    """Return the earliest start, latest end and final-driver flag for each order and driver."""
    return (
        feed.where(all_not_null(ASSIGNMENT_KEY))
        .groupBy(*ASSIGNMENT_KEY)
        .agg(
            F.min(status.assignment_start()).alias("assigned_at"),
            F.max(status.order_end()).alias("removed_at"),
            F.bool_or(F.col("delivered_at").isNotNull()).alias("is_final_driver"),
        )
    )
