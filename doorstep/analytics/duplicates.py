"""Detect duplicate orders and accounts that are double-counted in the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.rows import digest
from doorstep.functions.times import seconds_between
from doorstep.operators.combine import join_skewed
from doorstep.operators.graphs import connected_components
from doorstep.operators.ordered import with_previous_row
from doorstep.sources.feeds import read_feed
from doorstep.sources.scratch import materialize
from doorstep.sources.warehouse import Warehouse

PHONE_DIGITS = 10


def compute_basket_fingerprints(lines: DataFrame) -> DataFrame:
    """Return the count and 128-bit fingerprint of each order's distinct (item, quantity) pairs.

    Line hashes are aggregated with XOR, so a full basket is never collected in memory.
    """
    hash_aggs = [
        F.bit_xor(hash_part) for hash_part in digest(["item_id", "item_quantity"])
    ]
    return (
        lines.select("order_id", "item_id", "item_quantity")
        .distinct()
        .groupBy("order_id")
        .agg(F.count("*").alias("line_count"), F.struct(*hash_aggs).alias("basket"))
    )


def find_duplicate_orders(
    orders: DataFrame, lines: DataFrame, within_seconds: int
) -> DataFrame:
    """Return orders at most `within_seconds` after one with the same customer, store and basket."""
    orders = orders.select("order_id", "user_id", "store_id", "created_at")
    sort_columns = ["created_at", "order_id"]
    orders_with_previous = with_previous_row(
        orders.join(compute_basket_fingerprints(lines), "order_id"),
        group=["user_id", "store_id", "line_count", "basket"],
        order=sort_columns,
        columns=sort_columns,
    )
    gap_seconds = seconds_between("previous.created_at", "created_at")
    return orders_with_previous.where(gap_seconds <= within_seconds).select(
        "order_id",
        F.col("previous.order_id").alias("previous_order_id"),
        "user_id",
        "store_id",
        gap_seconds.cast("double").alias("gap_seconds"),
        "line_count",
    )


def normalize_phone(phone_column: str) -> Column:
    """Normalize a phone number to its last ten digits, or null if it is too short or all zeros."""
    digits = F.right(F.regexp_replace(phone_column, "[^0-9]", ""), F.lit(PHONE_DIGITS))
    return F.when(
        (F.length(digits) == PHONE_DIGITS) & (digits != "0" * PHONE_DIGITS), digits
    )


def group_accounts_by_phone(users: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per user in either table, with the smallest linked user ID as `group_id`.

    Each user is linked only to the smallest user ID sharing a phone number, so the edge count is
    linear rather than quadratic in the number of users per phone.
    """
    columns = ["user_id", "user_phone"]
    raw_phones = users.select(columns).unionByName(feed.select(columns)).distinct()
    normalized_phones = materialize(
        raw_phones.where(F.col("user_id").isNotNull())
        .select("user_id", normalize_phone("user_phone").alias("number"))
        .distinct()
    )
    min_user_per_phone = normalized_phones.groupBy("number").agg(
        F.min("user_id").alias("target")
    )
    edges = join_skewed(
        normalized_phones.withColumnRenamed("user_id", "source"),
        min_user_per_phone,
        "number",
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    return (
        normalized_phones.groupBy("user_id")
        .agg(F.count("number").alias("number_count"))
        .join(components, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            "number_count",
        )
    )


def double_submitted_orders(
    spark: SparkSession, data_dir: str, within_seconds: int = 600
) -> DataFrame:
    """Find orders that repeat a customer's basket at the same store within `within_seconds`.

    These are usually accidental double submissions, and they inflate mart metrics. Baskets are
    compared by items and quantities; prices and status are ignored.
    """
    warehouse = Warehouse(spark, data_dir)
    return find_duplicate_orders(warehouse.orders, warehouse.lines, within_seconds)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared phone number, directly or transitively.

    Count distinct `group_id` instead of `user_id` to count people rather than accounts. Phone
    numbers are matched on their last ten digits, and placeholder numbers are ignored.
    """
    return group_accounts_by_phone(
        Warehouse(spark, data_dir).users, read_feed(spark, data_dir)
    )
