"""Track the changes that an upsert would overwrite or ignore."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.rows import all_not_null, stack_rows
from doorstep.functions.times import period_start
from doorstep.operators.combine import build_id_range_filter
from doorstep.operators.ordered import collapse_runs
from doorstep.schemas import ORDER_VALUE_COLUMNS, STATUS_TIMES
from doorstep.sources.feeds import read_feed
from doorstep.sources.tables import save
from doorstep.sources.warehouse import Warehouse
from doorstep.warehouse.entities import get_latest_orders


def build_phone_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 phone history per user; each version is valid until the next starts."""
    phone_records = (
        feed.where(
            all_not_null(["user_id", "created_at"]) & (F.col("user_phone") != "")
        )
        .groupBy("user_id", "created_at")
        .agg(F.max("user_phone").alias("user_phone"))
    )
    day = period_start("day", "created_at")
    return collapse_runs(
        phone_records, ["user_id"], "created_at", "user_phone", slice_by=day
    ).select(
        "user_id",
        F.col("run_no").cast("int").alias("version_no"),
        "user_phone",
        F.col("created_at").alias("valid_from"),
        F.col("next_run.created_at").alias("valid_to"),
        F.col("next_run").isNull().alias("is_current"),
    )


def diff_orders(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per existing order and column that differs from the feed's latest version."""

    def classify_change(name: str) -> Column:
        existing = F.col(f"stored.{name}")
        incoming = F.col(f"fed.{name}")
        kind = (
            F.when(existing.isNull(), "filled")
            .when(incoming.isNull(), "cleared")
            .otherwise("changed")
        )
        return F.when(~existing.eqNullSafe(incoming), kind)

    comparisons = stack_rows(
        {
            "column_name": F.lit(name),
            "change_kind": classify_change(name),
            "applied": F.lit(name in STATUS_TIMES),
        }
        for name in ORDER_VALUE_COLUMNS
    )
    # Most feed rows belong to new orders; filter them out first to avoid deduplicating them.
    candidates = feed.where(build_id_range_filter(orders, "order_id"))
    joined = (
        get_latest_orders(candidates)
        .alias("fed")
        .join(orders.alias("stored"), "order_id")
    )
    return joined.select("order_id", comparisons).where(
        F.col("change_kind").isNotNull()
    )


def user_phone_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the phone changes that an upsert would overwrite as an SCD Type 2 history per user.

    Use it to look up a customer's number at the time of a past order. A formatting change, or a
    return to an earlier number, starts a new version.
    """
    return save(
        build_phone_history(read_feed(spark, data_dir)),
        output_dir,
        "user_phone_history",
    )


def feed_warehouse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge: diff the feed against existing orders and flag what an upsert would apply.

    An upsert updates only an order's four status timestamps. Rows where `applied` is false are
    corrections that it would silently ignore.
    """
    return diff_orders(read_feed(spark, data_dir), Warehouse(spark, data_dir).orders)
