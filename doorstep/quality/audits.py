"""Dry-run audits of how merging a feed would affect metrics. No tables are modified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions import money
from doorstep.functions.rows import all_not_null, digest
from doorstep.functions.status import is_original_line
from doorstep.marts.facts import with_order_date, last_order_date, with_order_totals
from doorstep.operators.merge import replace_groups, upsert
from doorstep.schemas import LINE_VALUE_COLUMNS, ORDERS, STATUS_TIMES
from doorstep.sources.feeds import read_feed
from doorstep.sources.scratch import materialize
from doorstep.sources.warehouse import Warehouse
from doorstep.warehouse.entities import LINE_KEY, folded_lines, get_latest_orders


def _sum_amount(value: Column) -> Column:
    return money.round_money(F.zeroifnull(F.sum(value)), digits=20)


def audit_duplicate_lines(feed: DataFrame) -> DataFrame:
    """Return units and turnover before and after deduplication for orders with duplicate lines."""
    line_cols = [*LINE_KEY, *LINE_VALUE_COLUMNS]
    feed_lines = feed.where(all_not_null(LINE_KEY))
    digest_counts = feed_lines.groupBy(
        *line_cols, "driver_id", F.struct(*digest(feed.columns)).alias("digest")
    ).count()
    counts_by_order = digest_counts.groupBy("order_id").agg(
        F.sum("count").alias("rows"),
        F.sum(F.col("count") - 1).alias("resent_rows"),
        F.count_distinct("driver_id").alias("driver_count"),
    )
    distinct_lines = materialize(feed_lines.select(line_cols).distinct())

    def aggregate_totals(lines: DataFrame, prefix: str) -> DataFrame:
        turnover = _sum_amount(F.when(is_original_line(), money.line_value())).alias(
            f"{prefix}_turnover"
        )
        units = F.sum("item_quantity").alias(f"{prefix}_units")
        return folded_lines(lines).groupBy("order_id").agg(units, turnover)

    excess_turnover = money.round_money(
        F.col("loaded_turnover") - F.col("single_turnover"), digits=20
    )
    return (
        counts_by_order.join(distinct_lines.groupBy("order_id").count(), "order_id")
        .withColumn("surplus_rows", F.col("rows") - F.col("count"))
        .where(F.col("surplus_rows") > 0)
        .join(aggregate_totals(feed_lines, "loaded"), "order_id")
        .join(aggregate_totals(distinct_lines, "single"), "order_id")
        .select(
            *("order_id", "surplus_rows", "resent_rows", "driver_count"),
            *("loaded_units", "single_units", "loaded_turnover", "single_turnover"),
            excess_turnover.alias("excess_turnover"),
        )
    )


def audit_revenue_restatements(
    feed: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Reconcile revenue before and after the merge for each affected reported date and store."""

    def with_revenue(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
        return with_order_totals(order_headers, order_lines).withColumns(
            {
                "revenue": money.revenue(F.col("total")),
                "is_paid": F.col("paid_at").isNotNull(),
            }
        )

    merged_orders = upsert(
        orders.select(*ORDERS.columns),
        get_latest_orders(feed),
        ORDERS.key,
        STATUS_TIMES,
    )
    reported_period_orders = with_order_date(merged_orders).where(
        F.col("order_date") <= last_order_date(orders)
    )
    stored_revenue = with_revenue(orders, lines).select(
        "order_id", "revenue", "is_paid"
    )
    joined = with_revenue(
        reported_period_orders, replace_groups(lines, folded_lines(feed), ORDERS.key)
    ).join(stored_revenue.toDF("order_id", "before", "was_paid"), "order_id", "left")
    revenue_before = F.col("before")
    revenue_after = F.col("revenue")
    is_late = revenue_before.isNull()
    payment_changed = F.col("was_paid") != F.col("is_paid")
    components = {
        "revenue_before": revenue_before,
        "late_amount": F.when(is_late, revenue_after),
        "payment_amount": F.when(payment_changed, revenue_after - revenue_before),
        "lines_amount": F.when(~payment_changed, revenue_after - revenue_before),
    }
    rounding_gap = _sum_amount(revenue_after) - sum(
        map(_sum_amount, components.values())
    )
    daily_totals = joined.groupBy("order_date", "store_id").agg(
        F.count_if(~revenue_before.eqNullSafe(revenue_after)).alias("restated_orders"),
        *(_sum_amount(amount).alias(name) for name, amount in components.items()),
        money.round_money(rounding_gap, digits=20).alias("rounding_gap"),
        _sum_amount(revenue_after).alias("revenue_after"),
    )
    return daily_totals.where(F.col("restated_orders") > 0)


def audit_line_inflation(
    spark: SparkSession, data_dir: str, feed_path: str | None = None
) -> DataFrame:
    """Measure how much duplicate lines inflate each order's units and turnover.

    The feed repeats a line for every driver, order version and resend, and the merge sums those
    rows. Rows count as duplicates if all line columns match, and as resent if all 25 columns match.
    """
    return audit_duplicate_lines(read_feed(spark, data_dir, feed_path))


def revenue_restatements(
    spark: SparkSession, data_dir: str, feed_path: str | None = None
) -> DataFrame:
    """Break down how the feed changes previously reported revenue per store and date.

    Each change is attributed to a late arrival if the order is new, to a payment if its paid status
    changed, and otherwise to line changes. Dates after the last stored order are not yet reported.
    """
    warehouse = Warehouse(spark, data_dir)
    return audit_revenue_restatements(
        read_feed(spark, data_dir, feed_path), warehouse.orders, warehouse.lines
    )
