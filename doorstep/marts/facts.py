"""Order-level and line-level facts with the base metrics used by most marts and analyses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions import money
from doorstep.functions.places import store_city
from doorstep.functions.rows import flag
from doorstep.functions.status import is_original_line
from doorstep.functions.times import period_start
from doorstep.operators.combine import join_skewed
from doorstep.sources.tables import save
from doorstep.sources.warehouse import Warehouse


def with_order_date(orders: DataFrame, column_name: str = "order_date") -> DataFrame:
    return orders.withColumn(column_name, period_start("day", "created_at"))


def last_order_date(orders: DataFrame) -> Column:
    """Return the date of the latest order as a scalar subquery."""
    return orders.select(period_start("day", F.max("created_at"))).scalar()


def store_cities(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", store_city().alias("city"))


def filter_original_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_original_line())


def with_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `total`: the unrounded value of the order's original lines, or 0 if it has none.

    Lines are aggregated before the join, so only one row per order is shuffled.
    """
    totals = (
        filter_original_lines(lines)
        .groupBy("order_id")
        .agg(F.sum(money.line_value()).alias("total"))
    )
    return orders.join(totals, "order_id", "left").withColumn(
        "total", money.zero_if_null("total")
    )


def get_sales_lines(
    orders: DataFrame, lines: DataFrame, *order_columns: str
) -> DataFrame:
    """Return the original lines of `orders` with `sale_date`, `store_id` and `order_columns`."""
    sales = with_order_date(orders, "sale_date").select(
        "order_id", "sale_date", "store_id", *order_columns
    )
    return join_skewed(filter_original_lines(lines), sales, "order_id")


def aggregate_item_totals(
    sales_lines: DataFrame,
    group_keys: Sequence[str],
    measures: Mapping[str, Column],
    order_conditions: Mapping[str, Column],
) -> DataFrame:
    """Sum `measures` and count distinct orders matching each condition, by `group_keys` and item.

    Lines are pre-aggregated by order and item. This needs no shuffle if `sales_lines` was just
    joined on `order_id`, and it avoids the row expansion caused by multiple distinct counts.
    """
    per_order = sales_lines.groupBy(*group_keys, "item_id", "order_id").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items()),
        *(
            F.max(flag(condition)).alias(name)
            for name, condition in order_conditions.items()
        ),
    )
    sums = [F.sum(name).alias(name) for name in (*measures, *order_conditions)]
    return per_order.groupBy(*group_keys, "item_id").agg(*sums)


def build_order_financials(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each order's list value, then apply both discounts to derive revenue and profit."""
    order_totals = (
        filter_original_lines(lines)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(money.gross_line_value()).alias("list_value"),
            F.sum(money.line_value()).alias("total"),
            F.sum(money.line_value("item_canceled_quantity")).alias("canceled"),
        )
    )
    revenue = money.revenue(money.zero_if_null("total"))
    return (
        with_order_date(orders)
        .join(order_totals, "order_id", "left")
        .select(
            "order_id",
            "user_id",
            "store_id",
            "order_date",
            money.zero_if_null("line_count").alias("line_count"),
            money.round_money(money.zero_if_null("list_value")).alias("list_value"),
            money.round_money(money.zero_if_null("total")).alias("turnover"),
            money.round_money(revenue).alias("revenue"),
            money.round_money(money.profit(revenue)).alias("profit"),
            money.round_money(money.net_value(money.zero_if_null("canceled"))).alias(
                "canceled_value"
            ),
        )
    )


def order_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order-level fact table of list value, turnover, revenue and canceled value.

    Finance can use it to trace mart totals back to individual orders. Each amount is rounded
    independently, and the value of canceled units is reported but never deducted.
    """
    warehouse = Warehouse(spark, data_dir)
    facts = build_order_financials(warehouse.orders, warehouse.lines)
    return save(facts, output_dir, "order_financials")
