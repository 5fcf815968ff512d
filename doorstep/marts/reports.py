"""Short reports for manual sanity checks after a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.functions import money
from doorstep.functions.times import is_date_in, period_start
from doorstep.marts.facts import last_order_date
from doorstep.marts.products import QUANTITY, item_days, standing
from doorstep.operators.combine import build_id_range_filter
from doorstep.schemas import ORDER_ITEMS, ORDERS
from doorstep.sources.scratch import materialize
from doorstep.sources.warehouse import Warehouse


def _top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows with a `row_no`. Only those rows reach the unpartitioned window."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("row_no", F.row_number().over(Window.orderBy(*order_by)))


def daily_top_products_report(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """List the first `size` store-level daily best sellers, by date and then descending quantity.

    These are rows that the product mart flags as the daily top product. An implausible quantity or
    title among them is the quickest sign of a bad load. Only the earliest dates are processed, and
    the date range is extended only if they yield too few rows.
    """
    warehouse = Warehouse(spark, data_dir)
    item_columns = ["item_id", "item_title", "category", QUANTITY, "item_turnover"]
    day = period_start("day", "created_at")
    days = sorted(
        order_date
        for (order_date,) in warehouse.orders.select(day).distinct().collect()
    )
    n_days = size
    while True:
        orders = warehouse.read_days(ORDERS, days[:n_days]).where(
            is_date_in(day, days[:n_days])
        )
        lines = warehouse.read_days(ORDER_ITEMS, days[:n_days])
        best_sellers = (
            item_days(
                orders,
                lines.where(build_id_range_filter(orders, "order_id")),
                warehouse.items,
            )
            .groupBy("sale_date", "store_id")
            .agg(F.min(standing(*item_columns)).alias("best"))
            .select("sale_date", "store_id", "best.*")
            .join(warehouse.stores, "store_id", "left_semi")
        )
        report = materialize(
            _top_n(best_sellers, ["sale_date", F.desc(QUANTITY), "store_id"], size)
        )
        if n_days >= len(days) or report.count() == size:
            break
        n_days *= 4
    return report.select("row_no", "sale_date", "store_id", *item_columns).orderBy(
        "row_no"
    )


def latest_orders_report(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """List the latest orders with their customer, store and undiscounted order totals.

    Use it after a merge to check that new orders were loaded and that the tables join correctly.
    Orders with an unknown user or store are excluded.
    """
    warehouse = Warehouse(spark, data_dir)
    columns = [
        "user_phone",
        "store_address",
        "created_at",
        "payment_type",
        "delivery_cost",
    ]
    newest_first = [F.desc("created_at"), F.desc("order_id")]
    # Try the last day first: it nearly always has enough rows and avoids joining all orders to users.
    is_last_day = F.col("created_at") >= last_order_date(warehouse.orders)
    for orders in (warehouse.orders.where(is_last_day), warehouse.orders):
        enriched = orders.join(warehouse.users, "user_id").join(
            warehouse.stores, "store_id"
        )
        latest = materialize(
            _top_n(enriched.select("order_id", *columns), newest_first, size)
        )
        order_ids = [row.order_id for row in latest.select("order_id").collect()]
        if len(order_ids) == size:
            break
    # Push the short id list down as a filter so the order lines scan skips nearly all row groups.
    order_totals = (
        warehouse.lines.where(F.col("order_id").isin(order_ids))
        .groupBy("order_id")
        .agg(
            F.count_distinct("item_id").alias("items_count"),
            F.sum("item_quantity").alias("total_items"),
            money.round_money(F.sum(money.gross_line_value()), digits=20).alias(
                "order_total"
            ),
        )
    )
    return (
        latest.join(order_totals, "order_id", "left")
        .fillna({"items_count": 0})
        .select(
            "row_no", "order_id", *columns, "items_count", "total_items", "order_total"
        )
        .orderBy("row_no")
    )
