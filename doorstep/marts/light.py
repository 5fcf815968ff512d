"""Lightweight marts by customer city: basic counts and units, without discounts or rankings.

The two *lite* marts are built directly from a feed file, before normalisation. The two *30d* marts
are built from the warehouse over a rolling window.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions import money
from doorstep.functions.places import customer_city
from doorstep.functions.rows import all_not_null
from doorstep.functions.times import instant
from doorstep.marts.facts import with_order_date, aggregate_item_totals
from doorstep.operators.combine import build_id_range_filter, join_skewed
from doorstep.operators.winners import max_row_per_key
from doorstep.schemas import ORDER_ITEMS, ORDERS
from doorstep.sources.feeds import read_feed
from doorstep.sources.tables import save
from doorstep.sources.warehouse import Warehouse

GRAIN = ("report_date", "city", "store_id")
LOOKBACK_WINDOW = timedelta(days=30)
DEFAULT_AS_OF = date(2025, 2, 15)


def _placed(orders: DataFrame) -> DataFrame:
    return with_order_date(orders, "report_date").withColumn("city", customer_city())


def count_orders(orders: DataFrame) -> DataFrame:
    """Count customers and created, delivered and canceled orders. Expects one row per order."""
    return (
        _placed(orders)
        .groupBy(*GRAIN)
        .agg(
            F.count("*").alias("orders_created"),
            F.count("delivered_at").alias("orders_delivered"),
            F.count("canceled_at").alias("orders_canceled"),
            F.count_distinct("user_id").alias("unique_customers"),
        )
    )


def count_units(orders: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate undiscounted turnover, units and orders per item, including replacement lines."""
    measures = {
        "turnover": money.gross_line_value(),
        "ordered_units": F.col("item_quantity"),
        "canceled_units": F.col("item_canceled_quantity"),
    }
    order_conditions = {"orders_with_item": F.lit(True)}
    sales_lines = join_skewed(
        lines.select(*ORDER_ITEMS.values),
        _placed(orders).select("order_id", *GRAIN),
        "order_id",
    )
    item_totals = aggregate_item_totals(sales_lines, GRAIN, measures, order_conditions)
    return (
        join_skewed(item_totals, items.select("item_id", "item_category"), "item_id")
        .withColumn("turnover", money.round_money(F.col("turnover")))
        .select(*GRAIN, "item_category", "item_id", *measures, *order_conditions)
    )


def _filter_valid_feed_rows(feed: DataFrame) -> DataFrame:
    return feed.where(all_not_null(["order_id", "created_at"]))


def _deduplicate_feed_orders(feed: DataFrame) -> DataFrame:
    """Keep one version of each order so that the join to its lines cannot fan out."""
    sort_keys = [
        "created_at",
        "delivered_at",
        "canceled_at",
        "user_id",
        "store_id",
        "address_text",
    ]
    return max_row_per_key(_filter_valid_feed_rows(feed), ["order_id"], sort_keys)


def build_orders_daily_lite(feed: DataFrame) -> DataFrame:
    return count_orders(_deduplicate_feed_orders(feed))


def build_product_sales_daily_lite(feed: DataFrame) -> DataFrame:
    lines = _filter_valid_feed_rows(feed).where(F.col("item_id").isNotNull())
    items = max_row_per_key(
        lines, ["item_id"], ["created_at", "order_id", "item_category"]
    )
    return count_units(_deduplicate_feed_orders(feed), lines, items)


def get_recent_orders(orders: DataFrame, as_of: date) -> tuple[DataFrame, Column]:
    """Return orders created since midnight 30 days before `as_of`, and their id range filter."""
    recent_orders = orders.where(
        F.col("created_at") >= instant(as_of - LOOKBACK_WINDOW)
    )
    id_filter = build_id_range_filter(recent_orders, "order_id")
    return recent_orders.where(id_filter), id_filter


def orders_daily_lite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_path: str | None = None,
) -> DataFrame:
    """Write order counts per day, customer city and store directly from the feed file.

    Provides preliminary metrics before the feed is normalised. Orders are deduplicated to their
    latest version.
    """
    mart = build_orders_daily_lite(read_feed(spark, data_dir, feed_path))
    return save(mart, output_dir, "orders_daily_lite")


def product_sales_daily_lite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_path: str | None = None,
) -> DataFrame:
    """Write undiscounted turnover and units per day, city, store and item from the feed file.

    Provides preliminary metrics before the feed is normalised. Every feed row with an item counts
    as a line, including duplicates and replacements, and takes its date and location from the
    latest version of its order.
    """
    mart = build_product_sales_daily_lite(read_feed(spark, data_dir, feed_path))
    return save(mart, output_dir, "product_sales_daily_lite")


def orders_daily_30d(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the rolling orders mart, starting 30 days before `as_of`.

    Counts orders and customers per day, customer city and store, for dashboards that show only
    recent days. The window has no upper bound.
    """
    orders, _ = get_recent_orders(
        Warehouse(spark, data_dir).read_since(ORDERS, as_of - LOOKBACK_WINDOW), as_of
    )
    return save(count_orders(orders), output_dir, "orders_daily_30d")


def product_sales_daily_30d(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the rolling product mart, starting 30 days before `as_of`.

    Counts units and orders per day, customer city, store and known item, including replacement
    lines. The window has no upper bound.
    """
    warehouse = Warehouse(spark, data_dir)
    orders, id_filter = get_recent_orders(
        warehouse.read_since(ORDERS, as_of - LOOKBACK_WINDOW), as_of
    )
    lines = warehouse.read_since(ORDER_ITEMS, as_of - LOOKBACK_WINDOW).where(id_filter)
    mart = count_units(orders, lines, warehouse.items)
    return save(mart.drop("turnover"), output_dir, "product_sales_daily_30d")
