"""Refresh the stored marts incrementally.

Feed orders are upserted into the orders table. If the feed has lines or history for an order, they
replace all of that order's stored lines or history. Merged tables are saved alongside the mart, so
each feed builds on the previous ones; `data_dir` provides only the initial tables.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.times import is_date_in, load_time, period_start
from doorstep.marts.daily import BUILDERS
from doorstep.marts.layouts import ORDERS_DAILY, PRODUCT_SALES_DAILY, Mart
from doorstep.schemas import ITEMS, LOADED_AT, ORDER_ITEMS, ORDERS, STORES, Entity
from doorstep.sizing import sized_tasks
from doorstep.sources.feeds import read_feed
from doorstep.sources.warehouse import (
    DATE_PARTITIONED_ENTITIES,
    Warehouse,
    WritableWarehouse,
)
from doorstep.warehouse.upsert import merge_feed, get_affected_dates


class DateFilteredWarehouse(Warehouse):
    """A warehouse view filtered to orders created on `days`."""

    def __init__(self, warehouse: Warehouse, days: Sequence[date]):
        super().__init__(warehouse.spark, None)
        self._whole, self._days = warehouse, list(days)

    def read(self, entity: Entity) -> DataFrame:
        df = self._whole.read_days(entity, self._days)
        if entity is ORDERS:
            return df.where(is_date_in(period_start("day", "created_at"), self._days))
        return df


def refresh_mart(
    mart: Mart,
    warehouse: WritableWarehouse,
    days: Sequence[date],
    source: str | None = None,
) -> DataFrame:
    """Rebuild the partitions covering `days` and return the full mart with a `refreshed` flag."""
    partitions = [[day] for day in days]
    if mart is PRODUCT_SALES_DAILY:
        partitions = sorted({(day.year, day.month) for day in days})
        days = [
            date(*year_month, n + 1)
            for year_month in partitions
            for n in range(monthrange(*year_month)[1])
        ]
    table = mart.table(warehouse.spark, warehouse.output_dir)
    if table.current().partition_by != table.partition_by:
        table.replace(table.read())
    rebuilt = BUILDERS[mart](DateFilteredWarehouse(warehouse, days))
    table.replace_partitions(
        rebuilt.withColumn(LOADED_AT, load_time()), partitions, source
    )
    return table.read().select(
        *mart.columns, is_date_in(mart.date, days).alias("refreshed")
    )


def _apply_feed(
    mart: Mart,
    input_entities: Sequence[Entity],
    warehouse: WritableWarehouse,
    feed: DataFrame,
) -> DataFrame:
    with sized_tasks(feed, warehouse.lines):
        if not mart.table(warehouse.spark, warehouse.output_dir).exists():
            mart.save(BUILDERS[mart](warehouse), warehouse.output_dir)
        merge_feed(feed, warehouse, input_entities, incremental=True)
        return refresh_mart(mart, warehouse, get_affected_dates(feed, warehouse))


def refresh_orders_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_path: str | None = None,
) -> DataFrame:
    """Refresh the orders mart from the feed, rewriting only the affected date partitions.

    If `output_dir` has no mart yet, it is built from the stored tables. Returns the full mart, with
    `refreshed` marking the rewritten dates. If interrupted, rerun the same feed before the next.
    """
    feed = read_feed(spark, data_dir, feed_path)
    return _apply_feed(
        ORDERS_DAILY,
        DATE_PARTITIONED_ENTITIES,
        WritableWarehouse(spark, data_dir, output_dir),
        feed,
    )


def refresh_product_sales_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_path: str | None = None,
) -> DataFrame:
    """Refresh the product mart from the feed, rewriting only the affected month partitions.

    A late-arriving order can change its month's best seller, so entire months are rebuilt using the
    feed's latest items and stores. Other months keep their rows and labels. Returns the full
    mart, with `refreshed` marking the rewritten months.
    """
    feed = read_feed(spark, data_dir, feed_path)
    input_entities = [ORDERS, ORDER_ITEMS, ITEMS, STORES]
    return _apply_feed(
        PRODUCT_SALES_DAILY,
        input_entities,
        WritableWarehouse(spark, data_dir, output_dir),
        feed,
    )
