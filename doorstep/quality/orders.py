"""Data quality checks for stored orders: timelines, city consistency and volume anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.functions.money import safe_divide
from doorstep.functions.places import customer_city
from doorstep.marts.facts import with_order_date, last_order_date, store_cities
from doorstep.operators.combine import join_null_safe
from doorstep.operators.intervals import fill_missing_dates
from doorstep.schemas import STATUS_TIMES
from doorstep.sources.warehouse import Warehouse


def find_timeline_violations(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per order and violated rule. Equal or null timestamps pass ordering checks."""
    final_drivers = (
        history.where("is_final_driver")
        .groupBy("order_id")
        .agg((F.min("driver_id") != F.max("driver_id")).alias("several_final"))
    )
    started_at = F.col("delivery_started_at")
    delivered_at = F.col("delivered_at")
    canceled_at = F.col("canceled_at")
    reason = F.col("order_cancellation_reason")
    rules = {
        "before_creation": F.least(*STATUS_TIMES) < F.col("created_at"),
        "delivered_before_start": delivered_at < started_at,
        "delivered_without_start": delivered_at.isNotNull() & started_at.isNull(),
        "delivered_after_cancel": delivered_at > canceled_at,
        "reason_mismatch": canceled_at.isNull() != reason.isNull(),
        "no_final_driver": delivered_at.isNotNull() & F.col("several_final").isNull(),
        "several_final_drivers": F.col("several_final"),
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        orders.join(final_drivers, "order_id", "left")
        .select("order_id", F.explode(violations).alias("rule_name"), "store_id")
        .where(F.col("rule_name").isNotNull())
    )


def check_city_consistency(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Count orders and stores for each pair of store city and delivery address city."""
    cities = store_cities(stores).withColumnRenamed("city", "store_city")
    per_store = (
        orders.groupBy("store_id", customer_city().alias("address_city"))
        .count()
        .join(cities, "store_id", "left")
    )
    city_pairs = per_store.groupBy("store_city", "address_city").agg(
        F.sum("count").alias("order_count"), F.count("*").alias("store_count")
    )
    # An address without a comma is parsed as its own city, so a window partitioned by store city
    # would be too large. Aggregate and join instead.
    totals = per_store.groupBy("store_city").agg(F.sum("count").alias("city_orders"))
    return join_null_safe(city_pairs, totals, ["store_city"]).select(
        *city_pairs.columns,
        safe_divide("order_count", "city_orders").alias("order_share"),
        F.col("store_city").eqNullSafe(F.col("address_city")).alias("cities_agree"),
    )


def daily_volume(orders: DataFrame) -> DataFrame:
    """Compare each store's daily order count with its trailing four-week same-weekday median."""
    counts = (
        with_order_date(orders)
        .groupBy("store_id", "order_date")
        .agg(F.count("*").alias("order_count"))
    )
    filled = fill_missing_dates(
        counts, ["store_id"], "order_date", until=last_order_date(orders)
    )
    store_window = Window.partitionBy("store_id").orderBy("order_date")
    lagged_counts = [
        F.lag("order_count", offset).over(store_window) for offset in (7, 14, 21, 28)
    ]
    # The median of four values is the mean of the two left after dropping the min and max.
    median = (
        sum(lagged_counts) - F.least(*lagged_counts) - F.greatest(*lagged_counts)
    ) / 2

    order_count = F.col("order_count")
    baseline = F.col("usual_count")
    volume_status = (
        F.when(F.zeroifnull(baseline) == 0, "unknown")
        .when(order_count <= baseline / 2, "low")
        .when(order_count >= baseline * 2, "high")
        .otherwise("normal")
    )
    return filled.withColumn("usual_count", median).withColumn("verdict", volume_status)


def check_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose timestamps, cancellation reason and delivery history are inconsistent.

    Each value may be valid on its own, so no constraint catches these orders, but they distort
    delivery times and cancellation counts.
    """
    warehouse = Warehouse(spark, data_dir)
    return find_timeline_violations(warehouse.orders, warehouse.history)


def check_city_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many orders have a store city that differs from the customer city.

    Some marts derive the city from the store's address and others from the customer's. This report
    shows how comparable their per-city totals are.
    """
    warehouse = Warehouse(spark, data_dir)
    return check_city_consistency(warehouse.orders, warehouse.stores)


def check_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing or duplicate loads from each store's daily order count.

    Flags counts of at most half or at least twice the baseline, which is the same-weekday median of
    the previous four weeks. Dates are filled through the last date in the data, so a store that
    stops reporting orders is flagged as 'low'.
    """
    return daily_volume(Warehouse(spark, data_dir).orders)
