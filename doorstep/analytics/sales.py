"""Revenue and order value metrics by period and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.functions import money
from doorstep.functions.places import UNKNOWN_CITY
from doorstep.functions.rows import stack_rows
from doorstep.functions.times import explode_periods, period_start
from doorstep.marts.facts import with_order_date, store_cities, with_order_totals
from doorstep.operators.intervals import fill_missing_dates
from doorstep.sources.warehouse import Warehouse

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of the quantile sketches is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def compute_sales_rollup(
    orders: DataFrame, lines: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate sales to one row per period and location with orders.

    Distinct customer counts are not additive, so they cannot come from a daily mart. Orders are
    pre-aggregated by customer, store and day, then repartitioned by customer. Deduplicating
    customers within the nine groupings then needs no further shuffle.
    """
    daily_customer_sales = (
        with_order_totals(with_order_date(orders), lines)
        .groupBy("order_date", "store_id", "user_id")
        .agg(
            F.count("*").alias("orders"),
            F.count("canceled_at").alias("canceled"),
            F.sum(money.revenue(F.col("total"))).alias("revenue"),
        )
        .join(store_cities(stores), "store_id", "left")
        .fillna({"city": UNKNOWN_CITY})
        .repartition("user_id")
    )
    city = F.col("city")
    store = F.col("store_id")
    null_value = F.lit(None)
    location_levels = stack_rows(
        [
            {"place_kind": F.lit("store"), "city": city, "store_id": store},
            {"place_kind": F.lit("city"), "city": city, "store_id": null_value},
            {"place_kind": F.lit("all"), "city": null_value, "store_id": null_value},
        ]
    )
    return (
        daily_customer_sales.select(
            location_levels, "order_date", "user_id", "orders", "canceled", "revenue"
        )
        .select("*", explode_periods(["day", "month", "year"], "order_date"))
        .groupBy("period_kind", "period_start", "place_kind", "city", "store_id")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("canceled").alias("canceled_orders"),
            F.count_distinct("user_id").alias("unique_customers"),
            money.round_money(F.sum("revenue"), digits=20).alias("revenue"),
        )
    )


def compute_revenue_trend(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute revenue trends for every date from each store's first order to its last."""
    daily_revenue = (
        with_order_totals(with_order_date(orders), lines)
        .groupBy("store_id", "order_date")
        .agg(money.round_money(F.sum(money.revenue(F.col("total")))).alias("revenue"))
    )
    store_window = Window.partitionBy("store_id").orderBy("order_date")
    month_window = Window.partitionBy("store_id", period_start("month", "order_date"))
    month_to_date = F.sum("revenue").over(month_window.orderBy("order_date"))
    week_change = F.col("revenue") - F.lag("revenue", 7).over(store_window)
    return fill_missing_dates(daily_revenue, ["store_id"], "order_date").withColumns(
        {
            "mean_7d": F.avg(F.col("revenue").cast("double")).over(
                store_window.rowsBetween(-6, 0)
            ),
            "month_to_date": money.round_money(month_to_date, digits=20),
            "week_change": money.round_money(week_change, digits=20),
        }
    )


def estimate_order_value_quantiles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one estimate per month, location and percentile; each is an observed order value."""
    order_values = with_order_totals(orders, lines).select(
        period_start("month", "created_at").alias("month_start"),
        "store_id",
        money.round_money(F.col("total")).alias("value"),
    )
    probabilities = [percent / 100 for percent in PERCENTILES]
    grouping_sets = [["month_start", "store_id"], ["month_start"]]
    quantiles = order_values.groupingSets(grouping_sets, "month_start", "store_id").agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    percentile_map = F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    return quantiles.select(
        "*", F.explode(percentile_map).alias("percent_level", "value_estimate")
    ).select(
        "month_start", "store_id", "percent_level", "order_count", "value_estimate"
    )


def orders_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, revenue and exact distinct customers by day/month/year and store/city/chain.

    A customer counts once per row, even if they ordered on several days or from several stores.
    In contrast, the monthly view of the orders mart can only average daily counts.
    """
    warehouse = Warehouse(spark, data_dir)
    return compute_sales_rollup(warehouse.orders, warehouse.lines, warehouse.stores)


def store_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily store revenue with a 7-day mean, month-to-date total and week-over-week change.

    The orders mart has no row for a day without orders, so a moving average over it would skip
    the worst days. This job fills those dates with 0.
    """
    warehouse = Warehouse(spark, data_dir)
    return compute_revenue_trend(warehouse.orders, warehouse.lines)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly basket value quantiles per store and chain-wide (null `store_id`).

    Quantiles describe typical orders better than the mean, which a few very large orders can skew.
    Basket value includes line discounts but excludes the order discount and delivery cost.
    """
    warehouse = Warehouse(spark, data_dir)
    return estimate_order_value_quantiles(warehouse.orders, warehouse.lines)
