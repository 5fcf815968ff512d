"""Assortment analytics: item and category sales, ABC classification and price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.functions import money
from doorstep.functions.times import explode_periods, period_start
from doorstep.marts.facts import filter_original_lines, get_sales_lines
from doorstep.marts.products import standing
from doorstep.operators.ordered import with_running_totals
from doorstep.sources.scratch import materialize
from doorstep.sources.warehouse import Warehouse

# An item qualifies for a class if higher-ranked items total less than this percentage of turnover.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def get_best_and_worst_sellers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the top and bottom item per store and period, ranked by units descending, then ID."""
    group_keys = ["period_kind", "period_start", "store_id"]
    sort_key = standing("item_id", "units", quantity="units")
    best_seller = F.min(sort_key)
    worst_seller = F.max(sort_key)
    return (
        get_sales_lines(orders, lines)
        .select("*", explode_periods(["day", "week", "month"], "sale_date"))
        .groupBy(*group_keys, "item_id")
        .agg(F.sum("item_quantity").alias("units"))
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("items_sold"),
            best_seller["item_id"].alias("top_item_id"),
            best_seller["units"].alias("top_units"),
            worst_seller["item_id"].alias("worst_item_id"),
            worst_seller["units"].alias("worst_units"),
        )
    )


def compute_category_shares(
    orders: DataFrame, lines: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute turnover share and growth per store, month and category.

    Items missing from `items` are excluded. A null category forms its own group.
    """
    monthly_turnover = (
        get_sales_lines(orders, lines)
        .join(items.select("item_id", "item_category"), "item_id")
        .withColumn("month_start", period_start("month", "sale_date"))
        .groupBy("store_id", "month_start", "item_category")
        .agg(money.round_money(F.sum(money.line_value()), digits=20).alias("turnover"))
    )
    monthly_turnover = materialize(monthly_turnover)
    store_month_keys = ["store_id", "month_start"]
    store_totals = materialize(
        monthly_turnover.groupBy(store_month_keys).agg(
            F.sum("turnover").alias("store_total")
        )
    )
    category_window = Window.partitionBy("store_id", "item_category").orderBy(
        "month_start"
    )
    is_consecutive = F.lag("month_start").over(category_window) == F.add_months(
        "month_start", -1
    )
    previous_turnover = F.when(is_consecutive, F.lag("turnover").over(category_window))
    metrics = {
        "turnover_share": money.safe_divide("turnover", "store_total"),
        "previous_turnover": previous_turnover,
        "growth": money.safe_divide(
            F.col("turnover") - previous_turnover, previous_turnover
        ),
    }
    return (
        monthly_turnover.join(store_totals, store_month_keys)
        .withColumns(metrics)
        .drop("store_total")
    )


def assign_abc_classes(lines: DataFrame) -> DataFrame:
    """Return the rank, cumulative share and ABC class of each item with positive turnover."""
    item_turnover = (
        filter_original_lines(lines)
        .groupBy("item_id")
        .agg(money.round_money(F.sum(money.line_value()), digits=20).alias("turnover"))
        .where(F.col("turnover") > 0)
    )
    measures = {"items": F.lit(1), "turnover": F.col("turnover")}
    ranked = with_running_totals(
        item_turnover, [], [F.desc("turnover"), "item_id"], measures
    )
    preceding_turnover = F.col("turnover_so_far") - F.col("turnover")
    total_turnover = F.col("turnover_in_all")
    abc_class = (
        F.when(preceding_turnover * 100 < total_turnover * CLASS_A_PERCENT, "A")
        .when(preceding_turnover * 100 < total_turnover * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "item_id",
        "turnover",
        F.col("items_so_far").alias("turnover_rank"),
        money.safe_divide("turnover_so_far", total_turnover).alias("running_share"),
        abc_class.alias("abc_class"),
    )


def detect_price_changes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per store, item and date whose price differs from the previous sale date."""
    store_item_keys = ["store_id", "item_id"]
    modal_price = F.min(standing("item_price", quantity="count"))["item_price"]
    daily_prices = (
        get_sales_lines(orders, lines)
        .groupBy(*store_item_keys, "sale_date", "item_price")
        .count()
        .groupBy(*store_item_keys, "sale_date")
        .agg(modal_price.alias("new_price"))
    )
    price_window = Window.partitionBy(store_item_keys).orderBy("sale_date")
    old_price = F.lag("new_price").over(price_window)
    return daily_prices.select(
        *store_item_keys,
        F.col("sale_date").alias("change_date"),
        F.lag("sale_date").over(price_window).alias("previous_date"),
        old_price.alias("old_price"),
        "new_price",
        money.safe_divide(F.col("new_price") - old_price, old_price).alias(
            "change_ratio"
        ),
    ).where(F.col("old_price") != F.col("new_price"))


def product_extremes_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's best- and worst-selling item per day, week and month.

    The product mart only flags these items; this reports both in one row. Items with no sales are
    excluded. If only one item sold, it is both the best and the worst seller.
    """
    warehouse = Warehouse(spark, data_dir)
    return get_best_and_worst_sellers(warehouse.orders, warehouse.lines)


def category_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of monthly store turnover and its month-over-month growth.

    Shows which categories are growing or declining at each store. Growth is null if the category
    had no turnover in the previous calendar month.
    """
    warehouse = Warehouse(spark, data_dir)
    return compute_category_shares(warehouse.orders, warehouse.lines, warehouse.items)


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by turnover and classify them as A, B or C by cumulative share.

    Class A covers the first 80% of turnover and class B the next 15%, which helps purchasing teams
    prioritize items.
    """
    return assign_abc_classes(Warehouse(spark, data_dir).lines)


def item_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each store's price changes from the most frequent line price per item and day.

    The warehouse has no price list, so order lines are the only source of prices. Ties resolve to
    the lowest price, and discounts are ignored.
    """
    warehouse = Warehouse(spark, data_dir)
    return detect_price_changes(warehouse.orders, warehouse.lines)
