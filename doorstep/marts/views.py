"""Monthly views for analysts.

Each job registers its result and the underlying daily mart as temporary views under their own
names, so they can be queried with `spark.sql`. The daily mart is read from `data_dir` if it has
been published there, and is otherwise built from the normalised tables.

The views are defined in SQL and reference the marts by name. Creating one triggers at most a count
of the mart, query filters are pushed down for partition pruning, and a mart republished in the same
session is reflected in its views.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorstep.marts.daily import materialize_mart
from doorstep.marts.layouts import ORDERS_DAILY, PRODUCT_SALES_DAILY, Mart
from doorstep.marts.orders import orders_daily_of
from doorstep.sizing import estimate_task_count
from doorstep.sources.tables import VIEW_SETTING
from doorstep.sources.warehouse import Warehouse

# Totals per store and month; ratios and distinct counts are unweighted averages of daily values.
ORDERS_MONTHLY_SQL = """
    SELECT order_year, order_month, city, store_id,
           sum(total_orders) AS total_orders,
           sum(paid_orders) AS paid_orders,
           sum(delivered_orders) AS delivered_orders,
           sum(canceled_orders) AS canceled_orders,
           sum(canceled_after_delivery) AS canceled_after_delivery,
           sum(service_error_cancels) AS service_error_cancels,
           avg(unique_customers) AS avg_unique_customers,
           cast(sum(turnover) AS decimal(20, 2)) AS turnover,
           cast(sum(revenue) AS decimal(20, 2)) AS revenue,
           cast(sum(profit) AS decimal(20, 2)) AS profit,
           avg(avg_check) AS avg_check,
           avg(orders_per_customer) AS orders_per_customer,
           avg(revenue_per_customer) AS revenue_per_customer,
           sum(orders_with_driver_change) AS orders_with_driver_change,
           avg(active_drivers) AS avg_active_drivers
    FROM orders_daily
    GROUP BY ALL
    ORDER BY order_year, order_month, city NULLS LAST, store_id
"""
# Totals per store, month and item; an item is flagged if any of its daily rows is. A group has at
# most 31 rows, so map-side aggregation saves little, and the daily rows are repartitioned into
# `tasks` partitions first.
PRODUCT_SALES_MONTHLY_SQL = """
    SELECT sale_year, sale_month, city, store_id, item_id, item_title, category,
           sum(total_ordered_quantity) AS total_ordered_quantity,
           sum(total_canceled_quantity) AS total_canceled_quantity,
           sum(orders_with_item) AS orders_with_item,
           sum(orders_with_canceled_items) AS orders_with_canceled_items,
           cast(sum(item_turnover) AS decimal(20, 2)) AS item_turnover,
           avg(cancel_rate) AS avg_cancel_rate,
           max(is_monthly_top_product) AS is_monthly_top_product,
           max(is_monthly_worst_product) AS is_monthly_worst_product
    FROM (
        SELECT /*+ REPARTITION({tasks}, sale_year, sale_month, store_id, item_id) */ *
        FROM product_sales_daily
    )
    GROUP BY ALL
    ORDER BY sale_year, sale_month, city, store_id, total_ordered_quantity DESC, item_id
"""
# Each store-month is ranked in range buckets that follow the sort order: a rank is the row number
# within the bucket plus the row count of all preceding buckets. The single task that computes a
# store-month's offsets therefore sees only one row per bucket.
TOP_PRODUCTS_MONTHLY_SQL = """
    WITH sold AS (
        SELECT *,
               array(-total_ordered_quantity, shiftright(item_id, 16)) AS quantity_slice,
               floor(-sign(item_turnover) * log1p(abs(item_turnover)) * 64) AS turnover_slice
        FROM product_sales_monthly
        WHERE total_ordered_quantity > 0 OR is_monthly_top_product = 1
    ),
    by_quantity AS (
        SELECT {month}, quantity_slice,
               sum(count(*)) OVER (PARTITION BY {month} ORDER BY quantity_slice) - count(*) AS ahead
        FROM sold
        GROUP BY {month}, quantity_slice
    ),
    by_turnover AS (
        SELECT {month}, turnover_slice,
               sum(count(*)) OVER (PARTITION BY {month} ORDER BY turnover_slice) - count(*) AS ahead
        FROM sold
        GROUP BY {month}, turnover_slice
    ),
    ranked AS (
        SELECT * EXCEPT (ahead),
               ahead + row_number() OVER (
                   PARTITION BY {month}, turnover_slice ORDER BY item_turnover DESC, item_id
               ) AS rank_by_turnover
        FROM (SELECT /*+ REPARTITION({tasks}, {month}, turnover_slice) */ * FROM sold)
        JOIN by_turnover USING ({month}, turnover_slice)
    )
    SELECT sale_year, sale_month, city, store_id, item_id, item_title, category,
           total_ordered_quantity, item_turnover,
           by_quantity.ahead + row_number() OVER (
               PARTITION BY {month}, quantity_slice ORDER BY item_id
           ) AS rank_by_quantity,
           rank_by_turnover
    FROM (SELECT /*+ REPARTITION({tasks}, {month}, quantity_slice) */ * FROM ranked)
    JOIN by_quantity USING ({month}, quantity_slice)
"""


def _create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return spark.table(name)


def _register_mart_view(
    spark: SparkSession,
    data_dir: str,
    mart: Mart,
    build_mart: Callable[[Warehouse], DataFrame],
) -> None:
    published_table = mart.table(spark, data_dir)
    if published_table.exists():
        published_table.offer_as_view()
    else:
        build_mart(Warehouse(spark, data_dir)).createOrReplaceTempView(mart.name)
        spark.conf.set(VIEW_SETTING + mart.name, published_table.path)


def _register_monthly_sales_view(spark: SparkSession, data_dir: str) -> int:
    """Register the monthly product sales view and return the task count for the daily mart."""
    build_mart = partial(materialize_mart, PRODUCT_SALES_DAILY)
    _register_mart_view(spark, data_dir, PRODUCT_SALES_DAILY, build_mart)
    daily_sales = spark.table(PRODUCT_SALES_DAILY.name)
    n_tasks = max(
        estimate_task_count(daily_sales), spark.sparkContext.defaultParallelism
    )
    _create_view(
        spark, "product_sales_monthly", PRODUCT_SALES_MONTHLY_SQL.format(tasks=n_tasks)
    )
    return n_tasks


def orders_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the monthly view of the orders mart, sorted by year, month, city and store.

    Counts and monetary amounts are sums of the daily rows. Customers, drivers and ratios are
    averaged over days with orders; see `orders_rollup` for true monthly distinct customer counts.
    """
    _register_mart_view(spark, data_dir, ORDERS_DAILY, orders_daily_of)
    return _create_view(spark, "orders_monthly", ORDERS_MONTHLY_SQL)


def product_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the monthly view of the product mart, with each store's best sellers first.

    Has one row per month, store and item, aggregated from the already rounded daily rows.
    """
    _register_monthly_sales_view(spark, data_dir)
    return spark.table("product_sales_monthly")


def top_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view that ranks each store's items per month, by quantity and by turnover.

    No limit is applied, so consumers can choose their own top N. Ties go to the smaller item id.
    """
    n_tasks = _register_monthly_sales_view(spark, data_dir)
    query = TOP_PRODUCTS_MONTHLY_SQL.format(
        tasks=n_tasks, month="sale_year, sale_month, store_id"
    )
    return _create_view(spark, "top_products_monthly", query)
