"""Tests for the marts: a hand-built one-day dataset, named views and file skipping."""

import re
from datetime import date

import pytest

from doorstep import jobs
from doorstep.marts.light import get_recent_orders
from doorstep.sources.warehouse import Warehouse
from tests.support import (
    feed_row,
    line,
    order,
    read_published,
    collect_sorted,
    new_session_with_settings,
    write_file,
    write_inputs,
)

NOON, ONE, TWO = (f"2025-01-10 {hour}:00" for hour in (12, 13, 14))


@pytest.fixture(scope="module")
def friday(tmp_path_factory) -> str:
    """Write inputs with four orders: regular, unpaid, fully replaced and without line items.

    The feed contains two versions of an order across a year boundary, with the later version
    duplicated, and an update that marks order 2 as paid.
    """
    latest_row = feed_row(
        7, created_at="2025-01-01", delivered_at="2025-01-02", item_price="20.01"
    )
    return write_inputs(
        tmp_path_factory.mktemp("friday"),
        deliveries_raw=[
            *(
                feed_row(7, created_at="2024-12-31 23:59", item_discount="50"),
                latest_row,
                latest_row,
            ),
            feed_row(2, 2, paid_at=NOON, item_price="0.05", item_discount="50"),
        ],
        norm_users=[{"user_id": 1, "user_phone": ""}],
        norm_stores=[{"store_id": 1, "store_address": "Казань, трасса Москва — Уфа"}],
        norm_items=[{"item_id": i, "item_title": f"Товар {i}"} for i in (1, 2, 3)],
        norm_orders=[
            order(
                1, paid_at=NOON, delivered_at=ONE, canceled_at=TWO, order_discount="10"
            ),
            order(2, order_cancellation_reason="Ошибка приложения", delivery_cost="99"),
            order(3, user_id=2, paid_at=NOON, delivery_cost="20"),
            order(4, paid_at=NOON, delivery_cost="7"),
        ],
        norm_order_items=[
            line(1, 1, item_price="100", item_quantity=2, item_discount="50"),
            line(1, 2, item_price="0.05", item_canceled_quantity=1),
            line(2, 2, item_price="0.05", item_discount="50"),
            line(3, 3, item_quantity=9, item_replaced_id=1),
        ],
        norm_delivery_history=[
            {
                "delivery_id": i,
                "order_id": order_id,
                "driver_id": i,
                "assigned_at": NOON,
            }
            for i, order_id in enumerate([1, 1, 2])
        ],
    )


@pytest.mark.parametrize("job", ["orders_daily_30d", "product_sales_daily_30d"])
def test_rolling_mart_drops_days_outside_current_window(spark, friday, out, job):
    assert not getattr(jobs, job)(spark, friday, out, as_of=date(2025, 2, 9)).isEmpty()
    getattr(jobs, job)(spark, friday, out, as_of=date(2025, 2, 10))
    assert read_published(spark, out, job).isEmpty()


def test_monthly_views_over_published_marts_are_queryable_by_name(spark, friday, out):
    session = spark.newSession()
    jobs.validate_marts(session, friday, out)
    jobs.orders_monthly(session, out)
    jobs.top_products_monthly(session, out)
    result_df = session.sql("""
        SELECT total_orders, item_id, avg_cancel_rate
        FROM orders_monthly
        JOIN product_sales_monthly USING (store_id)
        JOIN top_products_monthly USING (store_id, item_id)
        WHERE rank_by_turnover = 2
        """)
    assert collect_sorted(result_df) == [(4, 2, 0.5)]


def test_monthly_product_view_sorts_by_quantity_descending(cluster, awkward_data):
    sort_keys = [
        (
            row.sale_year,
            row.sale_month,
            row.city,
            row.store_id,
            -row.total_ordered_quantity,
        )
        for row in jobs.product_sales_monthly(cluster, awkward_data).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_rolling_window_skips_files_with_older_orders(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, norm_orders=[order(n, "2024-01-01") for n in range(100)]
    )
    write_file(
        tmp_path / "norm_orders.parquet" / "new.parquet", "norm_orders", [order(100)]
    )
    session = new_session_with_settings(spark, {"spark.sql.adaptive.enabled": "false"})
    orders_df, _ = get_recent_orders(
        Warehouse(session, data_dir).orders, date(2025, 1, 15)
    )
    assert len(orders_df.collect()) == 1
    scan = orders_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1
