"""Tests for warehouse merge output, failure recovery and idempotency."""

from datetime import date
from pathlib import Path

import pytest

from doorstep import jobs
from doorstep.definitions import load_sql_definition
from doorstep.schemas import DELIVERY_HISTORY, ENTITIES, LOADED_AT, ORDER_ITEMS, ORDERS
from doorstep.sources.warehouse import Warehouse, WritableWarehouse
from tests.support import (
    SimulatedFailure,
    at,
    feed_row,
    sort_rows,
    line,
    order,
    read_published,
    collect_sorted,
    run_sql,
    stopping_before_publishing,
    write_inputs,
)

OLD_TIMESTAMP = at("2020-01-01")


def snapshot_warehouse(spark, warehouse_dir: str) -> dict:
    return {
        entity.name: collect_sorted(Warehouse(spark, warehouse_dir).read(entity))
        for entity in ENTITIES
    }


@pytest.mark.parametrize(
    "job, lines, history",
    [
        ("normalize_upsert", "rebuild_order_items", "rebuild_delivery_history"),
        ("normalize_incremental", "merged_lines", "merged_history"),
    ],
)
def test_upsert_recovers_from_failure_and_is_idempotent(
    spark, awkward_data, out, job, lines, history
):
    normalize = getattr(jobs, job)
    with stopping_before_publishing("norm_order_items"), pytest.raises(
        SimulatedFailure
    ):
        normalize(spark, awkward_data, out)
    normalize(spark, awkward_data, out)

    definitions = {
        ORDERS: "upsert_orders",
        ORDER_ITEMS: lines,
        DELIVERY_HISTORY: history,
    }
    for entity, name in definitions.items():
        actual_df = Warehouse(spark, out).read(entity)
        expected = (
            run_sql(awkward_data, load_sql_definition(name))
            .select(*entity.values)
            .fetchall()
        )
        assert collect_sorted(actual_df, *entity.values) == sort_rows(expected)
        assert len(set(collect_sorted(actual_df, entity.key))) == len(expected)

    snapshot_before = snapshot_warehouse(spark, out)
    normalize(spark, awkward_data, out)
    assert snapshot_warehouse(spark, out) == snapshot_before


def test_insert_only_retry_creates_no_duplicates(spark, awkward_data, out):
    with stopping_before_publishing("norm_orders"), pytest.raises(SimulatedFailure):
        jobs.normalize_insert_only(spark, awkward_data, out)
    report_df = jobs.normalize_insert_only(spark, awkward_data, out)

    expected = run_sql(awkward_data, load_sql_definition("normalize_insert_only"))
    expected_counts = dict(expected.select("table_name", "rows_after").fetchall())
    initial_snapshot = snapshot_warehouse(spark, awkward_data)
    for name, rows in snapshot_warehouse(spark, out).items():
        assert len({row[0] for row in rows}) == len(rows) == expected_counts[name]
        assert set(initial_snapshot[name]) <= set(rows)
    assert collect_sorted(report_df.where("rows_inserted > 0"), "table_name") == [
        ("orders",)
    ]


def test_insert_only_uses_earliest_row_for_new_key(spark, tmp_path, out):
    feed = [
        feed_row(1, created_at="2025-03-02", item_title="Новое", store_id=2),
        feed_row(
            1, created_at="2025-03-01", item_title="Старое", delivered_at="2025-03-03"
        ),
        feed_row(2, created_at=None, item_title="Без даты"),
    ]
    jobs.normalize_insert_only(spark, write_inputs(tmp_path, deliveries_raw=feed), out)
    warehouse = Warehouse(spark, out)
    assert collect_sorted(warehouse.items, "item_title") == [("Старое",)]
    assert collect_sorted(warehouse.orders, "order_id", "store_id") == [(1, 1)]
    assert collect_sorted(
        warehouse.history, "assigned_at", "removed_at", "is_final_driver"
    ) == [
        (at("2025-03-01"), None, True),
        (at("2025-03-02"), None, False),
    ]


def test_upserts_preserve_loaded_at_and_quarantine_incomplete_orders(
    spark, tmp_path, out
):
    data_dir = write_inputs(
        tmp_path,
        norm_orders=[order(1, loaded_at=OLD_TIMESTAMP)],
        norm_items=[{"item_id": 1, "item_title": "Прежнее", LOADED_AT: OLD_TIMESTAMP}],
        deliveries_raw=[
            feed_row(1, paid_at=OLD_TIMESTAMP),
            feed_row(2, 2),
            feed_row(3, user_id=None),
        ],
    )
    jobs.upsert_orders(spark, data_dir, out)
    jobs.upsert_dimensions(spark, data_dir, out)
    for table, key in (("norm_orders", "order_id"), ("norm_items", "item_id")):
        loaded_at_by_key = dict(
            collect_sorted(read_published(spark, out, table), key, LOADED_AT)
        )
        assert loaded_at_by_key.keys() == {1, 2}
        assert loaded_at_by_key[1] == OLD_TIMESTAMP < loaded_at_by_key[2]
    quarantine_df = read_published(spark, out, "orders_quarantine")
    assert collect_sorted(quarantine_df, "order_id", "reject_reason") == [
        (3, "missing:user_id")
    ]


def test_invalid_quantities_are_kept_in_order_items_and_reported(spark, tmp_path, out):
    feed = [
        feed_row(1),
        feed_row(2),
        feed_row(2, item_quantity=-1, item_canceled_quantity=-1),
    ]
    lines_df = jobs.rebuild_order_items(
        spark, write_inputs(tmp_path, deliveries_raw=feed), out
    )
    assert collect_sorted(lines_df, "order_id", "item_quantity") == [(1, 1), (2, 0)]
    suspect_rows = collect_sorted(
        read_published(spark, out, "order_items_suspect"), "order_id", "broken_rules"
    )
    assert suspect_rows == [(2, "item_quantity,item_canceled_quantity")]


def test_failed_purge_creates_no_orphans_and_completes_on_retry(spark, tmp_path, out):
    data_dir = write_inputs(
        tmp_path,
        norm_orders=[order(1, "2025-01-09 23:59:59.999999"), order(2, "2025-01-10")],
        norm_order_items=[line(1, 1), line(2, 1), line(99, 1)],
    )
    warehouse = WritableWarehouse(spark, data_dir, out)
    cutoff = date(2025, 1, 10)
    with stopping_before_publishing("norm_order_items"), pytest.raises(
        SimulatedFailure
    ):
        jobs.purge_orders_cascade(spark, data_dir, out, cutoff)
    assert warehouse.orders.count() == 2

    jobs.purge_orders_cascade(spark, data_dir, out, cutoff)
    assert collect_sorted(warehouse.orders, "order_id") == [(2,)]
    assert collect_sorted(warehouse.lines, "order_id") == [(2,), (99,)]
    rerun_report_df = jobs.purge_orders_cascade(spark, data_dir, out, cutoff)
    assert collect_sorted(rerun_report_df, "rows_deleted") == [(0,)] * 3


def test_export_is_partitioned_by_month(spark, tmp_path, out):
    orders = [
        order(1, "2024-12-31 23:59"),
        order(2, "2025-01-01"),
        order(3, "2025-01-31"),
    ]
    export_df = jobs.export_wide_feed(
        spark, write_inputs(tmp_path, norm_orders=orders), out
    )
    partitions = {Path(path).parent.name for path in export_df.inputFiles()}
    assert partitions == {"created_month=2024-12", "created_month=2025-01"}
