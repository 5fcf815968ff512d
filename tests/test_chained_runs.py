"""Tests for what consecutive jobs on the same warehouse overwrite, preserve and read."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from doorstep import jobs
from doorstep.errors import DataQualityError
from doorstep.schemas import FEED_SCHEMA, ORDER_ITEMS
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

DAYS = ["2024-11-05", "2025-01-10", "2025-01-11"]
HISTORY = [feed_row(order_id, created_at=day) for order_id, day in enumerate(DAYS)]


def write_feed_file(feed_dir: Path, name: str, *rows: dict) -> str:
    write_file(feed_dir / name, "deliveries_raw", rows)
    return str(feed_dir / name)


def list_table_files(spark, output_dir: str, table_name: str) -> set[str]:
    return set(read_published(spark, output_dir, table_name).inputFiles())


def partition_values(paths: set[str]) -> set[str]:
    return {Path(path).parent.name.split("=")[1] for path in paths}


def test_each_export_is_plain_parquet_with_feed_schema(spark, tmp_path, out):
    data_dir = write_inputs(tmp_path, deliveries_raw=HISTORY)
    jobs.normalize_upsert(spark, data_dir, out)
    assert Warehouse(spark, out).lines.schema == ORDER_ITEMS.schema
    jobs.rebuild_order_items(spark, data_dir, out)
    for _ in range(2):
        jobs.export_wide_feed(spark, out, out)
    reader = spark.read.schema(FEED_SCHEMA)
    exports = [
        reader.parquet(str(export_dir))
        for export_dir in Path(out, "wide_feed").iterdir()
    ]
    assert [collect_sorted(df, "item_quantity") for df in exports] == [[(1,)] * 3] * 2


def test_upsert_fails_when_quantity_overflows_int(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, deliveries_raw=[feed_row(1, item_quantity=2**31 - 1)] * 2
    )
    with pytest.raises(PySparkException, match="does not fit"):
        jobs.normalize_upsert(
            new_session_with_settings(spark, {"spark.sql.ansi.enabled": "false"}),
            data_dir,
        )


def test_new_ids_do_not_collide_with_existing_boundary_ids(spark, tmp_path):
    ids = [-(2**63), 0, 2**52 - 1, 2**63 - 1]
    existing_items = [line(9, n, order_item_id=value) for n, value in enumerate(ids)]
    data_dir = write_inputs(
        tmp_path, norm_order_items=existing_items, deliveries_raw=HISTORY
    )
    assert (
        len(
            set(
                collect_sorted(
                    jobs.insert_new_order_items(spark, data_dir), "order_item_id"
                )
            )
        )
        == 7
    )


def test_erasure_is_idempotent_and_reports_stale_files_with_pii(spark, tmp_path, out):
    data_dir = write_inputs(
        tmp_path, norm_orders=[order(1, DAYS[0]), order(2, user_id=2)]
    )
    for _ in range(2):
        customers = jobs.erase_inactive_customers(spark, data_dir, out)
        assert collect_sorted(customers, "user_id", "erased_addresses") == [
            (1, 1),
            (2, 0),
        ]
    with pytest.raises(DataQualityError, match="norm_orders/data/write="):
        jobs.erase_inactive_customers(spark, data_dir, out, date(2025, 2, 1))
