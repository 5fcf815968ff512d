"""Tests that heavy jobs scale task count with row count, even with few shuffle partitions set."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from doorstep import jobs, sizing
from tests.support import (
    SimulatedFailure,
    feed_row,
    line,
    order,
    new_session_with_settings,
    write_file,
    write_inputs,
)

LINE_COUNT = 800


@pytest.fixture(scope="module")
def sales(tmp_path_factory) -> str:
    """Write order lines and a feed with equal row counts, four files each. Each item sells once."""
    data_dir = tmp_path_factory.mktemp("sales")
    for table, make_row in (("norm_order_items", line), ("deliveries_raw", feed_row)):
        rows = [make_row(item_id // 4, item_id) for item_id in range(LINE_COUNT)]
        for part in range(4):
            write_file(
                data_dir / f"{table}.parquet" / f"{part}.parquet", table, rows[part::4]
            )
    return write_inputs(
        data_dir,
        norm_orders=[order(n, user_id=n % 20) for n in range(LINE_COUNT // 4)],
        norm_items=[{"item_id": n, "item_title": "Хлеб"} for n in range(LINE_COUNT)],
        norm_stores=[{"store_id": 1, "store_address": "Москва"}],
    )


@pytest.fixture
def narrow(spark, monkeypatch):
    """Return a session with one shuffle partition and task sizes scaled down for `sales`."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", LINE_COUNT // 8)
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.files.minPartitionNum": "100",
    }
    return new_session_with_settings(spark, settings)


def test_sized_tasks_restores_settings_after_overlapping_contexts_and_failure(narrow):
    narrow.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    original_settings = narrow.conf.getAll
    larger_context = sizing.sized_tasks(
        narrow.range(LINE_COUNT), narrow.range(LINE_COUNT)
    )
    larger_context.__enter__()
    with pytest.raises(SimulatedFailure), sizing.sized_tasks(narrow.range(LINE_COUNT)):
        larger_context.__exit__(None, None, None)
        assert narrow.conf.get(sizing.SHUFFLE_TASKS) == "16"
        assert narrow.conf.get("spark.sql.files.maxPartitionBytes") == str(
            sizing.TASK_BYTES
        )
        assert narrow.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1"
        raise SimulatedFailure
    assert narrow.conf.getAll == original_settings
