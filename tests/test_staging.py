"""Tests for quarantining rows during staging loads and for deterministic feed sampling."""

import math
from collections import defaultdict
from decimal import Decimal

import pytest

from doorstep import jobs
from doorstep.schemas import FEED_COLUMNS
from doorstep.sources.feeds import read_feed
from doorstep.staging.samples import sample_orders
from tests.support import (
    assert_matches_definition,
    feed_row,
    sort_rows,
    read_published,
    collect_sorted,
    run_sql,
    write_inputs,
)


def test_invalid_export_rows_are_quarantined_with_reject_reasons(spark, tmp_path, out):
    overrides_by_order = {
        1: {"item_price": 1.005, "driver_id": math.nan, "payment_type": ""},
        2: {"item_price": math.inf},
        3: {"driver_id": 1.5, "user_phone": "7" * 51},
        4: {"item_discount": 999.995},
    }
    rows = [
        feed_row(n, item_price=1.0) | overrides
        for n, overrides in overrides_by_order.items()
    ]
    data_dir = write_inputs(tmp_path, deliveries_drop=rows)
    for _ in range(2):
        staged_df = jobs.load_feed_to_staging(spark, data_dir, out)
    assert collect_sorted(staged_df, *overrides_by_order[1]) == [
        (Decimal("1.01"), None, None)
    ]
    assert collect_sorted(
        read_published(spark, out, "staging_quarantine"), "order_id", "reject_reason"
    ) == [
        (2, "invalid:item_price"),
        (3, "too_long:user_phone,invalid:driver_id"),
        (4, "invalid:item_discount"),
    ]


def test_malformed_text_lines_are_quarantined_with_line_numbers(spark, tmp_path, out):
    def make_tsv_line(**fields: str) -> str:
        return "\t".join(fields.get(name, "") for name in FEED_COLUMNS)

    # Synthetic test data: every line except the first is intentionally malformed.
    reason_by_line = {
        make_tsv_line(
            order_id="12.0", item_price="-2.675", item_title=' "a\\b" '
        ): None,
        make_tsv_line(order_id="1")[:-1]: "wrong_field_count",
        make_tsv_line(item_price="1,5"): "invalid:item_price",
        make_tsv_line(created_at="2025-02-29 10:00:00"): "invalid:created_at",
        make_tsv_line(item_quantity="2147483648"): "invalid:item_quantity",
    }
    rows = [{"line_no": n, "raw_line": raw} for n, raw in enumerate(reason_by_line)]
    staged_df = jobs.load_text_to_staging(
        spark, write_inputs(tmp_path, deliveries_text=rows), out
    )
    actual = collect_sorted(staged_df, "order_id", "item_price", "item_title")
    assert actual == [(12, Decimal("-2.68"), ' "a\\b" ')]
    rejected = [
        (n, raw, reason)
        for n, (raw, reason) in enumerate(reason_by_line.items())
        if reason
    ]
    assert collect_sorted(read_published(spark, out, "staging_quarantine")) == rejected


@pytest.mark.parametrize("row_limit", [0, 37, 595])
def test_trial_load_returns_earliest_rows(cluster, awkward_data, row_limit):
    order_by = ", ".join(
        f"{c} NULLS LAST" for c in ("created_at", "order_id", "item_id", *FEED_COLUMNS)
    )
    expected = run_sql(
        awkward_data, f"FROM deliveries_raw ORDER BY {order_by} LIMIT {row_limit}"
    )
    result_df = jobs.trial_load(cluster, awkward_data, row_limit=row_limit)
    assert collect_sorted(result_df) == sort_rows(expected.fetchall())


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_sample_is_representative_and_contains_complete_orders(
    spark, data_dirs, tables, out
):
    data_dir = data_dirs[tables]
    summary_rows = collect_sorted(jobs.sample_feed_orders(spark, data_dir, out))
    sampled_ids = {order_id for order_id, *_ in summary_rows}
    feed_rows = collect_sorted(read_feed(spark, data_dir))
    assert collect_sorted(read_published(spark, out, "feed_sample")) == [
        r for r in feed_rows if r[0] in sampled_ids
    ]
    counts_sql = "SELECT order_id, count(*), count(DISTINCT item_id) FROM deliveries_raw GROUP BY ALL"
    assert summary_rows == sorted(
        r for r in run_sql(data_dir, counts_sql).fetchall() if r[0] in sampled_ids
    )

    strata = defaultdict(set)
    feed_orders = run_sql(
        data_dir, "SELECT order_id, store_id, month(created_at) FROM deliveries_raw"
    )
    for order_id, store_id, month in feed_orders.filter(
        "order_id IS NOT NULL"
    ).fetchall():
        for stratum in ("all", ("store", store_id), ("month", month)):
            strata[stratum].add(order_id)
    for order_ids in strata.values():
        assert abs(
            len(order_ids & sampled_ids) - len(order_ids) / 10
        ) <= 3 + 1.5 * math.sqrt(len(order_ids))


def test_sampling_depends_only_on_seed_and_order_id(spark):
    def collect_sample(num_orders: int, num_partitions: int, seed: int) -> list[tuple]:
        feed_df = spark.range(0, num_orders, numPartitions=num_partitions).toDF(
            "order_id"
        )
        return [
            row
            for row in collect_sorted(sample_orders(feed_df, 0.3, seed))
            if row[0] < 200
        ]

    assert (
        collect_sample(200, 1, seed=5)
        == collect_sample(900, 7, seed=5)
        != collect_sample(200, 1, seed=6)
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("load_feed_to_staging", "deliveries_drop"),
        ("load_text_to_staging", "deliveries_text"),
        ("trial_load", "deliveries_raw"),
        ("orders_daily_lite", "deliveries_raw"),
        ("product_sales_daily_lite", "deliveries_raw"),
    ],
)
def test_feed_path_overrides_default_feed_location(
    spark, empty_data, awkward_data, job, table
):
    result_df = getattr(jobs, job)(
        spark, empty_data, feed_path=f"{awkward_data}/{table}.parquet"
    )
    assert not result_df.isEmpty()
    assert_matches_definition(result_df, job, awkward_data)
