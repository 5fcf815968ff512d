"""Approximate jobs match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from doorstep import jobs
from doorstep.definitions import load_sql_definition
from doorstep.quality.profile import KEY_COLUMNS
from doorstep.schemas import FEED_COLUMNS
from tests.support import (
    feed_row,
    line,
    order,
    collect_sorted,
    run_sql,
    write_file,
    write_inputs,
)

pytestmark = pytest.mark.parametrize(
    "tables", ["sample", "awkward", "empty", "crowded"]
)


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory) -> str:
    """Write data beyond each sketch's exact capacity, with IDs near the heavy-hitter threshold."""
    rng, n_orders = Random(5), 60_000
    user_ids = [-1] * (n_orders // 100) + [-2] * (n_orders * 8 // 1000 - 1)
    user_ids += range(n_orders - len(user_ids))
    rng.shuffle(user_ids)
    orders = [
        order(i, f"2025-01-{i % 9 + 10}", user_id=user_id)
        for i, user_id in enumerate(user_ids)
    ]
    data_dir = tmp_path_factory.mktemp("crowded")
    for part in range(3):
        feed = [feed_row(**row) for row in orders[part::3]]
        write_file(
            data_dir / "deliveries_raw.parquet" / f"{part}.parquet",
            "deliveries_raw",
            feed,
        )
    return write_inputs(
        data_dir,
        norm_orders=orders,
        norm_order_items=[
            line(i, 1, item_price=rng.randrange(10**6)) for i in range(n_orders)
        ],
    )


@pytest.fixture
def data(data_dirs, crowded_data, tables) -> str:
    return crowded_data if tables == "crowded" else data_dirs[tables]


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def feed_columns(data_dir: str) -> dict[str, list]:
    rows = run_sql(data_dir, "FROM deliveries_raw").fetchall()
    return {name: [row[i] for row in rows] for i, name in enumerate(FEED_COLUMNS)}


def test_feed_profile(spark, data):
    expected = []
    for position, (name, column) in enumerate(feed_columns(data).items(), 1):
        counts = (
            len(column),
            column.count(None),
            approx_count(len(set(column) - {None})),
        )
        bounds = [
            agg(
                (value for value in column if isinstance(value, value_type)),
                default=None,
            )
            for value_type in (int | Decimal, datetime)
            for agg in (min, max)
        ]
        max_length = max(
            (len(value) for value in column if isinstance(value, str)), default=None
        )
        expected.append((name, position, *counts, *bounds, max_length))
    assert collect_sorted(jobs.feed_profile(spark, data)) == sorted(expected)


def test_heavy_keys(spark, data):
    actual = collect_sorted(jobs.approx_heavy_keys(spark, data))
    columns = feed_columns(data)
    for name in KEY_COLUMNS:
        counts = Counter(value for value in columns[name] if value is not None)
        n = counts.total()
        reported = {key: metrics for column, key, *metrics in actual if column == name}
        assert {
            key for key, count in counts.items() if count >= 0.01 * n
        } <= reported.keys()
        for key, metrics in reported.items():
            assert counts[key] >= 0.008 * n
            assert metrics == [pytest.approx(counts[key], abs=0.002 * n), n]


def test_unique_customers(spark, data):
    groups = defaultdict(list)
    orders = run_sql(
        data, "SELECT created_at::DATE, store_id, user_id FROM norm_orders"
    )
    for day, store_id, user_id in orders.fetchall():
        period_starts = {
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
            "all": None,
        }
        for period, start in period_starts.items():
            groups[period, start, store_id].append(user_id)
            groups[period, start, None].append(user_id)
    actual = collect_sorted(jobs.approx_unique_customers(spark, data))
    assert len(actual) == len(groups)
    assert {row[:3]: row[3:] for row in actual} == {
        group: (len(user_ids), approx_count(len(set(user_ids))))
        for group, user_ids in groups.items()
    }


def test_order_value_quantiles(spark, data):
    groups = defaultdict(list)
    orders = run_sql(data, load_sql_definition("order_financials")).order("turnover")
    for day, store_id, value in orders.select(
        "order_date", "store_id", "turnover"
    ).fetchall():
        groups[day.replace(day=1), store_id].append(value)
        groups[day.replace(day=1), None].append(value)

    estimates = defaultdict(dict)
    for *group, percentile, n, estimate in collect_sorted(
        jobs.approx_order_value_quantiles(spark, data)
    ):
        values = groups[tuple(group)]
        assert n == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.005) * n + 1
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.005) * n - 1
        estimates[tuple(group)][percentile] = estimate
    assert estimates.keys() == groups.keys()
    for by_percentile in estimates.values():
        assert list(by_percentile) == [25, 50, 75, 90, 99]
        assert list(by_percentile.values()) == sorted(by_percentile.values())
