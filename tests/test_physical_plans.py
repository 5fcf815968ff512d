"""Tests that heavy jobs keep scalable physical plans, with few scans and no row expansion."""

import re

import pytest
from pyspark.sql import DataFrame

from doorstep import jobs
from doorstep.marts.light import count_units
from doorstep.operators import graphs
from doorstep.sources.feeds import read_feed
from doorstep.sources.scratch import materialize
from doorstep.sources.warehouse import Warehouse
from doorstep.staging.samples import get_earliest_rows


@pytest.fixture
def plan_of(capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def count_scans(plan: str, table: str) -> int:
    return len(re.findall(rf"^Location: .*/{table}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("build", [count_units])
def test_product_marts_scan_and_shuffle_order_lines_once(
    cluster, awkward_data, plan_of, build
):
    warehouse = Warehouse(cluster, awkward_data)
    plan = plan_of(build(warehouse.orders, warehouse.lines, warehouse.items))
    assert (
        count_scans(plan, "norm_order_items") == count_scans(plan, "norm_orders") == 1
    )
    # Two shuffles each for the orders and items joins, plus one for the daily aggregation.
    assert steps(plan, "Exchange") == 5
    assert steps(plan, "Expand") == 0


@pytest.mark.parametrize("job", [jobs.normalize_upsert, jobs.normalize_insert_only])
def test_merge_report_scans_feed_once(cluster, awkward_data, plan_of, job):
    plan = plan_of(job(cluster, awkward_data))
    assert steps(plan, "Scan parquet") == count_scans(plan, "deliveries_raw") == 1
    assert steps(plan, "Expand") == 0


def test_trial_load_scans_in_parallel_and_filters_before_sorting(
    cluster, awkward_data, plan_of
):
    plan = plan_of(get_earliest_rows(read_feed(cluster, awkward_data), 5))
    assert steps(plan, "Filter") == steps(plan, "TakeOrderedAndProject") == 1
    assert steps(plan, "Coalesce") == steps(plan, "Exchange") == 0


def test_page_rank_does_not_broadcast(spark, plan_of, monkeypatch):
    plans = []

    def record_plan_and_materialize(df: DataFrame) -> DataFrame:
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(graphs, "materialize", record_plan_and_materialize)
    ring_edges_df = spark.range(4).selectExpr(
        "id AS source", "(id + 1) % 4 AS target", "1 AS weight"
    )
    scores = graphs.page_rank(ring_edges_df, damping=0.5).collect()
    assert [row.score for row in scores] == pytest.approx([0.25] * 4)
    assert plans and not any(steps(plan, "BroadcastExchange") for plan in plans)
