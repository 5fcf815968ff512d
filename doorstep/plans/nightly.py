"""The nightly batch: stage the feed, normalise it, build the marts and validate the results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.money import round_money
from doorstep.marts.daily import BUILDERS, write_daily_marts
from doorstep.marts.layouts import Mart
from doorstep.operators.combine import union_all
from doorstep.plans.refresh import refresh_mart
from doorstep.quality.constraints import Tables, constraint_report, fail_on_violations
from doorstep.quality.marts import validate
from doorstep.session import run_concurrently
from doorstep.sizing import sized_tasks
from doorstep.sources import files
from doorstep.sources.feeds import FEED, input_path, read_feed
from doorstep.sources.tables import Table, save
from doorstep.sources.warehouse import DATE_PARTITIONED_ENTITIES, WritableWarehouse
from doorstep.staging.conversion import convert_typed
from doorstep.staging.loads import STAGING, write_split
from doorstep.warehouse.upsert import merge_feed, get_affected_dates

log = logging.getLogger(__name__)


def nightly_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_path: str | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Run the nightly batch on the feed in `data_dir` and return a summary of the output tables.

    The warehouse in `output_dir` starts empty, and each nightly feed is merged into it. A failed
    stage aborts the run. Every table records which feed files it was built from, so a rerun skips
    completed tables and resumes at the first incomplete one.

    A feed contains the full history, or only new and changed orders if `incremental` is set.
    Incremental runs rewrite only the affected partitions; other mart partitions keep their labels.
    """
    feed = read_feed(spark, data_dir, feed_path)
    mode = "incremental" if incremental else "full"
    source = (
        f"{files.fingerprint(spark, feed_path or input_path(data_dir, FEED))} {mode}"
    )
    warehouse = WritableWarehouse(spark, None, output_dir)
    warehouse_dir = warehouse.output_dir
    can_refresh = incremental and _is_previous_run_complete(
        spark, warehouse_dir, source
    )

    log.info("Staging feed %s in %s", source, warehouse_dir)
    with sized_tasks(feed):
        staged = write_split(
            feed, convert_typed(feed), warehouse_dir, STAGING, source
        ).accepted

    log.info("Merging it into the normalised tables")
    merged = merge_feed(staged, warehouse, source=source, incremental=incremental)
    tables = {entity: table.rows for entity, table in merged.items()}

    log.info("Building the daily marts")
    if can_refresh:
        affected_dates = get_affected_dates(staged, warehouse)
        with sized_tasks(warehouse.orders, warehouse.lines):
            refreshed = {
                mart: refresh_mart(mart, warehouse, affected_dates, source)
                for mart in BUILDERS
            }
        marts = {mart: df.drop("refreshed") for mart, df in refreshed.items()}
    else:
        marts = write_daily_marts(warehouse, warehouse_dir, source)

    log.info("Validating tables and marts")
    run_concurrently(
        spark,
        [
            lambda: _validate_tables(tables, warehouse_dir, source),
            lambda: validate(marts, warehouse_dir, source),
        ],
    )

    tables_by_name = {
        STAGING: staged,
        **{entity.name: df for entity, df in tables.items()},
    }
    return union_all(
        [
            *(_describe_table(name, df) for name, df in tables_by_name.items()),
            *(_describe_mart(mart, df) for mart, df in marts.items()),
        ]
    )


def _is_previous_run_complete(
    spark: SparkSession, warehouse_dir: str, source: str
) -> bool:
    """Return whether the marts include all previous feeds. If not, they need a full rebuild."""
    staging_version = Table(spark, warehouse_dir, STAGING).current()
    if staging_version is None or staging_version.source == source:
        return False
    table_names = [mart.name for mart in BUILDERS] + [
        entity.table_name for entity in DATE_PARTITIONED_ENTITIES
    ]
    return all(
        Table(spark, warehouse_dir, name).is_built_from(staging_version.source)
        for name in table_names
    )


def _validate_tables(tables: Tables, warehouse_dir: str, source: str) -> None:
    """Report all constraint violations, but fail only on duplicate keys, which fan out mart rows."""
    with sized_tasks(*tables.values()):
        report = save(
            constraint_report(tables), warehouse_dir, "constraint_report", source=source
        )
    key_checks = report.where(F.col("rule_kind").isin("primary_key", "unique"))
    fail_on_violations(key_checks, "The normalised tables have repeated keys")


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))


def _describe_mart(mart: Mart, df: DataFrame) -> DataFrame:
    return df.agg(
        F.lit(mart.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.min(mart.date).alias("min_date"),
        F.max(mart.date).alias("max_date"),
        round_money(F.sum(mart.amount), digits=20).alias("total_amount"),
    )
