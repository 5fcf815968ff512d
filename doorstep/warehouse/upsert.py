"""Normalise by upsert: apply the feed's latest values and rebuild lines and history from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.rows import (
    all_not_null,
    as_int,
    concat_true_condition_names,
    stack_rows,
)
from doorstep.functions.times import load_time, period_start
from doorstep.operators.combine import build_id_range_filter, join_skewed, union_all
from doorstep.operators.keys import find_surrogate_key_offset, with_surrogate_key
from doorstep.operators.merge import upsert, with_merge_action
from doorstep.quality.constraints import constraint_report, value_rules
from doorstep.schemas import (
    DELIVERY_HISTORY,
    DIMENSIONS,
    ENTITIES,
    LOADED_AT,
    ORDER_ITEMS,
    ORDERS,
    QUANTITY_COLUMNS,
    STATUS_TIMES,
    Entity,
)
from doorstep.session import run_concurrently
from doorstep.sizing import sized_tasks
from doorstep.sources.feeds import read_feed
from doorstep.sources.tables import WriteResult, save
from doorstep.sources.warehouse import Warehouse, WritableWarehouse
from doorstep.staging.conversion import REJECT_REASON
from doorstep.warehouse import entities

# Natural key and aggregation function for each table that is rebuilt instead of upserted.
_REBUILD_SPECS = {
    ORDER_ITEMS: (entities.LINE_KEY, entities.folded_lines),
    DELIVERY_HISTORY: (entities.ASSIGNMENT_KEY, entities.folded_assignments),
}


def get_affected_dates(feed: DataFrame, warehouse: Warehouse) -> list[date]:
    """Return the creation dates of the feed's orders, using the stored date for existing orders.

    The result is the same before and after the merge.
    """
    existing = warehouse.orders.select(ORDERS.key, "created_at")
    candidates = existing.where(build_id_range_filter(feed, ORDERS.key))
    matched_orders = candidates.join(
        feed.select(ORDERS.key).distinct(), ORDERS.key, "left_semi"
    )
    new_orders = (
        feed.where(all_not_null(ORDERS.required))
        .groupBy(ORDERS.key)
        .agg(F.max("created_at").alias("created_at"))
        .join(candidates.select(ORDERS.key), ORDERS.key, "left_anti")
    )
    days = (
        matched_orders.unionByName(new_orders)
        .select(period_start("day", "created_at"))
        .distinct()
    )
    return sorted(day for (day,) in days.collect())


def merge_feed(
    feed: DataFrame,
    warehouse: WritableWarehouse,
    tables: Sequence[Entity] = ENTITIES,
    source: str | None = None,
    incremental: bool = False,
    int_quantities: bool = False,
) -> dict[Entity, WriteResult]:
    """Merge the feed into `tables`, updating each table atomically.

    Lines and history are rebuilt from the feed alone by default. If `incremental` is set, orders
    with no such rows in the feed keep their existing ones, and only the partitions of the feed's
    orders are rewritten. `source` identifies the feed, so that a restarted run skips completed
    tables. Summed quantities are bigint unless `int_quantities` is set.
    """
    loaded_at, spark = load_time(), warehouse.spark
    affected_dates = (
        get_affected_dates(feed, warehouse)
        if any(map(warehouse.has_periods, tables))
        else None
    )
    results = {}

    def merge_entity(entity: Entity) -> None:
        def apply_feed(existing: DataFrame) -> DataFrame:
            if entity not in _REBUILD_SPECS:
                return _upsert_entity(feed, existing, entity, loaded_at)
            rebuilt = _rebuild_entity(
                feed, existing, warehouse, entity, loaded_at, incremental
            )
            int_columns = (
                QUANTITY_COLUMNS if int_quantities and entity is ORDER_ITEMS else ()
            )
            return rebuilt.withColumns({name: as_int(name) for name in int_columns})

        is_full_rebuild = entity in _REBUILD_SPECS and not incremental
        results[entity] = warehouse.rewrite(
            entity, apply_feed, None if is_full_rebuild else affected_dates, source
        )

    def merge_orders_then_child_tables() -> None:
        if ORDERS in tables:
            merge_entity(ORDERS)
        run_concurrently(
            spark,
            [
                partial(merge_entity, entity)
                for entity in tables
                if entity in _REBUILD_SPECS
            ],
        )

    actions = [merge_orders_then_child_tables]
    actions += [
        partial(merge_entity, entity) for entity in tables if entity in DIMENSIONS
    ]
    if ORDERS in tables:
        actions.append(
            partial(_quarantine_incomplete_orders, feed, warehouse.output_dir, source)
        )
    with sized_tasks(feed, *map(warehouse.read, tables)):
        run_concurrently(spark, actions)
    return {entity: results[entity] for entity in tables}


def _upsert_entity(
    feed: DataFrame, existing: DataFrame, entity: Entity, loaded_at: Column
) -> DataFrame:
    """Insert new keys and update existing ones; orders update only their four status timestamps."""
    if entity is ORDERS:
        incoming = entities.get_latest_orders(feed)
        update_columns = STATUS_TIMES
    else:
        incoming = entities.get_latest_attributes(feed, entity)
        update_columns = entity.values
    return upsert(
        existing, incoming.withColumn(LOADED_AT, loaded_at), entity.key, update_columns
    )


def _rebuild_entity(
    feed: DataFrame,
    existing: DataFrame,
    warehouse: WritableWarehouse,
    entity: Entity,
    loaded_at: Column,
    incremental: bool,
) -> DataFrame:
    natural_key, aggregate = _REBUILD_SPECS[entity]
    retained_dfs, key_offset = [], 0
    if incremental:
        feed_order_ids = (
            feed.where(all_not_null(natural_key)).select("order_id").distinct()
        )
        retained_dfs = [join_skewed(existing, feed_order_ids, "order_id", "left_anti")]
        all_retained = join_skewed(
            warehouse.read(entity), feed_order_ids, "order_id", "left_anti"
        )
        key_offset = find_surrogate_key_offset(all_retained, entity.key)
    rebuilt = with_surrogate_key(
        aggregate(feed), entity.key, natural_key, above=key_offset
    )
    rebuilt = rebuilt.withColumn(LOADED_AT, loaded_at)
    if warehouse.table(entity).exists():
        rebuilt = _preserve_load_times(rebuilt, existing, entity, key_offset)
    return union_all([rebuilt, *retained_dfs])


def _preserve_load_times(
    rebuilt: DataFrame, existing: DataFrame, entity: Entity, key_offset: int
) -> DataFrame:
    """Preserve the load timestamp of unchanged rows so that reruns are idempotent."""
    content = F.struct(*entity.values)
    previous_rows = existing.where(F.col(entity.key) > key_offset).select(
        entity.key,
        content.alias("content_before"),
        F.col(LOADED_AT).alias("loaded_before"),
    )
    preserved_load_time = F.when(
        F.col("content_before") == content, F.col("loaded_before")
    )
    return rebuilt.join(previous_rows, entity.key, "left").select(
        *entity.columns, F.coalesce(preserved_load_time, LOADED_AT).alias(LOADED_AT)
    )


def _quarantine_incomplete_orders(
    feed: DataFrame, output_dir: str, source: str | None
) -> None:
    reason = concat_true_condition_names(
        {f"missing:{name}": F.col(name).isNull() for name in ORDERS.required}
    )
    incomplete = feed.where(~all_not_null(ORDERS.required)).withColumn(
        REJECT_REASON, reason
    )
    save(incomplete, output_dir, "orders_quarantine", source=source)


def upsert_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert users, stores, items and drivers with their latest values from the feed.

    Returns every row of the four merged tables with its merge action.
    """
    warehouse = WritableWarehouse(spark, data_dir, output_dir)
    existing = {dimension: warehouse.read(dimension) for dimension in DIMENSIONS}
    results = merge_feed(read_feed(spark, data_dir), warehouse, DIMENSIONS)
    return union_all(
        with_merge_action(results[dim].rows, existing[dim], dim.key, dim.values).select(
            F.lit(dim.name).alias("entity"),
            F.col(dim.key).alias("entity_id"),
            F.col(dim.values[0]).alias("attribute_value"),
            *dim.values[1:],
            "merge_action",
        )
        for dim in DIMENSIONS
    ).select("entity", "entity_id", "attribute_value", "item_category", "merge_action")


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new orders and update the four status timestamps of existing ones.

    Feed rows missing a required value are written to `orders_quarantine`. Returns the full merged
    table with each order's merge action.
    """
    warehouse = WritableWarehouse(spark, data_dir, output_dir)
    existing = warehouse.orders
    merged = merge_feed(read_feed(spark, data_dir), warehouse, [ORDERS])[ORDERS].rows
    return with_merge_action(merged.drop(LOADED_AT), existing, ORDERS.key, STATUS_TIMES)


def rebuild_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the order lines from the feed, aggregating to one row per order and item.

    Lines with an invalid quantity stay in the table and are also written to `order_items_suspect`.
    """
    warehouse = WritableWarehouse(spark, None, output_dir)
    results = merge_feed(read_feed(spark, data_dir), warehouse, [ORDER_ITEMS])
    lines = results[ORDER_ITEMS].rows.drop(LOADED_AT)
    checked = lines.withColumn(
        "broken_rules", concat_true_condition_names(value_rules(lines.columns))
    )
    save(
        checked.where(F.col("broken_rules") != ""),
        warehouse.output_dir,
        "order_items_suspect",
    )
    return lines


def rebuild_delivery_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the history of driver assignments from the feed, flagging who delivered each order.

    Returns one row per order and driver. The feed has no handover times, so an assignment runs from
    the delivery start (or the order's creation, if missing) to its delivery or cancellation.
    """
    warehouse = WritableWarehouse(spark, None, output_dir)
    results = merge_feed(read_feed(spark, data_dir), warehouse, [DELIVERY_HISTORY])
    return results[DELIVERY_HISTORY].rows.drop(LOADED_AT)


def normalize_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_path: str | None = None,
) -> DataFrame:
    """Normalise a full feed into all seven tables by upsert and return merge counts per table.

    Foreign key and value rule violations in the resulting tables go to `constraint_report`.
    Quantities are written as int, and the job fails if a sum overflows.
    """
    feed = read_feed(spark, data_dir, feed_path)
    results = _merge_and_report(
        feed, WritableWarehouse(spark, data_dir, output_dir), incremental=False
    )
    return _merge_counts(feed, results)


def normalize_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_path: str | None = None,
) -> DataFrame:
    """Normalise a feed of only new and changed orders; all others keep their lines and history.

    Use it instead of `normalize_upsert` when the full history is too large to resend every night.
    """
    feed = read_feed(spark, data_dir, feed_path)
    results = _merge_and_report(
        feed, WritableWarehouse(spark, data_dir, output_dir), incremental=True
    )
    return union_all(
        result.rows.agg(
            F.lit(entity.name).alias("table_name"),
            F.lit(count_before).cast("long").alias("rows_before"),
            F.count("*").alias("rows_after"),
        )
        for entity, count_before, result in results
    )


def _merge_and_report(
    feed: DataFrame, warehouse: WritableWarehouse, incremental: bool
) -> list[tuple[Entity, int, WriteResult]]:
    """Merge all seven tables and return (entity, pre-merge row count, write result) for each."""
    counts_before = run_concurrently(
        warehouse.spark, [warehouse.read(e).count for e in ENTITIES]
    )
    results = merge_feed(feed, warehouse, incremental=incremental, int_quantities=True)
    report = constraint_report(
        {entity: result.rows for entity, result in results.items()}
    )
    save(report, warehouse.output_dir, "constraint_report")
    return [
        (entity, count, results[entity])
        for entity, count in zip(ENTITIES, counts_before)
    ]


def _merge_counts(
    feed: DataFrame, results: Sequence[tuple[Entity, int, WriteResult]]
) -> DataFrame:
    """Compute merge counts for all seven tables in a single scan of the feed."""
    table_keys = []
    for table_index, (entity, _, _) in enumerate(results):
        required_columns = (
            _REBUILD_SPECS[entity][0] if entity in _REBUILD_SPECS else entity.required
        )
        key = F.lit(0).cast("long") if entity in _REBUILD_SPECS else F.col(entity.key)
        table_keys.append(
            {"table": F.when(all_not_null(required_columns), table_index), "key": key}
        )
    key_counts = feed.select(stack_rows(table_keys)).groupBy("table", "key").count()

    def build_metrics(
        table_index: int, entity: Entity, count_before: int, count_after: int
    ) -> dict[str, Column]:
        matches_table = F.col("table") == table_index
        is_rebuilt = entity in _REBUILD_SPECS
        counts = {
            "rows_before": count_before,
            "feed_rows": F.zeroifnull(F.sum(F.when(matches_table, F.col("count")))),
            "feed_keys": count_after if is_rebuilt else F.count_if(matches_table),
            "rows_inserted": count_after if is_rebuilt else count_after - count_before,
            "rows_after": count_after,
        }
        count_columns = {
            name: F.lit(count).cast("long") for name, count in counts.items()
        }
        return {"table_name": F.lit(entity.name), **count_columns}

    metrics = [
        build_metrics(i, e, count_before, result.row_count)
        for i, (e, count_before, result) in enumerate(results)
    ]
    return key_counts.agg(stack_rows(metrics))
