"""Insert-only normalisation: append new keys and never update existing rows."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions import status
from doorstep.functions.rows import all_not_null, stack_rows
from doorstep.functions.times import load_time
from doorstep.operators.combine import union_all
from doorstep.operators.keys import find_surrogate_key_offset, with_surrogate_key
from doorstep.operators.winners import min_row_per_key
from doorstep.schemas import (
    DELIVERY_HISTORY,
    ENTITIES,
    FEED_COLUMNS,
    LINE_VALUE_COLUMNS,
    LOADED_AT,
    ORDER_ITEMS,
    TIME,
    Entity,
)
from doorstep.session import run_concurrently
from doorstep.sources.feeds import read_feed
from doorstep.sources.tables import WriteResult
from doorstep.sources.warehouse import WritableWarehouse
from doorstep.warehouse.entities import ASSIGNMENT_KEY, LINE_KEY

# Natural keys used to match existing rows in tables with a surrogate primary key.
_NATURAL_KEYS = {
    ORDER_ITEMS: LINE_KEY,
    DELIVERY_HISTORY: (*ASSIGNMENT_KEY, "assigned_at", "is_final_driver"),
}


class InsertResult(NamedTuple):
    stored: WriteResult
    added: WriteResult


def has_required_values(entity: Entity) -> Column:
    """Return a condition that is true for feed rows with all of the entity's required values."""
    has_values = all_not_null(name for name in entity.required if name in FEED_COLUMNS)
    if entity is DELIVERY_HISTORY:
        return has_values & status.assignment_start().isNotNull()
    return has_values


def filter_valid_rows(feed: DataFrame, entity: Entity) -> DataFrame:
    feed = feed.where(has_required_values(entity))
    if entity is DELIVERY_HISTORY:
        feed = feed.select(
            *ASSIGNMENT_KEY,
            status.assignment_start().alias("assigned_at"),
            F.lit(None).cast(TIME).alias("removed_at"),
            F.col("delivered_at").isNotNull().alias("is_final_driver"),
        )
    return feed


def select_new_rows(feed: DataFrame, existing: DataFrame, entity: Entity) -> DataFrame:
    """Return one row for each feed key that is not in `existing`, with its values unchanged.

    Deduplication keeps the lowest-priced row for lines and the earliest for dimensions and orders.
    """
    valid_rows = filter_valid_rows(feed, entity)
    key = list(_NATURAL_KEYS.get(entity, [entity.key]))
    if entity is DELIVERY_HISTORY:
        candidates = valid_rows.distinct()
    else:
        if entity is ORDER_ITEMS:
            precedence = ("item_price", *LINE_VALUE_COLUMNS)
        else:
            precedence = ("created_at", "order_id", *entity.values)
        sort_columns = [name for name in dict.fromkeys(precedence) if name not in key]
        candidates = min_row_per_key(valid_rows, key, sort_columns)

    new_rows = candidates.join(existing.select(key), key, "left_anti")
    if entity in _NATURAL_KEYS:
        new_rows = with_surrogate_key(
            new_rows, entity.key, key, find_surrogate_key_offset(existing, entity.key)
        )
    return new_rows.select(*entity.columns)


def insert_new(
    feed: DataFrame, warehouse: WritableWarehouse, entity: Entity, loaded_at: Column
) -> InsertResult:
    """Append the feed's new rows to one table without rewriting its existing files."""
    existing_rows = warehouse.read(entity)
    table_exists = warehouse.table(entity).exists()
    existing = (
        WriteResult(existing_rows, existing_rows.count())
        if table_exists
        else warehouse.append(entity, existing_rows)
    )
    inserted = warehouse.append(
        entity,
        select_new_rows(feed, existing_rows, entity).withColumn(LOADED_AT, loaded_at),
    )
    return InsertResult(existing, inserted)


def insert_new_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's new order lines and return all lines with an `is_new` flag.

    Existing lines are never updated. If a new line has several feed rows, the lowest-priced one is
    inserted unchanged, so duplicates do not inflate quantities and reruns are idempotent.
    """
    warehouse = WritableWarehouse(spark, data_dir, output_dir)
    existing, inserted = insert_new(
        read_feed(spark, data_dir), warehouse, ORDER_ITEMS, load_time()
    )
    return union_all(
        result.rows.select(
            *ORDER_ITEMS.columns, F.lit(result is inserted).alias("is_new")
        )
        for result in (existing, inserted)
    )


def normalize_insert_only(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_path: str | None = None,
) -> DataFrame:
    """Normalise the feed into all seven tables, inserting only new rows, and return row counts.

    Use it for a backfill that must not overwrite later corrections. It only appends files, and
    reruns are idempotent.
    """
    feed = read_feed(spark, data_dir, feed_path)
    warehouse = WritableWarehouse(spark, data_dir, output_dir)
    loaded_at = load_time()
    results = run_concurrently(
        spark,
        [
            partial(insert_new, feed, warehouse, entity, loaded_at)
            for entity in ENTITIES
        ],
    )
    metrics = stack_rows(
        {
            "table_name": F.lit(entity.name),
            "rows_before": F.lit(existing.row_count).cast("long"),
            "feed_rows": F.count_if(has_required_values(entity)),
            "rows_inserted": F.lit(inserted.row_count).cast("long"),
            "rows_after": F.lit(existing.row_count + inserted.row_count).cast("long"),
        }
        for entity, (existing, inserted) in zip(ENTITIES, results)
    )
    return feed.agg(metrics)
