"""Normalise by distinct values, without resolving conflicts, so every version of a key is kept."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.rows import all_not_null
from doorstep.operators.combine import union_all
from doorstep.schemas import DIMENSIONS, ORDER_ITEMS, ORDERS, Entity
from doorstep.session import run_concurrently
from doorstep.sources.feeds import read_feed
from doorstep.sources.tables import Table, resolve_output_dir


def distinct_entities(feed: DataFrame) -> dict[Entity, DataFrame]:
    """Return the distinct users, stores, items, drivers and orders, plus one line per feed row."""
    tables = {
        entity: feed.select(*entity.columns).distinct()
        for entity in (*DIMENSIONS, ORDERS)
    }
    return {**tables, ORDER_ITEMS: feed.select(*ORDER_ITEMS.values)}


def key_counts(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count the rows, null-key rows, distinct keys and duplicate keys in each table."""

    def count_keys(entity: Entity, df: DataFrame) -> DataFrame:
        key = entity.unique or (entity.key,)
        has_key = all_not_null(key)
        rows_per_key = F.col("count")
        return (
            df.groupBy(*key)
            .count()
            .agg(
                F.lit(entity.name).alias("table_name"),
                F.zeroifnull(F.sum(rows_per_key)).alias("row_count"),
                F.zeroifnull(F.sum(F.when(~has_key, rows_per_key))).alias(
                    "null_key_rows"
                ),
                F.count_if(has_key).alias("distinct_keys"),
                F.count_if(has_key & (rows_per_key > 1)).alias("repeated_keys"),
            )
        )

    return union_all(count_keys(entity, df) for entity, df in tables.items())


def normalize_distinct(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the feed into six entity tables by distinct values and report duplicate keys.

    Nothing is filtered or cleaned, so the `distinct_*` tables show the conflicts that the merge
    jobs have to resolve. Returns one row of counts per table.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    tables = distinct_entities(read_feed(spark, data_dir))
    writes = [
        partial(Table(spark, resolved_dir, f"distinct_{entity.name}").replace, df)
        for entity, df in tables.items()
    ]
    results = run_concurrently(spark, writes)
    return key_counts({entity: result.rows for entity, result in zip(tables, results)})
