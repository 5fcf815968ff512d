"""Streaming jobs that ingest the feed into staging and the orders table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.rows import digest
from doorstep.functions.times import load_time
from doorstep.operators.combine import build_id_range_filter
from doorstep.operators.merge import upsert
from doorstep.schemas import LOADED_AT, ORDERS, STATUS_TIMES
from doorstep.sources import files
from doorstep.sources.feeds import input_path
from doorstep.sources.tables import resolve_output_dir
from doorstep.sources.warehouse import Warehouse
from doorstep.staging.conversion import convert_typed
from doorstep.streaming.live_table import LiveTable
from doorstep.streaming.places import append_rows_by_position, place
from doorstep.streaming.runner import (
    DEFAULT_OPTIONS,
    StreamOptions,
    append_to_folders,
    read_feed_stream,
)
from doorstep.warehouse.entities import get_latest_orders

DEDUP_SALT_BUCKETS = 1024
DISTINCT_FEED = "distinct_feed"


def stream_feed_to_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Stage incoming feed rows exactly once, quarantining rows with overlong strings.

    Applies the same rules as the batch load but appends to `live_staging.parquet`, so the nightly
    run can start from staged rows instead of a full day's files.
    """
    accepted, rejected = convert_typed(read_feed_stream(spark, data_dir, options))
    streams = {"live_staging": accepted, "live_staging_quarantine": rejected}
    return append_to_folders(streams, resolve_output_dir(spark, output_dir), options)[
        "live_staging"
    ]


def deduplicate_stream(
    feed: DataFrame, output_cols: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate a stream, keeping each row's order id and digest in state instead of the full row.

    Streaming `dropDuplicates` sends all duplicates of a row to one task. To limit skew, rows are
    salted and deduplicated within each salt bucket first, then across buckets. If `output_cols` is
    given, only those columns are carried through the shuffle and returned.
    """
    dedup_keys = ["order_id", "digest"]
    salt = F.floor(F.rand(seed=0) * DEDUP_SALT_BUCKETS)
    return (
        feed.select(
            "order_id",
            F.struct(*digest(feed.columns)).alias("digest"),
            salt.alias("lane"),
            F.struct(*(output_cols or feed.columns)).alias("carried"),
        )
        .dropDuplicates([*dedup_keys, "lane"])
        .dropDuplicates(dedup_keys)
        .select("carried.*")
    )


def stream_dedup_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Deduplicate the feed on all columns, regardless of how late a duplicate arrives.

    Downstream merges sum the quantities of repeated order lines, so a redelivered row would be
    double-counted. The output is `distinct_feed.parquet`, with one directory per batch.
    """
    feed = read_feed_stream(spark, data_dir, options)
    base_dir = resolve_output_dir(spark, output_dir)
    path = input_path(base_dir, DISTINCT_FEED)
    if files.exists(spark, files.join(path, "_spark_metadata")):
        # Spark's file sink created this output, so readers only see files committed by that sink.
        streams = {DISTINCT_FEED: deduplicate_stream(feed)}
        return append_to_folders(streams, base_dir, options)[DISTINCT_FEED]
    return append_rows_by_position(
        deduplicate_stream(feed, place()), feed.schema, path, options
    )


def stream_upsert_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Upsert orders from the feed without letting a late, older version overwrite a newer one.

    The state holds the latest version of each order. Orders in the initial snapshot have only their
    status timestamps updated; orders inserted by the stream have all their values updated.
    """
    initial_orders = Warehouse(spark, data_dir).orders
    key = ORDERS.key
    table = LiveTable(
        initial_orders, output_dir, "live_orders", "created_at", options, split_by=key
    )

    def merge_batch(updates: DataFrame, source: str) -> None:
        in_range = build_id_range_filter(updates, key)
        matched_df = (
            initial_orders.where(in_range)
            .join(updates, key, "left_semi")
            .select(*ORDERS.columns)
        )
        existing_df = table.rows().where(in_range).join(updates, key, "left_semi")
        merged_df = upsert(matched_df, updates, key, STATUS_TIMES).withColumn(
            LOADED_AT, load_time()
        )
        affected_df = existing_df.select(key, "created_at").union(
            updates.select(key, "created_at")
        )
        table.rewrite(
            affected_df, lambda df: upsert(df, merged_df, key, ORDERS.values), source
        )

    latest_orders = get_latest_orders(read_feed_stream(spark, data_dir, options))
    return table.follow(latest_orders, "update", merge_batch).drop(LOADED_AT)
