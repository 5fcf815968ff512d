"""Deterministic samples of the feed for testing downstream stages."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.errors import SetupError
from doorstep.functions.times import time_slot
from doorstep.sources.feeds import read_feed
from doorstep.sources.tables import Table, resolve_output_dir

_SAMPLE_BUCKETS = 1 << 32


def get_earliest_rows(feed: DataFrame, row_limit: int) -> DataFrame:
    """Return the `row_limit` earliest rows, breaking ties on all columns for determinism.

    Per-minute row counts, which scan only one column, give the minute in which the limit is reached.
    Only the rows up to that cutoff are sorted.
    """
    minute = time_slot("created_at", 1)
    counts = (
        feed.groupBy(minute.alias("minute"))
        .count()
        .dropna()
        .orderBy("minute")
        .take(row_limit)
    )
    running_totals = accumulate(count for _, count in counts)
    cutoffs = [
        bucket
        for (bucket, _), total in zip(counts, running_totals)
        if total >= row_limit
    ]
    sort_cols = dict.fromkeys(["created_at", "order_id", "item_id", *feed.columns])
    candidates = feed.where(minute <= cutoffs[0]) if cutoffs else feed
    return candidates.orderBy([F.asc_nulls_last(name) for name in sort_cols]).limit(
        row_limit
    )


def sample_orders(feed: DataFrame, share: float, seed: int) -> DataFrame:
    """Return all rows for a fraction `share` of orders, sampled by hashing the seed and order id."""
    if not 0 <= share <= 1:
        raise SetupError(f"share must lie between 0 and 1, not {share}")
    bucket = F.pmod(
        F.xxhash64(F.lit(seed).cast("long"), "order_id"), F.lit(_SAMPLE_BUCKETS)
    )
    return feed.where(
        F.col("order_id").isNotNull() & (bucket < round(share * _SAMPLE_BUCKETS))
    )


def trial_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    row_limit: int = 10_000,
    feed_path: str | None = None,
) -> DataFrame:
    """Stage only the feed's earliest rows, unchanged, for a quick and reproducible trial run."""
    table = Table(spark, resolve_output_dir(spark, output_dir), "trial_staging")
    return table.replace(
        get_earliest_rows(read_feed(spark, data_dir, feed_path), row_limit)
    ).rows


def sample_feed_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of complete orders and return row and item counts per order.

    Row-level sampling would produce incomplete orders. The `feed_sample` table can be passed as
    another job's `feed_path` in place of the full feed.
    """
    table = Table(spark, resolve_output_dir(spark, output_dir), "feed_sample")
    sample = table.replace(sample_orders(read_feed(spark, data_dir), share, seed)).rows
    return sample.groupBy("order_id").agg(
        F.count("*").alias("row_count"), F.count_distinct("item_id").alias("item_count")
    )
