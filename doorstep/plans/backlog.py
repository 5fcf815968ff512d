"""Process a backlog of feeds in order, applying each exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.errors import SetupError
from doorstep.marts.daily import write_daily_marts
from doorstep.operators.combine import union_all
from doorstep.quality.marts import validate
from doorstep.schemas import (
    ASSIGNMENT_VALUE_COLUMNS,
    DELIVERY_HISTORY,
    DIMENSIONS,
    FEED_COLUMNS,
    LINE_VALUE_COLUMNS,
    ORDER_ITEMS,
    ORDERS,
    STATUS_TIMES,
)
from doorstep.sizing import sized_tasks
from doorstep.sources import feeds, files
from doorstep.sources.tables import Table, save
from doorstep.sources.warehouse import WritableWarehouse
from doorstep.staging.conversion import convert_text, convert_typed
from doorstep.staging.loads import STAGING, write_split
from doorstep.warehouse import entities
from doorstep.warehouse.upsert import merge_feed

# Feed format -> (default file name, reader, converter).
FEED_FORMATS = {
    "typed": (feeds.FEED, feeds.read_feed, convert_typed),
    "export": (feeds.EXPORTED_FEED, feeds.read_exported_feed, convert_typed),
    "text": (feeds.TEXT_FEED, feeds.read_text_feed, convert_text),
}


def apply_backlog(
    backlog: Sequence[tuple[str, str]], warehouse: WritableWarehouse
) -> DataFrame:
    """Apply (format, path) feeds in order, write and validate the marts, and return all counts.

    Each feed's file fingerprint is recorded in `applied_feeds` once its merge completes. Recorded
    feeds are skipped, so a restart resumes at the first unapplied feed.
    """
    spark = warehouse.spark
    output_dir = warehouse.output_dir
    applied_feeds = Table(spark, output_dir, "applied_feeds")
    feed_counts = []
    for feed_no, (feed_format, path) in enumerate(backlog, 1):
        source = files.fingerprint(spark, path)
        is_current_feed = F.col("source") == source
        if (
            not applied_feeds.exists()
            or applied_feeds.read().where(is_current_feed).isEmpty()
        ):
            applied_feeds.append(
                _apply_feed(feed_format, path, warehouse, source).withColumn(
                    "source", F.lit(source)
                )
            )
        feed_counts.append(
            applied_feeds.read()
            .where(is_current_feed)
            .withColumn("feed_no", F.lit(feed_no))
        )

    mart_source = f"{applied_feeds.current().number} feeds"
    report = validate(
        write_daily_marts(warehouse, output_dir, mart_source), output_dir, mart_source
    )
    summary = union_all(
        [*feed_counts, report.withColumn("feed_no", F.lit(len(backlog)))]
    )
    return summary.select(
        "feed_no", "table_name", "row_count", "rows_updated", "total_amount"
    )


def _apply_feed(
    feed_format: str, path: str, warehouse: WritableWarehouse, source: str
) -> DataFrame:
    spark = warehouse.spark
    output_dir = warehouse.output_dir
    _, read, convert = FEED_FORMATS[feed_format]
    raw_feed = read(spark, output_dir, path)
    with sized_tasks(raw_feed, warehouse.lines):
        staged = write_split(
            raw_feed, convert(raw_feed), output_dir, f"{STAGING}_{source}", source
        )
        feed = staged.accepted.select(*FEED_COLUMNS)
        # Save update counts first: a restart cannot recompute them once the merge has run.
        update_counts = save(
            _count_updates(feed, warehouse), output_dir, "feed_updates", source=source
        )
        merged = merge_feed(feed, warehouse, source=source, incremental=True)

    row_counts = {
        STAGING: staged.accepted.count(),
        "quarantine": staged.rejected.count(),
    }
    row_counts |= {entity.name: table.row_count for entity, table in merged.items()}
    counts_map = F.map_from_arrays(
        F.lit(list(row_counts)), F.lit(list(row_counts.values())).cast("array<long>")
    )
    table_counts = spark.range(1).select(
        F.explode(counts_map).alias("table_name", "row_count")
    )
    return table_counts.join(update_counts, "table_name", "left").withColumn(
        "path", F.lit(path)
    )


def _count_updates(feed: DataFrame, warehouse: WritableWarehouse) -> DataFrame:
    """Count the existing rows in each table that match the feed by key but have different values."""
    comparisons = [
        *(
            (dim, entities.get_latest_attributes(feed, dim), [dim.key], dim.values)
            for dim in DIMENSIONS
        ),
        (ORDERS, entities.get_latest_orders(feed), [ORDERS.key], STATUS_TIMES),
        (
            ORDER_ITEMS,
            entities.folded_lines(feed),
            entities.LINE_KEY,
            LINE_VALUE_COLUMNS,
        ),
        (
            DELIVERY_HISTORY,
            entities.folded_assignments(feed),
            entities.ASSIGNMENT_KEY,
            ASSIGNMENT_VALUE_COLUMNS,
        ),
    ]

    def to_struct(columns: Sequence[str], alias: str) -> Column:
        return F.struct(*columns).alias(alias)

    return union_all(
        warehouse.read(entity)
        .select(*key_cols, to_struct(value_cols, "old"))
        .join(incoming.select(*key_cols, to_struct(value_cols, "new")), list(key_cols))
        .where(F.col("old") != F.col("new"))
        .agg(F.lit(entity.name).alias("table_name"), F.count("*").alias("rows_updated"))
        for entity, incoming, key_cols, value_cols in comparisons
    )


def catch_up_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backlog: str | None = None,
) -> DataFrame:
    """Stage and merge a backlog of feeds in order, each exactly once, then update both marts.

    `backlog` is a comma-separated list of FORM=PATH entries, where FORM is typed, export or text.
    It defaults to the three feeds in `data_dir`. A missing or failed feed aborts the run, leaving
    later feeds unapplied. Returns each table's row count after each feed and the final mart totals.
    """
    default_entries = [
        (feed_format, feeds.input_path(data_dir, name))
        for feed_format, (name, _, _) in FEED_FORMATS.items()
    ]
    entries = (
        [entry.partition("=")[::2] for entry in backlog.split(",")]
        if backlog
        else default_entries
    )
    if not all(feed_format in FEED_FORMATS and path for feed_format, path in entries):
        raise SetupError(
            f"Give each feed as FORM=PATH, with a form out of {', '.join(FEED_FORMATS)}"
        )
    return apply_backlog(entries, WritableWarehouse(spark, data_dir, output_dir))
