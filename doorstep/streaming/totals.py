"""Streaming aggregates. Each micro-batch adds its per-group increments to the stored totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions import money
from doorstep.functions.rows import all_not_null, stack_rows
from doorstep.functions.status import is_service_error
from doorstep.marts.facts import with_order_date, get_sales_lines
from doorstep.operators.combine import build_id_range_filter, union_all
from doorstep.schemas import ORDER_ITEMS
from doorstep.sources.tables import empty_dataframe
from doorstep.sources.warehouse import Warehouse
from doorstep.streaming.live_table import LiveTable, Transform
from doorstep.streaming.runner import (
    DEFAULT_OPTIONS,
    StreamOptions,
    read_feed_stream,
    read_entity_stream,
)

# Outage alerts need a minimum service error count and a rate of at least 1/ALERT_RATE_DENOMINATOR.
ALERT_MIN_ERRORS = 3
ALERT_RATE_DENOMINATOR = 4


@dataclass(frozen=True)
class LiveAggregate:
    """A live table of sums and derived metrics per `group`, whose first column must be a date."""

    name: str
    group: Sequence[str]
    output_dir: str | None
    options: StreamOptions
    derived: Mapping[str, Column] = field(default_factory=dict)

    def add_up(
        self, stream: DataFrame, output_mode: str, aggregate_batch: Transform
    ) -> DataFrame:
        """Add `aggregate_batch(batch)` to the totals for each batch and return the final table."""
        empty_df = aggregate_batch(empty_dataframe(stream.sparkSession, stream.schema))
        sums = [
            F.sum(name).alias(name)
            for name in empty_df.columns
            if name not in self.group
        ]

        def sum_by_group(*dfs: DataFrame) -> DataFrame:
            return (
                union_all(dfs)
                .groupBy(*self.group)
                .agg(*sums)
                .withColumns(dict(self.derived))
            )

        def merge_increments(increments: DataFrame, source: str) -> None:
            table.rewrite(
                increments, lambda existing: sum_by_group(existing, increments), source
            )

        table = LiveTable(
            sum_by_group(empty_df),
            self.output_dir,
            self.name,
            self.group[0],
            self.options,
        )
        return table.follow(
            stream, output_mode, merge_increments, reduce=aggregate_batch
        )

    def count_distinct(
        self, stream: DataFrame, id_columns: Mapping[str, Column]
    ) -> DataFrame:
        """Maintain exact distinct counts of non-null ids, which streaming has no aggregate for.

        Each (group, metric, id) is a separate state key and increments its count only in the batch
        where it first appears. This spreads a skewed group's ids across all tasks and, unlike
        `dropDuplicates`, combines duplicate ids before the shuffle.
        """
        metrics = dict(enumerate(id_columns))
        stacked_ids = stack_rows(
            {"kind": F.lit(i), "id": id_columns[name]} for i, name in metrics.items()
        )
        first_seen = (
            stream.select(
                *self.group, stacked_ids, F.current_timestamp().alias("batch_time")
            )
            .where(F.col("id").isNotNull())
            .groupBy(*self.group, "kind", "id")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .where("is_new")
        )
        counts = [
            F.count_if(F.col("kind") == i).alias(name) for i, name in metrics.items()
        ]
        return self.add_up(
            first_seen, "update", lambda df: df.groupBy(*self.group).agg(*counts)
        )


def stream_orders_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain live order and customer counts per store and day, including late-arriving rows.

    Today's metrics are available without waiting for the nightly run. Counts are exact, and an
    order whose rows have several dates or stores is counted in each.
    """
    feed = read_feed_stream(spark, data_dir, options)
    dated_feed = with_order_date(
        feed.where(all_not_null(["order_id", "store_id", "created_at"])), "report_date"
    )
    order_id = F.col("order_id")
    id_columns = {
        "orders_created": order_id,
        "orders_delivered": F.when(F.col("delivered_at").isNotNull(), order_id),
        "orders_canceled": F.when(F.col("canceled_at").isNotNull(), order_id),
        "unique_customers": F.col("user_id"),
    }
    aggregate = LiveAggregate(
        "live_orders_daily", ["report_date", "store_id"], output_dir, options
    )
    return aggregate.count_distinct(dated_feed, id_columns)


def stream_category_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain live sales per day, store and category from the stream of order lines.

    Unknown items get a null category. The table also stores the unrounded turnover, so that
    rounding errors do not accumulate across batches.
    """
    warehouse = Warehouse(spark, data_dir)
    group_columns = ["sale_date", "store_id", "item_category"]

    def aggregate_sales(lines: DataFrame) -> DataFrame:
        return (
            get_sales_lines(
                warehouse.orders.where(build_id_range_filter(lines, "order_id")), lines
            )
            .join(warehouse.items.select("item_id", "item_category"), "item_id", "left")
            .groupBy(group_columns)
            .agg(
                F.count("*").alias("line_count"),
                F.sum("item_quantity").alias("ordered_units"),
                F.sum(money.zero_if_null("item_canceled_quantity")).alias(
                    "canceled_units"
                ),
                F.sum(money.line_value()).alias("unrounded_turnover"),
            )
        )

    derived_columns = {
        "turnover": money.round_money(F.col("unrounded_turnover"), digits=20)
    }
    aggregate = LiveAggregate(
        "live_category_sales", group_columns, output_dir, options, derived_columns
    )
    stream = read_entity_stream(spark, data_dir, ORDER_ITEMS, options).select(
        *ORDER_ITEMS.values
    )
    return aggregate.add_up(stream, "append", aggregate_sales).drop(
        "unrounded_turnover"
    )


def stream_service_error_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Monitor the share of orders lost to app and payment errors in sliding one-hour windows.

    Windows slide every 15 minutes. A window is flagged as an alert if these errors affect at least
    three orders and at least 25% of its orders.
    """
    feed = read_feed_stream(spark, data_dir, options).where(
        all_not_null(["order_id", "created_at"])
    )
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    windowed_feed = feed.withColumn(
        "window", F.window("created_at", "60 minutes", "15 minutes")
    )
    order_id = F.col("order_id")
    error_count = F.col("error_orders")
    derived_columns = {
        "error_share": money.safe_divide(error_count, "order_count"),
        "is_alert": (error_count >= ALERT_MIN_ERRORS)
        & (error_count * ALERT_RATE_DENOMINATOR >= F.col("order_count")),
    }
    aggregate = LiveAggregate(
        "service_error_windows", list(bounds), output_dir, options, derived_columns
    )
    id_columns = {
        "order_count": order_id,
        "error_orders": F.when(is_service_error(), order_id),
    }
    return aggregate.count_distinct(windowed_feed.withColumns(bounds), id_columns)
