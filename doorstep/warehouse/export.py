"""Denormalise the warehouse tables back into the wide feed."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from doorstep.errors import RowCountError
from doorstep.functions.rows import as_int
from doorstep.functions.times import period_start
from doorstep.operators.combine import join_skewed, union_all
from doorstep.schemas import (
    DRIVERS,
    FEED_COLUMNS,
    FEED_SCHEMA,
    ITEMS,
    ORDER_ITEMS,
    ORDERS,
    QUANTITY_COLUMNS,
    STORES,
    USERS,
    Entity,
)
from doorstep.sources import files
from doorstep.sources.tables import resolve_output_dir
from doorstep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def wide_feed(warehouse: Warehouse) -> DataFrame:
    """Return one row per order, line and driver, with nulls for missing or unmatched records.

    Each dimension is joined to the narrow table that holds its foreign key, before rows fan out.
    """

    def join_dimension(df: DataFrame, dimension: Entity) -> DataFrame:
        attributes = warehouse.read(dimension).select(*dimension.columns)
        return df.join(attributes, dimension.key, "left")

    orders = join_dimension(
        join_dimension(warehouse.orders.select(*ORDERS.columns), USERS), STORES
    )
    drivers = join_dimension(
        warehouse.history.select("order_id", "driver_id").distinct(), DRIVERS
    )
    lines = join_dimension(warehouse.lines.select(*ORDER_ITEMS.values), ITEMS)
    # An outer join could not split a skewed order, so orders without lines get a placeholder line.
    orders_with_lines = warehouse.lines.select("order_id").distinct()
    placeholder_lines = warehouse.orders.select("order_id").join(
        orders_with_lines, "order_id", "left_anti"
    )
    deliveries = orders.join(drivers, "order_id", "left")
    return join_skewed(
        union_all([lines, placeholder_lines]), deliveries, "order_id"
    ).select(*FEED_COLUMNS)


def export_wide_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Denormalise the tables into the feed schema and write the result partitioned by month.

    Intended for consumers that read only the feed format. Every stored order is included, and no
    value is cleaned or defaulted. Each export is plain Parquet in a new timestamped directory under
    `wide_feed`, and is complete once that directory contains a `_SUCCESS` file.
    """
    exported_at = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    export_dir = files.join(
        resolve_output_dir(spark, output_dir), "wide_feed", exported_at
    )
    month = F.substring(
        period_start("month", "created_at").cast("string"), 1, len("yyyy-mm")
    )
    derived_columns = {
        "created_month": month,
        **{name: as_int(name) for name in QUANTITY_COLUMNS},
    }
    feed = wide_feed(Warehouse(spark, data_dir)).withColumns(derived_columns)
    write_metrics = Observation()
    observed_feed = feed.hint("rebalance", "created_month").observe(
        write_metrics, F.count("*").alias("rows")
    )
    observed_feed.write.partitionBy("created_month").parquet(export_dir)

    exported_feed = (
        spark.read.schema(FEED_SCHEMA).parquet(export_dir).select(*FEED_COLUMNS)
    )
    read_count = exported_feed.count()
    if read_count != write_metrics.get["rows"]:
        raise RowCountError(
            f"{export_dir}: wrote {write_metrics.get['rows']} rows but read back {read_count}"
        )
    log.info("Exported %d rows to %s", read_count, export_dir)
    return exported_feed
