"""Data retention jobs: purge expired orders and erase the PII of inactive customers."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.errors import DataQualityError, RowCountError
from doorstep.functions.times import instant
from doorstep.operators.combine import union_all
from doorstep.schemas import DELIVERY_HISTORY, ORDER_ITEMS, ORDERS, USERS, Entity
from doorstep.session import run_concurrently
from doorstep.sources.feeds import read_feed
from doorstep.sources.scratch import materialize
from doorstep.sources.warehouse import WritableWarehouse

ERASED = "erased"
PII_COLUMNS = {USERS: "user_phone", ORDERS: "address_text"}


def purge_orders_cascade(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 12, 1),
) -> DataFrame:
    """Delete orders created before `cutoff`, with their lines and history, and return row counts.

    Orders are deleted last because they identify the child rows to delete. This lets a rerun finish
    an interrupted purge and never creates orphans along the way. Partitions entirely before the
    cutoff are dropped without being read; only the cutoff's partition and orphans are rewritten.
    """
    warehouse = WritableWarehouse(spark, data_dir, output_dir)
    is_expired = F.col("created_at") < instant(cutoff)
    expired_ids = warehouse.orders.where(is_expired).select("order_id")

    def purge(entity: Entity) -> DataFrame:
        def drop_expired(existing: DataFrame) -> DataFrame:
            if entity is ORDERS:
                return existing.where(~is_expired)
            return existing.join(expired_ids, "order_id", "left_anti")

        count_before = warehouse.read(entity).count()
        result = warehouse.rewrite(entity, drop_expired, [cutoff], drop_earlier=True)
        return result.rows.agg(
            F.lit(entity.name).alias("table_name"),
            F.lit(count_before).cast("long").alias("rows_before"),
            F.lit(count_before - result.row_count).cast("long").alias("rows_deleted"),
            F.lit(result.row_count).cast("long").alias("rows_after"),
            F.count_distinct("order_id").alias("orders_after"),
        )

    child_counts = run_concurrently(
        spark, [partial(purge, e) for e in (ORDER_ITEMS, DELIVERY_HISTORY)]
    )
    return union_all([purge(ORDERS), *child_counts])


def erase_inactive_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 1, 1),
    feed_path: str | None = None,
) -> DataFrame:
    """Erase the phones and addresses of customers with no order since `cutoff` or in the feed.

    Their orders are retained, so the main marts' metrics are unchanged. Returns every customer as
    read back after the write. If stale files in `output_dir` still contain their PII, the job fails
    and lists the directories to remove; a new output directory has no such files.
    """
    warehouse = WritableWarehouse(spark, data_dir, output_dir)
    feed_users = read_feed(spark, data_dir, feed_path).select(
        "user_id", F.lit(True).alias("is_fed")
    )
    existing_dfs = [
        warehouse.users.select("user_id"),
        warehouse.orders.select("user_id", "created_at"),
    ]
    is_active = F.col("is_fed") | (F.col("created_at") >= instant(cutoff))
    customers = materialize(
        union_all([*existing_dfs, feed_users])
        .groupBy("user_id")
        .agg(
            (F.count_if(is_active) == 0).alias("is_erased"),
            F.max("created_at").alias("last_order_at"),
            F.bool_or(F.col("is_fed").isNull()).alias("is_stored"),
        )
        .where("is_stored")
        .drop("is_stored")
    )
    inactive = customers.where("is_erased").select("user_id", "is_erased")
    run_concurrently(
        spark, [partial(_erase_pii, warehouse, e, inactive) for e in PII_COLUMNS]
    )

    erased_counts = (
        warehouse.orders.where(F.col("address_text") == ERASED)
        .groupBy("user_id")
        .count()
    )
    return (
        customers.join(warehouse.users.select(*USERS.columns), "user_id", "left")
        .join(erased_counts.toDF("user_id", "erased_addresses"), "user_id", "left")
        .fillna({"erased_addresses": 0})
    )


def _erase_pii(
    warehouse: WritableWarehouse, entity: Entity, inactive: DataFrame
) -> None:
    pii_column = PII_COLUMNS[entity]

    def redact(existing: DataFrame) -> DataFrame:
        redacted_value = F.when(F.col("is_erased"), ERASED).otherwise(F.col(pii_column))
        flagged_rows = existing.join(inactive, "user_id", "left")
        return flagged_rows.withColumn(pii_column, redacted_value).select(
            existing.columns
        )

    count_before = warehouse.read(entity).count()
    count_after = warehouse.rewrite(entity, redact).row_count
    if count_after != count_before:
        raise RowCountError(
            f"{entity.table_name} had {count_before} rows and has {count_after}"
        )

    stale_dirs = warehouse.table(entity).unused_folders()
    if stale_dirs:
        reader = warehouse.spark.read.schema(entity.schema).option(
            "recursiveFileLookup", True
        )
        users_with_pii = (
            reader.parquet(*stale_dirs)
            .where(F.col(pii_column) != ERASED)
            .select("user_id")
        )
        if not users_with_pii.join(inactive, "user_id").isEmpty():
            raise DataQualityError(
                f"Erased details remain until these are removed: {stale_dirs}"
            )
