"""Validation and reconciliation of the two main marts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.errors import SchemaError
from doorstep.functions import money
from doorstep.functions.rows import all_not_null, any_of, flag, stack_rows
from doorstep.marts.daily import write_daily_marts
from doorstep.marts.facts import with_order_date, filter_original_lines
from doorstep.marts.layouts import PRODUCT_SALES_DAILY, Mart
from doorstep.marts.products import QUANTITY
from doorstep.operators.combine import union_all
from doorstep.quality.constraints import fail_on_violations
from doorstep.schemas import LOADED_AT
from doorstep.session import run_concurrently
from doorstep.sizing import sized_tasks
from doorstep.sources.tables import resolve_output_dir, save
from doorstep.sources.warehouse import Warehouse

SAMPLE_ROWS = 5


def check_schema(mart: Mart, df: DataFrame) -> None:
    actual = df.drop(LOADED_AT).dtypes
    if actual != list(mart.columns.items()):
        raise SchemaError(
            f"{mart.name} should have {dict(mart.columns)} but has {dict(actual)}"
        )


def summarize_mart(mart: Mart, df: DataFrame) -> DataFrame:
    """Return a one-row summary: row count, date range, distinct counts, totals and violations."""
    is_product_mart = mart is PRODUCT_SALES_DAILY
    flags = (
        ["is_daily_top_product", "is_daily_worst_product"] if is_product_mart else []
    )
    per_key = df.groupBy(*mart.key).agg(
        F.count("*").alias("rows"),
        F.sum(QUANTITY if is_product_mart else "total_orders").alias("quantity"),
        F.sum(mart.amount).alias("amount"),
        *(F.count_if(F.col(name) == 1).alias(name) for name in flags),
    )
    has_invalid_key = (F.col("rows") > 1) | ~all_not_null(mart.key)
    per_store_day = per_key.groupBy(mart.date, "store_id").agg(
        *(F.sum(name).alias(name) for name in ("rows", "quantity", "amount", *flags)),
        F.sum(flag(has_invalid_key) * F.col("rows")).alias("bad_keys"),
    )
    has_invalid_flags = any_of([F.lit(False), *(F.col(name) != 1 for name in flags)])
    return per_store_day.agg(
        F.lit(mart.name).alias("table_name"),
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.min(mart.date).alias("min_date"),
        F.max(mart.date).alias("max_date"),
        F.zeroifnull(F.sum("quantity")).alias("total_quantity"),
        money.round_money(F.zeroifnull(F.sum("amount")), digits=20).alias(
            "total_amount"
        ),
        F.zeroifnull(F.sum(F.col("bad_keys") + flag(has_invalid_flags))).alias(
            "violations"
        ),
    ).select(
        *("table_name", "row_count", "min_date", "max_date"),
        *_distinct_counts(df, {"store_id": "stores_count", "city": "cities_count"}),
        *_distinct_counts(
            df, {"item_id": "unique_items", "category": "unique_categories"}
        ),
        *("total_quantity", "total_amount", "violations"),
    )


def _distinct_counts(df: DataFrame, aliases: Mapping[str, str]) -> list[Column]:
    """Count distinct IDs and labels over deduplicated pairs; null if `df` lacks either column."""
    if not set(aliases) <= set(df.columns):
        return [F.lit(None).cast("long").alias(alias) for alias in aliases.values()]
    unpivoted = stack_rows(
        {"of": F.lit(c), "value": F.col(c).cast("string")} for c in aliases
    )
    distinct_df = df.select(*aliases).distinct().select(unpivoted).dropna().distinct()
    counts = distinct_df.select(
        F.array(*(F.count_if(F.col("of") == c) for c in aliases))
    ).scalar()
    return [counts[i].alias(alias) for i, alias in enumerate(aliases.values())]


def validate(
    marts: Mapping[Mart, DataFrame], output_dir: str, source: str | None = None
) -> DataFrame:
    """Write `mart_validation` and a few sample rows of each mart; fail on any violation."""
    for mart, df in marts.items():
        check_schema(mart, df)
    outputs = {
        "mart_validation": union_all(summarize_mart(*pair) for pair in marts.items())
    }
    for mart, df in marts.items():
        outputs[f"mart_validation_{mart.name}"] = df.orderBy(*mart.key).limit(
            SAMPLE_ROWS
        )
    spark = outputs["mart_validation"].sparkSession
    writes = [
        partial(save, df, output_dir, name, source=source)
        for name, df in outputs.items()
    ]
    with sized_tasks(*marts.values()):
        report, *_ = run_concurrently(spark, writes)
    fail_on_violations(report, "The marts break their rules")
    return report


def reconcile_turnover(
    orders: DataFrame, lines: DataFrame, items: DataFrame, stores: DataFrame
) -> DataFrame:
    """Break down the marts' turnover difference into unmatched items or stores, and rounding."""
    group_columns = ["order_date", "store_id"]
    orders = with_order_date(orders).select("order_id", *group_columns)
    # Union in the orders so that days with no order lines still produce a row.
    per_item = (
        union_all([filter_original_lines(lines).join(orders, "order_id"), orders])
        .groupBy(*group_columns, "item_id")
        .agg(
            F.sum(money.line_value()).alias("value"), F.count("item_id").alias("lines")
        )
        .join(
            items.select("item_id", F.lit(True).alias("item_known")), "item_id", "left"
        )
        .join(
            stores.select("store_id", F.lit(True).alias("store_known")),
            "store_id",
            "left",
        )
    )
    is_matched = all_not_null(["item_known", "store_known"])
    value = F.col("value")

    def sum_and_round(amount: Column) -> Column:
        return money.round_money(F.zeroifnull(F.sum(amount)))

    daily_totals = per_item.groupBy(group_columns).agg(
        sum_and_round(value).alias("orders_turnover"),
        sum_and_round(F.when(is_matched, money.round_money(value))).alias(
            "products_turnover"
        ),
        sum_and_round(F.when(~is_matched, value)).alias("unmatched_turnover"),
        F.sum(F.when(~is_matched, F.col("lines")).otherwise(0)).alias(
            "unmatched_lines"
        ),
    )
    diff = F.col("orders_turnover") - F.col("products_turnover")
    return daily_totals.withColumns(
        {
            "rounding_gap": money.round_money(diff - F.col("unmatched_turnover")),
            "marts_agree": diff == 0,
        }
    )


def validate_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both daily marts and validate the output, failing on any constraint violation.

    Keys must be non-null and unique, and there must be exactly one top and one worst product per
    store and day. Returns each mart's row count, date range and totals.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    return validate(
        write_daily_marts(Warehouse(spark, data_dir), target_dir), target_dir
    )


def reconcile_mart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile turnover between the two marts per store and day.

    The product mart excludes unmatched items and stores, and rounds per item. The difference is
    split into those two causes to distinguish missing data from rounding error.
    """
    warehouse = Warehouse(spark, data_dir)
    return reconcile_turnover(
        warehouse.orders, warehouse.lines, warehouse.items, warehouse.stores
    )
