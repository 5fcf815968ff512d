"""Pre-load validation of a feed against the data model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.rows import (
    all_not_null,
    any_of,
    concat_true_condition_names,
    stack_rows,
)
from doorstep.operators.combine import join_null_safe, union_all
from doorstep.quality.constraints import fail_on_violations, row_rules, value_rules
from doorstep.schemas import (
    ASSIGNMENT_VALUE_COLUMNS,
    DIMENSIONS,
    LINE_VALUE_COLUMNS,
    ORDER_VALUE_COLUMNS,
    ORDERS,
    TEXT_LIMITS,
)
from doorstep.sources.feeds import read_feed
from doorstep.sources.tables import resolve_output_dir, save
from doorstep.sources.warehouse import Warehouse
from doorstep.staging.conversion import Split
from doorstep.staging.loads import write_split

# Columns required to derive a user, store, item, order and order line from each feed row.
REQUIRED_FEED_COLUMNS = (
    "order_id",
    "user_id",
    "user_phone",
    "address_text",
    "created_at",
    "item_id",
    "item_title",
    "item_quantity",
    "item_price",
    "store_id",
    "store_address",
)


def feed_rule_report(feed: DataFrame) -> DataFrame:
    """Count the rows and orders violating each rule in one scan, shuffling only invalid orders."""
    rules = row_rules(feed.columns, REQUIRED_FEED_COLUMNS, TEXT_LIMITS)
    # The driver is optional, but driver_id and driver_phone must be both set or both null.
    for name, paired_column in (
        ("driver_id", "driver_phone"),
        ("driver_phone", "driver_id"),
    ):
        rules["required", name] = (
            F.col(name).isNull() & F.col(paired_column).isNotNull()
        )

    per_order = (
        feed.where(any_of(rules.values()))
        .groupBy("order_id")
        .agg(
            F.array(*(F.count_if(is_violated) for is_violated in rules.values())).alias(
                "rows"
            )
        )
    )
    row_counts = [F.col("rows")[i] for i in range(len(rules))]
    totals = per_order.agg(
        F.array(*(F.zeroifnull(F.sum(n)) for n in row_counts)).alias("rows"),
        F.array(*(F.count(F.when(n > 0, F.col("order_id"))) for n in row_counts)).alias(
            "orders"
        ),
    )
    report = totals.select(
        stack_rows(
            {
                "rule_kind": F.lit(kind),
                "column_name": F.lit(name),
                "violations": row_counts[i],
                "orders_affected": F.col("orders")[i],
            }
            for i, (kind, name) in enumerate(rules)
        )
    )
    return report.withColumn("passed", F.col("violations") == 0)


def find_attribute_conflicts(feed: DataFrame) -> DataFrame:
    """Return IDs with conflicting values for an attribute, along with the most frequent value."""

    def count_values(key: str, attribute: str) -> DataFrame:
        group_columns = [F.col(key).alias("entity_id"), F.col(attribute).alias("value")]
        counts = (
            feed.where(all_not_null([key, attribute])).groupBy(group_columns).count()
        )
        return counts.withColumn("attribute_name", F.lit(attribute))

    most_frequent = F.min(F.struct((-F.col("count")).alias("rarity"), "value"))
    return (
        union_all(
            count_values(d.key, attribute) for d in DIMENSIONS for attribute in d.values
        )
        .groupBy("attribute_name", "entity_id")
        .agg(
            F.count("*").alias("value_count"),
            F.sum("count").alias("row_count"),
            most_frequent["value"].alias("commonest_value"),
            F.max("count").alias("commonest_rows"),
        )
        .where(F.col("value_count") > 1)
    )


def find_duplicate_keys(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Return duplicate lines, duplicate assignments and conflicting orders, with variant counts."""

    def count_by_key(
        check_name: str,
        df: DataFrame,
        other_key: str | None,
        value_columns: Sequence[str],
    ) -> DataFrame:
        key_columns = ["order_id", other_key] if other_key else ["order_id"]
        variants = (
            df.where(all_not_null(key_columns))
            .groupBy(*key_columns, *value_columns)
            .count()
        )
        return (
            variants.groupBy(key_columns)
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
            .select(
                F.lit(check_name).alias("check_name"),
                "order_id",
                (F.col(other_key) if other_key else F.lit(None))
                .cast("long")
                .alias("other_id"),
                "row_count",
                "variants",
            )
        )

    is_duplicate = F.col("row_count") > 1
    has_conflict = F.col("variants") > 1
    return union_all(
        [
            count_by_key("feed_line", feed, "item_id", LINE_VALUE_COLUMNS).where(
                is_duplicate
            ),
            count_by_key("feed_order", feed, None, ORDER_VALUE_COLUMNS).where(
                has_conflict
            ),
            count_by_key(
                "stored_assignment", history, "driver_id", ASSIGNMENT_VALUE_COLUMNS
            ).where(is_duplicate),
        ]
    )


def find_invalid_orders(feed: DataFrame) -> DataFrame:
    """Return orders with invalid rows and the reasons. Null order IDs are grouped as one order."""
    rules = value_rules(feed.columns)
    line_fields = ["item_title", "item_quantity", "item_price"]
    reasons = {
        "bad_canceled_quantity": rules["item_canceled_quantity"],
        "bad_quantity": rules["item_quantity"],
        "missing_line_field": F.col("item_id").isNotNull() & ~all_not_null(line_fields),
        "missing_order_field": ~all_not_null(ORDERS.required),
    }
    reason_flags = {name: F.bool_or(condition) for name, condition in reasons.items()}
    return (
        feed.groupBy("order_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(any_of(reasons.values())).alias("bad_rows"),
            concat_true_condition_names(reason_flags).alias("reasons"),
        )
        .where(F.col("bad_rows") > 0)
    )


def check_feed_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count the feed rows that violate each required-field, value and length rule.

    With `strict`, any violation fails the job after the report is written.
    """
    report = save(
        feed_rule_report(read_feed(spark, data_dir)), output_dir, "feed_rule_report"
    )
    if strict:
        fail_on_violations(report, "The feed breaks its rules")
    return report


def check_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check functional dependencies: find IDs with more than one phone, address, title or category.

    A merge keeps one value per ID, so it has to resolve these conflicts. Strings are compared
    exactly, and nulls are ignored.
    """
    return find_attribute_conflicts(read_feed(spark, data_dir))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that would violate uniqueness, distinguishing exact duplicates from conflicts.

    Checks feed lines, feed orders and stored assignments. A single variant means harmless
    duplicates; multiple variants mean conflicting rows, which the merge rule resolves.
    """
    return find_duplicate_keys(
        read_feed(spark, data_dir), Warehouse(spark, data_dir).history
    )


def quarantine_bad_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the feed into valid and quarantined orders, and return the quarantined ones.

    One invalid row quarantines its whole order, since a partial load would give incorrect totals.
    """
    feed = read_feed(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir)
    quarantined_orders = save(find_invalid_orders(feed), target_dir, "bad_orders")
    reasons = quarantined_orders.select("order_id", "reasons")
    split = Split(
        accepted=join_null_safe(feed, reasons, ["order_id"], "left_anti"),
        rejected=join_null_safe(feed, reasons, ["order_id"]),
    )
    write_split(feed, split, target_dir, "screened_feed")
    return quarantined_orders
