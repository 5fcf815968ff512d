"""Market basket analysis: association rules and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.functions.money import safe_divide
from doorstep.marts.facts import filter_original_lines
from doorstep.operators.combine import join_skewed
from doorstep.sources.scratch import materialize
from doorstep.sources.warehouse import Warehouse

LARGE_BASKET_THRESHOLD = 50
# A basket's pairs are generated in blocks of about this size, each with its own join key.
PAIRS_PER_BLOCK = 10_000


def get_basket_items(lines: DataFrame) -> DataFrame:
    return filter_original_lines(lines).select("order_id", "item_id").distinct()


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("order_id").distinct().count()


def _find_frequent_items(basket_items: DataFrame, min_orders: int) -> DataFrame:
    counts = basket_items.groupBy("item_id").agg(F.count("*").alias("orders"))
    return materialize(counts.where(F.col("orders") >= min_orders))


def find_frequent_pairs(basket_items: DataFrame, min_orders: int) -> DataFrame:
    """Return exact counts of pairs (`item_a` < `item_b`) found in at least `min_orders` baskets.

    Pair count is quadratic in basket size, and most pairs in a large basket are infrequent. Prefix
    filtering avoids enumerating them: for each item, up to `min_orders - 1` large baskets are
    deferred, largest first. A frequent pair must also occur in a non-deferred basket, so only those
    baskets generate candidates. Deferred baskets are used only to complete the candidates' counts.
    """
    basket_size = F.col("count")
    large_baskets = materialize(
        basket_items.groupBy("order_id")
        .count()
        .where(basket_size > LARGE_BASKET_THRESHOLD)
    )
    large_basket_items = materialize(basket_items.join(large_baskets, "order_id"))
    size_window = Window.partitionBy("item_id").orderBy(F.desc("count"), "order_id")
    deferred_items = materialize(
        large_basket_items.withColumn("place", F.row_number().over(size_window))
        .where(F.col("place") < min_orders)
        .select("order_id", "item_id")
    )
    deferred_counts = deferred_items.groupBy("item_id").agg(F.count("*").alias("spare"))
    basket_items = join_skewed(basket_items, deferred_counts, "item_id", "left").fillna(
        {"spare": 0}
    )
    bucket_counts = large_baskets.select(
        "order_id", F.ceil(basket_size / math.sqrt(PAIRS_PER_BLOCK)).alias("parts")
    )
    basket_items = basket_items.join(bucket_counts, "order_id", "left").fillna(
        {"parts": 1}
    )

    def rename_for_side(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnsRenamed(
            {"item_id": f"item_{side}", "spare": f"spare_{side}"}
        )

    def add_block_keys(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Hash each item into one bucket and replicate it across the other side's buckets."""
        bucketed = df.withColumn(
            f"part_{side}", F.pmod(F.xxhash64("item_id"), "parts") + 1
        )
        replicated = bucketed.withColumn(
            f"part_{other_side}", F.explode(F.sequence(F.lit(1), "parts"))
        )
        return rename_for_side(replicated.drop("parts"), side)

    prefix_items = basket_items.join(
        deferred_items, ["order_id", "item_id"], "left_anti"
    )
    candidate_pairs = (
        add_block_keys(prefix_items, "a", "b")
        .join(
            add_block_keys(basket_items, "b", "a").hint("merge"),
            ["order_id", "part_a", "part_b"],
        )
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(
            F.count("*").alias("seen"),
            F.min(F.least("spare_a", "spare_b")).alias("unseen"),
        )
        .where(F.col("seen") + F.col("unseen") >= min_orders)
    )
    item_b_lookup = rename_for_side(
        large_basket_items.select("order_id", "item_id", F.lit(1).alias("found")), "b"
    )
    return (
        candidate_pairs.join(rename_for_side(deferred_items, "a"), "item_a", "left")
        .join(item_b_lookup, ["order_id", "item_b"], "left")
        .groupBy("item_a", "item_b")
        .agg((F.min("seen") + F.count("found")).alias("pair_orders"))
        .where(F.col("pair_orders") >= min_orders)
    )


def compute_association_rules(lines: DataFrame, min_orders: int) -> DataFrame:
    """Return frequent pairs with per-item order counts, confidence and lift."""
    basket_items = materialize(get_basket_items(lines))
    frequent_items = _find_frequent_items(basket_items, min_orders)
    pairs = find_frequent_pairs(
        basket_items.join(frequent_items, "item_id", "left_semi"), min_orders
    )
    for side in "ab":
        pairs = pairs.join(
            frequent_items.toDF(f"item_{side}", f"orders_{side}"), f"item_{side}"
        )
    confidence_a_to_b = safe_divide("pair_orders", "orders_a")
    return pairs.select(
        "item_a",
        "item_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        confidence_a_to_b.alias("confidence_a_to_b"),
        safe_divide("pair_orders", "orders_b").alias("confidence_b_to_a"),
        safe_divide(confidence_a_to_b * _count_baskets(basket_items), "orders_b").alias(
            "lift"
        ),
    )


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int, min_support: float
) -> DataFrame:
    """Return itemsets that meet both the `min_orders` count and the `min_support` fraction.

    Infrequent items are dropped before baskets are aggregated into arrays. The number of frequent
    items is at most the mean basket size divided by `min_support`, which bounds every array.
    """
    basket_items = materialize(get_basket_items(lines))
    total_baskets = _count_baskets(basket_items)
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * total_baskets))
    baskets = materialize(
        basket_items.join(
            _find_frequent_items(basket_items, min_count), "item_id", "left_semi"
        )
        .groupBy("order_id")
        .agg(F.collect_list("item_id").alias("items"))
        .where(F.size("items") > 1)
        .select("items")
    )
    # FPGrowth rounds fractional support up to a count; subtracting 0.5 makes that count exact.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(baskets.count(), min_count),
        numPartitions=int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.where((F.size("items") > 1) & (F.col("freq") >= min_count)).select(
        F.sort_array("items").alias("item_ids"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        safe_divide("freq", F.lit(total_baskets)).alias("support"),
    )


def basket_item_pairs(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return pairs of items bought together, with lift and confidence in both directions.

    A basket is the set of items a customer chose in one order, and a pair must occur in at least
    `min_orders` baskets. A lift above 1 means the items co-occur more often than expected by
    chance, making them candidates for cross-selling.
    """
    return compute_association_rules(Warehouse(spark, data_dir).lines, min_orders)


def frequent_baskets(
    spark: SparkSession, data_dir: str, min_orders: int = 5, min_support: float = 0.005
) -> DataFrame:
    """Find all frequent itemsets of two or more items using FP-growth.

    These are candidates for product bundles. Counts are exact, and itemset size is not capped.
    """
    return find_frequent_itemsets(
        Warehouse(spark, data_dir).lines, min_orders, min_support
    )
