"""Recommend new items to each customer from the best sellers in their preferred categories.

An item's score is the probability that it is the customer's next new item::

    (customer's items in the category + PRIOR_ITEMS * category's share of all purchases)
    / (customer's items + PRIOR_ITEMS)  *  item's share of the category's purchases

Within a category, the item ranking is the same for every customer. For a customer who has bought n
of its items, the top k are therefore among its n + k best sellers; the same holds for the overall
ranking. Scoring only those candidates gives the exact top k, at a cost proportional to the number
of purchases rather than customers times items.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.functions.times import instant
from doorstep.learning.order_model import DEFAULT_TRAINING_CUTOFF
from doorstep.learning.reports import save_metrics
from doorstep.marts.facts import filter_original_lines
from doorstep.operators.combine import broadcast_if_small, union_all
from doorstep.operators.ordered import with_running_totals
from doorstep.sizing import sized_tasks, estimate_task_count
from doorstep.sources.scratch import materialize
from doorstep.sources.tables import resolve_output_dir, save
from doorstep.sources.warehouse import Warehouse

# A customer's history outweighs the global prior once they have bought this many distinct items.
PRIOR_ITEMS = 20

# Key of the overall best-seller list. Category list keys are prefixed to avoid colliding with it.
_ALL_ITEMS = "all"
_RANKS_PER_ARRAY = 10_000
_USER_ITEM_KEYS = ["user_id", "item_id"]


def get_purchases(orders: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per customer and catalog item they originally ordered.

    Each row includes the item's category key (`shelf`) and `first_bought_at`.
    """
    category_key = F.concat_ws(":", F.lit("category"), "item_category").alias("shelf")
    return (
        filter_original_lines(lines)
        .join(orders, "order_id")
        .groupBy(_USER_ITEM_KEYS)
        .agg(F.min("created_at").alias("first_bought_at"))
        .join(items.select("item_id", category_key), "item_id")
    )


def score_candidates(purchases: DataFrame, top_k: int) -> DataFrame:
    """Return the candidate items for each customer's `top_k`, with their `score` and `buyers`."""
    list_purchases = purchases.withColumn(
        "list", F.explode(F.array("shelf", F.lit(_ALL_ITEMS)))
    )
    buyer_counts = list_purchases.groupBy("list", "shelf", "item_id").agg(
        F.count("*").alias("buyers")
    )
    sum_exprs = {"place": F.lit(1), "buyers": F.col("buyers")}
    order_by = [F.desc("buyers"), "item_id"]
    best_sellers = materialize(
        with_running_totals(buyer_counts, ["list"], order_by, sum_exprs)
    )
    list_totals = best_sellers.where(F.col("place_so_far") == 1).select(
        "list", "buyers_in_all"
    )
    user_item_counts = materialize(
        list_purchases.groupBy("user_id", "list").agg(F.count("*").alias("held"))
    )

    def rename_for_category(df: DataFrame, col_name: str) -> DataFrame:
        return df.withColumnsRenamed({"list": "shelf", col_name: f"shelf_{col_name}"})

    is_overall = F.col("list") == _ALL_ITEMS
    total_purchases = list_totals.where(is_overall).select("buyers_in_all").scalar()
    affinity = F.zeroifnull(F.col("shelf_held")) / F.col("shelf_buyers_in_all")
    score_per_buyer = (affinity + PRIOR_ITEMS / total_purchases) / (
        F.col("held") + PRIOR_ITEMS
    )
    score = F.col("buyers") * score_per_buyer
    ranked_items = broadcast_if_small(
        best_sellers.withColumnRenamed("place_so_far", "place")
    )
    # Each count is a few bytes on disk but explodes into many rows, so size tasks by exploded rows.
    max_rank = F.col("held") + top_k
    n_partitions = max(
        estimate_task_count(_explode_ranks(user_item_counts, max_rank)), 1
    )
    return (
        _explode_ranks(
            user_item_counts.repartition(n_partitions, "user_id", "list"), max_rank
        )
        .join(ranked_items, ["list", "place"])
        .select(*_USER_ITEM_KEYS, "shelf", "buyers")
        .distinct()
        .join(purchases, _USER_ITEM_KEYS, "left_anti")
        .join(user_item_counts.where(is_overall).drop("list"), "user_id")
        .join(
            rename_for_category(user_item_counts, "held"), ["user_id", "shelf"], "left"
        )
        .join(rename_for_category(list_totals, "buyers_in_all"), "shelf")
        .select(*_USER_ITEM_KEYS, "buyers", score.alias("score"))
    )


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Explode to one row per rank (`place`) from 1 to `max_rank`, in chunks to bound array size."""
    chunk_starts = F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ARRAY))
    ranks = F.sequence(
        "start", F.least(max_rank, F.col("start") + _RANKS_PER_ARRAY - 1)
    )
    return df.withColumn("start", F.explode(chunk_starts)).withColumn(
        "place", F.explode(ranks)
    )


def _select_top_candidates(
    candidates: DataFrame, order_col: str, top_k: int
) -> DataFrame:
    # Spark pushes a row_number limit down into each task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc(order_col), "item_id")
    )
    ranked = candidates.select("user_id", rank.alias("item_rank"), "item_id", "score")
    return ranked.where(F.col("item_rank") <= top_k)


def recommend_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_until: date = DEFAULT_TRAINING_CUTOFF,
    size: int = 10,
) -> DataFrame:
    """Recommend items that each customer had not bought before `trained_until`.

    The quality report counts how many were bought later, compared with a best-seller baseline.
    """
    warehouse = Warehouse(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    with sized_tasks(warehouse.orders, warehouse.lines):
        purchases = materialize(
            get_purchases(warehouse.orders, warehouse.lines, warehouse.items)
        )
        before_cutoff = F.col("first_bought_at") < instant(trained_until)
        candidates = materialize(score_candidates(purchases.where(before_cutoff), size))
        recommendations = save(
            _select_top_candidates(candidates, "score", size),
            output_path,
            "recommendations",
        )

        recs_by_method = {
            "hits": recommendations,
            "best_seller_hits": _select_top_candidates(candidates, "buyers", size),
        }
        metrics = (
            union_all(
                df.withColumn("method", F.lit(name))
                for name, df in recs_by_method.items()
            )
            .join(purchases.where(~before_cutoff), _USER_ITEM_KEYS, "left_semi")
            .agg(
                *(
                    F.count_if(F.col("method") == name).alias(name)
                    for name in recs_by_method
                )
            )
        )
        save_metrics(metrics, output_path, "recommendations")
    return recommendations
