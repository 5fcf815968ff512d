"""Analytics on the replacement graph, whose edges point from a replaced item to its substitute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.functions.money import safe_divide
from doorstep.functions.rows import stack_rows
from doorstep.marts.facts import with_order_date, last_order_date
from doorstep.operators import graphs
from doorstep.operators.combine import build_id_range_filter
from doorstep.sources.scratch import materialize
from doorstep.sources.warehouse import Warehouse


def build_replacement_edges(lines: DataFrame) -> DataFrame:
    """Count replacement lines (`weight`) and canceled lines per item pair, excluding self-loops."""
    return materialize(
        lines.where(F.col("item_replaced_id") != F.col("item_id"))
        .groupBy(
            F.col("item_replaced_id").alias("source"), F.col("item_id").alias("target")
        )
        .agg(
            F.count("*").alias("weight"),
            F.count_if(F.col("item_canceled_quantity") > 0).alias("canceled_lines"),
        )
    )


def get_top_substitutes(lines: DataFrame, items: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` most used substitutes per replaced item, breaking ties by lowest ID."""
    edges = build_replacement_edges(lines)
    totals = edges.groupBy("source").agg(F.sum("weight").alias("all_lines"))
    # Spark pushes the row_number limit down to each task before the shuffle.
    rank_window = Window.partitionBy("source").orderBy(F.desc("weight"), "target")
    top_edges = edges.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= top_n
    )
    for endpoint in ("source", "target"):
        categories = items.select("item_id", "item_category").toDF(
            endpoint, f"{endpoint}_category"
        )
        top_edges = top_edges.join(categories, endpoint, "left")
    return top_edges.join(totals, "source").select(
        F.col("source").alias("replaced_id"),
        F.col("target").alias("substitute_id"),
        F.col("rank").alias("substitute_rank"),
        F.col("weight").alias("line_count"),
        "canceled_lines",
        safe_divide("weight", "all_lines").alias("line_share"),
        (F.col("source_category") == F.col("target_category")).alias("same_category"),
    )


def find_item_components(lines: DataFrame) -> DataFrame:
    """Return each item's connected component and degree in the undirected replacement graph."""
    edges = build_replacement_edges(lines)
    degrees = (
        graphs.symmetrize_edges(graphs.to_undirected_edges(edges))
        .groupBy("node")
        .count()
    )
    components = graphs.connected_components(edges).join(degrees, "node")
    return components.withColumnsRenamed(
        {"node": "item_id", "count": "neighbour_count"}
    )


def find_nearest_active_substitutes(
    orders: DataFrame, lines: DataFrame, selling_days: int
) -> DataFrame:
    """Find the nearest active substitute per inactive replaced item, or null if none is reachable.

    An item is active if it was ordered in the last `selling_days` days of the data.
    """
    recent_orders = with_order_date(orders).where(
        F.datediff(last_order_date(orders), "order_date") < selling_days
    )
    recent_lines = lines.where(build_id_range_filter(recent_orders, "order_id")).join(
        recent_orders, "order_id", "left_semi"
    )
    active_items = materialize(
        recent_lines.select(F.col("item_id").alias("node")).distinct()
    )
    edges = build_replacement_edges(lines)
    replaced_items = edges.select(F.col("source").alias("node")).distinct()
    return (
        replaced_items.join(active_items, "node", "left_anti")
        .join(graphs.find_nearest_goals(edges, active_items), "node", "left")
        .withColumnsRenamed({"node": "item_id", "goal": "substitute_id"})
    )


def compute_item_importance(lines: DataFrame) -> DataFrame:
    """Compute PageRank for each item in the replacement graph; the scores sum to 1."""
    edges = build_replacement_edges(lines)
    weight, zero = F.col("weight"), F.lit(0)
    endpoints = [
        {"node": F.col("source"), "in_weight": zero, "out_weight": weight},
        {"node": F.col("target"), "in_weight": weight, "out_weight": zero},
    ]
    weighted_degrees = (
        edges.select(stack_rows(endpoints))
        .groupBy("node")
        .agg(
            F.sum("in_weight").alias("in_weight"),
            F.sum("out_weight").alias("out_weight"),
        )
    )
    return weighted_degrees.join(graphs.page_rank(edges), "node").withColumnRenamed(
        "node", "item_id"
    )


def item_substitutes(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Report each replaced item's most used substitutes and how often customers cancel them.

    Shows pickers what to offer when an item is out of stock, and which common substitutes
    customers reject.
    """
    warehouse = Warehouse(spark, data_dir)
    return get_top_substitutes(warehouse.lines, warehouse.items, size)


def substitution_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group interchangeable items by connected component of the replacement graph.

    Demand shifts between items in a group, so their stock is best planned together. Each group is
    identified by its lowest item ID.
    """
    return find_item_components(Warehouse(spark, data_dir).lines)


def nearest_selling_substitute(
    spark: SparkSession, data_dir: str, selling_days: int = 7
) -> DataFrame:
    """Find the nearest active substitute for each replaced item with no recent orders.

    Identifies a successor for a discontinued item, even if its direct substitutes are also
    inactive. `hops` is the path length between the two in the replacement graph.
    """
    warehouse = Warehouse(spark, data_dir)
    return find_nearest_active_substitutes(
        warehouse.orders, warehouse.lines, selling_days
    )


def substitute_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by the replacement demand they receive, using weighted PageRank.

    An item scores high if it replaces many items, or items that are substitutes themselves.
    These are the most important items to keep in stock.
    """
    return compute_item_importance(Warehouse(spark, data_dir).lines)
