"""Graph algorithms implemented as iterative joins and aggregations on edges (`source`, `target`).

Neighbours are never collected into adjacency lists: they are reduced by partial aggregation, and
adaptive query execution splits joins skewed by high-degree nodes. Each pass is materialized to
shared storage, so losing an executor requires recomputing at most that pass.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.rows import stack_rows
from doorstep.operators.combine import join_skewed, union_all
from doorstep.sources.scratch import materialize

# Number of PageRank iterations between materializations.
ITERATIONS_PER_PASS = 12
# Only a route that repeatedly traverses a cycle can overflow an int.
MAX_HOPS = 2**31 - 1


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as (`node`, `neighbour`) rows."""
    source, target = F.col("source"), F.col("target")
    directions = [
        {"node": source, "neighbour": target},
        {"node": target, "neighbour": source},
    ]
    return edges.select(stack_rows(directions))


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    return (
        edges.where(F.col("source") != F.col("target"))
        .select(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its component's `group_id` (min node) and `group_size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node merges into the lowest-hashed node in its neighbourhood. The graph
    shrinks by a constant factor per pass, so even a long chain converges in O(log n) passes.
    """
    remaining_edges = materialize(to_undirected_edges(edges))
    mappings = []
    for seed in count():
        mappings.append(materialize(_choose_leaders(remaining_edges, seed)))
        remaining_edges = materialize(
            to_undirected_edges(_contract_edges(remaining_edges, mappings[-1]))
        )
        if remaining_edges.isEmpty():
            break

    labels = mappings.pop()
    while mappings:
        labels = _compose_mappings(mappings.pop(), labels)
    labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_skewed(labels, components, "leader").drop("leader")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str):
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(
        hash_node("node") < hash_node("neighbour"), F.col("node")
    ).otherwise(F.col("neighbour"))
    leaders = (
        symmetrize_edges(edges)
        .withColumn("leader", min_hash_node)
        .groupBy("node")
        .agg(F.min_by("leader", hash_node("leader")).alias("leader"))
    )
    return _compose_mappings(leaders, leaders)


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two node-to-leader mappings, leaving leaders missing from `second` unchanged."""
    lookup = second.select(
        F.col("node").alias("leader"), F.col("leader").alias("onward")
    )
    return join_skewed(first, lookup, "leader", "left").select(
        "node", F.coalesce("onward", "leader").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        joined = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges


def find_nearest_goals(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the nearest `goal` and its `hops` for each non-goal `node` with a directed path to one.

    `goals` must be distinct. Distance is the number of edges, and ties go to the smallest goal.
    Each edge starts a route, marked `open` until it reaches a goal. Routes extend until convergence.
    """
    non_goal_edges = edges.join(goals.toDF("source"), "source", "left_anti")
    joined = non_goal_edges.join(goals, F.col("target") == F.col("node"), "left")
    routes = joined.withColumns(
        {"open": F.col("node").isNull(), "hops": F.lit(1).cast("long")}
    )
    checksum = None
    while True:
        routes = materialize(_select_shortest_routes(routes))
        completed = routes.where(~F.col("open"))
        # Routes only get shorter or reach smaller goals, so unchanged totals imply convergence.
        totals = completed.agg(
            F.count("*"), F.sum("hops"), F.sum(F.col("target").cast("decimal(38,0)"))
        )
        previous_checksum = checksum
        checksum = totals.first()
        if checksum == previous_checksum:
            shortest = completed.select("source", "target", F.col("hops").cast("int"))
            return shortest.toDF("node", "goal", "hops")
        routes = completed.unionByName(_extend_open_routes(routes))


def _select_shortest_routes(routes: DataFrame) -> DataFrame:
    """For each source, keep the shortest route to any goal and to each non-goal node."""
    return (
        routes.where((F.col("source") != F.col("target")) & (F.col("hops") <= MAX_HOPS))
        .groupBy("source", "open", F.when(F.col("open"), F.col("target")))
        .agg(F.min(F.struct("hops", "target")).alias("best"))
        .select("source", "open", "best.*")
    )


def _extend_open_routes(routes: DataFrame) -> DataFrame:
    """Extend each open route with the best route from its target, dropping dead ends.

    Nodes with a single outgoing route are permanently bypassed (pointer jumping). Routes along a
    chain therefore double in length on each pass, so a million-edge chain takes twenty passes.
    """
    next_routes = routes.groupBy(F.col("source").alias("target")).agg(
        F.min(F.struct("open", "hops", "target")).alias("next"),
        (F.count("*") > 1).alias("forks"),
    )
    extendable = join_skewed(routes.where("open"), next_routes, "target")
    extended = extendable.where(~F.col("forks") | ~F.col("next.open")).select(
        "source",
        "next.open",
        (F.col("hops") + F.col("next.hops")).alias("hops"),
        "next.target",
    )
    return extended.unionByName(extendable.where("forks").select(extended.columns))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute a PageRank `score` per `node`, summing to 1, from edges with a positive `weight`.

    Solves mass = 1 + damping * inflow and normalises at the end. This is equivalent to distributing
    the score of dangling nodes uniformly, but avoids a global sum per iteration. Masses increase
    monotonically, and once none would grow by more than r, the relative error is at most r. Every
    score therefore ends within `tolerance` of its true value.

    Joins are always shuffled, since a broadcast would collect all masses on every iteration.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    transitions = join_skewed(edges, out_weights.hint("merge"), "source").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("share"),
    )
    # A self-loop with a null share keeps each node in the result and carries its previous mass.
    nodes = symmetrize_edges(edges).select("node").distinct()
    self_loops = nodes.select(
        F.col("node").alias("source"), F.col("node").alias("target")
    )
    links = materialize(union_all([transitions, self_loops]))
    is_self_loop = F.col("share").isNull()

    masses = links.where(is_self_loop).select("source", F.lit(1.0).alias("mass"))
    while True:
        for _ in range(ITERATIONS_PER_PASS):
            masses = (
                join_skewed(links, masses.hint("merge"), "source")
                .groupBy(F.col("target").alias("source"))
                .agg(
                    (1 + F.zeroifnull(F.sum(F.col("mass") * F.col("share")))).alias(
                        "mass"
                    ),
                    F.max(F.when(is_self_loop, F.col("mass"))).alias("mass_before"),
                )
            )
        masses = materialize(masses)
        max_delta_expr = F.max(F.col("mass") - F.col("mass_before"))
        max_delta, total_mass = masses.agg(
            F.zeroifnull(max_delta_expr), F.sum("mass")
        ).first()
        if max_delta <= tolerance / (1 + tolerance):
            score = F.col("mass") / F.lit(total_mass)
            return masses.select(F.col("source").alias("node"), score.alias("score"))
