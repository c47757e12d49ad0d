"""Connected components and PageRank as iterative joins, checkpointed to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.limits import BROADCAST_ROWS
from cartcast.operators.joins import aggregate_for_join, broadcast_if_small
from cartcast.operators.partitioning import num_fit_partitions, get_shuffle_partitions
from cartcast.workspace import materialise, scratch_table

_STEPS_PER_CHECKPOINT = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected edges ``(src, dst)`` with its ``component``'s minimum id.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which contract even
    a long chain in a logarithmic number of iterations and never increase the number of edges.
    """
    links = edges.selectExpr("greatest(src, dst) AS high", "least(src, dst) AS low")
    links = scratch_table(links.where("high > low").distinct())
    while not _is_forest_of_stars(links):
        links = scratch_table(_small_star(_large_star(links)))
    roots = links.selectExpr("low AS node", "low AS component").distinct()
    return links.selectExpr("high AS node", "low AS component").union(roots)


def _min_neighbour(links: DataFrame, node_col: str) -> DataFrame:
    min_neighbours = aggregate_for_join(links, "high", F.min("low").alias("least"))
    return min_neighbours.withColumnRenamed("high", node_col)


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return links.join(_min_neighbour(links, "low"), "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        links.join(_min_neighbour(links, "high"), "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    has_extra_edges = F.bool_or("is_high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` from the directed edges ``(src, dst, weight)``.

    With probability ``damping`` the random walk follows an edge, chosen in proportion to weight;
    otherwise it teleports to a random node. Dangling nodes always teleport. Iteration stops when
    no rank's relative change between two checkpoints exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, not {damping}")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    nodes = materialise(nodes.toDF("src").join(out_weights, "src", "left"))
    num_nodes, num_with_out_edges = nodes.agg(F.count("*"), F.count("total")).first()
    ranks = nodes.select(
        F.col("src").alias("node"), F.lit(1 / max(num_nodes, 1)).alias("rank")
    )
    if not num_nodes:
        return ranks

    # Add a zero-weight self-loop to every node so that no iteration drops a node.
    self_loops = nodes.selectExpr(
        "src", "src AS dst", "0D AS share", "total IS NULL AS dead_end"
    )
    transitions = edges.join(broadcast_if_small(nodes, num_nodes), "src")
    links = self_loops.union(
        transitions.selectExpr("src", "dst", "weight / total", "false")
    )
    # Partition the links once. If the ranks are small enough to broadcast, an iteration needs no
    # shuffle; otherwise it shuffles only the summed ranks.
    can_broadcast = num_nodes <= BROADCAST_ROWS.of(nodes)
    if can_broadcast:
        links = links.repartition(num_fit_partitions(edges.count()), "dst")
    else:
        links = links.repartition(get_shuffle_partitions(edges), "src")
    links.persist()
    dangling_mass = 1 - num_with_out_edges / num_nodes
    max_change = float("inf")
    try:
        while max_change > tolerance:
            # Scale ranks so that the teleport term is 1 and every iteration uses the same update.
            scaled_rank = (
                F.col("rank") * num_nodes / (1 - damping + damping * dangling_mass)
            )
            state = ranks.select(
                "node", scaled_rank.alias("rank"), scaled_rank.alias("before")
            )
            for _ in range(_STEPS_PER_CHECKPOINT):
                state = _propagate_ranks(
                    links, F.broadcast(state) if can_broadcast else state, damping
                )
            state = materialise(state)
            total_mass, dangling_mass, max_change = state.selectExpr(
                "sum(rank)",
                "sum(if(dead_end, rank, 0)) / sum(rank)",
                "max(abs(rank / before - 1))",
            ).first()
            ranks = state.select("node", (F.col("rank") / total_mass).alias("rank"))
    finally:
        links.unpersist()
    return ranks


def _propagate_ranks(links: DataFrame, state: DataFrame, damping: float) -> DataFrame:
    """Run one PageRank iteration. Self-loops preserve each node's ``before`` and ``dead_end``."""
    return (
        links.join(state.selectExpr("node AS src", "rank", "before"), "src")
        .groupBy("dst")
        .agg(
            F.expr(f"1 + {float(damping)!r}D * sum(share * rank) AS rank"),
            F.expr("max(if(dst = src, before, NULL)) AS before"),
            F.expr("bool_or(dead_end) AS dead_end"),
        )
        .withColumnRenamed("dst", "node")
    )
