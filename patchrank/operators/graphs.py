"""Graph algorithms as iterative joins. Each iteration is materialized, so executor loss recomputes at most one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patchrank.functions.expressions import columns
from patchrank.operators.relational import (
    find_skewed_keys,
    look_up,
    split_by_keys,
    union_all,
)
from patchrank.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for the undirected edges ``(node, other)``, where root is the component's smallest node.

    Root nodes have no output row. Uses alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond"), which shorten chains geometrically, never add edges, and aggregate a
    high-degree node's neighbours with a plain ``min``.
    """
    oriented_edges = materialize(_orient_edges(edges, "node", "other"))
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.selectExpr("high AS node", "low AS root")


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    oriented_edges = edges.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    return oriented_edges.where("high <> low").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(expr("min(low) AS lowest"))
        .withColumnRenamed("high", "low")
    )
    return look_up(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(expr("min(low) AS lowest"))
    return _orient_edges(
        look_up(edges, min_neighbours, ["high"]),
        "IF(low = lowest, high, low)",
        "lowest",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        *columns("count(*) AS degree", "bool_or(is_leaf) AS is_leaf")
    )
    return degrees.where("is_leaf AND degree > 1").isEmpty()


def reachable(
    traversals: DataFrame,
    edges: DataFrame,
    graph: str,
    max_small_graph_edges: int = 1000,
) -> DataFrame:
    """Return the nodes reachable in each traversal, with the shortest path length as ``depth``.

    ``edges`` holds ``(graph, node, target)`` for many independent graphs. ``traversals`` has one row per traversal:
    its ``graph``, any additional key columns, and its start nodes in the array ``starts``.

    Nearly all graphs are small enough to collect into one row and traverse in a single pass. Those with more than
    ``max_small_graph_edges`` edges are never collected and use iterative joins instead.
    """
    keys = [column for column in traversals.columns if column != "starts"]
    skewed_keys = find_skewed_keys(edges, graph, max_small_graph_edges)
    if skewed_keys is None:
        return _traverse_in_arrays(traversals, edges, graph, keys)
    large_traversals, small_traversals = split_by_keys(traversals, skewed_keys)
    large_edges, small_edges = split_by_keys(edges, skewed_keys)
    small_results = _traverse_in_arrays(small_traversals, small_edges, graph, keys)
    return small_results.unionByName(
        _traverse_with_joins(large_traversals, large_edges, graph, keys)
    )


def _traverse_in_arrays(
    traversals: DataFrame, edges: DataFrame, graph: str, keys: Sequence[str]
) -> DataFrame:
    edge_lists = edges.groupBy(graph).agg(
        expr("collect_list(struct(node, target)) AS edges")
    )
    targets = "transform(filter(edges, edge -> array_contains(element_at(levels, -1), edge.node)), edge -> edge.target)"
    # The fold uses the edge array only to bound the iterations: no shortest path is longer than the edge count.
    levels = f"""aggregate(coalesce(edges, array()), CAST(array(array_distinct(starts)) AS ARRAY<ARRAY<STRING>>),
        (levels, step) -> IF(size(element_at(levels, -1)) = 0,
            levels, array_append(levels, array_except({targets}, flatten(levels)))))"""
    by_depth = traversals.join(edge_lists, graph, "left").selectExpr(
        *keys, f"posexplode({levels}) AS (depth, nodes)"
    )
    return by_depth.selectExpr(*keys, "explode(nodes) AS node", "depth")


def _traverse_with_joins(
    traversals: DataFrame, edges: DataFrame, graph: str, keys: Sequence[str]
) -> DataFrame:
    """Compute shortest paths by relaxing distances until convergence.

    Uses pointer jumping: each iteration adds one shortcut edge per node, twice as long as its previous one. Shortcuts
    follow real paths, so depths stay correct. A chain of n nodes takes about log n iterations and n log n shortcuts
    instead of all pairs. Shortcuts follow only one branch, so deep branching graphs can still take an iteration per
    level.
    """
    weighted_edges = materialize(
        edges.selectExpr(graph, "node", "target", "1L AS length").distinct()
    )
    extendable_edges = look_up(
        weighted_edges,
        weighted_edges.selectExpr(graph, "node AS target").distinct(),
        [graph, "target"],
    )
    jumps = extendable_edges.groupBy(graph, "node").agg(
        *columns("max(target) AS target", "max(length) AS length")
    )
    remaining_doublings = weighted_edges.count().bit_length()
    starts = traversals.selectExpr(
        *keys,
        "explode(array_distinct(starts)) AS node",
        "0L AS depth",
        "true AS improved",
    )
    distances = materialize(starts)
    while not distances.where("improved").isEmpty():
        candidates = distances.where("improved").join(weighted_edges, [graph, "node"])
        candidates = candidates.selectExpr(
            *keys, "target AS node", "depth + length AS offer"
        )
        aggregates = columns(
            "least(min(depth), min(offer)) AS depth",
            "coalesce(min(offer) < min(depth), min(depth) IS NULL) AS improved",
        )
        distances = materialize(
            union_all([distances, candidates]).groupBy(*keys, "node").agg(*aggregates)
        )
        if remaining_doublings:
            jumps = materialize(_double_jumps(jumps, graph))
            remaining_doublings = remaining_doublings - 1
            weighted_edges = weighted_edges.unionByName(jumps)
    return distances.selectExpr(*keys, "node", "int(depth) AS depth")


def _double_jumps(jumps: DataFrame, graph: str) -> DataFrame:
    next_jumps = jumps.selectExpr(graph, "node AS target", "target AS beyond")
    return look_up(jumps, next_jumps, [graph, "target"]).selectExpr(
        graph, "node", "beyond AS target", "length * 2 AS length"
    )
