"""Closeness and betweenness centrality using Brandes' algorithm, with breadth-first search from all nodes at once."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.graphs.sizing import get_distinct_nodes, solve_by_graph_size
from pitchlake.operators.keyed import attach, union_by_name
from pitchlake.runtime import checkpoint_iteration

_VISIT_KEY = ["graph", "origin", "node"]


def path_centrality(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute centrality metrics for each ``node`` from unweighted, directed shortest paths.

    ``reachable`` is the number of other nodes it can reach, and ``closeness`` is that count divided by the total
    distance to them. ``betweenness`` sums, over pairs of other nodes, the fraction of shortest paths through it.
    """
    result_schema = "reachable bigint, closeness double, betweenness double"
    return solve_by_graph_size(
        edges,
        keys,
        _compute_centrality_with_matrix,
        _compute_centrality_with_joins,
        result_schema,
    )


def _compute_centrality_with_matrix(
    nodes: np.ndarray, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute centrality in memory. Matrix rows are search origins and columns are visited nodes."""
    adjacency = (weights > 0).astype(float)
    path_counts = np.eye(len(nodes))
    distance = np.zeros_like(adjacency, int)
    frontier, depth = path_counts, 0
    while (frontier := (frontier @ adjacency) * (path_counts == 0)).any():
        depth += 1
        distance[frontier > 0] = depth
        path_counts = path_counts + frontier

    dependency = np.zeros_like(adjacency)
    for level in range(depth, 1, -1):
        per_path = (distance == level) * (1 + dependency) / np.maximum(path_counts, 1)
        dependency += (distance == level - 1) * path_counts * (per_path @ adjacency.T)
    reachable = (distance > 0).sum(axis=1)
    closeness = reachable / np.maximum(distance.sum(axis=1), 1)
    return {
        "reachable": reachable,
        "closeness": closeness,
        "betweenness": dependency.sum(axis=0),
    }


def _aggregate_messages(
    visits: DataFrame,
    edges: DataFrame,
    from_col: str,
    to_col: str,
    message_sql: str,
    output_col: str,
) -> DataFrame:
    """Send ``message_sql`` along edges from ``from_col`` to ``to_col`` and sum it per origin and receiving node."""
    hops = edges.selectExpr("graph", f"{from_col} AS node", f"{to_col} AS next")
    grouped_messages = attach(visits, hops, ["graph", "node"]).groupBy(
        "graph", "origin", F.expr("next AS node")
    )
    return grouped_messages.agg(F.expr(f"sum({message_sql}) AS {output_col}"))


def _compute_centrality_with_joins(edges: DataFrame) -> DataFrame:
    levels = [
        checkpoint_iteration(
            get_distinct_nodes(edges).selectExpr(
                "graph", "node AS origin", "node", "1D AS paths"
            )
        )
    ]
    while not levels[-1].isEmpty():
        reached = _aggregate_messages(levels[-1], edges, "src", "dst", "paths", "paths")
        levels.append(
            checkpoint_iteration(
                attach(
                    reached,
                    union_by_name(*levels).select(_VISIT_KEY),
                    _VISIT_KEY,
                    "left_anti",
                )
            )
        )

    contributions = [
        levels[0].selectExpr(
            "graph", "node", "bigint(NULL) AS distance", "0D AS dependency"
        )
    ]
    dependencies = levels[-1].selectExpr("*", "0D AS dependency")
    for depth in range(len(levels) - 2, 0, -1):
        messages = _aggregate_messages(
            dependencies, edges, "dst", "src", "(1 + dependency) / paths", "per_path"
        )
        visits = attach(levels[depth], messages, _VISIT_KEY, "left")
        dependencies = checkpoint_iteration(
            visits.selectExpr(
                *_VISIT_KEY, "paths", "paths * coalesce(per_path, 0) AS dependency"
            )
        )
        contributions.append(dependencies.select("graph", "node", "dependency"))
        contributions.append(
            dependencies.selectExpr("graph", "origin AS node", f"{depth}L AS distance")
        )
    return (
        union_by_name(*contributions)
        .groupBy("graph", "node")
        .agg(
            F.expr("count(distance) AS reachable"),
            F.expr("count(distance) / coalesce(sum(distance), 1) AS closeness"),
            F.expr("sum(dependency) AS betweenness"),
        )
    )
