"""Weighted PageRank."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.graphs.sizing import get_distinct_nodes, solve_by_graph_size
from pitchlake.operators.keyed import attach, union_by_name
from pitchlake.runtime import checkpoint, checkpoint_iteration


def pagerank(
    edges: DataFrame,
    keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Compute the weighted PageRank of each ``node`` within its graph.

    With probability ``damping`` the random walk follows an outgoing edge, chosen by weight. Otherwise, and always
    from a dangling node, it teleports to a random node. Small graphs are solved exactly; large ones use power
    iteration until the L1 change per graph is below ``tolerance``.
    """
    matrix_solver = partial(_compute_pagerank_with_matrix, damping=damping)
    join_solver = partial(
        _compute_pagerank_with_joins, damping=damping, tolerance=tolerance
    )
    return solve_by_graph_size(
        edges, keys, matrix_solver, join_solver, "pagerank double"
    )


def _compute_pagerank_with_matrix(
    nodes: np.ndarray, weights: np.ndarray, damping: float
) -> dict[str, np.ndarray]:
    # Teleportation is uniform across nodes, so it only affects the scale of the solution.
    transitions = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T, np.ones(len(nodes))
    )
    return {"pagerank": ranks / ranks.sum()}


def _add_teleport_mass(inflows: DataFrame) -> DataFrame:
    """Compute each node's rank as its edge inflow plus an equal share of the remaining probability mass."""
    teleport_mass = inflows.groupBy("graph").agg(
        F.expr("(1 - sum(inflow)) / count(*) AS jump")
    )
    return attach(inflows, teleport_mass, ["graph"]).selectExpr(
        "graph", "node", "inflow + jump AS pagerank"
    )


def _compute_pagerank_with_joins(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    out_weights = edges.groupBy("graph", "src").agg(F.sum("weight").alias("leaving"))
    probability_sql = f"{damping}D * weight / leaving AS chance"
    transitions = checkpoint(
        attach(edges, out_weights, ["graph", "src"]).selectExpr(
            "graph", "src AS node", "dst", probability_sql
        )
    )
    inflows = checkpoint(get_distinct_nodes(edges).selectExpr("*", "0D AS inflow"))
    max_delta = 1.0
    while max_delta >= tolerance:
        edges_with_rank = attach(
            transitions, _add_teleport_mass(inflows), ["graph", "node"]
        )
        contributions = edges_with_rank.selectExpr(
            "graph", "dst AS node", "chance * pagerank AS flow"
        )
        inflows = checkpoint_iteration(
            union_by_name(contributions, inflows.select("graph", "node", "inflow"))
            .groupBy("graph", "node")
            .agg(
                F.expr("sum(inflow) AS before"),
                F.expr("coalesce(sum(flow), 0D) AS inflow"),
            )
        )
        deltas = inflows.groupBy("graph").agg(
            F.expr("sum(abs(inflow - before)) AS moved")
        )
        max_delta = deltas.agg(F.max("moved")).first()[0]
    return _add_teleport_mass(inflows)
