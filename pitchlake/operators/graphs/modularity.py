"""Community detection by greedy modularity maximization."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.graphs.sizing import get_distinct_nodes, solve_by_graph_size
from pitchlake.operators.keyed import attach, union_by_name
from pitchlake.runtime import checkpoint, checkpoint_iteration


def communities(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each ``node`` a ``community``, identified by its smallest node ID. Edges are treated as undirected.

    ``strength`` is the node's weighted degree, and ``inside_strength`` counts only intra-community edges.
    ``modularity`` is the score for the whole graph.

    Each node starts in its own community. In each iteration, every community selects the neighbour with the
    highest lift (observed over expected edge weight), and mutual selections merge. Other communities that
    selected a member of such a pair also join it, provided their modularity gain stays positive even if all
    candidates for that pair join. This lets a hub absorb many weakly connected neighbours in one iteration.
    The algorithm stops when no merge of two communities would increase modularity.

    Ties are broken by the XOR of the endpoint IDs. XOR is symmetric, so a graph's best edge is always selected
    by both endpoints. The matrix and join implementations perform exactly the same merges.
    """
    result_schema = "community bigint, community_size bigint, strength bigint, inside_strength bigint, modularity double"
    return solve_by_graph_size(
        edges,
        keys,
        _detect_communities_with_matrix,
        _detect_communities_with_joins,
        result_schema,
    )


def _detect_communities_with_matrix(
    nodes: np.ndarray, weights: np.ndarray
) -> dict[str, np.ndarray]:
    adjacency = weights + weights.T
    labels = np.arange(len(nodes))
    community_ids = nodes
    community_weights = adjacency
    while True:
        representatives, merged_labels = np.unique(
            _select_merges_with_matrix(community_ids, community_weights),
            return_inverse=True,
        )
        if len(representatives) == len(community_ids):
            break
        membership = np.eye(len(representatives))[merged_labels]
        labels = merged_labels[labels]
        community_ids = community_ids[representatives]
        community_weights = membership.T @ community_weights @ membership
    weight_fractions = community_weights / adjacency.sum()
    first_member = np.unique(labels, return_index=True)[1]
    return {
        "community": nodes[first_member[labels]],
        "community_size": np.bincount(labels)[labels],
        "strength": adjacency.sum(axis=1).astype(np.int64),
        "inside_strength": (adjacency * (labels[:, None] == labels))
        .sum(axis=1)
        .astype(np.int64),
        "modularity": np.full(
            len(nodes),
            weight_fractions.trace() - (weight_fractions.sum(axis=1) ** 2).sum(),
        ),
    }


def _select_merges_with_matrix(
    community_ids: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the index of each community's merge target, or its own index if it keeps its ID."""
    indices = np.arange(len(community_ids))
    strength = weights.sum(axis=1)
    total_weight = weights.sum()
    lift = weights * total_weight / np.outer(strength, strength)
    lift[indices, indices] = 0
    best = np.lexsort([~(community_ids[:, None] ^ community_ids), lift])[:, -1]
    has_gain = lift[indices, best] > 1
    is_mutual = has_gain & (best[best] == indices)
    is_candidate = has_gain & is_mutual[best]
    target = np.minimum(best, best[best])
    merged_strength = np.bincount(target, strength * is_candidate, len(community_ids))[
        target
    ]
    return np.where(
        is_mutual
        | is_candidate
        & (
            weights[indices, best] * total_weight
            > strength * (merged_strength - strength)
        ),
        target,
        indices,
    )


def _relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the node IDs in ``columns`` with their ``community`` from ``labels``, leaving unmatched IDs unchanged."""
    for column in columns:
        lookup = labels.selectExpr("graph", f"node AS {column}", "community AS _label")
        joined = attach(df, lookup, ["graph", column], "left")
        df = joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
    return df


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return checkpoint_iteration(
        edges.groupBy(edges.drop("weight").columns).agg(F.sum("weight").alias("weight"))
    )


def _select_merges_with_joins(community_edges: DataFrame) -> DataFrame:
    """Map each community that merges in this iteration (``node``) to its new ID (``community``)."""
    strengths = community_edges.groupBy("graph", "src").agg(
        F.expr("double(sum(weight)) AS strength")
    )
    totals = strengths.groupBy("graph").agg(F.sum("strength").alias("total"))
    pairs = attach(
        community_edges.filter("src != dst"),
        attach(strengths, totals, ["graph"]),
        ["graph", "src"],
    )
    pairs = attach(
        pairs,
        strengths.selectExpr("graph", "src AS dst", "strength AS other"),
        ["graph", "dst"],
    )
    best_edges = (
        pairs.groupBy("graph", "src", "strength", "total")
        .agg(
            F.expr(
                "max(struct(weight * total / (strength * other) AS lift, ~(src ^ dst), dst, weight)) AS best"
            )
        )
        .filter("best.lift > 1")
        .select("graph", "src", "strength", "total", "best.dst", "best.weight")
    )
    reversed_edges = best_edges.selectExpr("graph", "dst AS src", "src AS dst")
    mutual_pairs = attach(
        best_edges, reversed_edges, ["graph", "src", "dst"], "left_semi"
    ).selectExpr(
        "graph", "src AS dst", "dst AS partner", "least(src, dst) AS community"
    )
    candidates = attach(best_edges, mutual_pairs, ["graph", "dst"])
    merged_strengths = candidates.groupBy("graph", "community").agg(
        F.sum("strength").alias("crowd")
    )
    return (
        attach(candidates, merged_strengths, ["graph", "community"])
        .filter("src = partner OR weight * total > strength * (crowd - strength)")
        .selectExpr("graph", "src AS node", "community")
    )


def _detect_communities_with_joins(edges: DataFrame) -> DataFrame:
    undirected_edges = _sum_edge_weights(
        edges.selectExpr(
            "graph", "weight", "stack(2, src, dst, dst, src) AS (src, dst)"
        )
    )
    # The state holds community edges (null ``node``) plus one membership row per ``node``, with its community in ``src``.
    state = union_by_name(
        undirected_edges, get_distinct_nodes(edges).selectExpr("*", "node AS src")
    )
    while not (
        merges := _select_merges_with_joins(state.filter("node IS NULL")).persist()
    ).isEmpty():
        state = _sum_edge_weights(_relabel(state, merges, "src", "dst"))
        merges.unpersist()
    merges.unpersist()
    return _add_community_stats(
        undirected_edges,
        state.filter("node IS NOT NULL").selectExpr(
            "graph", "node", "src AS community"
        ),
    )


def _add_community_stats(edges: DataFrame, labels: DataFrame) -> DataFrame:
    node_stats = checkpoint(
        _relabel(edges.selectExpr("*", "src AS node"), labels, "src", "dst")
        .groupBy("graph", "node", F.expr("src AS label"))
        .agg(
            F.expr("sum(weight) AS strength"),
            F.expr("sum(if(src = dst, weight, 0)) AS inside_strength"),
        )
    )
    community_stats = node_stats.groupBy("graph", "label").agg(
        F.expr("min(node) AS community"),
        F.expr("count(*) AS community_size"),
        F.expr("sum(strength) AS total"),
        F.expr("sum(inside_strength) AS inside"),
    )
    modularity = community_stats.groupBy("graph").agg(
        F.expr(
            "sum(inside) / sum(total) - sum(pow(total, 2)) / pow(sum(total), 2) AS modularity"
        )
    )
    enriched = attach(
        node_stats, attach(community_stats, modularity, ["graph"]), ["graph", "label"]
    )
    return enriched.drop("label", "total", "inside")
