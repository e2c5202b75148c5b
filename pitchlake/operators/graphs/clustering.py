"""Triangle counts and local clustering coefficients."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.graphs.sizing import solve_by_graph_size
from pitchlake.operators.keyed import attach
from pitchlake.runtime import checkpoint


def triangles(edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``degree``, ``triangles`` and ``clustering`` for each ``node``, ignoring edge direction and weight."""
    result_schema = "degree bigint, triangles bigint"
    counts_df = solve_by_graph_size(
        edges_df,
        keys,
        _count_triangles_with_matrix,
        _count_triangles_with_joins,
        result_schema,
    )
    return counts_df.selectExpr(
        "*",
        "coalesce(try_divide(2 * triangles, degree * (degree - 1)), 0D) AS clustering",
    )


def _count_triangles_with_matrix(
    nodes: np.ndarray, weights: np.ndarray
) -> dict[str, np.ndarray]:
    adjacency = (weights + weights.T > 0).astype(float)
    triangle_counts = ((adjacency @ adjacency) * adjacency).sum(axis=1) / 2
    return {
        "degree": adjacency.sum(axis=1).astype(np.int64),
        "triangles": triangle_counts.astype(np.int64),
    }


def _count_triangles_with_joins(edges_df: DataFrame) -> DataFrame:
    """Orient each edge towards its higher-degree endpoint, then intersect the adjacency lists of both endpoints.

    With m edges, this bounds each node's out-degree by sqrt(2m), even for hub nodes.
    """
    undirected_edges_df = edges_df.selectExpr(
        "graph", "least(src, dst) AS a", "greatest(src, dst) AS b"
    ).distinct()
    endpoints_df = undirected_edges_df.selectExpr(
        "graph", "explode(array(a, b)) AS node"
    )
    degrees_df = checkpoint(
        endpoints_df.groupBy("graph", "node").agg(F.count("*").alias("degree"))
    )

    def join_on_endpoints(
        pairs_df: DataFrame, nodes: DataFrame, column: str
    ) -> DataFrame:
        for endpoint in "ab":
            lookup_df = nodes.selectExpr(
                "graph", f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"
            )
            pairs_df = attach(pairs_df, lookup_df, ["graph", endpoint])
        return pairs_df

    adjacency_df = (
        join_on_endpoints(undirected_edges_df, degrees_df, "degree")
        .groupBy("graph", F.expr("if(a_degree <= b_degree, a, b) AS node"))
        .agg(F.expr("collect_list(if(a_degree <= b_degree, b, a)) AS above"))
    )
    triangle_nodes_df = (
        join_on_endpoints(undirected_edges_df, adjacency_df, "above")
        .selectExpr(
            "graph", "a", "b", "explode(array_intersect(a_above, b_above)) AS c"
        )
        .selectExpr("graph", "explode(array(a, b, c)) AS node")
    )
    counts_df = attach(
        degrees_df,
        triangle_nodes_df.groupBy("graph", "node").count(),
        ["graph", "node"],
        "left",
    )
    return counts_df.selectExpr(
        "graph", "node", "degree", "coalesce(count, 0) AS triangles"
    )
