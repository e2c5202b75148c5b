"""Route each graph to a single-task matrix solver or a distributed join solver based on its size."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.limits import MAX_GRAPH_NODES
from pitchlake.operators.crowding import (
    Transform,
    apply_by_group_size,
    find_groups_over_limit,
)
from pitchlake.operators.grouped import map_groups
from pitchlake.runtime import checkpoint

MatrixSolver = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]


def solve_by_graph_size(
    edges: DataFrame,
    keys: Sequence[str],
    matrix_solver: MatrixSolver,
    join_solver: Transform,
    result_schema: str,
) -> DataFrame:
    """Return one row per graph and ``node``, with the columns in the DDL string ``result_schema``.

    Nearly all graphs are tiny, and solving them with joins would cost a shuffle per iteration. For graphs with
    at most ``MAX_GRAPH_NODES`` nodes, ``matrix_solver`` receives the sorted nodes and the weight matrix instead.
    The edges of all larger graphs go to ``join_solver``, with their keys packed into a ``graph`` struct column.
    """
    edges = checkpoint(edges.select(*keys, "src", "dst", "weight"))
    endpoints = edges.selectExpr(*keys, "explode(array(src, dst)) AS node")
    node_counts = endpoints.groupBy(*keys).agg(F.count_distinct("node").alias("nodes"))
    schema = f"{edges.select(*keys).schema.toDDL()}, node bigint, {result_schema}"

    def solve_graph(graph: pa.RecordBatch) -> pa.RecordBatch:
        nodes, (src, dst) = np.unique(
            [graph["src"].to_numpy(), graph["dst"].to_numpy()], return_inverse=True
        )
        weights = np.zeros((len(nodes), len(nodes)))
        weights[src, dst] = graph["weight"].to_numpy()
        key_columns = {key: pa.repeat(graph[key][0], len(nodes)) for key in keys}
        return pa.record_batch(
            {**key_columns, "node": nodes, **matrix_solver(nodes, weights)}
        )

    def solve_small_graphs(df: DataFrame) -> DataFrame:
        return map_groups(df, keys, solve_graph, schema)

    def solve_large_graphs(df: DataFrame) -> DataFrame:
        keyed_edges = checkpoint(
            df.select(F.struct(*keys).alias("graph"), "src", "dst", "weight")
        )
        return join_solver(keyed_edges).selectExpr("graph.*", "* EXCEPT (graph)")

    large_graph_keys = find_groups_over_limit(
        node_counts, "nodes", MAX_GRAPH_NODES.get(edges.sparkSession)
    )
    return apply_by_group_size(
        edges, large_graph_keys, solve_small_graphs, solve_large_graphs
    )


def get_distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct ``graph`` and ``node`` pairs across all edge endpoints."""
    return edges.selectExpr("graph", "explode(array(src, dst)) AS node").distinct()
