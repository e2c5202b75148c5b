"""Connected components, fastest when most edges connect nodes that are close in sort order."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.keyed import attach
from pitchlake.runtime import materialize


def connected_components(
    edges_df: DataFrame, max_task_links: int = 200_000
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``root``, the smallest node in its connected component.

    ``src`` and ``dst`` are structs of non-null primitive values. Duplicate edges are allowed and direction
    is ignored.

    Edges are sorted globally, and each task finds local components in batches of at most ``max_task_links``
    edges. If a node gets several local roots, those roots are in the same component. This much smaller graph
    of roots is solved recursively, so neither a large graph nor a long chain has to fit in one task. Unlike
    label propagation, the number of iterations is not proportional to chain length.
    """
    node_type = edges_df.schema["src"].dataType.simpleString()
    oriented_edges_df = edges_df.filter("src != dst").selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(_build_star_edges, _rebatch(batches, max_task_links))

    star_edges_df = materialize(
        oriented_edges_df.sort("src", "dst").mapInArrow(
            find_local_components, f"node {node_type}, local_root {node_type}"
        )
    )
    roots_df = star_edges_df.groupBy("node").agg(
        F.min("local_root").alias("root"), F.max("local_root").alias("last_root")
    )
    roots_df = materialize(
        roots_df.selectExpr("node", "root", "root != last_root AS is_disputed")
    )
    conflicts_df = roots_df.filter("is_disputed")
    if conflicts_df.isEmpty():
        return roots_df.select("node", "root")

    root_edges_df = (
        attach(star_edges_df, conflicts_df, ["node"])
        .selectExpr("local_root AS src", "root AS dst")
        .distinct()
    )
    merged_roots_df = connected_components(root_edges_df, max_task_links)
    joined_df = attach(
        roots_df,
        merged_roots_df.selectExpr("root AS final_root", "node AS root"),
        ["root"],
        "left",
    )
    return joined_df.selectExpr("node", "coalesce(final_root, root) AS root")


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges ``src`` to ``dst`` over zero-based node IDs."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of ``batch_size`` rows. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer = [*buffer, batch]
        buffered_rows = buffered_rows + len(batch)
        while buffered_rows >= batch_size:
            combined = pa.concat_batches(buffer)
            yield combined[:batch_size]
            buffer = [combined[batch_size:]]
            buffered_rows = buffered_rows - batch_size
    if buffered_rows:
        yield pa.concat_batches(buffer)


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to its local root, the smallest node connected to it within this batch of edges."""
    endpoints = pa.concat_arrays([edges["src"], edges["dst"]])
    order = pc.sort_indices(
        endpoints, [(field.name, "ascending") for field in endpoints.type]
    ).to_numpy()
    sorted_endpoints = endpoints.take(order)
    is_first_occurrence = np.ones(len(endpoints), bool)
    is_first_occurrence[1:] = np.any(
        [pc.not_equal(field[1:], field[:-1]) for field in sorted_endpoints.flatten()],
        axis=0,
    )
    node_ids = np.empty(len(endpoints), np.int64)
    node_ids[order] = np.cumsum(is_first_occurrence) - 1
    nodes = sorted_endpoints.filter(is_first_occurrence)
    root = find_component_roots(len(nodes), *node_ids.reshape(2, -1))
    return pa.record_batch({"node": nodes, "local_root": nodes.take(root)})
