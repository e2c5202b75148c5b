"""Connected components using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.keyed import attach
from pitchlake.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``src``/``dst`` edges, map each node (``src``) to the minimum node of its component (``dst``).

    The minimum nodes themselves have no row. Nodes can be of any orderable type and must not be null. The
    large-star/small-star algorithm (Kiveris et al., 2014) takes a logarithmic number of iterations and never
    increases the edge count. It uses only partial min aggregations and joins that Spark can split, so even a
    node with a third of all edges does not become a hot key.
    """
    edges = materialize(_orient_edges(edges).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``, using the output of ``connected_components``."""
    lookup = components.select(
        F.col("src").alias(node_col), F.col("dst").alias("component")
    )
    return attach(df, lookup, [node_col], "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def find_unresolved_members(
    members: DataFrame, group_col: str, node_col: str, components: DataFrame
) -> DataFrame:
    """Return the members of groups that span multiple components, adding ``component`` and ``is_main``.

    ``is_main`` flags a group's largest component. Its members are already connected and need not be compared
    with each other, which keeps the work linear for a very large group of near-duplicates.
    """
    members = materialize(with_component(members, node_col, components))
    sizes = members.groupBy(group_col, "component").count()
    largest = sizes.groupBy(group_col).agg(
        F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("n")
    )
    unresolved = attach(members, largest.filter("n > 1").drop("n"), [group_col])
    return materialize(
        unresolved.withColumn(
            "is_main", F.col("component") == F.col("main.component")
        ).drop("main")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.min("dst").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its own minimum neighbour, if that is smaller still."""
    joined = attach(
        edges, _min_neighbours(edges).withColumnRenamed("src", "dst"), ["dst"], "left"
    )
    return joined.selectExpr("src", "coalesce(lowest, dst) AS dst")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    joined = attach(edges, _min_neighbours(edges), ["src"])
    return joined.selectExpr("if(dst = lowest, src, dst) AS src", "lowest AS dst")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("posexplode(array(dst, src)) AS (points, node)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return not degrees.filter("points = 1 AND degree > 1").count()
