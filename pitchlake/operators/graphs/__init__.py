"""Graph algorithms that process many independent graphs at once.

Each edge row has key columns that identify its graph, plus ``src``, ``dst`` and ``weight``, all bigint. Unless
stated otherwise, there is at most one edge per ordered pair of nodes and there are no self-loops.
"""

from pitchlake.operators.graphs.clustering import triangles
from pitchlake.operators.graphs.components import connected_components
from pitchlake.operators.graphs.modularity import communities
from pitchlake.operators.graphs.paths import path_centrality
from pitchlake.operators.graphs.walks import pagerank

__all__ = [
    "communities",
    "connected_components",
    "pagerank",
    "path_centrality",
    "triangles",
]
