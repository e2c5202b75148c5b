"""Test the in-task matrix and distributed join implementations of graph metrics against brute force."""

from collections import Counter
from itertools import combinations, pairwise, permutations
from random import Random

import pytest

from pitchlake.limits import MAX_GRAPH_NODES
from pitchlake.operators import graphs
from tests.builders import table, values

# Edge weights per graph. The null-keyed graph has two tied shortest paths, a sink node and a disconnected component.
GRAPHS = {
    None: {
        (1, 2): 3,
        (1, 3): 1,
        (2, 4): 1,
        (3, 4): 2,
        (4, 1): 1,
        (2, 3): 5,
        (4, 2**40): 1,
        (7, 8): 1,
    },
    1: {(1, 2): 1},
}


@pytest.fixture(params=[512, 2], ids=["matrices", "joins"])
def edges(spark, configure, request):
    configure(MAX_GRAPH_NODES.setting, request.param)

    def make_edges_df(weights_by_graph):
        rows = [
            (name, *edge, weight)
            for name, weights in weights_by_graph.items()
            for edge, weight in weights.items()
        ]
        return table(spark, "name int, src bigint, dst bigint, weight bigint", rows)

    return make_edges_df


def get_nodes(weights):
    return sorted({node for edge in weights for node in edge})


def assert_matches_brute_force(result_df, brute_force, tolerance=1e-9):
    expected = [
        (name, node, *brute_force(graph, node))
        for name, graph in GRAPHS.items()
        for node in get_nodes(graph)
    ]
    assert values(result_df) == [pytest.approx(row, abs=tolerance) for row in expected]


def compute_expected_pagerank(weights, damping):
    nodes = get_nodes(weights)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))

    def transition_probability(src, dst):
        out_weight = sum(
            weight for (start, _), weight in weights.items() if start == src
        )
        edge_probability = (
            weights.get((src, dst), 0) / out_weight if out_weight else 1 / len(nodes)
        )
        return damping * edge_probability + (1 - damping) / len(nodes)

    for _ in range(200):
        ranks = {
            dst: sum(ranks[src] * transition_probability(src, dst) for src in nodes)
            for dst in nodes
        }
    return ranks


def find_shortest_paths(weights, start, end):
    other_nodes = set(get_nodes(weights)) - {start, end}
    for length in range(len(other_nodes) + 1):
        candidates = (
            (start, *middle, end) for middle in permutations(other_nodes, length)
        )
        if paths := [
            path
            for path in candidates
            if all(edge in weights for edge in pairwise(path))
        ]:
            return paths
    return []


def test_pagerank_matches_power_iteration(edges):
    assert_matches_brute_force(
        graphs.pagerank(edges(GRAPHS), ["name"]),
        lambda weights, node: [compute_expected_pagerank(weights, 0.85)[node]],
    )


def test_path_centrality_counts_every_shortest_path(edges):
    def brute_force(weights, node):
        other_nodes = [other for other in get_nodes(weights) if other != node]
        distances = [
            len(paths[0]) - 1
            for other in other_nodes
            if (paths := find_shortest_paths(weights, node, other))
        ]
        paths_per_pair = (
            paths
            for pair in permutations(other_nodes, 2)
            if (paths := find_shortest_paths(weights, *pair))
        )
        betweenness = sum(
            sum(node in path for path in paths) / len(paths) for paths in paths_per_pair
        )
        return len(distances), len(distances) / (sum(distances) or 1), betweenness

    assert_matches_brute_force(
        graphs.path_centrality(edges(GRAPHS), ["name"]), brute_force
    )


def test_triangles_ignore_direction(edges):
    def brute_force(weights, node):
        undirected_edges = set(map(frozenset, weights))
        pairs = list(
            combinations(
                neighbours := [
                    other
                    for other in get_nodes(weights)
                    if {node, other} in undirected_edges
                ],
                2,
            )
        )
        triangle_count = sum(set(pair) in undirected_edges for pair in pairs)
        return len(neighbours), triangle_count, triangle_count / (len(pairs) or 1)

    assert_matches_brute_force(graphs.triangles(edges(GRAPHS), ["name"]), brute_force)


def test_communities_recover_planted_cliques(edges):
    cliques = [(1, 4, 7, 10), (2, 5, 8), (3, 6, 9)]
    weights = {pair: 9 for clique in cliques for pair in permutations(clique, 2)} | {
        (1, 2): 1,
        (5, 6): 2,
        (9, 10): 1,
    }
    strength = Counter()
    total_weight = sum(weights.values())
    for (src, dst), weight in weights.items():
        strength.update({src: weight, dst: weight})
    modularity = sum(
        9 * len(clique) * (len(clique) - 1) / total_weight
        - (sum(map(strength.get, clique)) / (2 * total_weight)) ** 2
        for clique in cliques
    )
    expected = sorted(
        (
            node,
            clique[0],
            len(clique),
            strength[node],
            18 * (len(clique) - 1),
            pytest.approx(modularity),
        )
        for clique in cliques
        for node in clique
    )
    assert (
        values(graphs.communities(edges({1: weights}), ["name"]).drop("name"))
        == expected
    )


def test_communities_match_between_matrix_and_join_implementations(spark, configure):
    rng = Random(2)
    near_tie_edges = "124 131 244 257 261 362 467 569"
    rows = [(0, *map(int, edge)) for edge in near_tie_edges.split()]
    for name, size in enumerate([6] * 20 + [15, 30], start=1):
        pairs = rng.sample(list(permutations(range(-2, size - 2), 2)), 2 * size)
        rows += [(name, *pair, rng.choice([1, 1, 1, 2, 9])) for pair in pairs]
    edges_df = table(spark, "name int, src bigint, dst bigint, weight bigint", rows)
    matrix_result = values(graphs.communities(edges_df, ["name"]))
    configure(MAX_GRAPH_NODES.setting, 1)
    assert values(graphs.communities(edges_df, ["name"])) == [
        pytest.approx(row) for row in matrix_result
    ]


def test_connected_components_merge_across_tasks(spark):
    chain = Random(1).sample(range(100), 100)
    star = [(299, leaf) for leaf in range(200, 260)]
    edge_list = [*pairwise(chain), *star, *star, (400, 401), (401, 400), (500, 500)]
    edges_df = table(spark, "a int, b int", edge_list).selectExpr(
        "struct(a AS n) AS src", "struct(b AS n) AS dst"
    )
    expected = [
        (node, node // 100 * 100)
        for node in (*range(100), *range(200, 260), 299, 400, 401)
    ]
    assert (
        values(
            graphs.connected_components(edges_df, max_task_links=25), "node.n", "root.n"
        )
        == expected
    )
