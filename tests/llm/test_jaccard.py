"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm.dedup.components import connected_components
from pitchlake.llm.dedup.jaccard import drop_near_duplicates, cluster_similar_documents
from pitchlake.llm.dedup.prefix_tree import find_spanning_edges
from tests.llm.corpora import (
    find_connected_components,
    create_documents_df,
    apply_random_edits,
    sort_rows,
    doc_id_sort_key,
    generate_text,
    generate_corpus_with_duplicates,
    collect_sorted_rows,
    add_conflicting_columns,
    word,
)


def build_shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def find_similar_pairs(sets: list[set], threshold: Fraction) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (m, n) for (m, a), (n, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def compute_expected_components(
    rows: list, width: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list:
    rows = sorted(rows, key=lambda row: doc_id_sort_key(row[0]))
    shingle_sets = [build_shingles(text, width) for _, text in rows]
    component_ids = find_connected_components(
        len(rows), find_similar_pairs(shingle_sets, threshold)
    )
    return sort_rows(
        (rows[n][0], len(shingle_sets[n]), rows[component_ids[n]][0])
        for n in range(len(rows))
    )


def collect_components(df) -> list:
    return collect_sorted_rows(df, "doc_id", "n_shingles", "component_id")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
def test_prefix_tree_components_match_brute_force(sets, threshold):
    arrays = [np.array(sorted(elements)) for elements in sets]
    sizes = np.array(list(map(len, sets)))
    edges = [
        tuple(sorted(pair))
        for pair in find_spanning_edges(
            arrays, sizes, np.arange(len(sets)), threshold
        ).tolist()
    ]
    expected = find_similar_pairs(sets, threshold)
    assert set(edges) <= set(expected)
    assert find_connected_components(len(sets), edges) == find_connected_components(
        len(sets), expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(9)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((199, n) for n in range(100, 200)),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)]
    components_df = connected_components(
        spark.createDataFrame(edges, "src long, dst long")
    )
    assert dict(components_df.collect()) == {
        node: root
        for node, root in enumerate(find_connected_components(501, edges))
        if node != root
    }


@pytest.mark.parametrize(
    ("width", "threshold", "tile"), [(5, 0.75, 500_000), (5, 0.75, 500), (2, 0.5, 1500)]
)
def test_clusters_match_brute_force(spark, width, threshold, tile):
    rows = [
        *generate_corpus_with_duplicates(tile),
        (2001, "One  TWO\nthree"),
        (2002, "one two three"),
        (2003, "É"),
        (2004, "é"),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), ["digest", "component_id", "size"]
    )
    clusters_df = cluster_similar_documents(
        docs_df, width, threshold, shard_bytes=20_000, tile_shingles=tile
    )
    assert collect_components(clusters_df) == compute_expected_components(
        rows, width, Fraction(threshold)
    )


def test_many_variants_near_threshold_keep_edges_across_tiles(spark):
    rng = random.Random(10)
    texts = [generate_text(rng, 120)]
    while len(texts) < 300:
        texts.append(
            apply_random_edits(rng, rng.choice(texts[:40]), rng.randrange(2, 6))
        )
    rows = list(enumerate(texts[1:]))
    expected = compute_expected_components(rows)
    assert 20 < len({component for _, _, component in expected}) < 250
    assert (
        collect_components(
            cluster_similar_documents(
                create_documents_df(spark, rows), tile_shingles=6000
            )
        )
        == expected
    )


def test_threshold_is_inclusive_for_very_long_texts(spark):
    words = [word(number) for number in range(40_004)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:30_004])),
        (3, " ".join(words[10_001:])),
    ]
    assert collect_components(
        cluster_similar_documents(create_documents_df(spark, rows))
    ) == [(1, 40_000, 1), (2, 30_000, 1), (3, 29_999, 3)]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rng = random.Random(11)
    a, b, c = (generate_text(rng, 100) for _ in range(3))
    rows = [
        (5, a),
        (5, a),
        (7, a + " x"),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (8, None),
        (9, None),
        (10, " "),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), ["digest", "row", "size"]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [(5, a), (5, b), (None, c), (8, None), (9, None), (10, " ")]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(create_documents_df(spark, [])).collect() == []
