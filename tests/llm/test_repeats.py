"""Test substring and passage deduplication against a brute-force sliding-window reference."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm.dedup.sorted_runs import (
    adjacent_lcps,
    front_decode,
    front_encode,
    merge_runs,
)
from pitchlake.llm.dedup.substrings import compact_paths, remove_repeated_passages
from pitchlake.llm.dedup.suffixes import remove_duplicate_substrings
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    doc_id_sort_key,
    generate_text,
    generate_corpus_with_duplicates,
    collect_sorted_rows,
    add_conflicting_columns,
)


def mask_to_spans(is_removed: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for flag, run in groupby(range(len(is_removed)), is_removed.__getitem__)
        if flag
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def cut(sequence, width: int, is_duplicate) -> tuple[list, list]:
    """Return the spans covered by duplicate windows of a sequence and the remaining elements."""
    is_removed = [False] * len(sequence)
    for start in range(len(sequence) - width + 1):
        if is_duplicate(sequence[start : start + width]):
            is_removed[start : start + width] = [True] * width
    return mask_to_spans(is_removed), [
        element
        for element, removed in zip(sequence, is_removed, strict=True)
        if not removed
    ]


def compute_expected_substring_dedup(rows: list, width: int) -> list:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(texts, key=lambda row: doc_id_sort_key(row[0])):
        for start in range(len(text) - width + 1):
            first_doc_by_window.setdefault(
                text[start : start + width], doc_id_sort_key(doc_id)
            )
    results = (
        (
            doc_id,
            cut(
                text,
                width,
                lambda window: first_doc_by_window[window] < doc_id_sort_key(doc_id),
            ),
        )
        for doc_id, text in texts
    )
    return sort_rows(
        (doc_id, spans, bytes(kept_bytes)) for doc_id, (spans, kept_bytes) in results
    )


def compute_expected_passage_dedup(rows: list, width: int) -> list:
    texts = [
        (doc_id, tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text in rows
    ]
    counts = Counter(
        words[start : start + width]
        for _, words in texts
        for start in range(len(words) - width + 1)
    )
    results = (
        (doc_id, cut(words, width, lambda window: counts[window] > 1))
        for doc_id, words in texts
    )
    return sort_rows(
        (doc_id, spans, " ".join(kept_words)) for doc_id, (spans, kept_words) in results
    )


def collect_dedup_results(deduped_df) -> list:
    return sort_rows(
        (row.doc_id, list(map(tuple, row.removed)), row.kept)
        for row in deduped_df.collect()
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sets(
            st.tuples(*[st.sampled_from([0, 1, 255])] * 5), min_size=1, max_size=60
        ),
        min_size=1,
        max_size=9,
    ),
    st.sampled_from([1, 16, 256]),
)
def test_front_coded_runs_merge_in_sorted_order_with_correct_lcps(runs, lane_size):
    matrices = [np.array(sorted(run), np.uint8) for run in runs]
    rows = np.concatenate(matrices)
    lcps = np.concatenate([adjacent_lcps(matrix) for matrix in matrices])
    suffix_bytes = front_encode(rows, lcps)
    assert len(suffix_bytes) == rows.size - lcps.sum()
    assert (front_decode(suffix_bytes, lcps, 5) == rows).all()

    order, merged_lcps = merge_runs(
        rows, lcps, np.repeat(np.arange(len(runs)), list(map(len, runs))), lane_size
    )
    assert sorted(order) == list(range(len(rows)))
    assert rows[order].tolist() == sorted(rows.tolist())
    assert (merged_lcps == adjacent_lcps(rows[order])).all()


@pytest.mark.parametrize(
    ("width", "shard_bytes", "max_seed_count"),
    [(50, 2**22, 50_000), (50, 9000, 5), (7, 20_000, 40), (90, 9000, 999)],
)
def test_substring_dedup_matches_brute_force(spark, width, shard_bytes, max_seed_count):
    rows = generate_corpus_with_duplicates(width + max_seed_count)
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), ["digest", "removed", "kept", "shard"]
    )
    assert collect_dedup_results(
        remove_duplicate_substrings(docs_df, width, shard_bytes, max_seed_count)
    ) == compute_expected_substring_dedup(rows, width)


def test_substring_dedup_respects_min_length_and_document_boundaries(spark):
    rng = random.Random(6)
    source = "".join(rng.choices("abcdefgh", k=500))
    rows = [
        (n + 1, f"<{n}>{source[2 * n : 2 * n + 49 + n % 2]}<{n}>") for n in range(200)
    ]
    rows += [
        (0, source),
        (300, source[:30]),
        (301, source[30:60]),
        (302, source[-50:]),
        (303, source[:50]),
    ]
    actual = collect_dedup_results(
        remove_duplicate_substrings(create_documents_df(spark, rows), shard_bytes=4000)
    )
    assert actual == compute_expected_substring_dedup(rows, 50)
    assert sum(bool(spans) for _, spans, _ in actual) == 102


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(35, 2**22), (35, 9000), (8, 9000), (2, 30_000)]
)
def test_passage_dedup_matches_brute_force(spark, width, shard_bytes):
    rows = generate_corpus_with_duplicates(width + shard_bytes)
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), ["digest", "removed", "kept", "n_words"]
    )
    assert collect_dedup_results(
        remove_repeated_passages(docs_df, width, shard_bytes)
    ) == compute_expected_passage_dedup(rows, width)


def test_compact_paths_splits_only_at_branch_nodes(spark):
    def build_visit_rows(shard: int, nodes: list[int]) -> list[tuple]:
        edges = [
            None,
            *(10 * a + b for a, b in zip(nodes, nodes[1:], strict=False)),
            None,
        ]
        return [
            (shard, position, node, edges[position], edges[position + 1])
            for position, node in enumerate(nodes)
        ]

    visits = (
        build_visit_rows(0, [1, 2, 3, 4, 5, 6])
        + build_visit_rows(1, [1, 2, 3, 4, 7])
        + build_visit_rows(2, [1, 2, 3, 4, 5, 6])
    )
    paths_df = compact_paths(
        spark.createDataFrame(
            visits, "shard int, place int, node int, edge_in int, edge_out int"
        )
    )
    assert collect_sorted_rows(paths_df, "*") == [
        (0, 0, 3),
        (0, 3, 5),
        (1, 0, 3),
        (1, 3, 4),
        (2, 0, 3),
        (2, 3, 5),
    ]


def test_handles_long_and_periodic_texts(spark):
    long_text = generate_text(random.Random(7), 60_000)
    rows = [
        (1, long_text),
        (2, f"start {long_text[1000:]} end"),
        (3, "a" * 300_000),
        (4, "a" * 70),
        (5, "a " * 20_000),
    ]
    docs_df = create_documents_df(spark, rows)
    assert collect_dedup_results(
        remove_duplicate_substrings(docs_df, shard_bytes=300_000)
    ) == compute_expected_substring_dedup(rows, 50)
    assert collect_dedup_results(
        remove_repeated_passages(docs_df, shard_bytes=300_000)
    ) == compute_expected_passage_dedup(rows, 35)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_text(random.Random(8), 99))]]
)
def test_handles_empty_null_and_duplicate_free_input(spark, rows):
    assert collect_dedup_results(
        remove_duplicate_substrings(create_documents_df(spark, rows))
    ) == compute_expected_substring_dedup(rows, 50)
    assert collect_dedup_results(
        remove_repeated_passages(create_documents_df(spark, rows))
    ) == compute_expected_passage_dedup(rows, 35)
