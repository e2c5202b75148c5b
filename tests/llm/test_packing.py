"""Test chunking against the tokenizers library and sequence packing against its lower bound."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchlake.llm.queries import get_tokenizer_path
from pitchlake.llm.tokens.packing import assemble_sequences, pack, tokenize_into_chunks
from pitchlake.llm.tokens.packing_plan import (
    PackingLayout,
    pack_best_fit_decreasing,
    plan_packing_layouts,
)
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    generate_corpus_with_duplicates,
    collect_sorted_rows,
    add_conflicting_columns,
)

LENGTH_COUNTS = st.dictionaries(st.integers(1, 40), st.integers(1, 30))


def get_bin_loads(layouts: list[PackingLayout]) -> list[int]:
    return sorted(
        sum(layout.lengths) for layout in layouts for _ in range(layout.copies)
    )


def assert_contiguous_packing(
    placements: list[tuple[int, int, int]], capacity: int
) -> None:
    bin_loads = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == bin_loads[sequence_id]
        bin_loads[sequence_id] += length
    assert max(bin_loads.values()) <= capacity


@settings(deadline=None)
@given(LENGTH_COUNTS)
def test_plan_assigns_each_chunk_exactly_once(counts):
    layouts = plan_packing_layouts(counts, 40)
    assert Counter(
        length for layout in layouts for length in layout.lengths * layout.copies
    ) == Counter(counts)
    assert all(layout.copies > 0 and sum(layout.lengths) <= 40 for layout in layouts)


@given(LENGTH_COUNTS)
def test_histogram_best_fit_matches_per_chunk_best_fit(counts):
    bin_loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= 40), default=None
        )
        if best_fit_load is not None:
            bin_loads.remove(best_fit_load)
        bin_loads.append((best_fit_load or 0) + length)
    assert get_bin_loads(pack_best_fit_decreasing(counts, 40)) == sorted(bin_loads)


def test_complement_matching_finds_optimal_packing_missed_by_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert len(get_bin_loads(pack_best_fit_decreasing(counts, 100))) == 11
    assert get_bin_loads(plan_packing_layouts(counts, 100)) == [100] * 9


def test_plan_size_does_not_grow_with_chunk_count():
    rng = random.Random(4)
    counts = {
        length: rng.randrange(1, 10**10) // length + 1 for length in range(1, 513)
    }
    layouts = plan_packing_layouts(counts, 512)
    assert len(layouts) < 4 * 512
    assert (
        sum(layout.copies for layout in layouts)
        < 1.001 * sum(n * length for length, n in counts.items()) / 512
    )


@pytest.mark.parametrize("by_word", [True, False])
def test_chunk_token_ids_match_reference_tokenizer(spark, by_word):
    path = get_tokenizer_path("word_bpe_49k.json")
    rows = generate_corpus_with_duplicates(4, size=30)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), 64)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(ids[start : start + 64]),
                    ids[start : start + 64].tobytes(),
                )
            )
    chunks_df = tokenize_into_chunks(
        add_conflicting_columns(create_documents_df(spark, rows), ["piece", "ids"]),
        path,
        1,
        64,
        by_word,
    )
    assert collect_sorted_rows(
        chunks_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected)


def test_sequences_contain_each_chunk_at_its_offset(spark):
    chunks_df = tokenize_into_chunks(
        create_documents_df(spark, generate_corpus_with_duplicates(5, 40)),
        get_tokenizer_path("word_bpe_49k.json"),
        1,
        128,
    )
    packed_df = pack(chunks_df, 128)
    placements = packed_df.collect()
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sort_rows(tuple(row)[:5] for row in placements) == collect_sorted_rows(
        chunks_df, "*"
    )
    assert_contiguous_packing(
        [(row.sequence_id, row.offset, row.length) for row in placements], 128
    )
    for row in placements:
        sequence = sequences_by_id[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_skewed_chunk_lengths_are_packed_near_optimally(spark):
    lengths_df = spark.range(6000, numPartitions=5).selectExpr(
        "if(id % 3 > 0, 30, 1 + id % 97) AS length"
    )
    chunks_df = add_conflicting_columns(
        lengths_df, ["offset", "part", "row", "rank", "count"]
    )
    placements = collect_sorted_rows(
        pack(chunks_df, 256), "sequence_id", "offset", "length"
    )
    assert len(placements) == 6000
    assert_contiguous_packing(placements, 256)
    assert (
        len({row[0] for row in placements})
        <= 1.02 * sum(row[2] for row in placements) / 256
    )


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack(
            tokenize_into_chunks(
                create_documents_df(spark, []),
                get_tokenizer_path("word_bpe_49k.json"),
                1,
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(spark.createDataFrame([(0,), (None,), (9,), (8,)], "length int"), 8)
