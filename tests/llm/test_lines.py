"""Tests for fuzzy line deduplication, using handwritten cases and a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlake.llm.dedup.lines import _find_cross_group_pairs, remove_similar_lines
from pitchlake.llm.dedup.packed_buckets import shared_buckets
from pitchlake.llm.dedup.simhash import compute_simhashes
from pitchlake.llm.dedup.word_pairs import candidate_buckets
from pitchlake.operators.keyed import attach
from pitchlake.runtime import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    create_documents_df,
    apply_random_edits,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    add_conflicting_columns,
)


def edit_distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(
                min(previous_row[j] + (x != y), previous_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_keeps_first_occurrence_of_normalised_line(spark):
    rows = [
        (2, "all rights reserved\nOwn words.\n\n---\nown   WORDS\n---"),
        (1, "First.\nAll rights reserved."),
        (1, "First.\nAll rights reserved."),
        (3, "ALL RIGHTS — RESERVED!\r"),
        (None, "first\nPage 1\nPage 2"),
        (4, None),
        (5, ""),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), ["doc", "version", "n_lines", "removed_lines"]
    )
    assert collect_sorted_rows(
        remove_similar_lines(docs_df),
        "doc_id",
        "text",
        "n_lines",
        "removed_lines",
        "version",
    ) == [
        (1, "First.\nAll rights reserved.", 2, [], "clash"),
        (1, "First.\nAll rights reserved.", 2, [], "clash"),
        (2, "Own words.\n\n---\n---", 6, [0, 4], "clash"),
        (3, "", 1, [0], "clash"),
        (4, None, 0, [], "clash"),
        (5, "", 1, [], "clash"),
        (None, "Page 1\nPage 2", 3, [0], "clash"),
    ]


def test_clusters_match_brute_force(spark):
    rng = random.Random(12)
    lines = [generate_text(rng, 41) for _ in range(6)]
    while len(lines) < 400:
        words = rng.choice(lines).split()
        rotation = rng.choice([0, 0, 2, 4, 15])
        lines.append(
            apply_random_edits(
                rng, " ".join(words[rotation:] + words[:rotation]), rng.randrange(2)
            )
        )
    docs_df = create_documents_df(spark, enumerate(lines))

    def are_similar(m: int, n: int) -> bool:
        a, b = lines[m].split(), lines[n].split()
        return 5 * edit_distance(a, b) <= max(len(a), len(b))

    component_ids = find_connected_components(
        len(lines),
        (pair for pair in combinations(range(len(lines)), 2) if are_similar(*pair)),
    )
    assert len(set(component_ids)) < 0.8 * len(set(lines))
    expected = sort_rows(
        (n, line if component_ids[n] == n else "") for n, line in enumerate(lines)
    )
    assert (
        collect_sorted_rows(remove_similar_lines(docs_df), "doc_id", "text") == expected
    )


@pytest.mark.parametrize("percent", [40, 80, 90])
def test_similarity_threshold_is_exact_for_any_line_length(spark, percent):
    rng, pairs = random.Random(14), []
    for length in [*range(1, 27), 50, 99, 200]:
        max_edits = length * (100 - percent) // 100
        for n_edits in {max(max_edits, 1), max_edits + 1}:
            for n_removed, n_inserted in [(1, 1), (0, 1), (1, 0)]:
                for positions in (
                    rng.sample(range(length), n_edits),
                    [n * length // n_edits for n in range(n_edits)],
                ):
                    original = [f"p{len(pairs)}w{n}" for n in range(length)]
                    variant = list(original)
                    for position in sorted(positions, reverse=True):
                        variant[position : position + n_removed] = [
                            f"p{len(pairs)}x{position}"
                        ] * n_inserted
                    pairs.append(rng.sample([original, variant], 2))
    docs_df = create_documents_df(
        spark, enumerate("\n".join(map(" ".join, pair)) for pair in pairs)
    )
    assert collect_sorted_rows(
        remove_similar_lines(docs_df, percent / 100), "doc_id", "removed_lines"
    ) == sort_rows(
        (
            n,
            (
                [1]
                if 100 * edit_distance(a, b) <= (100 - percent) * max(len(a), len(b))
                else []
            ),
        )
        for n, (a, b) in enumerate(pairs)
    )


def test_removes_near_duplicates_sharing_only_frequent_segments(spark):
    originals = [
        f"read more about a{n} b{n} c{n} d{n} e{n} f{n} g{n}" for n in range(600)
    ]
    variants = [
        f"read more about a{n} x{n} c{n} d{n} y{n} f{n} g{n}" for n in range(0, 600, 7)
    ]
    cleaned_df = remove_similar_lines(
        create_documents_df(spark, enumerate(originals + variants))
    )
    assert collect_sorted_rows(
        cleaned_df.filter("text != ''"), "doc_id", "text"
    ) == sort_rows(enumerate(originals))


def test_unrelated_lines_with_common_phrase_are_not_candidates(spark):
    words_expr = "concat(array(1, 2, 3, 4), transform(sequence(1, 36), n -> hash(id, n))) AS words"
    assert (
        candidate_buckets(
            spark.range(300).selectExpr("id AS line", "40 AS length", words_expr), 0.8
        ).count()
        == 0
    )


def test_lines_with_same_words_are_candidates_only_if_lengths_are_similar(spark):
    words_expr = "transform(sequence(1, length), n -> hash(n % 32)) AS words"
    lines_df = spark.createDataFrame(
        [(0, 40), (1, 32), (2, 51)], "line long, length int"
    ).selectExpr("*", words_expr)
    buckets_df = (
        candidate_buckets(lines_df, 0.8)
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("line")))
    )
    assert [members for _, members in buckets_df.collect()] == [[0, 1]]


def test_word_substitutions_are_resolved_without_levenshtein(spark, monkeypatch):
    original_call_function = F.call_function

    def fail_on_levenshtein(name, *args):
        return (
            F.raise_error("aligned").cast("int")
            if name == "levenshtein"
            else original_call_function(name, *args)
        )

    def make_line(prefix: str, n_replaced: int) -> str:
        return " ".join(
            "other" if position < n_replaced else f"{prefix}{position}"
            for position in range(100)
        )

    monkeypatch.setattr(F, "call_function", fail_on_levenshtein)
    texts = [
        make_line("a", 0),
        make_line("a", 20),
        make_line("b", 0),
        make_line("b", 21),
    ]
    cleaned_df = remove_similar_lines(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(cleaned_df.filter("text = ''"), "doc_id") == [(1,)]


def test_all_pairs_in_cluster_of_any_size_share_a_bucket(spark):
    words_expr = "transform(sequence(1, 20), n -> hash(id, n)) AS words"
    lines_df = spark.range(2, 12).selectExpr(
        "explode(sequence(100 * id, 101 * id - 1)) AS line", "20 AS length", words_expr
    )
    buckets_df = (
        candidate_buckets(lines_df, 0.8)
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("line")))
    )
    candidate_pairs = {
        pair for _, members in buckets_df.collect() for pair in combinations(members, 2)
    }
    assert candidate_pairs == {
        pair
        for size in range(2, 12)
        for pair in combinations(range(100 * size, 101 * size), 2)
    }


def test_words_of_unrelated_lines_are_excluded_from_joins(spark, monkeypatch):
    join_row_counts = []

    def join_lookup_spy(df, *args):
        if "words" in df.columns:
            join_row_counts.append(df.count())
        return attach(df, *args)

    for module in ("lines", "word_pairs"):
        monkeypatch.setattr(f"pitchlake.llm.dedup.{module}.attach", join_lookup_spy)
    texts = [" ".join(f"l{n}w{position}" for position in range(20)) for n in range(500)]
    cleaned_df = remove_similar_lines(
        create_documents_df(spark, enumerate([*texts, f"{texts[0]} more"]))
    )
    assert collect_sorted_rows(cleaned_df.filter("text = ''"), "doc_id") == [(500,)]
    assert 2 <= max(join_row_counts) < 50


def test_clusters_of_repetitive_lines_match_brute_force(spark):
    rng = random.Random(15)
    lines = [
        [f"f{n // 4}{word}" for word in rng.choices("aaab", k=rng.randint(4, 9))]
        for n in range(160)
    ]
    lines += [["one"], ["ONE"], ["echo"] * 24, ["echo"] * 30]
    normalised_lines = [[word.lower() for word in line] for line in lines]
    pairs = combinations(enumerate(normalised_lines), 2)
    edges = (
        (m, n)
        for (m, a), (n, b) in pairs
        if 5 * edit_distance(a, b) <= max(len(a), len(b))
    )
    component_ids = find_connected_components(len(lines), edges)
    cleaned_df = remove_similar_lines(
        create_documents_df(spark, enumerate(map(" ".join, lines)))
    )
    assert collect_sorted_rows(cleaned_df.filter("text != ''"), "doc_id") == sort_rows(
        (n,) for n in range(len(lines)) if component_ids[n] == n
    )


def test_removes_long_lines_with_one_edit_and_keeps_unrelated_lines(spark):
    rng = random.Random(13)
    originals = [generate_text(rng, 300) for _ in range(99)] + [
        generate_text(rng, 200_000)
    ]
    rows = [
        *enumerate(originals),
        *(
            (100 + n, apply_random_edits(rng, line, 1))
            for n, line in enumerate(originals)
        ),
    ]
    edge_case_rows = [(-1, text) for text in EDGE_CASE_TEXTS[:-1]]
    cleaned_df = remove_similar_lines(create_documents_df(spark, rows + edge_case_rows))
    assert collect_sorted_rows(
        cleaned_df.filter("doc_id < 100"), "doc_id", "text"
    ) == sort_rows(rows[:100] + edge_case_rows)
    assert cleaned_df.filter("doc_id >= 100 AND text = ''").count() == 100


def test_word_pairs_are_not_shuffled_as_individual_rows(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.collect()
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(
        "pitchlake.llm.dedup.word_pairs.materialize", explain_and_materialize
    )
    words_expr = "transform(sequence(1, 60), n -> hash(id % 1999, n)) AS words"
    buckets_df = candidate_buckets(
        spark.range(2000).selectExpr("id AS line", "60 AS length", words_expr), 0.8
    )
    assert collect_sorted_rows(buckets_df, "line") == [(0,), (1999,)]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 2000


def test_packed_buckets_of_any_size_keep_all_members(spark):
    member_expr = "explode(sequence(100 * id, 101 * id - 1)) AS member"
    entries_df = spark.range(1, 41).selectExpr("xxhash64(id) AS bucket", member_expr)
    member_lists = [
        members
        for (members,) in shared_buckets(
            entries_df, 10**6, member_bits=12, most=7
        ).collect()
    ]
    assert all(
        len(members) == min(members[0] // 100, 7) == members[-1] - members[0] + 1
        for members in member_lists
    )
    assert sorted(len(members) for members in member_lists if len(members) < 7) == [
        2,
        3,
        4,
        5,
        6,
    ]
    assert set().union(*member_lists) == {
        member for size in range(2, 41) for member in range(100 * size, 101 * size)
    }


def test_skewed_bucket_yields_candidates_without_collecting_into_one_list(
    spark, monkeypatch
):
    max_bucket_sizes = []

    def shared_buckets_spy(entries_df, *args):
        max_bucket_sizes.append(
            entries_df.groupBy("bucket").count().agg(F.max("count")).first()[0]
        )
        return shared_buckets(entries_df, *args)

    monkeypatch.setattr("pitchlake.llm.dedup.word_pairs._HUGE", 50)
    monkeypatch.setattr(
        "pitchlake.llm.dedup.word_pairs.shared_buckets", shared_buckets_spy
    )
    words_expr = "transform(sequence(1, length), n -> hash(line div 60, n)) AS words"
    lines_df = (
        spark.range(122)
        .selectExpr("id AS line", "if(id < 60, 1, 20) AS length")
        .selectExpr("*", words_expr)
    )
    buckets_df = (
        candidate_buckets(lines_df, 0.8)
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("line")))
    )
    assert {tuple(members) for _, members in buckets_df.collect()} == {
        (*range(60),),
        (*range(60, 120),),
        (120, 121),
    }
    assert max_bucket_sizes == [2]


@pytest.mark.parametrize("percent", [40, 80, 100])
def test_lines_with_minimum_word_overlap_are_candidates_for_any_lengths(spark, percent):
    rows = []
    for longer_length in [*range(1, 90), *range(200, 215)]:
        min_overlap = longer_length - longer_length * (100 - percent) // 100
        for shorter_length in range(min_overlap, longer_length + 1):
            rows += [
                (len(rows), longer_length, min_overlap),
                (len(rows) + 1, shorter_length, min_overlap),
            ]
    words_expr = "transform(sequence(1, length), n -> if(n <= shared, hash(line div 2, n), hash(line, -n))) AS words"
    lines_df = spark.createDataFrame(
        rows, "line long, length int, shared int"
    ).selectExpr("line", "length", words_expr)
    buckets_df = (
        candidate_buckets(lines_df, percent / 100)
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("line")))
    )
    candidate_pairs = {
        pair for _, members in buckets_df.collect() for pair in combinations(members, 2)
    }
    assert candidate_pairs >= {(line, line + 1) for line in range(0, len(rows), 2)}


def test_tokenisation_handles_unicode_words_and_separators(spark):
    lines = [
        "Ünï 東京 x² 𝐀e\u0301",
        "  ünï\t— 東京、X²   ×𝐀E\u0301 ! ",
        " ÷ 😀 ",
        " ÷ 😀 ",
    ]
    lines += ["ünï東京 x² 𝐀e\u0301", "ünï 東京 x 𝐀e"]
    assert collect_sorted_rows(
        remove_similar_lines(create_documents_df(spark, [(0, "\n".join(lines))])),
        "removed_lines",
    ) == [([1],)]


def test_lines_in_nested_buckets_are_compared_once(spark):
    rows = [
        (bucket, line, min(line, 2), line >= 2)
        for bucket in range(4, 9)
        for line in range(bucket)
    ]
    bucket_members_df = spark.createDataFrame(
        rows, "bucket long, line long, component long, is_main boolean"
    )
    pairs = (
        _find_cross_group_pairs(bucket_members_df, ["line"])
        .selectExpr("line", "other.line AS outsider")
        .collect()
    )
    assert sorted(map(tuple, pairs)) == [
        (0, 1),
        *((line, other_line) for line in range(2, 8) for other_line in (0, 1)),
    ]


def test_empty_input_returns_no_rows(spark):
    cleaned_df = remove_similar_lines(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert cleaned_df.collect() == []


def test_simhash_bits_are_majority_vote_of_feature_bits(spark):
    sizes = [1, 2, 127, 128, 1000]
    single_feature_rows = [(-n, n, n) for n in range(1, 1001)]
    feature_range_rows = [(n, 1, n) for n in sizes]
    features_df = spark.createDataFrame(
        single_feature_rows + feature_range_rows, "key int, a int, b int"
    )
    simhashes = dict(
        compute_simhashes(
            features_df, ["key"], F.sequence("a", "b"), blocks=3
        ).collect()
    )
    bits = {
        key: np.unpackbits(np.array(blocks, np.int32).view(np.uint8))
        for key, blocks in simhashes.items()
    }
    for size in sizes:
        assert (
            bits[size]
            == (np.mean([bits[-n] for n in range(1, size + 1)], axis=0) > 0.5)
        ).all()
    assert (
        np.abs(
            np.corrcoef([bits[-n] for n in range(1, 1001)], rowvar=False) - np.eye(96)
        ).max()
        < 0.2
    )
