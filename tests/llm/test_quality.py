"""Test repetition metrics against a word-by-word reference implementation."""

import random
import re
from collections import Counter

from pitchlake.llm.quality import QualityRules, assess_quality, drop_low_quality
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    generate_text,
    generate_corpus_with_duplicates,
    collect_sorted_rows,
    add_conflicting_columns,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)
NGRAM_SIZES = (2, 3, 4, 5, 10)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    repeated_lines = [
        line
        for i, line in enumerate(lines)
        if WORD_PATTERN.search(line) and line in lines[:i]
    ]

    def find_repeated_word_positions(n: int, include_first: bool) -> set[int]:
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        first_index = {ngram: i for i, ngram in reversed(list(enumerate(ngrams)))}
        starts = [
            i
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1 and (include_first or first_index[ngram] < i)
        ]
        return {start + offset for start in starts for offset in range(n)}

    n_repeat_words = len(find_repeated_word_positions(8, include_first=True))
    return (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(repeated_lines),
        n_repeat_words,
        len("".join(WORD_PATTERN.findall(" ".join(repeated_lines)))),
        *(
            sum(
                len(words[i])
                for i in find_repeated_word_positions(n, include_first=False)
            )
            for n in NGRAM_SIZES
        ),
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_metrics_match_reference_implementation(spark):
    long_text = generate_text(random.Random(0), 200_000, vocabulary=12)
    rows = [
        *generate_corpus_with_duplicates(1),
        (1, "a|b #c\n \n \na|b #c\n$ <é>\na|b #c"),
        (2, long_text),
        (3, "x" * 2_000_000),
    ]
    result_df = assess_quality(create_documents_df(spark, rows))
    actual = collect_sorted_rows(
        result_df,
        "doc_id",
        *METRIC_COLUMNS,
        *(f"dup_{n}gram_chars" for n in NGRAM_SIZES),
        "base_failed",
    )
    assert actual == sort_rows(
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_violated_rules_are_reported_by_name(spark):
    rng = random.Random(2)
    phrase = generate_text(rng, 5)
    rows = [
        (1, generate_text(rng, 20)),
        (2, generate_text(rng, 19)),
        (3, generate_text(rng, 40).replace(" ", " | ")),
        (4, " ".join(f"{phrase} {generate_text(rng, 3)}" for _ in range(6))),
        (
            5,
            "\n".join(
                f"Unsubscribe-from-everything\n{generate_text(rng, 5)}"
                for _ in range(6)
            ),
        ),
    ]
    assert collect_sorted_rows(
        assess_quality(create_documents_df(spark, rows)),
        "doc_id",
        "broken_rules",
        "base_failed",
        "kept",
    ) == [
        (1, [], False, True),
        (2, ["few_words"], True, False),
        (3, ["symbols"], False, False),
        (4, ["repeated_3grams", "repeated_4grams", "repeated_5grams"], False, False),
        (5, ["repeated_lines"], False, False),
    ]


def test_rejects_repeated_ngrams_shorter_than_five_words(spark):
    # Synthetic texts in which each word is repeated consecutively.
    words = generate_text(random.Random(3), 20).split()
    rows = [
        (n_repeats, " ".join(word for word in words for _ in range(n_repeats)))
        for n_repeats in (1, 3, 4, 5)
    ]
    assert collect_sorted_rows(
        assess_quality(create_documents_df(spark, rows)),
        "doc_id",
        "broken_rules",
        "kept",
    ) == [
        (1, [], True),
        (3, ["repeated_2grams"], False),
        (4, ["repeated_2grams", "repeated_3grams"], False),
        (5, ["repeated_2grams", "repeated_3grams", "repeated_4grams"], False),
    ]


def test_filter_preserves_input_columns(spark):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [(1, "a b c"), (2, "a"), (3, None)]),
        ["kept", "n_words", "document"],
    )
    filtered_df = drop_low_quality(docs_df, QualityRules(min_words=2))
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.collect() == docs_df.filter("doc_id = 1").collect()
    assert collect_sorted_rows(assess_quality(docs_df), "n_words", "kept") == [
        (0, False),
        (1, False),
        (3, False),
    ]


def test_handles_empty_input_and_null_text(spark):
    assert assess_quality(create_documents_df(spark, [])).collect() == []
    assert collect_sorted_rows(
        assess_quality(create_documents_df(spark, [(1, None)])), "n_words", "kept"
    ) == [(0, False)]
