"""Test PII rules against reference regexes and bootstrapping on synthetic contexts. All identifiers are fictitious."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm.privacy.extraction import (
    BootstrapSettings,
    bootstrap_scores,
    find_personal_data,
    redact_personal_data,
)
from pitchlake.llm.privacy.mentions import mentions
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    collect_sorted_rows,
    add_conflicting_columns,
)

FRAGMENTS = [
    *"a_.@-+ ()09é",
    "b.c",
    "x@y.z",
    "255",
    "256",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 (555) 010-0",
    "000",
]


def find_expected_pii_spans(text: str) -> list[tuple[int, int, str]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        weighted = "".join(
            str(digit * (1 + i % 2))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(extract_digits(weighted)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return sorted(
        (*m.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    )


def collect_discovered_pii(result_df) -> set[tuple[str, str]]:
    rows = result_df.collect()
    return {
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in row.spans
        if not span.by_rule
    }


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_rules_match_reference_regexes(text):
    assert sorted(
        mention[:3] for mention in mentions(text) if mention.kind
    ) == find_expected_pii_spans(text)


def test_long_words_and_numbers_are_scanned_in_linear_time():
    text = f"{'a' * 10**6} @ {'7' * 10**6} {'0' * 10**4}1.2.3.4"
    assert [mention.kind for mention in mentions(text)] == ["ip"]


def test_confidence_propagates_from_seeds_through_patterns_to_unseen_identifiers(spark):
    local_numbers = [f"555 010 {n:04}" for n in range(30)]
    texts = [f"Please call +1 202 555 {n:04} today" for n in range(200)]
    texts += [f"Please call {number} today" for number in local_numbers]
    texts += [f"Hotline {number}" for number in [*local_numbers, "(555) 019-9999"]]
    texts += ["We saw (555) 019-9999 there", "Invoice 2024-000123 is paid"]
    texts += ["Mail me@example.org"] * 50 + ["Mail 1234567"]
    docs_df = create_documents_df(spark, enumerate(texts))
    expected_first_iteration = {("phone", number) for number in local_numbers}
    assert (
        collect_discovered_pii(
            find_personal_data(docs_df, BootstrapSettings(max_iterations=1))
        )
        == expected_first_iteration
    )

    redacted_df = redact_personal_data(docs_df).select("text").distinct()
    assert [text for (text,) in collect_sorted_rows(redacted_df, "text")] == [
        "Hotline [PHONE]",
        "Invoice 2024-000123 is paid",
        "Mail 1234567",
        "Mail [EMAIL]",
        "Please call [PHONE] today",
        "We saw [PHONE] there",
    ]


def collect_scored_values(
    spark, patterns: list[list[str]], seeds: list[str]
) -> set[str]:
    edges = [(str(n), value) for n, values in enumerate(patterns) for value in values]
    seeds_df = spark.createDataFrame(
        [(value, "phone") for value in seeds], "value string, kind string"
    )
    scores_df = bootstrap_scores(
        spark.createDataFrame(edges, "pattern string, value string"), seeds_df
    )
    return {row.value for row in scores_df.collect()}


def test_confidence_propagates_to_end_of_long_chain(spark):
    # Eleven seeds leave each pattern just below the confidence threshold until the previous pattern adds a value.
    seeds = [f"seed {n}" for n in range(11)]
    chain = [f"link {n}" for n in range(9)]
    patterns = [seeds + chain[n : n + 2] for n in range(8)]
    assert collect_scored_values(spark, patterns, seeds + chain[:1]) == {*seeds, *chain}


def test_rising_scores_can_promote_pattern_without_new_values(spark):
    # Scores of the shared values start at 0.71 and converge towards 0.91. The second pattern needs them to reach 0.89.
    seeds = [f"seed {n}" for n in range(30)]
    shared = [f"shared {n}" for n in range(9)]
    patterns = [seeds + shared, [*seeds[:6], *shared, "late 1", "late 2"]]
    assert collect_scored_values(spark, patterns, seeds) == {
        *seeds,
        *shared,
        "late 1",
        "late 2",
    }


def test_custom_seeds_bootstrap_new_pii_type(spark):
    docs_df = create_documents_df(
        spark, ((n, f"Passport number: X{n:07}.") for n in range(20))
    )
    seeds_df = spark.createDataFrame(
        [("passport", f"X{n:07}") for n in range(18)], "kind string, value string"
    )
    assert collect_discovered_pii(find_personal_data(docs_df, seeds=seeds_df)) == {
        ("passport", f"X{n:07}") for n in range(20)
    }


def test_spans_use_code_point_offsets_and_overlaps_are_redacted_once(spark):
    text = "😀é 10.0.0.1@example.org +4111 1111 1117 end"
    rows = [
        (None, text),
        (1, text),
        (1, text),
        *((2, edge_case) for edge_case in EDGE_CASE_TEXTS),
    ]
    result_df = redact_personal_data(
        add_conflicting_columns(
            create_documents_df(spark, rows), ["spans", "digest", "kind"]
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(
        (doc_id, "😀é [EMAIL] [PHONE] end" if doc_text == text else doc_text)
        for doc_id, doc_text in rows
    )
    spans = result_df.filter("doc_id IS NULL").first().spans
    assert [span[:3] for span in spans] == [
        ("email", 3, 23),
        ("ip", 3, 11),
        ("phone", 24, 39),
        ("card", 25, 39),
    ]


def test_handles_empty_input(spark):
    assert redact_personal_data(create_documents_df(spark, [])).collect() == []
