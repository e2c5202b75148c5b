"""Quality filters based on repetition within a document."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.corpus.arrays import (
    span_mask,
    splitmix64,
    segment_ids,
    rolling_hashes,
    segment_sums,
)
from pitchlake.llm.corpus.texts import apply_text_kernel
from pitchlake.llm.corpus.words import Words

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    The base rules reject documents with fewer than ``min_words`` words, or with more than ``max_repeat_percent``
    of their words in repeated windows of ``repeat_window`` words, including the first occurrence.

    The coverage rules limit the fraction of word characters in lines, and in n-grams of each length in
    ``max_ngram_coverage``, that occurred earlier in the document. These and the symbol-to-word limit follow
    Rae et al. (2021). The n-gram limits are five percentage points higher than theirs, which would reject a good
    short document with one repeated line that line deduplication can fix. The limits for 2- to 4-grams catch
    consecutively repeated words. They are higher still because long prose naturally repeats many short phrases.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_coverage: float = 0.2
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {
            2: 0.60,
            3: 0.40,
            4: 0.30,
            5: 0.20,
            6: 0.19,
            7: 0.18,
            8: 0.17,
            9: 0.16,
            10: 0.15,
        }
    )
    max_symbols_per_word: float = 0.1


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and rule results for each document's ``text``, without a shuffle.

    Words are split on ASCII whitespace, and characters are code points. The new columns are
    ``n_words``, ``word_chars``, ``n_symbols`` (count of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that equal
    an earlier line), ``n_repeat_words``, ``dup_line_chars``, ``dup_<n>gram_chars``, ``base_failed``,
    ``broken_rules`` (names of the failed rules) and ``kept``. Existing columns with these names are overwritten.

    Rows are evaluated independently, so duplicate rows get the same result. Null text is treated as empty and
    fails the minimum word count. N-grams are compared by 64-bit rolling hashes.
    """
    metric_names = [
        *_COUNT_METRICS,
        *(f"dup_{n}gram_chars" for n in rules.max_ngram_coverage),
    ]
    metrics = apply_text_kernel(
        partial(_compute_metrics, rules, metric_names),
        ", ".join(f"{name} bigint" for name in metric_names),
    )
    with_metrics = docs.withColumn("n_words", metrics).withColumns(
        {name: F.col("n_words")[name] for name in metric_names}
    )

    base_checks = {
        "few_words": F.col("n_words") < rules.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * F.col("n_words"),
    }
    checks = {
        **base_checks,
        "symbols": _exceeds_ratio("n_symbols", rules.max_symbols_per_word, "n_words"),
        "repeated_lines": _exceeds_ratio(
            "dup_line_chars", rules.max_line_coverage, "word_chars"
        ),
        **{
            f"repeated_{n}grams": _exceeds_ratio(
                f"dup_{n}gram_chars", max_ratio, "word_chars"
            )
            for n, max_ratio in rules.max_ngram_coverage.items()
        },
    }
    failed_rules = F.array_compact(
        F.array(*(F.when(has_failed, name) for name, has_failed in checks.items()))
    )
    assessed = with_metrics.withColumns(
        {
            "base_failed": base_checks["few_words"] | base_checks["repeated_words"],
            "broken_rules": failed_rules,
        }
    )
    return assessed.withColumn("kept", F.size("broken_rules") == 0)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their original columns unchanged."""
    wrapped = docs.select("text", F.struct("*").alias("document"))
    return assess_quality(wrapped, rules).filter("kept").select("document.*")


def _exceeds_ratio(numerator: str, max_ratio: float, denominator: str) -> Column:
    return F.try_divide(numerator, denominator) > max_ratio


def _compute_metrics(
    rules: QualityRules, metric_names: list[str], texts: pa.Array
) -> pa.StructArray:
    words = Words.of(texts)
    continuation_word_ids = np.searchsorted(
        words.ends, np.flatnonzero(words.data >> 6 == 0b10), side="right"
    )
    word_lengths = (
        words.ends
        - words.starts
        - np.bincount(continuation_word_ids, minlength=len(words))
    )
    n_dup_lines, in_dup_line = _find_repeated_lines(texts, words)
    metrics = {
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sums(word_lengths, words.offsets),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[words.data]), words.text_offsets)
        ),
        "n_dup_lines": n_dup_lines,
        "dup_line_chars": segment_sums(word_lengths * in_dup_line, words.offsets),
    }
    for n, all_starts, dup_starts in _find_repeated_ngrams(
        words, sorted({rules.repeat_window, *rules.max_ngram_coverage})
    ):
        metrics[f"dup_{n}gram_chars"] = segment_sums(
            word_lengths * span_mask(len(words), dup_starts, dup_starts + n),
            words.offsets,
        )
        if n == rules.repeat_window:
            metrics["n_repeat_words"] = segment_sums(
                span_mask(len(words), all_starts, all_starts + n), words.offsets
            )
    return pa.StructArray.from_arrays(
        [metrics[name] for name in metric_names], metric_names
    )


def _find_repeated_ngrams(
    words: Words, lengths: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length with the start positions of n-grams repeated within a text, with and without first occurrences.

    An n-gram can only repeat if its prefix does, so each length only checks the positions left by the previous one.
    """
    hashes = words.hashes()
    text_ids = segment_ids(words.offsets)
    starts = np.arange(len(words))
    for n in lengths:
        starts = starts[starts + n <= words.offsets[text_ids[starts] + 1]]
        keys = rolling_hashes(hashes, n)[starts] + splitmix64(
            text_ids[starts].view(np.uint64)
        )
        is_duplicate, is_repeated = _flag_duplicates(pa.array(keys))
        dup_starts = starts[is_duplicate]
        starts = starts[is_duplicate | is_repeated]
        yield n, starts, dup_starts


def _find_repeated_lines(
    texts: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count per text of non-blank lines that equal an earlier line, and a mask of the words in those lines."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    line_offsets = line_lists.offsets.to_numpy()
    text_ids = segment_ids(line_offsets)
    is_duplicate, _ = _flag_duplicates(
        pa.array(text_ids * len(lines) + lines.indices.to_numpy())
    )
    word_line_ids = np.searchsorted(
        np.flatnonzero(words.data == ord("\n")), words.starts
    ) + segment_ids(words.offsets)
    has_word = np.bincount(word_line_ids, minlength=len(lines)) > 0
    return (
        segment_sums(is_duplicate & has_word, line_offsets),
        is_duplicate[word_line_ids],
    )


def _flag_duplicates(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each key occurred earlier, and whether it occurs more than once."""
    codes = keys.dictionary_encode().indices.to_numpy()
    is_duplicate = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    return is_duplicate, np.bincount(codes)[codes] > 1
