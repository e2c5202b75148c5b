"""PII extraction by pattern bootstrapping: known identifiers score context patterns, which then find new identifiers."""

from dataclasses import dataclass
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.corpus.documents import text_digest, sanitised_text, join_results
from pitchlake.llm.corpus.texts import apply_text_kernel
from pitchlake.llm.privacy.mentions import PII_KINDS, mentions
from pitchlake.operators.keyed import attach
from pitchlake.runtime import materialize

_MENTIONS_TYPE = "array<struct<start: int, end: int, kind: string, value: string, patterns: array<string>>>"
_MENTION_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.utf8(),
        "value": pa.utf8(),
        "patterns": pa.list_(pa.utf8()),
    }
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings that control how confidence propagates from the seeds.

    A pattern's confidence for a kind is the total score of its distinct values of that kind, divided by the
    number of all its distinct values plus ``prior``. With the defaults, a pattern needs seven seeds and no other
    values to be trusted, so chance co-occurrences and duplicate documents are not enough.

    Propagation runs until convergence unless ``max_iterations`` is set.
    """

    min_confidence: float = 0.7
    prior: float = 3.0
    max_iterations: int | None = None


def find_personal_data(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add a ``spans`` column with the PII found in ``text``, ordered by start and then kind.

    A span has a ``kind``, a half-open range of code points from ``start`` to ``end``, a ``confidence`` and a
    ``by_rule`` flag. Rules detect email addresses, IPv4 addresses, card numbers and international phone
    numbers; spans of different kinds may overlap. The matched values and any caller-supplied ``seeds``
    (``value``, ``kind``) seed ``bootstrap_scores``. Every mention of a scored value also becomes a span.

    Spans depend only on the text, so ids may be null or duplicated. Null text has no spans. An existing
    ``spans`` column is overwritten.
    """
    mentions_col = apply_text_kernel(
        lambda texts: pa.array(
            map(mentions, texts.to_pylist()), pa.list_(_MENTION_ARROW_TYPE)
        ),
        _MENTIONS_TYPE,
    )
    doc_mentions = docs.select(
        text_digest(sanitised_text()).alias("digest"), mentions_col.alias("mentions")
    )
    distinct_mentions = materialize(
        doc_mentions.select("digest", F.inline("mentions")).distinct()
    )

    rule_matches = distinct_mentions.filter("kind IS NOT NULL")
    rule_seeds = rule_matches.select("value", "kind")
    edges = distinct_mentions.select(F.explode("patterns").alias("pattern"), "value")
    scores = bootstrap_scores(
        edges,
        (
            rule_seeds
            if seeds is None
            else rule_seeds.union(seeds.select("value", "kind"))
        ),
        settings,
    )
    context_matches = attach(
        distinct_mentions.filter("kind IS NULL").drop("kind"), scores, ["value"]
    )

    spans = rule_matches.withColumns({"confidence": F.lit(1.0), "by_rule": F.lit(True)})
    spans = spans.unionByName(context_matches.withColumn("by_rule", F.lit(False)))
    span = F.struct("kind", "start", "end", "confidence", "by_rule").alias("span")
    kind_order = F.array_position(F.lit(list(PII_KINDS)), F.col("kind"))
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", kind_order, span)))
    spans_by_digest = spans.groupBy("digest").agg(sorted_spans["span"].alias("spans"))
    annotated = join_results(
        docs, spans_by_digest, digest=text_digest(sanitised_text())
    )
    return annotated.withColumn("spans", F.coalesce("spans", F.array()))


def redact_personal_data(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Run ``find_personal_data`` and replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """
    annotated = find_personal_data(docs, settings, seeds)
    return annotated.withColumn(
        "text",
        F.when(
            F.col("text").isNotNull(), apply_text_kernel(_redact, "string", "spans")
        ),
    )


def bootstrap_scores(
    edges: DataFrame,
    seeds: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Propagate scores over the bipartite ``pattern``-``value`` graph and return ``value``, ``kind``, ``confidence``.

    ``seeds`` have confidence 1. Each iteration scores patterns by their values, then assigns every other value the
    kind and confidence of its best trusted pattern. New values and higher scores can push more patterns over the
    threshold, so this repeats until no score changes. Convergence is guaranteed because scores only increase and are
    summed to six decimal places. Skewed patterns and values only pass through partial aggregates and joins that
    Spark can split.
    """
    edges = edges.distinct()
    pattern_sizes = edges.groupBy("pattern").agg(
        (F.count("*") + settings.prior).alias("size")
    )
    eligible_patterns = pattern_sizes.filter(
        (F.col("size") - settings.prior) / F.col("size") >= settings.min_confidence
    )
    edges = materialize(attach(edges, eligible_patterns, ["pattern"]))
    scores = materialize(
        _select_best_per_value(seeds.withColumn("confidence", F.lit(1.0)))
    )
    for _ in islice(count(), settings.max_iterations):
        # Sum as decimals: floating-point sums depend on row order, which could push a pattern over the threshold.
        support = F.sum(F.col("confidence").cast("decimal(7, 6)")).cast("double")
        grouped = attach(edges, scores, ["value"]).groupBy("pattern", "kind", "size")
        pattern_scores = grouped.agg(
            (support / F.col("size")).alias("confidence")
        ).drop("size")
        propagated = attach(
            edges,
            pattern_scores.filter(F.col("confidence") >= settings.min_confidence),
            ["pattern"],
        )
        previous_scores = scores
        scores = materialize(
            _select_best_per_value(scores.union(propagated.select(scores.columns)))
        )
        if not scores.subtract(previous_scores).count():
            break
    return scores


def _select_best_per_value(scores: DataFrame) -> DataFrame:
    best = scores.groupBy("value").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact_text(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    return pa.array(map(redact_text, texts.to_pylist(), spans.to_pylist()), pa.string())
