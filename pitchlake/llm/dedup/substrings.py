"""Remove repeated passages by finding them as paths in a compacted de Bruijn graph of words.

Each window of k words is an edge from the node for its first k - 1 words to the node for its last k - 1. The graph
contains only edges that occur at least twice. Nonbranching paths are compacted, so each occurrence of a path is
read from its source text and compared once, rather than once per overlapping window.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.corpus import arrays
from pitchlake.llm.corpus.documents import text_digest, sanitised_text, join_results
from pitchlake.llm.corpus.frequencies import count_repeated_hashes, lookup_frequencies
from pitchlake.llm.corpus.shards import SHARD_BYTES, Shard, ShardedTexts
from pitchlake.llm.corpus.texts import (
    SPANS_TYPE,
    apply_text_kernel,
    to_span_lists,
    get_text_bytes,
)
from pitchlake.llm.corpus.words import Words
from pitchlake.operators.keyed import attach
from pitchlake.runtime import materialize, stores_its_result

_VISIT_SCHEMA = "shard long, place int, node long, edge_in long, edge_out long"
_PASSAGE_SCHEMA = "digest binary, start int, end int, spelling binary"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word of ``text`` that is part of a repeated sequence of ``min_words`` consecutive words.

    All occurrences are removed, including the first and repeats within one document. Words are delimited by ASCII
    whitespace, and repeats are detected on the original input. Adds ``n_words``, ``removed`` (maximal half-open
    spans of word indices) and ``kept`` (the remaining words, joined by single spaces), overwriting input columns
    of the same names.

    A null text has no words. Ids are ignored, so duplicate rows count as repeats too.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    docs_with_spans = join_results(
        docs,
        _find_spans_by_text(docs, min_words, shard_bytes),
        digest=text_digest(sanitised_text()),
    )
    result_struct = apply_text_kernel(
        partial(_remove_spans, min_words),
        f"n_words long, removed {SPANS_TYPE}, kept string",
        "removed",
    )
    output_cols = {
        name: F.col("removed")[name] for name in ("n_words", "removed", "kept")
    }
    return docs_with_spans.withColumn("removed", result_struct).withColumns(output_cols)


@stores_its_result
def _find_spans_by_text(docs: DataFrame, min_words: int, shard_bytes: int) -> DataFrame:
    """Return the verified, possibly overlapping spans of each distinct text. A duplicated text is one whole span."""
    shards = ShardedTexts.of(docs, shard_bytes)
    repeated_hashes = count_repeated_hashes(
        shards, lambda shard: Words.of(shard.texts).windows(min_words)[1]
    )
    visits = materialize(
        shards.deliver(
            repeated_hashes,
            partial(_build_visits, min_words, shards.count),
            _VISIT_SCHEMA,
        )
    )
    passages = shards.deliver(
        materialize(compact_paths(visits)),
        partial(_resolve_path_spans, min_words),
        _PASSAGE_SCHEMA,
    )
    passages = materialize(passages)

    verified = attach(
        passages,
        passages.groupBy("spelling").count().filter("count > 1"),
        ["spelling"],
        "left_semi",
    )
    full_text_spans = shards.rows.filter("copies > 1").selectExpr(
        "digest", "0 AS start", "n_bytes AS end"
    )
    spans = (
        verified.drop("spelling")
        .union(full_text_spans)
        .groupBy("digest")
        .agg(F.collect_list(F.struct("start", "end")))
    )
    return spans.toDF("digest", "removed")


def compact_paths(visits: DataFrame) -> DataFrame:
    """Return each occurrence of a maximal nonbranching path as its ``shard`` and ``first`` and ``last`` node positions.

    A visit records a text passing through a ``node`` via ``edge_in`` and ``edge_out``, which are null where the text
    enters or leaves the graph. A node is a junction unless all its visits use the same two edges. Semi-joining the
    visits to the junctions contracts all other nodes. A text that enters a nonbranching path follows it to its end,
    so the path from a junction leads to the next junction in the same text. This compacts paths of any length in
    one pass, whereas merging edges pairwise would take a logarithmic number of passes.
    """
    edge_pair_hash = F.xxhash64("edge_in", "edge_out")
    is_endpoint = F.col("edge_in").isNull() | F.col("edge_out").isNull()
    nodes = visits.groupBy("node").agg(
        (
            (F.min(edge_pair_hash) != F.max(edge_pair_hash)) | F.bool_or(is_endpoint)
        ).alias("is_junction")
    )
    junction_visits = attach(
        visits.select(
            "shard", "place", "node", F.col("edge_out").isNotNull().alias("goes_on")
        ),
        nodes.filter("is_junction"),
        ["node"],
        "left_semi",
    )
    paths = junction_visits.withColumn(
        "last", F.lead("place").over(Window.partitionBy("shard").orderBy("place"))
    )
    return paths.filter("goes_on").selectExpr("shard", "place AS first", "last")


def _build_visits(
    k: int, num_buckets: int, shard: Shard, repeated_hashes: pa.Table
) -> pa.Table:
    """Return one row per graph node visit in a shard's texts. ``place`` is the index of the node's first word."""
    words = Words.of(shard.texts)
    hashes = words.hashes()
    starts = words.window_starts(k)
    edges = np.append(arrays.splitmix64(arrays.rolling_hashes(hashes, k)), np.uint64(0))
    in_graph = np.zeros(len(edges), bool)
    in_graph[starts] = (
        lookup_frequencies(edges[starts], repeated_hashes, num_buckets) > 1
    )
    positions = np.flatnonzero(in_graph | np.roll(in_graph, 1))
    return pa.table(
        {
            "shard": np.full(len(positions), shard.number),
            "place": positions.astype(np.int32),
            "node": arrays.rolling_hashes(hashes, k - 1)[positions].view(np.int64),
            "edge_in": pa.array(
                edges[positions - 1].view(np.int64), mask=~in_graph[positions - 1]
            ),
            "edge_out": pa.array(
                edges[positions].view(np.int64), mask=~in_graph[positions]
            ),
        }
    )


def _resolve_path_spans(k: int, shard: Shard, paths: pa.Table) -> pa.Table:
    """Map each path occurrence to a span of one text, with a truncated SHA-256 of the span's actual words."""
    words = Words.of(shard.texts)
    starts = paths["first"].to_numpy()
    ends = paths["last"].to_numpy() + k - 1
    on_path = arrays.span_mask(len(words), starts, ends)
    path_bytes, _ = get_text_bytes(
        words.spelled(np.flatnonzero(on_path), np.array([0, on_path.sum()]))
    )
    byte_offsets = arrays.lengths_to_offsets((words.ends - words.starts + 1) * on_path)
    byte_spans = zip(
        byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist(), strict=True
    )
    text_index = np.searchsorted(words.offsets, starts, side="right") - 1
    return pa.table(
        {
            "digest": shard.digests.take(text_index),
            "start": (starts - words.offsets[text_index]).astype(np.int32),
            "end": (ends - words.offsets[text_index]).astype(np.int32),
            "spelling": pa.array(
                [
                    hashlib.sha256(path_bytes[start:end]).digest()[:16]
                    for start, end in byte_spans
                ],
                pa.binary(),
            ),
        }
    )


def _remove_spans(
    min_words: int, texts: pa.Array, spans: pa.ListArray
) -> pa.StructArray:
    """Remove the words covered by ``spans``, which may overlap or extend past the end of a duplicated text."""
    words = Words.of(texts)
    text_index = arrays.segment_ids(
        arrays.lengths_to_offsets(spans.value_lengths().fill_null(0))
    )
    starts, ends = (
        words.offsets[text_index] + bounds.to_numpy()
        for bounds in spans.flatten().flatten()
    )
    ends = np.minimum(ends, words.offsets[text_index + 1])
    meets_min_words = ends - starts >= min_words
    is_removed = arrays.span_mask(
        len(words), starts[meets_min_words], ends[meets_min_words]
    )

    run_offsets = arrays.group_offsets(
        arrays.group_start_mask(is_removed, arrays.segment_ids(words.offsets))
    )
    is_removed_run = is_removed[run_offsets[:-1]]
    kept_indices = np.flatnonzero(~is_removed)
    columns = {
        "n_words": np.diff(words.offsets),
        "removed": to_span_lists(
            run_offsets[:-1][is_removed_run],
            run_offsets[1:][is_removed_run],
            words.offsets,
        ),
        "kept": words.spelled(
            kept_indices, np.searchsorted(kept_indices, words.offsets)
        ),
    }
    return pa.record_batch(columns).to_struct_array()
