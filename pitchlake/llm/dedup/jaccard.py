"""Cluster documents by the Jaccard similarity of their word n-gram sets, using an exact prefix-tree join.

1. Sort shingles in a global order, rarest first. Two similar sets must then share a shingle in their prefixes,
   and most texts have no shared shingle in their prefix (prefix filtering).
2. For each shared prefix shingle, pick one of its texts as the pivot and assign all its texts to that pivot's
   neighbourhood. This co-locates every similar pair while shuffling a text once per pivot, not once per shingle.
3. Self-join each neighbourhood using a prefix tree. Neighbourhoods too large for one task are split into tiles.
4. Compare across tiles only for texts that the edges found so far leave outside their neighbourhood's largest
   component.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.corpus.arrays import (
    group_start_mask,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    rolling_hashes,
    segment_sums,
)
from pitchlake.llm.corpus.documents import (
    MAX_DOC_ID,
    text_digest,
    doc_order_key,
    sanitised_text,
    join_results,
)
from pitchlake.llm.corpus.frequencies import count_repeated_hashes, lookup_frequencies
from pitchlake.llm.corpus.shards import SHARD_BYTES, Shard, ShardedTexts
from pitchlake.llm.corpus.words import Words
from pitchlake.llm.dedup.components import (
    connected_components,
    find_unresolved_members,
    with_component,
)
from pitchlake.llm.dedup.prefix_tree import find_spanning_edges
from pitchlake.operators.grouped import map_groups
from pitchlake.operators.keyed import attach, first_per_key
from pitchlake.runtime import materialize, stores_its_result

TILE_SHINGLES = 500_000

_SHINGLE_SET_SCHEMA = """
    text_id long, digest binary, first_id long, copies long,
    size long, shared array<long>, as_larger int, as_smaller int
"""

# Fixed overhead, in shingles, added to each set's weight so that the number of sets per tile is also bounded.
_SHINGLES_PER_SET = 200


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    shard_bytes: int = SHARD_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in each document's connected component.

    A document's shingle set holds the distinct ``shingle_words``-word n-grams of its ASCII-lowercased ``text``;
    a shorter text is a single shingle. Two documents match if the Jaccard similarity of their sets is at least
    ``threshold``. Shingles are compared by 56-bit hashes; candidates are never sampled or capped.

    Null texts and texts without words match nothing. Matching uses only the text, so duplicate rows match each
    other and a shared id does not imply a match. ``component_id`` is null if all ids in the component are null.
    Existing columns of the same names are replaced. ``shard_bytes`` and ``tile_shingles`` do not affect results.
    """
    clusters = _cluster_texts(
        docs, shingle_words, threshold, shard_bytes, tile_shingles
    )
    results = clusters.selectExpr(
        "digest",
        "size AS n_shingles",
        f"nullif(first.first_id, {MAX_DOC_ID}) AS component_id",
    )
    component_id = F.when(
        F.col("n_shingles") == 0, F.col("doc_id").cast("long")
    ).otherwise(F.col("component_id"))
    return join_results(docs, results, digest=text_digest(sanitised_text())).withColumn(
        "component_id", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row per component found by ``cluster_similar_documents``, with its columns unchanged.

    The retained row has the component's minimum id. Rows without words match nothing, so they are all kept.
    """
    clusters = _cluster_texts(
        docs, shingle_words, threshold, SHARD_BYTES, TILE_SHINGLES
    )
    representatives = clusters.filter("text_id = first.text_id").select(
        "digest", "first_id", "copies", "size"
    )
    keyed = docs.select(
        text_digest(sanitised_text()).alias("digest"),
        doc_order_key().alias("id"),
        F.struct("*").alias("row"),
    )
    candidates = attach(keyed, representatives, ["digest"]).filter(
        "size = 0 OR id = first_id"
    )
    needs_dedup = F.expr("size > 0 AND copies > 1")
    return (
        candidates.filter(~needs_dedup)
        .union(first_per_key(candidates.filter(needs_dedup), ["digest"], ["id"]))
        .select("row.*")
    )


@stores_its_result
def _cluster_texts(
    docs: DataFrame, width: int, threshold: float, shard_bytes: int, tile_shingles: int
) -> DataFrame:
    """Return each distinct text with ``first``, the member of its component with the minimum document id."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    shards = ShardedTexts.of(docs, shard_bytes)
    hash_counts = count_repeated_hashes(
        shards, lambda shard: _hash_shingles(shard.texts, width)[0]
    )
    sets = materialize(
        shards.deliver(
            hash_counts,
            partial(_build_ordered_sets, width, exact_threshold, shards.count),
            _SHINGLE_SET_SCHEMA,
        )
    )

    texts = with_component(
        sets.drop("shared"),
        "text_id",
        _link_similar_sets(
            sets.filter("as_larger > 0"), exact_threshold, tile_shingles
        ),
    )
    representatives = texts.groupBy("component").agg(
        F.min(F.struct("first_id", "text_id")).alias("first")
    )
    return attach(texts, representatives, ["component"])


def _link_similar_sets(
    sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Map each matched ``text_id`` (``src``) to the minimum ``text_id`` of its component (``dst``)."""

    def join_tiles(assignments: DataFrame) -> DataFrame:
        tiled_sets = attach(
            assignments, sets.select("text_id", "size", "shared"), ["text_id"]
        )
        return map_groups(
            tiled_sets,
            ["pivot", "tile"],
            partial(_join_tile, threshold),
            "src long, dst long",
        )

    def count_tiles(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / tile_shingles
        )

    members = materialize(_build_neighbourhoods(sets))
    members = attach(
        members,
        members.groupBy("pivot").agg(count_tiles(F.lit(True)).alias("tiles")),
        ["pivot"],
    )
    tile_expr = "explode(if(text_id = pivot, sequence(0, tiles - 1), array(pmod(xxhash64(text_id), tiles)))) AS tile"
    components = connected_components(
        join_tiles(
            members.selectExpr("pivot", tile_expr, "text_id", "text_id AS component")
        )
    )

    multi_tile = members.filter("tiles > 1").drop("tiles")
    if (
        not multi_tile.count()
        or (
            unresolved := find_unresolved_members(
                multi_tile, "pivot", "text_id", components
            )
        ).isEmpty()
    ):
        return components
    is_main = F.col("is_main")
    tile_counts = unresolved.groupBy("pivot").agg(
        count_tiles(~is_main).alias("minor"), count_tiles(is_main).alias("main")
    )
    return connected_components(
        components.union(
            join_tiles(_assign_tile_pairs(attach(unresolved, tile_counts, ["pivot"])))
        )
    )


def _build_neighbourhoods(sets: DataFrame) -> DataFrame:
    """Return one row per ``pivot`` and ``text_id`` in its neighbourhood, with the ``weight`` used to size tiles."""
    weighted = sets.withColumn("weight", F.size("shared") + _SHINGLES_PER_SET)
    prefix = F.posexplode(F.slice("shared", 1, F.col("as_larger"))).alias(
        "n", "shingle"
    )
    prefixes = weighted.select("text_id", "weight", "as_smaller", prefix)
    pivot = F.min(F.when(F.col("n") < F.col("as_smaller"), F.col("text_id"))).alias(
        "pivot"
    )
    pivots = (
        prefixes.groupBy("shingle")
        .agg(pivot, F.count("*").alias("texts"))
        .filter("texts > 1 AND pivot IS NOT NULL")
    )
    return (
        attach(prefixes, pivots, ["shingle"])
        .select("pivot", "text_id", "weight")
        .distinct()
    )


def _assign_tile_pairs(members: DataFrame) -> DataFrame:
    """Replicate each text to every tile pair containing its tile, except pairs of two main-component tiles."""
    own_tile = F.expr(
        "if(is_main, minor + pmod(xxhash64(text_id), main), pmod(xxhash64(text_id), minor))"
    )
    other_tile = F.expr("explode(sequence(0, minor + if(is_main, 0, main) - 1))")
    pair_id_expr = "least(own, other) * (minor + main) + greatest(own, other) AS tile"
    paired = members.select("*", own_tile.alias("own"), other_tile.alias("other"))
    return paired.selectExpr("pivot", pair_id_expr, "text_id", "component")


def _join_tile(threshold: Fraction, tile: pa.RecordBatch) -> pa.RecordBatch:
    shingles = tile["shared"].values.to_numpy()
    offsets = tile["shared"].offsets.to_pylist()
    sets = [shingles[start:end] for start, end in pairwise(offsets)]
    edges = find_spanning_edges(
        sets, tile["size"].to_numpy(), tile["component"].to_numpy(), threshold
    )
    return pa.record_batch(list(tile["text_id"].to_numpy()[edges.T]), ["src", "dst"])


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array with per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    n_words = np.diff(words.offsets)
    window_hashes = np.zeros_like(word_hashes)
    is_start = np.zeros(len(words), bool)
    for length in {width, *n_words[(n_words > 0) & (n_words < width)].tolist()}:
        starts = (
            words.window_starts(width)
            if length == width
            else words.offsets[:-1][n_words == length]
        )
        window_hashes[starts], is_start[starts] = (
            rolling_hashes(word_hashes, length)[starts],
            True,
        )
    offsets = lengths_to_offsets(segment_sums(is_start, words.offsets))
    shingles = _sort_segments(splitmix64(window_hashes[is_start]), offsets)
    is_first = group_start_mask(shingles, segment_ids(offsets))
    return shingles[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def _build_ordered_sets(
    width: int,
    threshold: Fraction,
    num_buckets: int,
    shard: Shard,
    hash_counts: pa.Table,
) -> pa.Table:
    """Return each text's shingles that also occur in other texts, sorted by frequency class and then by hash.

    ``as_larger`` and ``as_smaller`` are prefix lengths: the first common shingle of a similar pair is within the
    first ``as_larger`` shingles of the larger set and the first ``as_smaller`` of the smaller. Texts that cannot
    have a match get an empty list.
    """
    shingles, offsets = _hash_shingles(shard.texts, width)
    counts = lookup_frequencies(shingles, hash_counts, num_buckets)
    sizes = np.diff(offsets)
    n_shared = segment_sums(counts > 1, offsets)
    prefix_len_larger, prefix_len_smaller = (
        np.maximum(
            n_shared + 1 + -sizes * min_overlap.numerator // min_overlap.denominator, 0
        )
        * (sizes > 0)
        for min_overlap in (threshold, 2 * threshold / (1 + threshold))
    )
    keep_mask = (counts > 1) & np.repeat(prefix_len_larger > 0, sizes)
    sort_keys = (3 * np.log2(counts[keep_mask])).astype(np.int64) << 56 | (
        shingles[keep_mask] >> 8
    ).view(np.int64)
    offsets = lengths_to_offsets(n_shared * (prefix_len_larger > 0))
    return pa.table(
        {
            "text_id": np.arange(len(sizes)) * num_buckets + shard.number,
            "digest": shard.digests,
            "first_id": shard.first_ids,
            "copies": shard.copies,
            "size": sizes,
            "shared": pa.ListArray.from_arrays(
                offsets, _sort_segments(sort_keys, offsets)
            ),
            "as_larger": prefix_len_larger.astype(np.int32),
            "as_smaller": prefix_len_smaller.astype(np.int32),
        }
    )


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    return values
