"""Corpus-wide hash frequencies, shuffling about four bytes per hash.

Hashes are truncated to a bucket id plus 32 bits, so about one in several thousand collides and shares a count
with another. Counts are therefore never underestimated, and a hash has the same count in every shard.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitchlake.llm.corpus.arrays import (
    group_start_mask,
    group_offsets,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
)
from pitchlake.llm.corpus.shards import Shard, ShardedTexts
from pitchlake.llm.corpus.texts import pack_binary, unpack_binary
from pitchlake.runtime import materialize

_MESSAGE_SCHEMA = "shard long, bucket long, keys binary, counts binary"


def count_repeated_hashes(
    shards: ShardedTexts, hash_fn: Callable[[Shard], np.ndarray]
) -> DataFrame:
    """Return materialised messages with the counts of each shard's repeated hashes; see ``lookup_frequencies``.

    The number of buckets equals the number of shards. Each shard pre-aggregates its hashes and sends a single
    message per bucket, so a bucket receives about as much data as one shard sends.
    """
    num_buckets = shards.count

    def count_shard_hashes(shard: Shard) -> pa.Table:
        keys = np.sort(_to_bucketed_keys(hash_fn(shard), num_buckets))
        key_offsets = group_offsets(group_start_mask(keys))
        keys = keys[key_offsets[:-1]]
        counts = np.diff(key_offsets)
        offsets = group_offsets(group_start_mask(keys >> 32))
        return _build_messages(
            np.full(len(offsets) - 1, shard.number),
            keys[offsets[:-1]] >> 32,
            keys,
            counts,
            offsets,
        )

    return materialize(
        shards.map(count_shard_hashes, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_build_count_replies, _MESSAGE_SCHEMA)
    )


def lookup_frequencies(
    hashes: np.ndarray, replies: pa.Table, num_buckets: int
) -> np.ndarray:
    """Look up the corpus-wide count of each of a shard's hashes in its ``replies``, defaulting to 1."""
    low_bits, offsets = unpack_binary(replies["keys"], np.uint32)
    repeated_keys = replies["bucket"].to_numpy()[segment_ids(offsets)] << 32 | low_bits
    indices = pc.index_in(
        _to_bucketed_keys(hashes, num_buckets), pa.array(repeated_keys)
    ).fill_null(len(repeated_keys))
    return np.append(unpack_binary(replies["counts"], np.uint32)[0], 1)[
        indices.to_numpy()
    ]


def _to_bucketed_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (
        ((hashes >> 32) * num_buckets) & 0xFFFFFFFF00000000 | hashes & 0xFFFFFFFF
    ).view(np.int64)


def _build_count_replies(messages: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary(messages["keys"], np.uint32)
    key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    counts = np.minimum(
        np.bincount(key_ids, unpack_binary(messages["counts"], np.uint32)[0]), 2**32 - 1
    )[key_ids]
    is_repeated = counts > 1
    sizes = segment_sums(is_repeated, offsets)
    replies = _build_messages(
        messages["shard"],
        messages["bucket"],
        keys[is_repeated],
        counts[is_repeated],
        lengths_to_offsets(sizes),
    )
    return replies.filter(sizes > 0)


def _build_messages(
    shard_ids, bucket_ids, keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    keys, counts = (
        pack_binary(values.astype(np.uint32), offsets) for values in (keys, counts)
    )
    return pa.table(
        {"shard": shard_ids, "bucket": bucket_ids, "keys": keys, "counts": counts}
    )
