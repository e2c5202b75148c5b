"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

A window is ``min_bytes`` consecutive bytes. Its seed (minimizer) is the half-length substring with the smallest
hash, so equal windows have their seed at the same offset. Only suffixes that start at a repeated seed need to be
sorted. These are a few percent of all suffixes and still cover every duplicate window.

1. Each shard sorts these suffixes and emits them as front-coded runs, one per seed partition.
2. Each partition merges its runs with LCP-aware loser trees into its part of the suffix and LCP arrays.
3. LCP intervals identify the earliest document containing each window, and each shard receives bitmasks
   of its duplicate windows.

Hashes are only used to select and partition suffixes. Windows are always compared byte by byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.binding import let
from pitchlake.llm.corpus import arrays
from pitchlake.llm.corpus.documents import (
    text_digest,
    doc_order_key,
    sanitised_text,
    join_results,
)
from pitchlake.llm.corpus.frequencies import count_repeated_hashes, lookup_frequencies
from pitchlake.llm.corpus.shards import SHARD_BYTES, Shard, ShardedTexts
from pitchlake.llm.corpus.texts import (
    SPANS_TYPE,
    pack_binary,
    to_span_lists,
    get_text_bytes,
    unpack_binary,
)
from pitchlake.llm.dedup.sorted_runs import (
    adjacent_lcps,
    as_byte_strings,
    front_decode,
    front_encode,
    merge_runs,
)
from pitchlake.operators.keyed import union_by_name
from pitchlake.runtime import stores_its_result

# Separates concatenated texts. This byte never occurs in valid UTF-8.
_SEPARATOR_BYTE = 0xFF

_RUN_SCHEMA = "partition long, shard long, first_suffix long, lcps binary, tails binary, doc_ids binary"
_DUPLICATE_WINDOWS_SCHEMA = "shard long, first_suffix long, later_windows binary"
_SUFFIXES_PER_SORT = 200_000


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    max_seed_count: int = 50_000,
) -> DataFrame:
    """Remove substrings of ``text`` of at least ``min_bytes`` bytes that also occur under a smaller ``doc_id``.

    Matches are computed on the original input and never cross document boundaries. Adds ``removed``, the maximal
    half-open spans of UTF-8 bytes, and ``kept``, the remaining bytes, which is binary because a span can split a
    character. Existing columns with these names are overwritten.

    Null text is treated as empty and null ids sort last. Rows with the same id, including duplicate rows, are not
    deduplicated against each other. ``shard_bytes`` and ``max_seed_count`` limit task size without affecting results.
    """
    if not 2 <= min_bytes < 2**15:
        raise ValueError("min_bytes must be from 2 to 32,767")
    text_spans = _find_spans_by_text(docs, min_bytes, shard_bytes, max_seed_count)
    text_spans = text_spans.select(
        "digest", F.struct("first_id", "spans").alias("removed")
    )

    size = F.octet_length(sanitised_text())
    is_duplicate = (doc_order_key() > F.col("removed.first_id")) & (size >= min_bytes)
    removed = F.when(
        is_duplicate, F.array(F.struct(F.lit(0), size)).cast(SPANS_TYPE)
    ).otherwise(F.col("removed.spans"))
    annotated = join_results(
        docs, text_spans, digest=text_digest(sanitised_text())
    ).withColumn("removed", removed)
    return annotated.withColumn(
        "kept",
        let(
            sanitised_text().cast("binary"),
            lambda data: _remove_spans(data, F.col("removed")),
        ),
    )


@stores_its_result
def _find_spans_by_text(
    docs: DataFrame, min_bytes: int, shard_bytes: int, max_seed_count: int
) -> DataFrame:
    """Return the spans to remove from each distinct text, evaluated for the smallest id with that text."""
    shards = ShardedTexts.of(docs, shard_bytes)
    sorter = _SuffixSort(min_bytes, shards.count, max_seed_count)
    seed_counts = count_repeated_hashes(shards, sorter.seed_hashes)
    partitions = shards.deliver(seed_counts, sorter.send_runs, _RUN_SCHEMA).groupBy(
        "partition"
    )
    duplicate_masks = partitions.applyInArrow(
        lambda runs: sorter.answer(runs), _DUPLICATE_WINDOWS_SCHEMA
    )
    return shards.deliver(
        union_by_name(seed_counts, duplicate_masks),
        sorter.spans,
        f"digest binary, first_id long, spans {SPANS_TYPE}",
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substr(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


class _SortedSuffixes(NamedTuple):
    """Distinct suffixes sorted by partition and bytes, with each occurrence's position (``places``) and ``suffix`` index."""

    first_number: int
    rows: np.ndarray
    partition: np.ndarray
    first_ids: np.ndarray
    places: np.ndarray
    place_ids: np.ndarray
    suffix: np.ndarray


@dataclass(frozen=True)
class _SuffixSort:
    """Executor-side steps of the suffix sort.

    A suffix is stored as a row of its first ``window`` bytes followed by the preceding ``reach`` bytes in reverse.
    It covers the windows that start 0 to ``reach`` bytes before it; bitmasks index these windows by that offset.
    """

    window: int
    partitions: int
    max_seed_count: int

    @property
    def reach(self) -> int:
        return min(self.window // 2, 31)

    def seed_hashes(self, shard: Shard) -> np.ndarray:
        """Return the hash of every seed in a shard."""
        return self._seeds(self._lay_out(shard)[0])[1]

    def send_runs(self, shard: Shard, seed_counts: pa.Table) -> pa.Table:
        """Encode the shard's suffixes as compressed, front-coded runs."""
        runs, codec = [], pa.Codec("zstd")
        for suffixes in self._sorted_suffixes(shard, seed_counts):
            run_offsets = arrays.group_offsets(
                arrays.group_start_mask(suffixes.partition)
            )
            lcps = adjacent_lcps(suffixes.rows)
            lcps[run_offsets[:-1]] = 0
            tails = front_encode(suffixes.rows, lcps)
            tail_offsets = arrays.lengths_to_offsets(self.window + self.reach - lcps)[
                run_offsets
            ]
            columns = {
                "partition": suffixes.partition[run_offsets[:-1]],
                "shard": np.full(len(run_offsets) - 1, shard.number),
                "first_suffix": suffixes.first_number + run_offsets[:-1],
                "lcps": pack_binary(lcps.astype(np.uint16), run_offsets),
                "tails": [
                    codec.compress(tails[start:end], asbytes=True)
                    for start, end in pairwise(tail_offsets)
                ],
                "doc_ids": pack_binary(suffixes.first_ids, run_offsets),
            }
            runs.append(pa.table(columns))
        return pa.concat_tables(runs) if runs else pa.table({})

    def answer(self, runs: pa.Table) -> pa.Table:
        """Merge a partition's runs and return, per run, bitmasks of the windows that occur in an earlier document."""
        width = self.window + self.reach
        codec = pa.Codec("zstd")
        lcps, run_offsets = unpack_binary(runs["lcps"], np.uint16)
        compressed = zip(
            runs["tails"].to_pylist(),
            arrays.segment_sums(width - lcps, run_offsets),
            strict=True,
        )
        tails = np.frombuffer(
            b"".join(
                codec.decompress(run, size, asbytes=True) for run, size in compressed
            ),
            np.uint8,
        )
        rows = front_decode(tails, lcps, width)
        order, merged_lcps = merge_runs(rows, lcps, arrays.segment_ids(run_offsets))

        masks = np.empty(len(rows), np.uint32)
        masks[order] = self._later_windows(
            rows[order], merged_lcps, unpack_binary(runs["doc_ids"], np.int64)[0][order]
        )
        return runs.select(["shard", "first_suffix"]).append_column(
            "later_windows", pack_binary(masks, run_offsets)
        )

    def spans(self, shard: Shard, messages: pa.Table) -> pa.Table:
        """Return the spans to remove from each text in a shard."""
        has_masks = pc.is_valid(messages["later_windows"])
        duplicate_masks, _ = unpack_binary(
            messages.filter(has_masks).sort_by("first_suffix")["later_windows"],
            np.uint32,
        )
        _, text_starts = self._lay_out(shard)
        is_duplicate = np.zeros(text_starts[-1], bool)
        for suffixes in self._sorted_suffixes(
            shard, messages.filter(pc.invert(has_masks))
        ):
            masks = duplicate_masks[suffixes.first_number + suffixes.suffix]
            has_earlier = suffixes.place_ids > suffixes.first_ids[suffixes.suffix]
            masks[has_earlier] = self._whole_windows(suffixes.rows)[
                suffixes.suffix[has_earlier]
            ]
            for offset in range(self.reach + 1):
                is_duplicate[suffixes.places[masks >> offset & 1 == 1] - offset] = True

        window_starts = np.flatnonzero(is_duplicate)
        spans = to_span_lists(
            *arrays.merge_spans(window_starts, window_starts + self.window), text_starts
        )
        return pa.table(
            {"digest": shard.digests, "first_id": shard.first_ids, "spans": spans}
        )

    def _lay_out(self, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate texts padded with ``window`` separator bytes; return the buffer and each text's start, then its total size."""
        data, offsets = get_text_bytes(shard.texts)
        padding = np.full(self.window, _SEPARATOR_BYTE, np.uint8)
        parts = [
            part for text in np.split(data, offsets[1:-1]) for part in (text, padding)
        ]
        return np.concatenate([padding, *parts]), offsets + self.window * np.arange(
            1, len(offsets) + 1
        )

    def _seeds(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return seed positions and hashes, including all substrings that tie for a window's minimum rank."""
        seed_length = self.window - self.reach
        num_candidates = self.reach + 1
        rank = arrays.rolling_hashes(data.astype(np.uint32), seed_length)
        window_min = arrays.reduce_windows(
            rank, num_candidates, lambda left, right, _: np.minimum(left, right)
        )
        max_window_min = arrays.reduce_windows(
            np.pad(window_min, self.reach),
            num_candidates,
            lambda a, b, _: np.maximum(a, b),
        )
        positions = np.flatnonzero(rank == max_window_min)
        positions = positions[
            (data[positions] != _SEPARATOR_BYTE)
            & (data[positions + seed_length - 1] != _SEPARATOR_BYTE)
        ]
        return positions, _hash_rows(sliding_window_view(data, seed_length)[positions])

    def _sorted_suffixes(
        self, shard: Shard, seed_counts: pa.Table
    ) -> Iterator[_SortedSuffixes]:
        """Yield the suffixes at repeated seeds in sorted, bounded batches, numbered consecutively across the shard.

        Suffixes with the same seed go to the same partition. To avoid skew, a seed that occurs more than
        ``max_seed_count`` times is replaced by one suffix per window, partitioned by all of the window's bytes.
        """
        data, text_starts = self._lay_out(shard)
        seeds, hashes = self._seeds(data)
        counts = lookup_frequencies(hashes, seed_counts, self.partitions)
        hot_seeds = seeds[counts > self.max_seed_count]
        hot_windows = np.flatnonzero(
            arrays.span_mask(len(data), hot_seeds - self.reach, hot_seeds + 1)
        )
        hot_windows = hot_windows[
            (data[hot_windows] != _SEPARATOR_BYTE)
            & (data[hot_windows + self.window - 1] != _SEPARATOR_BYTE)
        ]

        next_index = 0
        for suffix_starts, lookback in (
            (seeds[(counts > 1) & (counts <= self.max_seed_count)], self.reach),
            (hot_windows, 0),
        ):
            for start in range(0, len(suffix_starts), _SUFFIXES_PER_SORT):
                positions = suffix_starts[start : start + _SUFFIXES_PER_SORT]
                doc_ids = shard.first_ids[
                    np.searchsorted(text_starts, positions, side="right") - 1
                ]
                suffixes = self._sort(data, positions, doc_ids, lookback, next_index)
                next_index += len(suffixes.rows)
                yield suffixes

    def _sort(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        doc_ids: np.ndarray,
        lookback: int,
        start_index: int,
    ) -> _SortedSuffixes:
        rows = np.full(
            (len(positions), self.window + self.reach), _SEPARATOR_BYTE, np.uint8
        )
        rows[:, : self.window] = sliding_window_view(data, self.window)[positions]
        rows[:, self.window : self.window + lookback] = sliding_window_view(
            data, lookback
        )[positions - lookback, ::-1]
        partition = (
            _hash_rows(rows[:, : self.window - lookback]) % self.partitions
        ).view(np.int64)
        order = np.argsort(as_byte_strings(rows))
        order = order[np.argsort(partition[order], kind="stable")]
        is_first = adjacent_lcps(rows[order]) < rows.shape[1]
        distinct = order[is_first]
        first_ids = np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_first))
        occurrences = positions[order], doc_ids[order], np.cumsum(is_first) - 1
        return _SortedSuffixes(
            start_index, rows[distinct], partition[distinct], first_ids, *occurrences
        )

    def _whole_windows(self, rows: np.ndarray) -> np.ndarray:
        """Return a bitmask per suffix of the windows that lie entirely within its text."""
        in_bounds = (
            rows[:, self.window - 1 :: -1][:, : self.reach + 1] != _SEPARATOR_BYTE
        )
        in_bounds[:, 1:] &= rows[:, self.window :] != _SEPARATOR_BYTE
        return (in_bounds << np.arange(self.reach + 1, dtype=np.uint32)).sum(
            axis=1, dtype=np.uint32
        )

    def _later_windows(
        self, rows: np.ndarray, lcps: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a bitmask per sorted suffix of the windows that also occur in a document with a smaller id.

        Two suffixes share the window starting ``offset`` bytes before them if they lie in the same interval of
        LCPs of at least ``window - offset`` and their preceding ``offset`` bytes match.
        """
        is_first = lcps < rows.shape[1]
        first_ids = arrays.group_minimum(doc_ids, is_first)
        masks = np.zeros(np.count_nonzero(is_first), np.uint32)

        shares_seed = lcps[is_first] >= self.window - self.reach
        candidates = np.flatnonzero(shares_seed | np.roll(shares_seed, -1))
        row_indices = np.flatnonzero(is_first)[candidates]
        context_order = np.argsort(as_byte_strings(rows[row_indices, self.window :]))
        context_lcps = adjacent_lcps(rows[row_indices[context_order], self.window :])
        for offset in range(self.reach + 1):
            interval = np.cumsum(lcps[row_indices] < self.window - offset)
            interval[context_order] += np.cumsum(context_lcps < offset) * len(rows)
            order = np.argsort(interval)
            ids = first_ids[row_indices[order]]
            masks[
                candidates[
                    order[
                        ids
                        > arrays.group_minimum(
                            ids, arrays.group_start_mask(interval[order])
                        )
                    ]
                ]
            ] |= (1 << offset)

        in_bounds = self._whole_windows(rows)
        return np.where(
            doc_ids > first_ids, in_bounds, masks[np.cumsum(is_first) - 1] & in_bounds
        )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for chunk in (
        np.ascontiguousarray(np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))))
        .view("<u8")
        .T
    ):
        hashes = arrays.splitmix64(hashes + chunk)
    return hashes
