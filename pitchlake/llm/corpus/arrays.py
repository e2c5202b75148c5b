"""NumPy helpers for ragged arrays: variable-length segments stored in one flat array."""

from collections.abc import Callable

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def group_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Flag the first element and every element where any key differs from the previous one."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def group_offsets(is_start: np.ndarray) -> np.ndarray:
    """Convert a mask of group starts to group offsets."""
    return np.append(np.flatnonzero(is_start), len(is_start))


def group_minimum(values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return the minimum of each element's group."""
    offsets = group_offsets(is_start)
    return np.repeat(np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true at positions covered by a span."""
    boundaries = np.concatenate(
        [[0], np.column_stack(merge_spans(starts, ends)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window of ``width`` values, in about log2(width) passes.

    ``combine`` receives the aggregates of two adjacent windows and the length of the second.
    """
    if len(values) < width or width == 1:
        return values[: max(len(values) - width + 1, 0)]
    if width % 2:
        return combine(
            reduce_windows(values, width - 1, combine)[:-1], values[width - 1 :], 1
        )
    half = width // 2
    half_windows = reduce_windows(values, half, combine)
    return combine(half_windows[:-half], half_windows[half:], half)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the polynomial hash of every sliding window of ``width`` unsigned values, in the input dtype."""

    def combine(left: np.ndarray, right: np.ndarray, right_length: int) -> np.ndarray:
        combined = left * pow(_HASH_BASE, right_length, 256**values.itemsize)
        combined += right
        return combined

    return reduce_windows(values, width, combine)


def prefix_scan(
    items: np.ndarray, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the inclusive prefix scan of ``items`` with an associative, vectorised ``combine``.

    Uses the work-efficient parallel scan: two operations per item, in 2 log2(n) data-parallel steps.
    """
    if len(items) < 2:
        return items
    scanned = items.copy()
    scanned[1::2] = prefix_scan(combine(items[:-1:2], items[1::2]), combine)
    scanned[2::2] = combine(scanned[1:-1:2], items[2::2])
    return scanned
