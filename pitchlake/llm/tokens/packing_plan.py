"""Bin-packing planner that decides which chunk lengths share a sequence, using only a histogram of lengths."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingLayout(NamedTuple):
    """A layout shared by ``copies`` sequences, each holding one chunk per entry in ``lengths``."""

    lengths: tuple[int, ...]
    copies: int


def plan_packing_layouts(
    counts: Mapping[int, int], capacity: int
) -> list[PackingLayout]:
    """Plan layouts that hold exactly ``counts[length]`` chunks of each length, for lengths from 1 to ``capacity``.

    Each layout starts with the longest remaining chunk, is filled exactly with complementary lengths, and is
    repeated while those lengths are available. Chunks with no exact complement fall back to best-fit decreasing.
    Each step exhausts a length, so time and memory depend on the capacity rather than the number of chunks.
    """
    inventory = _PieceInventory(counts, capacity)
    layouts, residual = [], {}
    while longest := inventory.longest_within(capacity, Counter()):
        if lengths := inventory.fill(
            inventory.with_commonest(longest)
        ) or inventory.fill(Counter([longest])):
            layouts.append(PackingLayout(lengths, inventory.consume(lengths)))
        else:
            residual[longest] = inventory.consume((longest,))
    return layouts + pack_best_fit_decreasing(residual, capacity)


def pack_best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingLayout]:
    """Place each chunk, longest first, in the fullest sequence that can hold it, batching identical sequences."""
    bins: list[tuple[int, PackingLayout]] = [
        (capacity, PackingLayout((), sum(counts.values())))
    ]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, layout = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_filled = min(layout.copies, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    PackingLayout(layout.lengths + (length,) * per_sequence, n_filled),
                ),
            )
            if n_filled < layout.copies:
                insort(
                    bins,
                    (
                        free_space,
                        PackingLayout(layout.lengths, layout.copies - n_filled),
                    ),
                )
            remaining -= n_filled * per_sequence
    return [layout for _, layout in bins if layout.lengths]


class _PieceInventory:
    """Counts of unassigned chunks by length, with a direct-address index of the sums of one, two or three lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._counts[list(counts)] = list(counts.values())
        # _ways[n, total] is the number of ordered n-tuples of available lengths that sum to total.
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for n in (1, 2, 3):
            self._ways[n] = np.convolve(self._ways[n - 1], self._counts > 0)[
                : capacity + 1
            ]

    def longest_within(self, max_length: int, selected: Counter) -> int:
        """Return the largest length up to ``max_length`` still available after ``selected``, or 0 if there is none."""
        candidates = np.flatnonzero(self._counts[: max_length + 1])[::-1]
        return next(
            (
                int(length)
                for length in candidates
                if self._counts[length] > selected[length]
            ),
            0,
        )

    def with_commonest(self, first_length: int) -> Counter:
        """Select ``first_length`` plus chunks of the dominant length, the one that accounts for the most tokens.

        The dominant length gets a share of the free space proportional to its share of the tokens. Otherwise a length
        shared by many duplicates would be left until last, with no other chunks to fill its gaps.
        """
        token_totals = self._counts * np.arange(self._capacity + 1)
        dominant_length = int(token_totals.argmax())
        quota = (
            int(
                (self._capacity - first_length)
                * (token_totals[dominant_length] / token_totals.sum())
            )
            // dominant_length
        )
        available = int(self._counts[dominant_length]) - (
            dominant_length == first_length
        )
        return Counter([first_length] + [dominant_length] * min(quota, available))

    def fill(self, selected: Counter) -> tuple[int, ...] | None:
        """Extend ``selected`` with available lengths to fill a sequence exactly, or return ``None`` on failure.

        If no combination of up to three chunks fills the gap, add the longest chunk that fits in half of it and retry.
        """
        gap = self._capacity - sum(selected.elements())
        while True:
            for n in range(4):
                if (lengths := self._complement(gap, n, selected)) is not None:
                    return tuple(sorted(lengths.elements(), reverse=True))
            if not (next_length := self.longest_within(gap // 2, selected)):
                return None
            selected[next_length] += 1
            gap -= next_length

    def consume(self, lengths: tuple[int, ...]) -> int:
        """Remove as many complete copies of ``lengths`` as are available and return the number of copies."""
        required = Counter(lengths)
        copies = min(
            int(self._counts[length]) // per_sequence
            for length, per_sequence in required.items()
        )
        for length, per_sequence in required.items():
            self._counts[length] -= copies * per_sequence
            if not self._counts[length]:
                self._unindex(length)
        return copies

    def _complement(self, gap: int, n: int, selected: Counter) -> Counter | None:
        """Return ``selected`` plus ``n`` lengths that sum to ``gap``, preferring even splits to save short chunks."""
        if not self._ways[n, gap]:
            return None
        if n == 0:
            return selected
        candidates = np.flatnonzero(self._counts[: gap // n + 1])[::-1]
        for length in map(int, candidates[self._ways[n - 1, gap - candidates] > 0]):
            if self._counts[length] > selected[length]:
                if (
                    result := self._complement(
                        gap - length, n - 1, selected + Counter([length])
                    )
                ) is not None:
                    return result
        return None

    def _unindex(self, length: int) -> None:
        """Remove the sums that include ``length`` from the index, grouped by how many times they include it."""
        for n, multiplicity, n_arrangements in (
            (1, 1, 1),
            (2, 1, 2),
            (2, 2, 1),
            (3, 1, 3),
            (3, 2, 3),
            (3, 3, 1),
        ):
            if multiplicity * length <= self._capacity:
                self._ways[n, multiplicity * length :] -= (
                    n_arrangements
                    * self._ways[n - multiplicity, : -multiplicity * length]
                )
