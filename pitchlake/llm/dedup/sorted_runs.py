"""Front coding and LCP-aware loser tree merging for sorted runs of fixed-length byte strings.

Strings are stored as the rows of a byte matrix. A string's LCP is the length of its longest common prefix with the
previous string in its run, or 0 for the first. The merge follows Bingmann, Eberle and Sanders (2017).
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pitchlake.llm.corpus.arrays import (
    group_start_mask,
    group_minimum,
    group_offsets,
    lengths_to_offsets,
    concat_ranges,
)

_OVERSAMPLING = 16


class _TournamentEntries(NamedTuple):
    """String indices, each with its LCP relative to the string it last lost to or the previously output string."""

    string: np.ndarray
    lcp: np.ndarray


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View a byte matrix as fixed-length strings, which NumPy sorts lexicographically."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def adjacent_lcps(rows: np.ndarray) -> np.ndarray:
    """Return the LCP of each row with the previous one, treating all rows as a single run."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_encode(rows: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Strip each string's common prefix and concatenate the remaining suffixes."""
    return rows[np.arange(rows.shape[1]) >= lcps[:, None]]


def front_decode(suffixes: np.ndarray, lcps: np.ndarray, width: int) -> np.ndarray:
    """Reconstruct the original rows from the output of ``front_encode``."""
    rows = np.empty((len(lcps), width), np.uint8)
    rows[np.arange(width) >= lcps[:, None]] = suffixes
    rows_to_fill = np.arange(len(lcps))
    for column in range(lcps.max(initial=0)):
        rows_to_fill = rows_to_fill[lcps[rows_to_fill] > column]
        group_starts = group_minimum(
            rows_to_fill, group_start_mask(rows_to_fill - np.arange(len(rows_to_fill)))
        )
        rows[rows_to_fill, column] = rows[group_starts - 1, column]
    return rows


def merge_runs(
    rows: np.ndarray, lcps: np.ndarray, run: np.ndarray, lane_size: int = 256
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs, returning the sort order of all rows and their LCPs in that order.

    ``run`` holds the run id of each row, and each run must be contiguous. Splitters partition the runs into lanes of
    about ``lane_size`` strings. Each lane has its own loser tree, and all trees advance in lockstep so that each
    step is vectorized.
    """
    strings = as_byte_strings(rows)
    stride = max(lane_size // _OVERSAMPLING, 1)
    splitters = np.sort(strings[::stride])[_OVERSAMPLING::_OVERSAMPLING]
    first_lane, last_lane = (
        np.searchsorted(splitters, strings, side) for side in ("left", "right")
    )
    lane = first_lane + run % (last_lane - first_lane + 1)

    trees = _LoserTrees(rows, lcps, run, lane)
    lane_starts = lengths_to_offsets(np.bincount(lane))[:-1]
    order, merged_lcps = np.empty((2, len(rows)), np.int64)
    lanes = np.arange(len(lane_starts))
    step = 0
    winners = trees.first_winners
    while (is_active := winners.lcp >= 0).any():
        lanes = lanes[is_active]
        smallest = winners.string[is_active]
        order[lane_starts[lanes] + step], merged_lcps[lane_starts[lanes] + step] = (
            smallest,
            winners.lcp[is_active],
        )
        winners = trees.replace(lanes, smallest)
        step = step + 1

    boundaries = lane_starts[lane_starts > 0]
    merged_lcps[boundaries], _ = trees.compare(
        order[boundaries - 1], order[boundaries], np.zeros_like(boundaries)
    )
    return order, merged_lcps


class _LoserTrees:
    """One tournament tree per lane, with a leaf for each run segment in that lane.

    Each node stores the loser of its comparison and the loser's LCP with the winner. All LCPs on the path of the
    last output string are therefore relative to that string. Of two entries, the one with the longer LCP sorts
    first. Bytes are compared only when the LCPs are equal, starting after the known common prefix.
    """

    def __init__(
        self, rows: np.ndarray, lcps: np.ndarray, run: np.ndarray, lane: np.ndarray
    ):
        sentinel, self._width = rows.shape
        self._bytes_from = sliding_window_view(
            np.pad(rows.ravel(), (0, self._width + 1)), self._width + 1
        )
        segment_offsets = group_offsets(group_start_mask(run, lane))
        self._run_lcps = np.append(lcps.astype(np.int64), -1)
        self._run_lcps[segment_offsets[:-1]] = 0
        self._successor = np.arange(1, sentinel + 1)
        self._successor[segment_offsets[1:] - 1] = sentinel

        segment_lane = lane[segment_offsets[:-1]]
        leaf = np.empty(len(segment_lane), np.int64)
        leaf[np.argsort(segment_lane, kind="stable")] = concat_ranges(
            0, np.bincount(segment_lane)
        )
        self._levels = int(leaf.max()).bit_length()
        self._leaf_of = np.repeat(leaf + 2**self._levels, np.diff(segment_offsets))

        heads = np.full((lane.max() + 1, 2**self._levels), sentinel)
        heads[segment_lane, leaf] = segment_offsets[:-1]
        nodes = np.empty((2, *heads.shape), np.int64)
        winners = _TournamentEntries(heads.ravel(), self._run_lcps[heads.ravel()])
        for level in reversed(range(self._levels)):
            left, right = (
                _TournamentEntries(winners.string[side::2], winners.lcp[side::2])
                for side in (0, 1)
            )
            winners, losers = self._play(left, right)
            nodes[:, :, 2**level : 2 ** (level + 1)] = np.reshape(
                losers, (2, len(heads), -1)
            )
        self.first_winners = winners
        self._losers = _TournamentEntries(*nodes.reshape(2, -1))

    def replace(self, lanes: np.ndarray, output: np.ndarray) -> _TournamentEntries:
        """Replace each lane's ``output`` with the next string in its run, replay to the root and return the winners."""
        successors = self._successor[output]
        node = self._leaf_of[output]
        winners = _TournamentEntries(successors, self._run_lcps[successors])
        tree_offsets = lanes << self._levels
        for _ in range(self._levels):
            node >>= 1
            index = tree_offsets + node
            winners, losers = self._play(
                winners,
                _TournamentEntries(self._losers.string[index], self._losers.lcp[index]),
            )
            self._losers.string[index], self._losers.lcp[index] = losers
        return winners

    def compare(
        self, a: np.ndarray, b: np.ndarray, known_lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LCP of strings that share their first ``known_lcp`` bytes, and whether ``a`` <= ``b``."""
        suffix_a = self._bytes_from[a * self._width + known_lcp]
        suffix_b = self._bytes_from[b * self._width + known_lcp]
        pair_index = np.arange(len(a))
        mismatches = suffix_a != suffix_b
        mismatches[pair_index, self._width - known_lcp] = True
        first_mismatch = mismatches.argmax(axis=1)
        lcps = known_lcp + first_mismatch
        return lcps, (lcps == self._width) | (
            suffix_a[pair_index, first_mismatch] < suffix_b[pair_index, first_mismatch]
        )

    def _play(
        self, a: _TournamentEntries, b: _TournamentEntries
    ) -> tuple[_TournamentEntries, _TournamentEntries]:
        a_wins = a.lcp > b.lcp
        loser_lcp = np.minimum(a.lcp, b.lcp)
        tied = np.flatnonzero((a.lcp == b.lcp) & (loser_lcp >= 0))
        loser_lcp[tied], a_wins[tied] = self.compare(
            a.string[tied], b.string[tied], loser_lcp[tied]
        )
        winners = np.where(a_wins, a.string, b.string)
        return _TournamentEntries(
            winners, np.maximum(a.lcp, b.lcp)
        ), _TournamentEntries(a.string + b.string - winners, loser_lcp)
