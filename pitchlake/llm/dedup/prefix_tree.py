"""Similarity self-join of sorted sets using a prefix tree."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

from pitchlake.llm.corpus.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)

# Number of edge elements to scan before rechecking the pruning bounds. Each later chunk is four times as large.
_INITIAL_CHUNK_SIZE = 64


@dataclass
class _Node:
    """A trie node whose path is a prefix of the sorted sets ``first:stop``. The first ``ending`` of them end here."""

    first: int
    stop: int
    label: np.ndarray
    ending: int
    longest_rest: int
    smallest_size: int
    children: list["_Node"] = field(default_factory=list)


class _Probes(NamedTuple):
    """Sets traversing the trie, each with its overlap with the current path and a cursor to its next element."""

    sets: np.ndarray
    overlap: np.ndarray
    cursor: np.ndarray

    def only(self, mask: np.ndarray) -> "_Probes":
        return _Probes(self.sets[mask], self.overlap[mask], self.cursor[mask])


def find_spanning_edges(
    sets: list[np.ndarray],
    sizes: np.ndarray,
    components: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return enough pairs of sets with Jaccard similarity of at least ``threshold`` to connect all similar sets.

    Each set is an ascending array of non-negative integers. It may omit elements that occur in no other set, but
    ``sizes`` still counts them. Sets with the same value in ``components`` are already known to be connected.
    """
    order = np.array(
        sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    )
    tree = _PrefixTree([sets[i] for i in order], sizes[order], threshold)
    return order[np.array(list(tree.links(components[order])), np.int64).reshape(-1, 2)]


class _PrefixTree:
    """A path-compressed trie of sorted sets, probed with all of those sets in a single batched traversal.

    A probe's overlap with a path is computed once for all sets below it. A probe is pruned from a subtree as soon
    as that overlap plus the shorter of the two suffixes cannot reach the threshold with the subtree's smallest set.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, threshold: Fraction):
        self._sizes, self._threshold = sizes, threshold
        self._lengths = np.array([len(elements) for elements in sets])
        self._offsets = lengths_to_offsets(self._lengths)
        alphabet, self._elements = np.unique(np.concatenate(sets), return_inverse=True)
        self._on_edge = np.zeros(len(alphabet), bool)
        self._searchable = segment_ids(self._offsets) * len(alphabet) + self._elements
        self._root = self._build(
            [self._elements[start:end] for start, end in pairwise(self._offsets)]
        )

    def links(self, components: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield similar pairs that connect different ``components``, merging those components in place."""
        set_ids = np.arange(len(self._sizes))
        stack = [
            (self._root, _Probes(set_ids, np.zeros_like(set_ids), self._offsets[:-1]))
        ]
        while stack:
            node, probes = stack.pop()
            subtree_components = components[node.first : node.stop]
            can_merge = (components[probes.sets] != subtree_components[0]) | (
                subtree_components != subtree_components[0]
            ).any()
            probes = self._follow_edge(
                node, probes.only(can_merge & (probes.sets > node.first))
            )
            if not len(probes.sets):
                continue
            for set_id in range(node.first, node.first + node.ending):
                for other_id in probes.sets[
                    self._suffices(probes.overlap, probes.sets, self._sizes[set_id])
                ]:
                    if components[other_id] != components[set_id]:
                        components[components == components[other_id]] = components[
                            set_id
                        ]
                        yield set_id, other_id
            stack += [(child, probes) for child in reversed(node.children)]

    def _build(self, sets: list[np.ndarray]) -> _Node:
        roots: list[_Node] = []
        stack = [(roots, 0, len(sets), 0)]
        while stack:
            siblings, first, stop, depth = stack.pop()
            min_length = min(len(sets[first]), len(sets[stop - 1]))
            end = depth + int(
                np.append(
                    sets[first][depth:min_length] != sets[stop - 1][depth:min_length],
                    True,
                ).argmax()
            )
            lengths = self._lengths[first:stop]
            num_terminal, min_size = (
                np.count_nonzero(lengths == end),
                self._sizes[first:stop].min(),
            )
            siblings.append(
                node := _Node(
                    first,
                    stop,
                    sets[first][depth:end],
                    num_terminal,
                    lengths.max() - depth,
                    min_size,
                )
            )
            branches = [
                list(branch)
                for _, branch in groupby(
                    range(first + num_terminal, stop), lambda i: sets[i][end]
                )
            ]
            stack += [
                (node.children, branch[0], branch[-1] + 1, end)
                for branch in reversed(branches)
            ]
        return roots[0]

    def _follow_edge(self, node: _Node, probes: _Probes) -> _Probes:
        consumed, chunk_size = 0, _INITIAL_CHUNK_SIZE
        while len(probes.sets):
            remaining = np.minimum(
                self._offsets[probes.sets + 1] - probes.cursor,
                node.longest_rest - consumed,
            )
            probes = probes.only(
                self._suffices(
                    probes.overlap + remaining, probes.sets, node.smallest_size
                )
            )
            elements = node.label[consumed : consumed + chunk_size]
            if not len(elements):
                break
            cursor = np.searchsorted(
                self._searchable,
                probes.sets * len(self._on_edge) + elements[-1],
                side="right",
            )
            self._on_edge[elements] = True
            is_shared = self._on_edge[
                self._elements[concat_ranges(probes.cursor, cursor - probes.cursor)]
            ]
            self._on_edge[elements] = False
            chunk_overlap = segment_sums(
                is_shared, lengths_to_offsets(cursor - probes.cursor)
            )
            probes = _Probes(probes.sets, probes.overlap + chunk_overlap, cursor)
            consumed = consumed + len(elements)
            chunk_size = 4 * chunk_size
        return probes

    def _suffices(
        self, overlap: np.ndarray, set_ids: np.ndarray, other_size: int
    ) -> np.ndarray:
        union_size = self._sizes[set_ids] + other_size - overlap
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )
