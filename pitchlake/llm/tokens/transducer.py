"""BPE merges as a deterministic finite-state transducer that reads bytes and emits token counts."""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

START = 0

_NO_MERGE = 2**31
_TABLE_BITS = 21


class MergeTransducer:
    """Counts the BPE tokens in words without materializing the tokens.

    A state represents the pending bytes since the last token boundary that further input cannot change.
    A transition consumes one byte and emits the number of tokens it finalizes. At the end of a word, the
    remaining tokens are emitted and the transducer resets to the start state.

    Merges have bounded lookahead, so the state space is finite, but real text reaches only a small part of
    it. Transitions are therefore compiled lazily on first use and cached.
    """

    def __init__(self, ranks: Mapping[tuple[bytes, bytes], int]):
        self._ranks = ranks
        self._unfinished: set[bytes] = set()
        self._transitions: dict[int, int] = {}

    def prepare(self, max_transitions: int) -> None:
        """Initialize the caches, or reset them if they exceed ``max_transitions``. Call before each batch."""
        if self._unfinished and len(self._transitions) <= max_transitions:
            return
        self._unfinished = {b""} | {
            (a + b)[:n] for a, b in self._ranks for n in range(len(a + b))
        }
        self._transitions, self._borders = {}, {b"": 1}
        self._pending, self._state_of = [b""], {b"": START}
        self._table = np.full((2**_TABLE_BITS, 2), -1, np.int64)

    def run(
        self,
        states: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process many slices of ``symbols`` in lockstep and return the final state and token count of each.

        A symbol is a byte value, plus 256 if it is the last byte of a word.
        """
        order = np.argsort(starts - ends)
        states = states[order]
        positions = starts[order]
        ends = ends[order]
        counts = np.zeros(len(order), np.int64)
        negated_lengths, step = positions - ends, 0
        while (num_active := np.searchsorted(negated_lengths, -step)) > 32:
            transitions = self._look_up(
                states[:num_active] << 9 | symbols.take(positions[:num_active])
            )
            states[:num_active] = transitions >> 32
            counts[:num_active] += transitions & 0xFFFFFFFF
            positions[:num_active] += 1
            step += 1
        for lane in range(num_active):
            states[lane], tail_count = self._run_one(
                int(states[lane]), symbols[positions[lane] : ends[lane]].tolist()
            )
            counts[lane] += tail_count
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]

    def _run_one(self, state: int, symbols: list[int]) -> tuple[int, int]:
        count = 0
        for symbol in symbols:
            state, emitted = divmod(self._transition(state << 9 | symbol), 2**32)
            count += emitted
        return state, count

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return ``_transition`` for each key, using a direct-mapped cache of (key, transition) entries."""
        slots = (
            (keys.view(np.uint64) * 0x9E3779B97F4A7C15) >> (64 - _TABLE_BITS)
        ).view(np.int64)
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        if len(misses):
            entries[misses, 0], entries[misses, 1] = keys[misses], list(
                map(self._transition, keys[misses].tolist())
            )
            self._table[slots[misses]] = entries[misses]
        return entries[:, 1]

    def _transition(self, key: int) -> int:
        """Return ``next_state << 32 | token_count`` for the key ``state << 9 | symbol``."""
        if key not in self._transitions:
            buffer = self._pending[key >> 9] + bytes([key & 255])
            final_boundaries = (
                self._token_borders(buffer)
                if key & 256
                else self._final_borders(buffer)
            )
            pending = buffer[final_boundaries.bit_length() - 1 :]
            if pending not in self._state_of:
                self._state_of[pending] = len(self._pending)
                self._pending.append(pending)
            self._transitions[key] = (
                self._state_of[pending] << 32 | final_boundaries.bit_count() - 1
            )
        return self._transitions[key]

    def _final_borders(self, prefix: bytes) -> int:
        """Return a bitmask of the token boundaries shared by every word that starts with ``prefix``.

        A token that extends past ``prefix`` can only start where the remaining bytes are a proper prefix of
        some token, and the bytes before a token boundary are merged independently of those after it.
        """
        common_boundaries = -1
        for position in range(len(prefix) + 1):
            if common_boundaries != 1 and prefix[position:] in self._unfinished:
                common_boundaries &= self._token_borders(prefix[:position])
        return common_boundaries

    def _token_borders(self, word: bytes) -> int:
        """Return a bitmask of the byte offsets where the tokens of ``word`` start or end."""
        if word not in self._borders:
            tokens = [word[position : position + 1] for position in range(len(word))]
            ranks = [self._ranks.get(pair, _NO_MERGE) for pair in pairwise(tokens)]
            while (min_rank := min(ranks, default=_NO_MERGE)) != _NO_MERGE:
                position = ranks.index(min_rank)
                tokens[position] += tokens.pop(position + 1)
                del ranks[position]
                for pair_index in range(
                    max(position - 1, 0), min(position + 1, len(ranks))
                ):
                    ranks[pair_index] = self._ranks.get(
                        (tokens[pair_index], tokens[pair_index + 1]), _NO_MERGE
                    )
            boundaries = 1
            for token in reversed(tokens):
                boundaries = boundaries << len(token) | 1
            self._borders[word] = boundaries
        return self._borders[word]
