"""Vectorised word splitting and hashing for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from pitchlake.llm.corpus.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from pitchlake.llm.corpus.texts import pack_binary, get_text_bytes

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words delimited by ASCII whitespace, indexed consecutively across a batch of texts."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts into words.

        ``starts``, ``ends`` and ``text_offsets`` are byte offsets into ``data``; ``offsets`` holds the word
        offset of each text.
        """
        data, text_offsets = get_text_bytes(texts)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        is_mid_word = np.zeros(len(data) + 1, bool)
        is_mid_word[1:-1] = in_word[:-1] & in_word[1:]
        is_mid_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~is_mid_word[:-1])
        ends = np.flatnonzero(in_word & ~is_mid_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        u64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = splitmix64(
            u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            u64_view[self.starts[word_ids] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - chunk_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_ids,
            splitmix64(splitmix64(chunks) + chunk_offsets.view(np.uint64)),
        )
        return splitmix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every window of ``width`` words within a text."""
        start_indices = self.window_starts(width)
        return start_indices, splitmix64(
            rolling_hashes(self.hashes(), width)[start_indices]
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the indices of words followed by at least ``width - 1`` more words in the same text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )

    def spelled(self, word_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words in each segment of ``word_ids``, delimited by ``offsets``, with single spaces."""
        lengths = (self.ends - self.starts)[word_ids]
        has_space = np.ones(len(word_ids) + 1, bool)
        has_space[offsets] = False
        has_space = has_space[:-1]
        byte_offsets = lengths_to_offsets(lengths + has_space)
        joined_bytes = self.data[
            concat_ranges(self.starts[word_ids] - has_space, lengths + has_space)
        ]
        joined_bytes[byte_offsets[:-1][has_space]] = ord(" ")
        return pack_binary(joined_bytes, byte_offsets[offsets]).view(pa.string())
