"""Dictionary-encode blocks of documents so that BPE merges run only once per distinct word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchlake.llm.corpus.arrays import group_offsets, lengths_to_offsets
from pitchlake.llm.corpus.texts import pack_binary, bounded_slices, get_text_bytes
from pitchlake.llm.tokens.splitter import PreTokenizer


@dataclass(frozen=True)
class MergeBoundaries:
    """The byte contexts (up to two bytes on each side) in which a BPE merge can join two tokens.

    No token spans any other position, so words can be split there into shorter segments that deduplicate better.
    """

    contexts_by_mask: dict[int, list[int]]

    @classmethod
    def of(cls, merges: Iterable[tuple[bytes, bytes]]) -> Self:
        """Pack each merge's context into a 4-byte integer, masking out the missing byte of single-byte tokens."""
        contexts: dict[int, set[int]] = {}
        for left, right in merges:
            context_bytes = left[-2:] + right[:2]
            shift = 8 * (2 - len(right[:2]))
            contexts.setdefault((256 ** len(context_bytes) - 1) << shift, set()).add(
                int.from_bytes(context_bytes) << shift
            )
        return cls({mask: sorted(values) for mask, values in contexts.items()})

    def cut(self, words: pa.Array) -> pa.ListArray:
        """Split each word into segments at the positions that no merge can span."""
        data, offsets = get_text_bytes(words)
        byte_windows = np.ndarray(len(data), ">u4", np.pad(data, 2), strides=1).astype(
            np.uint32
        )
        is_start = np.ones(len(data), bool)
        for mask, contexts in self.contexts_by_mask.items():
            is_start &= ~pc.is_in(
                byte_windows & mask, pa.array(contexts, pa.uint32())
            ).to_numpy(zero_copy_only=False)
        is_start[offsets[:-1]] = True
        return _split_at_offsets(is_start, data, offsets)


def word_blocks(
    pre_tokenizer: PreTokenizer,
    merge_boundaries: MergeBoundaries,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of ``doc_id`` and ``text``: its distinct ``words``, and ``documents`` that index them."""
    for block in (
        batch[row_slice]
        for batch in batches
        for row_slice in bounded_slices(batch["text"], block_bytes)
    ):
        row = _encode_block(pre_tokenizer, merge_boundaries, block)
        # Release unused Arrow memory, since the JVM takes much longer to process the row than it took to build.
        pa.default_memory_pool().release_unused()
        yield row


def _encode_block(
    pre_tokenizer: PreTokenizer,
    merge_boundaries: MergeBoundaries,
    block: pa.RecordBatch,
) -> pa.RecordBatch:
    """Dictionary-encode a block in small slices, so only each slice's distinct words are held in memory together."""
    encoded_slices = [
        _dictionary_encode_words(pre_tokenizer, block["text"][row_slice])
        for row_slice in bounded_slices(block["text"])
    ]
    block_words = pa.concat_arrays(
        [words.values.dictionary for words in encoded_slices]
    ).dictionary_encode()
    segment_chunks = [
        merge_boundaries.cut(block_words.dictionary[word_slice])
        for word_slice in bounded_slices(block_words.dictionary)
    ]
    segments = pa.chunked_array(segment_chunks, pa.list_(pa.binary())).combine_chunks()
    encoded_segments = segments.values.dictionary_encode()
    segment_ids_by_word = pa.ListArray.from_arrays(
        segments.offsets, encoded_segments.indices
    ).take(block_words.indices)

    def to_segment_ids(words: pa.ListArray, dictionary_offset: int) -> pa.ListArray:
        segment_ids = segment_ids_by_word[dictionary_offset:].take(words.values.indices)
        return pa.ListArray.from_arrays(
            segment_ids.offsets.take(words.offsets), segment_ids.values
        )

    dictionary_offsets = lengths_to_offsets(
        [len(words.values.dictionary) for words in encoded_slices]
    )
    segment_ids = pa.concat_arrays(
        list(map(to_segment_ids, encoded_slices, dictionary_offsets))
    )
    documents = pa.StructArray.from_arrays(
        [block["doc_id"], segment_ids], ["doc_id", "word_numbers"]
    )
    return pa.record_batch(
        {
            "words": _to_single_list(encoded_segments.dictionary),
            "documents": _to_single_list(documents),
        }
    )


def _dictionary_encode_words(
    pre_tokenizer: PreTokenizer, texts: pa.Array
) -> pa.ListArray:
    data, offsets = get_text_bytes(texts)
    words = _split_at_offsets(pre_tokenizer.word_starts(data, offsets), data, offsets)
    return pa.ListArray.from_arrays(words.offsets, words.values.dictionary_encode())


def _split_at_offsets(
    is_start: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    boundaries = group_offsets(is_start)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets), pack_binary(data, boundaries)
    )


def _to_single_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
