"""Exact token counting with a byte-level BPE tokenizer compiled to finite-state transducers."""

import json
import re
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.corpus.arrays import (
    lengths_to_offsets,
    segment_ids,
    prefix_scan,
    concat_ranges,
    segment_sums,
)
from pitchlake.llm.corpus.documents import sanitised_text
from pitchlake.llm.corpus.texts import apply_text_kernel, get_text_bytes
from pitchlake.llm.tokens.splitter import PreTokenizer, compile_pre_tokenizer
from pitchlake.llm.tokens.transducer import START, MergeTransducer

# A state map describes a chunk's effect on the transducer for any entry state. Word boundaries reset the transducer,
# so only the head (up to the first boundary) depends on the entry state; the rest emits ``count`` tokens and ends in
# state ``exit``. A chunk inside one long word consists only of its head, so its exit state is unknown (``_OPEN``).
_STATE_MAP_DTYPE = np.dtype(
    [("head_start", "i8"), ("head_end", "i8"), ("exit", "i8"), ("count", "i8")]
)
_OPEN = -1


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, limit: int = 1024, chunk_bytes: int = 128
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns computed from ``text``, without a shuffle.

    Counts match the ``tokenizers`` library for ``tokenizer_path``, with no BOS or EOS tokens added; a special token
    appearing in the text counts as one token. Null text is treated as empty, rows are counted independently, and
    existing columns with these names are overwritten. ``chunk_bytes`` does not affect the counts.
    """
    counter = TokenCounter.compile(tokenizer_path, chunk_bytes)
    size_cols = {
        "n_bytes": F.octet_length(sanitised_text()).cast("long"),
        "n_tokens": apply_text_kernel(counter.count, "long"),
    }
    return docs_df.withColumns(size_cols).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens with two chained transducers: one marks word boundaries, the other emits per-word token counts."""

    splitter: PreTokenizer
    merges: MergeTransducer
    special_strings: tuple[str, ...]
    chunk_bytes: int
    max_transitions: int = 400_000

    @classmethod
    def compile(cls, tokenizer_path: str, chunk_bytes: int) -> Self:
        """Build a counter from a ``tokenizer.json``. Raises ``ValueError`` unless it is a plain byte-level BPE."""
        config = json.loads(Path(tokenizer_path).read_bytes())
        _require_byte_level(config)
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        alphabet = _byte_alphabet()
        ranks = {
            (
                left.translate(alphabet).encode("latin-1"),
                right.translate(alphabet).encode("latin-1"),
            ): rank
            for rank, (left, right) in enumerate(merge_pairs)
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        return cls(
            compile_pre_tokenizer(),
            MergeTransducer(ranks),
            tuple(special_tokens),
            chunk_bytes,
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        if not self.special_strings:
            return pa.array(self._count_ordinary(texts))
        segments = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, self.special_strings))
        )
        return pa.array(
            segment_sums(
                self._count_ordinary(segments.flatten()) + 1,
                segments.offsets.to_numpy(),
            )
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        """Count tokens by chunking the texts, computing each chunk's state map independently and composing the maps."""
        self.merges.prepare(self.max_transitions)
        data, offsets = get_text_bytes(texts)
        is_word_end = np.roll(self.splitter.word_starts(data, offsets), -1)
        symbols = data | is_word_end.astype(np.uint16) << 8

        chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // self.chunk_bytes))
        text_idx = segment_ids(chunk_offsets)
        starts = offsets[text_idx] + self.chunk_bytes * concat_ranges(
            0, np.diff(chunk_offsets)
        )
        maps = self._state_maps(
            symbols,
            starts,
            np.minimum(starts + self.chunk_bytes, offsets[text_idx + 1]),
        )
        initial_map = np.array([(0, 0, START, 0)], _STATE_MAP_DTYPE)
        prefix_maps = prefix_scan(
            np.append(initial_map, maps),
            lambda left, right: self._compose(symbols, left, right),
        )
        return np.diff(prefix_maps["count"][chunk_offsets])

    def _state_maps(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        word_ends = np.flatnonzero(symbols >= 256) + 1
        first_reset = word_ends[np.searchsorted(word_ends, starts, side="right")]
        maps = np.empty(len(starts), _STATE_MAP_DTYPE)
        maps["head_start"], maps["head_end"] = starts, np.minimum(first_reset, ends)
        maps["exit"], maps["count"] = self.merges.run(
            np.full(len(starts), START), symbols, maps["head_end"], ends
        )
        maps["exit"][first_reset > ends] = _OPEN
        return maps

    def _compose(
        self, symbols: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compose the state maps of adjacent byte ranges."""
        composed = right.copy()
        composed["head_start"] = left["head_start"]
        has_exit = left["exit"] != _OPEN
        left, right = left[has_exit], right[has_exit]
        head_states, head_counts = self.merges.run(
            left["exit"], symbols, right["head_start"], right["head_end"]
        )
        composed["head_end"][has_exit] = left["head_end"]
        composed["exit"][has_exit] = np.where(
            right["exit"] == _OPEN, head_states, right["exit"]
        )
        composed["count"][has_exit] += left["count"] + head_counts
        return composed


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if not is_byte_level or any(unsupported_options):
        raise ValueError(
            "Only a byte-level BPE tokenizer without a normaliser or further options can be compiled"
        )


def _byte_alphabet() -> dict[int, int]:
    """Map the code points from U+0100 that tokenizer files use for space and non-printable bytes back to bytes."""
    escaped_bytes = (
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    )
    return dict(enumerate(escaped_bytes, start=256))
