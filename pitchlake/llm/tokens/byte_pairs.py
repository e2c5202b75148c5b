"""Byte-level BPE encoding and decoding with Spark's higher-order functions."""

import base64
import json
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.binding import let
from pitchlake.llm.corpus.documents import sanitised_text
from pitchlake.llm.tokens.splitter import compile_pre_tokenizer
from pitchlake.llm.tokens.word_blocks import MergeBoundaries, word_blocks

# During merging, each token is represented by the four-byte character ``_FIRST_SYMBOL_CODE_POINT + id``. A word is
# then a flat byte array, so Spark's ``replace`` can merge all occurrences of a pair from left to right.
_FIRST_SYMBOL_CODE_POINT = 0x10000
_SYMBOL_BYTES = 4


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: each token's bytes and each multi-byte token's merge pair, keyed by id (the token's rank)."""

    pieces: Mapping[int, bytes]
    merges: Mapping[int, tuple[int, int]]

    @classmethod
    def read(cls, ranks_path: str) -> Self:
        """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Self:
        """Build a vocabulary from a mapping of token bytes to rank.

        Raises ``ValueError`` if any of the 256 bytes is missing or a token could not have come from BPE training.
        """
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = {
            rank: _find_merge_pair(token, ranks)
            for token, rank in ranks.items()
            if len(token) > 1
        }
        return cls({rank: token for token, rank in ranks.items()}, merges)


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, block_bytes: int = 32 * 2**20
) -> DataFrame:
    """Encode each ``text``, returning ``doc_id`` and token ``ids`` that match tiktoken without special tokens.

    Each task dictionary-encodes about ``block_bytes`` of text into one row, holding the distinct words and each
    document's word indices. Spark encodes each distinct word once per block and looks up the results by index,
    which avoids a shuffle and keeps frequent words from becoming hot keys.

    Each input row produces one output row, including duplicates and rows with a null id. Null or empty text yields
    no ids. Other columns are dropped.
    """
    id_type = docs_df.schema["doc_id"].dataType.simpleString()
    merge_pairs = (
        (vocabulary.pieces[left], vocabulary.pieces[right])
        for left, right in vocabulary.merges.values()
    )
    build_blocks = partial(
        word_blocks,
        compile_pre_tokenizer(),
        MergeBoundaries.of(merge_pairs),
        block_bytes,
    )
    blocks_df = docs_df.select("doc_id", sanitised_text().alias("text")).mapInArrow(
        build_blocks,
        f"words array<binary>, documents array<struct<doc_id {id_type}, word_numbers array<int>>>",
    )

    def encode_documents(encoded_words: Column) -> Column:
        def encode_document(document: Column) -> Column:
            ids = F.flatten(
                F.transform(
                    document["word_numbers"], lambda word_idx: encoded_words[word_idx]
                )
            )
            return F.struct(document["doc_id"].alias("doc_id"), ids.alias("ids"))

        return F.transform("documents", encode_document)

    return blocks_df.select(
        F.inline(
            let(
                F.transform("words", lambda word: encode_word(word, vocabulary)),
                encode_documents,
            )
        )
    )


def encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode a non-empty binary word as an array of token ids.

    Implemented as a fold: each step ranks all adjacent pairs and applies the lowest-ranked merge, until none apply.
    """
    lookup_rank = _build_rank_lookup(vocabulary)
    ids = range(max(vocabulary.pieces) + 1)
    symbol_by_id = _large_literal(
        [_ids_to_symbols(token_id) for token_id in ids], "array<string>"
    )
    pair_by_id = _large_literal(
        [_ids_to_symbols(*vocabulary.merges.get(token_id, ())) for token_id in ids],
        "array<string>",
    )

    def get_adjacent_pairs(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(data), F.lit(_SYMBOL_BYTES))
        return F.transform(
            starts, lambda start: F.substring(data, start, 2 * _SYMBOL_BYTES)
        )

    def find_best_merge(symbols: Column) -> Column:
        ranks = F.transform(
            let(symbols.cast("binary"), get_adjacent_pairs), lookup_rank
        )
        return F.struct(symbols.alias("symbols"), F.array_min(ranks).alias("best"))

    def apply_merge(state: Column, _: Column) -> Column:
        merged = F.replace(
            state["symbols"], pair_by_id[state["best"]], symbol_by_id[state["best"]]
        )
        return F.when(state["best"].isNull(), state).otherwise(
            let(merged, find_best_merge)
        )

    byte_ids = {
        piece.decode("latin-1"): token_id
        for token_id, piece in vocabulary.pieces.items()
        if len(piece) == 1
    }
    byte_symbols = F.translate(
        F.decode(word, "ISO-8859-1"),
        "".join(byte_ids),
        _ids_to_symbols(*byte_ids.values()),
    )
    # Seed with a single-byte token: it has no merge pair, so the first step only ranks the pairs.
    initial_state = F.struct(
        byte_symbols.alias("symbols"), F.lit(byte_ids[" "]).alias("best")
    )
    # The step count is bounded because every merge shortens the word and no merge applies twice.
    steps = F.array_repeat(
        F.lit(0), F.least(F.length(word), F.lit(len(vocabulary.merges) + 1))
    )
    tokens = F.split(F.aggregate(steps, initial_state, apply_merge)["symbols"], "")
    return F.transform(
        tokens, lambda symbol: F.ascii(symbol) - _FIRST_SYMBOL_CODE_POINT
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
    token_bytes = vocabulary.pieces
    base64_pieces = [
        base64.b64encode(token_bytes[i]).decode() if i in token_bytes else None
        for i in range(max(token_bytes) + 1)
    ]
    # ``array_join`` only accepts string arrays, but casting between binary and string preserves the bytes.
    piece_by_id = _large_literal(base64_pieces, "array<binary>").cast("array<string>")

    def concat_pieces(pieces: Column) -> Column:
        return F.when(
            ~F.exists(pieces, F.isnull), F.array_join(pieces, "").cast("binary")
        )

    return let(
        F.transform(ids, lambda token_id: F.get(piece_by_id, token_id)), concat_pieces
    )


def _build_rank_lookup(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """Build a function that maps a binary symbol pair to its merge rank, or null if there is no such merge.

    Spark map lookups are linear scans, so the literal is a hash table: an array of small maps, one per bucket.
    """
    mask = 2 ** len(vocabulary.merges).bit_length() - 1
    buckets = [{} for _ in range(mask + 1)]
    for rank, pair in vocabulary.merges.items():
        buckets[zlib.crc32(_ids_to_symbols(*pair).encode()) & mask][
            _ids_to_symbols(*pair)
        ] = rank
    rank_table = _large_literal(buckets, "array<map<string, int>>").cast(
        "array<map<binary, int>>"
    )
    return lambda pair: F.get(rank_table, F.crc32(pair).bitwiseAND(mask).cast("int"))[
        pair
    ]


def _ids_to_symbols(*ids: int) -> str:
    return "".join(chr(_FIRST_SYMBOL_CODE_POINT + token_id) for token_id in ids)


def _large_literal(value: list, ddl: str) -> Column:
    """Build a large literal by sending it to the JVM as one JSON string, which the optimiser constant-folds."""
    return F.from_json(
        F.lit(json.dumps(value, ensure_ascii=False, separators=(",", ":"))), ddl
    )


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Return the ids of the two tokens that merge into ``token``, found by applying lower-ranked merges."""
    token_rank = ranks[token]
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(left + right, token_rank), pos)
            for pos, (left, right) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(
                f"The token {token!r} is not merged from two tokens of lower rank"
            )
        parts[pos] += parts.pop(pos + 1)
    return ranks[parts[0]], ranks[parts[1]]
