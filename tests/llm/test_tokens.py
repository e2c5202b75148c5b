"""Test pre-tokenization, token counting, encoding and decoding against reference tokenizer libraries."""

import random
import string
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from pitchlake.llm.corpus.arrays import group_offsets, prefix_scan
from pitchlake.llm.corpus.texts import pack_binary, get_text_bytes
from pitchlake.llm.queries import get_tokenizer_path
from pitchlake.llm.tokens.byte_pairs import Vocabulary, decode, encode
from pitchlake.llm.tokens.counting import TokenCounter, count_tokens
from pitchlake.llm.tokens.splitter import SPLIT_PATTERN, compile_pre_tokenizer
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    generate_corpus_with_duplicates,
    collect_sorted_rows,
    add_conflicting_columns,
)

SPLITTER = compile_pre_tokenizer()


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def rows() -> list:
    rng = random.Random(3)
    alphabets = [
        string.printable,
        string.ascii_lowercase,
        "ab",
        "-= ",
        "'slrve \n",
        "абвгд ",
        "0189",
    ]
    random_texts = ["".join(rng.choices(alphabet, k=3000)) for alphabet in alphabets]
    return [
        *generate_corpus_with_duplicates(3, size=30),
        *enumerate(random_texts),
        (7, "x" * 100_001),
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text("'stmdrvel aZé1½.!\n\t 😀", max_size=12), min_size=1, max_size=4)
)
def test_pre_tokenizer_matches_split_regex(texts):
    data, offsets = get_text_bytes(pa.array(texts))
    words = pack_binary(data, group_offsets(SPLITTER.word_starts(data, offsets)))
    assert words.to_pylist() == [
        word.encode() for text in texts for word in regex.findall(SPLIT_PATTERN, text)
    ]


@given(st.text("abc", max_size=40))
def test_prefix_scan_preserves_operand_order(letters):
    prefixes = prefix_scan(np.array(list(letters), object), np.add)
    assert prefixes.tolist() == [letters[: end + 1] for end in range(len(letters))]


def test_token_counts_match_reference_tokenizer(spark, rows):
    path = get_tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text in rows
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), ["n_tokens", "n_bytes"]
    )
    assert collect_sorted_rows(
        count_tokens(docs_df, path, limit=100),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    ) == sort_rows(
        (doc_id, len((text or "").encode()), n, n > 100)
        for (doc_id, text), n in zip(rows, counts, strict=True)
    )


@pytest.mark.parametrize("chunk_bytes", [1, 3, 16])
def test_token_counts_are_independent_of_chunk_boundaries(rows, chunk_bytes):
    path = get_tokenizer_path("byte_bpe_50k.json")
    texts = [text or "" for _, text in rows]
    expected = list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )
    assert (
        TokenCounter.compile(path, chunk_bytes).count(pa.array(texts)).to_pylist()
        == expected
    )


def test_token_counter_unpickles_on_executors_without_pitchlake(tmp_path):
    pickled_counter = cloudpickle.dumps(
        TokenCounter.compile(get_tokenizer_path("byte_bpe_50k.json"), 128)
    )
    unpickle_script = "import pickle, sys; sys.modules['pitchlake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_counter,
        cwd=tmp_path,
        check=True,
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.compile(get_tokenizer_path("word_bpe_49k.json"), 128)
    with pytest.raises(ValueError, match="lower rank"):
        Vocabulary.of({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})


@pytest.mark.parametrize("block_bytes", [2000, 2**20])
def test_encode_matches_tiktoken_and_round_trips(spark, vocabulary, rows, block_bytes):
    ranks = {token: rank for rank, token in vocabulary.pieces.items()}
    tokenizer = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = encode(
        add_conflicting_columns(create_documents_df(spark, rows), ["ids", "words"]),
        vocabulary,
        block_bytes,
    )
    assert collect_sorted_rows(
        encoded_df.withColumn("decoded", decode("ids", vocabulary)),
        "doc_id",
        "ids",
        "decoded",
    ) == sort_rows(
        (doc_id, tokenizer.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_decode_preserves_invalid_utf8_and_returns_null_for_unknown_ids(spark):
    vocabulary = Vocabulary.of(
        {bytes([byte]): byte for byte in range(256)} | {b"ab": 300}
    )
    id_rows = [
        (1, [0xC3, 300]),
        (2, [97, 299]),
        (3, [-1]),
        (4, [301]),
        (5, [None]),
        (6, None),
        (7, []),
    ]
    decoded_df = spark.createDataFrame(id_rows, "n int, ids array<int>").withColumn(
        "text", decode("ids", vocabulary)
    )
    assert [text for _, text in collect_sorted_rows(decoded_df, "n", "text")] == [
        b"\xc3ab",
        None,
        None,
        None,
        None,
        None,
        b"",
    ]


def test_handles_empty_input_and_null_text(spark, vocabulary):
    path = get_tokenizer_path("byte_bpe_50k.json")
    assert count_tokens(create_documents_df(spark, []), path).collect() == []
    assert encode(create_documents_df(spark, []), vocabulary).collect() == []
    assert collect_sorted_rows(
        count_tokens(create_documents_df(spark, [(1, None)]), path), "n_tokens"
    ) == [(0,)]
    assert collect_sorted_rows(
        encode(create_documents_df(spark, [(1, None)]), vocabulary), "ids"
    ) == [([],)]
