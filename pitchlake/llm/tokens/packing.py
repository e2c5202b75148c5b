"""Bin packing of tokenized documents into training sequences, splitting only those that exceed the sequence length."""

import os
from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchlake.llm.corpus.arrays import lengths_to_offsets, segment_ids, concat_ranges
from pitchlake.llm.corpus.documents import sanitised_text
from pitchlake.llm.corpus.texts import pack_binary, bounded_slices
from pitchlake.llm.tokens.packing_plan import PackingLayout, plan_packing_layouts
from pitchlake.operators.keyed import attach
from pitchlake.runtime import materialize

# Bytes of text per block. Each block has its own dictionary of distinct words.
_BLOCK_BYTES = 32 * 2**20


def tokenize_into_chunks(
    docs_df: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of ``capacity`` tokens (the last may be shorter).

    The output columns are ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32 values). Every input row produces its own chunks, including
    duplicates and rows with a null id; null or empty text yields only ``eos_id``. Other columns are dropped.

    With ``by_word``, each distinct word is tokenized once per block of text. This is several times faster,
    but only correct for tokenizers that discard whitespace.
    """
    id_type = docs_df.schema["doc_id"].dataType.simpleString()
    chunk_fn = partial(
        _chunk_batches,
        Path(tokenizer_path).read_text("utf-8"),
        eos_id,
        capacity,
        by_word,
    )
    texts_df = docs_df.select("doc_id", sanitised_text().alias("text"))
    return texts_df.mapInArrow(
        chunk_fn, f"doc_id {id_type}, piece int, start long, length long, ids binary"
    )


def pack(chunks_df: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` so that sequences have no gaps and fit within ``capacity``.

    Only the chunk count per ``length`` is collected to the driver, where ``plan_packing_layouts`` turns it into
    slots. Chunks are matched to slots by a counting sort: they are numbered within each partition and length, so
    a skewed length does not end up in a single task. Chunks of equal length are assigned to their slots in
    arbitrary order.

    All input columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are overwritten.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    row = F.struct(chunks_df.drop("sequence_id", "offset")["*"]).alias("row")
    materialized_df = materialize(
        chunks_df.select(
            row, F.col("length").cast("long"), F.spark_partition_id().alias("part")
        )
    )
    counts = dict(
        materialized_df.groupBy(
            F.when(F.col("length").between(1, capacity), F.col("length"))
        )
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )

    partition_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    rank_ranges_df = (
        materialized_df.groupBy("length", "part")
        .count()
        .withColumn("before", partition_offset)
    )
    overlaps_slot = F.expr(
        "first_rank < before + count AND before < first_rank + copies * each"
    )
    slots_df = chunks_df.sparkSession.createDataFrame(
        _build_slot_table(plan_packing_layouts(counts, capacity))
    )
    rank_ranges_df = attach(rank_ranges_df, slots_df, ["length"]).filter(overlaps_slot)

    local_index = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("length")) - 1
    )
    indexed_df = materialized_df.withColumn("place", local_index).join(
        rank_ranges_df, ["length", "part"]
    )
    ranked_df = indexed_df.withColumn("rank", F.expr("before + place - first_rank"))
    return ranked_df.filter("rank >= 0 AND rank < copies * each").selectExpr(
        "row.*",
        "first_sequence + rank div each AS sequence_id",
        "first_offset + rank % each * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    ids_expr = "binary(array_join(CAST(parts.ids AS array<string>), '')) AS ids"
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return sequences_df.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def _build_slot_table(layouts: list[PackingLayout]) -> pa.Table:
    """Build one row per layout and length, assigning ``each`` chunks per sequence starting at ``first_rank``."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in Counter(layout.lengths).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    layout.copies,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += layout.copies * per_sequence
            offset += length * per_sequence
        sequence_id += layout.copies
    columns = np.array(rows, np.int64).reshape(-1, 6).T
    return pa.table(
        list(columns),
        ["length", "first_rank", "copies", "each", "first_sequence", "first_offset"],
    )


def _chunk_batches(
    tokenizer_json: str,
    eos_id: int,
    capacity: int,
    by_word: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Each task gets one core, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for block in (
        batch[row_slice]
        for batch in batches
        for row_slice in bounded_slices(batch["text"], _BLOCK_BYTES)
    ):
        for row_slice, encoded in (_encode_by_word if by_word else _encode_whole)(
            tokenizer, block["text"]
        ):
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
                "<u4"
            )
            offsets = offsets + np.arange(len(offsets))
            n_chunks = -(-np.diff(offsets) // capacity)
            doc_idx = segment_ids(lengths_to_offsets(n_chunks))
            chunk_idx = concat_ranges(0, n_chunks)
            chunk_offsets = np.append(offsets[doc_idx] + chunk_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"][row_slice].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": pack_binary(ids, chunk_offsets),
                }
            )


def _encode_whole(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[slice, pa.ListArray]]:
    for row_slice in bounded_slices(texts):
        yield row_slice, _encode(tokenizer, texts[row_slice])


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[slice, pa.ListArray]]:
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.values.dictionary_encode()
    words = pa.ListArray.from_arrays(words.offsets, dict_encoded.indices)
    unique_words = dict_encoded.dictionary
    encoded_words = pa.concat_arrays(
        [
            _encode(tokenizer, unique_words[i : i + 256])
            for i in range(0, len(unique_words), 256)
        ]
    )
    for row_slice in bounded_slices(texts):
        ids = encoded_words.take(words[row_slice].flatten())
        yield row_slice, pa.ListArray.from_arrays(
            ids.offsets.take(lengths_to_offsets(words[row_slice].value_lengths())),
            ids.values,
        )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
