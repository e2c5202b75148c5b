"""Helpers for passing texts to NumPy kernels in size-bounded batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake.llm.corpus.arrays import group_start_mask, group_offsets, segment_ids
from pitchlake.llm.corpus.documents import sanitised_text

# Kernels use a few dozen bytes of memory per byte of text, and run fastest when that fits in the CPU cache.
BATCH_BYTES = 2**20

SPANS_TYPE = "array<struct<start: int, end: int>>"


def get_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte offset of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values``, delimited by ``offsets``, into one binary value."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into values and offsets; the inverse of ``pack_binary``."""
    data, offsets = get_text_bytes(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Convert sorted batch-level spans to one ``SPANS_TYPE`` list per text, relative to the start of that text."""
    span_offsets = np.searchsorted(starts, offsets)
    relative = [
        (positions - offsets[segment_ids(span_offsets)]).astype(np.int32)
        for positions in (starts, ends)
    ]
    return pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(relative, ["start", "end"])
    )


def bounded_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each smaller than ``max_bytes`` excluding its last text."""
    _, offsets = get_text_bytes(texts)
    for start, stop in pairwise(
        group_offsets(group_start_mask(offsets[:-1] // max_bytes)).tolist()
    ):
        yield slice(start, stop)


def apply_text_kernel(
    kernel: Callable[..., pa.Array], result_type: str, *extra_cols: Column | str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to size-bounded batches of ``sanitised_text`` and ``extra_cols``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in bounded_slices(batch.field(0)):
                yield kernel(*batch[batch_slice].flatten())

    # Mark the UDF nondeterministic, or Spark evaluates it a second time when filtering on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(
        F.struct(sanitised_text().alias("text"), *extra_cols)
    )
