"""Apply a Python function to many small groups without a JVM round trip per group."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group, like ``groupBy(keys).applyInArrow`` but with thousands of groups per Arrow batch.

    Keys must be scalar values, and null keys compare equal. The caller must ensure each group fits in one task.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            group_starts = _find_group_starts(batch, keys)
            if len(group_starts) > 1:
                yield pa.concat_batches(
                    [func(batch[start:stop]) for start, stop in pairwise(group_starts)]
                )
            pending = [batch[group_starts[-1] :]]
        yield from map(func, pending)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def _find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    encoded_keys = [
        pc.dictionary_encode(batch[key], null_encoding="encode").indices.to_numpy()
        for key in keys
    ]
    return np.flatnonzero(np.diff(encoded_keys, prepend=-1).any(axis=0)).tolist()
