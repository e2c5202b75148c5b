"""Partition the distinct texts of a corpus into task-sized shards that can exchange messages."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.corpus.documents import text_digest, doc_order_key, sanitised_text
from pitchlake.llm.corpus.texts import apply_text_kernel
from pitchlake.runtime import materialize

SHARD_BYTES = 4 * 2**20

# Memory overhead of each text in a task, in addition to its own bytes.
_OVERHEAD_BYTES_PER_TEXT = 64


@dataclass(frozen=True)
class Shard:
    """The texts of one shard, sorted by digest so that indices are consistent across the tasks that read it."""

    number: int
    digests: pa.Array
    first_ids: np.ndarray
    copies: np.ndarray
    texts: pa.Array

    @classmethod
    def read(cls, rows: pa.Table) -> Self:
        """Build a shard from its materialised rows, decompressing the texts."""
        rows = rows.sort_by("digest")
        codec = pa.Codec("zstd")
        compressed = zip(
            rows["packed"].to_pylist(), rows["n_bytes"].to_pylist(), strict=True
        )
        texts = pa.array(
            [codec.decompress(text, size, asbytes=True) for text, size in compressed],
            pa.binary(),
        )
        metadata = (
            rows["digest"].combine_chunks(),
            rows["first_id"].to_numpy(),
            rows["copies"].to_numpy(),
        )
        return cls(rows["shard"][0].as_py(), *metadata, texts.view(pa.string()))


@dataclass(frozen=True)
class ShardedTexts:
    """One materialised row per distinct text, with its ``digest``, ``copies``, minimum id ``first_id`` and ``shard``.

    Duplicates are combined before the shuffle and texts are hash-partitioned by digest, so no duplicate group,
    source or id can skew a shard.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Self:
        """Deduplicate the texts and partition them into shards of about ``shard_bytes``. Texts are never split."""
        texts = docs.select(
            text_digest(sanitised_text()).alias("digest"),
            doc_order_key().alias("doc_id"),
            F.octet_length(sanitised_text()).alias("n_bytes"),
            apply_text_kernel(_compress, "binary").alias("packed"),
        )
        agg_exprs = (
            "min(doc_id) AS first_id",
            "count(*) AS copies",
            "first(packed) AS packed",
        )
        distinct = materialize(
            texts.groupBy("digest", "n_bytes").agg(*map(F.expr, agg_exprs))
        )
        num_shards = (
            distinct.agg(F.sum(F.col("n_bytes") + _OVERHEAD_BYTES_PER_TEXT)).first()[0]
            or 0
        ) // shard_bytes + 1
        return cls(
            distinct.withColumn("shard", F.pmod(F.xxhash64("digest"), num_shards)),
            num_shards,
        )

    def map(self, kernel: Callable[[Shard], pa.Table], schema: str) -> DataFrame:
        """Apply ``kernel`` to each shard and return the resulting rows."""
        return self.rows.groupBy("shard").applyInArrow(
            lambda rows: kernel(Shard.read(rows)), schema
        )

    def deliver(
        self,
        messages: DataFrame,
        kernel: Callable[[Shard, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the shards with ``messages`` on ``shard`` and apply ``kernel`` to each shard and its messages."""
        cogrouped = self.rows.groupBy("shard").cogroup(messages.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda rows, shard_messages: kernel(Shard.read(rows), shard_messages),
            schema,
        )


def _compress(texts: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    return pa.array(
        [
            codec.compress(text, asbytes=True)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.binary(),
    )
