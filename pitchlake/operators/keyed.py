"""Skew-tolerant operators on keyed rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.text import quoted

# Blocked Bloom filter with 64-bit words, sized for a false positive rate of about 1 in 60.
_KEYS_PER_WORD, _BITS_PER_KEY = 6, 4

# Memory used by one Bloom filter word in a broadcast hash table.
_BLOOM_BYTES_PER_WORD = 48


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null keys compare equal.

    Spark applies the limit on both sides of the shuffle, so each input task sends one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def content_tiebreaker(rows: DataFrame) -> Column:
    """Return a row hash to use as the final tiebreaker, so that results do not depend on input order."""
    # xxhash64 skips nulls, so include a null flag for each column.
    hash_args = ", ".join(
        f"{name}, isnull({name})" for name in map(quoted, rows.columns)
    )
    return F.expr(f"xxhash64({hash_args})")


def require_unique_keys(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``rows`` has duplicate ``keys``. Null keys compare equal."""
    duplicate_key = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .drop("_rows")
        .first()
    )
    if duplicate_key is not None:
        raise ValueError(f"More than one row has the key {duplicate_key.asDict()}")


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``keys`` using null-safe equality.

    Spark broadcasts the lookup if its measured size is small enough. Otherwise the null-safe condition forces a
    separate shuffle on each side, which adaptive query execution needs to split a skewed key across tasks.
    A plain equi-join to a lookup that was just grouped by the same keys cannot be split.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def estimate_bloom_filter_bytes(key_count: int) -> int:
    """Estimate the bytes ``split_by_bloom_filter`` broadcasts to each executor, which is independent of key length."""
    return (key_count // _KEYS_PER_WORD + 1) * _BLOOM_BYTES_PER_WORD


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those that may match a key in ``lookup`` and those that do not.

    The first DataFrame can include false positives. ``keys`` must have the same types on both sides.
    """
    key_hash = F.xxhash64(*map(quoted, keys))
    word_index = F.pmod(
        F.shiftright(key_hash, 6 * _BITS_PER_KEY), key_count // _KEYS_PER_WORD + 1
    )
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = F.broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df
