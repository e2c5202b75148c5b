"""Find the few multi-member buckets among a very large number of singletons, using only DataFrame operations.

Shuffling, sorting and grouping one row per entry is slow. Instead, bucket and member are packed into one long and
shuffled in arrays, one per range of buckets. Once a range is sorted, the members of each bucket are adjacent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate number of entries per bucket range. Collecting them takes 8 MB.
_ENTRIES_PER_RANGE = 2**18

_RANGES_PER_TASK = 8

# With fewer bucket bits, an entry would almost always collide with others in its range.
_MIN_BUCKET_BITS = 18

# Keep tasks small so they can collect many arrays in memory without falling back to sort-based aggregation.
LIST_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2**17),
}


def shared_buckets(
    entries: DataFrame, entry_count: int, member_bits: int, most: int
) -> DataFrame:
    """Return the sorted ``members`` of each bucket that has more than one.

    ``entries`` has about ``entry_count`` rows of ``bucket``, a 64-bit hash, and ``member``, an integer of
    ``member_bits`` bits. Different buckets may occasionally collide and be merged. A bucket with ``most`` or more
    members is returned as arrays of exactly ``most``, which together cover all its members. Each bucket must fit in
    a single task. Compute the result with the settings from ``get_bucket_shuffle_settings``.
    """
    if member_bits > 64 - _MIN_BUCKET_BITS:
        raise ValueError(
            f"Members of {member_bits} bits leave no room for their buckets; number them more densely"
        )

    def same_bucket_at(offset: int | str) -> str:
        return f"(shiftright(get(stretch, place + {offset}), {member_bits}) <=> bucket)"

    bucket_range = F.expr(
        f"shiftright(shiftrightunsigned(bucket, 33) * {_count_ranges(entry_count)}, 31)"
    )
    packed = entries.select(
        bucket_range.alias("range"),
        F.expr(f"shiftleft(bucket, {member_bits}) | member AS key"),
    )
    ranges = packed.groupBy("range").agg(
        F.sort_array(F.collect_list("key")).alias("keys")
    )

    # Without whole-stage code generation, each exploded row gets a copy of its array, so keep the arrays short.
    chunk_starts = ranges.selectExpr(
        "keys", f"explode(sequence(0, size(keys) - 1, {most})) AS start"
    )
    chunks = chunk_starts.selectExpr(
        "least(start, 1) AS lead",
        f"slice(keys, greatest(start, 1), {2 * most + 1}) stretch",
    )
    exploded = chunks.selectExpr(
        "*", f"posexplode(slice(stretch, lead + 1, {most})) AS (place, key)"
    )
    exploded = exploded.selectExpr(
        "stretch",
        "lead",
        "lead + place AS place",
        f"shiftright(key, {member_bits}) AS bucket",
    )

    is_continuation = (
        f"{same_bucket_at(most - 1)} AND (place = lead OR NOT {same_bucket_at(most)})"
    )
    run_starts = exploded.filter(
        f"{same_bucket_at(1)} AND (NOT {same_bucket_at(-1)} OR {is_continuation})"
    ).withColumn("reach", F.lit(1))
    for step in (2**power for power in reversed(range(most.bit_length()))):
        run_starts = run_starts.withColumn(
            "reach",
            F.expr(f"reach + if({same_bucket_at(f'reach + {step}')}, {step}, 0)"),
        )
    runs = run_starts.selectExpr(
        f"explode(array(slice(stretch, place + 1, least(reach + 1, {most})))) AS keys"
    )
    return runs.selectExpr(
        f"transform(keys, key -> key & {2**member_bits - 1}L) AS members"
    )


def get_bucket_shuffle_settings(
    spark: SparkSession, entry_count: int
) -> dict[str, str]:
    """Return Spark settings that limit each ``shared_buckets`` task to a few million entries at any input size."""
    num_partitions = max(
        _count_ranges(entry_count) // _RANGES_PER_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return LIST_SETTINGS | {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }


def _count_ranges(entry_count: int) -> int:
    return entry_count // _ENTRIES_PER_RANGE + 1
