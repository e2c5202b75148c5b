"""SimHash (Charikar, 2002), using only DataFrame operations."""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32

# Masks for the lowest bit of each byte, and of each 32-bit half, of a long.
_EVERY_BYTE = 0x0101010101010101
_BOTH_HALVES = 2**32 + 1

# The largest count that fits in the highest byte of a signed long without overflow.
_VOTES_PER_BATCH = 127


def compute_simhashes(
    df: DataFrame, keys: Sequence[str], features: Column, blocks: int
) -> DataFrame:
    """Return the unique ``keys`` of each row that has ``features``, with its ``simhash`` as ``blocks`` 32-bit integers.

    A bit is set if it is set in more than half of the feature hashes. Bits are counted in generated code, with
    several counters packed into each long: 8-bit counters for small batches of features, then 32-bit counters for
    the whole row. No shuffle is needed if the input is partitioned by a subset of the keys.
    """
    seeds = range(-(-blocks // 2))
    exploded = df.select(*keys, F.posexplode(features).alias("number", "feature"))
    exploded = exploded.selectExpr(
        *keys, f"number div {_VOTES_PER_BATCH} AS lot", "xxhash64(feature) AS feature"
    )
    hashed = exploded.withColumns(
        {f"vote_{seed}": F.xxhash64("feature", F.lit(seed)) for seed in seeds}
    )

    byte_counters = {
        f"ones_{seed}_{bit}": f"sum((vote_{seed} >> {bit}) & {_EVERY_BYTE})"
        for seed, bit in product(seeds, range(8))
    }
    batch_counts = hashed.groupBy(*keys, "lot").agg(
        F.count("*").alias("voters"),
        *(F.expr(sum_expr).alias(name) for name, sum_expr in byte_counters.items()),
    )
    # Unpivot to one row per block: inlining all blocks would generate a method too large for the JVM to compile.
    counter_cols = list(byte_counters)
    stack_args = ", ".join(
        f"{block}, {', '.join(counter_cols[4 * block : 4 * block + 4])}"
        for block in range(blocks)
    )
    block_counts = batch_counts.selectExpr(
        *keys, "voters", f"stack({blocks}, {stack_args}) AS (block, a, b, c, d)"
    )

    # With this bias, bit 30 of a 32-bit counter is set if and only if its count is a majority.
    bias = f"({2**30 - 1} - (sum(voters) >> 1)) * {_BOTH_HALVES}"
    int_counters = (
        f"sum(({name} >> {8 * byte}) & {255 * _BOTH_HALVES})"
        for name, byte in product("abcd", range(4))
    )
    bit_pairs = (
        f"((({counter} + {bias}) & {_BOTH_HALVES << 30}) >> {30 - bit})"
        for bit, counter in enumerate(int_counters)
    )
    majority_bits = block_counts.groupBy(*keys, "block").agg(
        F.expr(" | ".join(bit_pairs)).alias("halves")
    )

    block_value = "int(halves & 65535) | shiftleft(int(shiftright(halves, 32)), 16)"
    simhash = F.array(
        *(
            F.expr(f"max(if(block = {block}, {block_value}, NULL))")
            for block in range(blocks)
        )
    )
    return majority_bits.groupBy(*keys).agg(simhash.alias("simhash"))


def hamming_distance(a: Column, b: Column, blocks: int) -> Column:
    """Return the number of bits that differ between two SimHashes."""
    xor_blocks = (
        a[block].bitwiseXOR(b[block]).cast("long").bitwiseAND(2**BLOCK_BITS - 1)
        for block in range(blocks)
    )
    return reduce(add, map(F.bit_count, xor_blocks))
