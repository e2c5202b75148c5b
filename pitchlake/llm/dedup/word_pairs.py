"""Candidate generation for an edit similarity self-join of lines, using prefix filtering and only DataFrame operations.

If a line allows k edits, at most k of its words are missing from a similar line. The g + 2 rarest shared words are
therefore among the k + g + 2 rarest of both lines, and partitioning words into g groups yields at least two shared
pairs within groups (based on Wang et al., 2016). Unrelated lines rarely share two pairs of rare words. Lines with a
very frequent pair are instead bucketed by the words that are rarest among those lines. No step causes false negatives.
"""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.limits import MAX_BROADCAST_BYTES
from pitchlake.llm.dedup.packed_buckets import (
    get_bucket_shuffle_settings,
    shared_buckets,
)
from pitchlake.operators.keyed import (
    attach,
    split_by_bloom_filter,
    estimate_bloom_filter_bytes,
    union_by_name,
)
from pitchlake.runtime import default_settings, materialize, stores_its_result

# Similarities use fixed-point millionths so that rounding does not drop pairs exactly at the threshold.
_SIMILARITY_SCALE = 10**6

# Words are counted by the high bits of their hashes, so memory use is independent of vocabulary size.
_SLOT_BITS = 16

# ``monotonically_increasing_id`` stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33

# Bits used to pack a line's length with its word pairs. Longer lengths are capped, which only adds candidates.
_LENGTH_BITS = 8

# Buckets up to this size are expanded into line pairs to check which of them share a second word pair.
_SMALL_BUCKET_SIZE = 8

# Lines in buckets of at least this size are rebucketed by their rarest words.
_LARGE_BUCKET_SIZE = 500

# Word pairs with at least this many occurrences would skew a task, so they are split off before the shuffle.
_HUGE = 2**17


def max_edit_distance(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between two similar lines, the longer of which has ``length`` words."""
    return _int_div(
        length.cast("long")
        * (_SIMILARITY_SCALE - round(min_similarity * _SIMILARITY_SCALE)),
        F.lit(_SIMILARITY_SCALE),
    )


@stores_its_result
def candidate_buckets(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``bucket`` and ``line`` rows such that any two similar lines share a bucket.

    Each input ``line`` has its word hashes in ``words`` and its word count in ``length``. Line ids start at 0 or
    come from ``monotonically_increasing_id``. Lines emitted as a pair reference each other in ``partner``.
    """
    prefixes = materialize(_build_prefixes(lines, min_similarity))
    common_pairs = _explode_word_pairs(prefixes.filter("has_common_pair"))
    hot_buckets = materialize(
        common_pairs.groupBy("bucket")
        .count()
        .filter(F.col("count") >= _HUGE)
        .select("bucket")
    )
    hot_buckets = None if hot_buckets.isEmpty() else F.broadcast(hot_buckets)
    buckets = _find_candidate_buckets(prefixes, hot_buckets, min_similarity)

    within_limit = F.size("lines") < _LARGE_BUCKET_SIZE
    partner_expr = "if(size(lines) = 2, lines[int(line = lines[0])], NULL) AS partner"
    members = buckets.filter(within_limit).selectExpr(
        "xxhash64(lines) AS bucket", "array_distinct(lines) AS lines"
    )
    members = members.withColumn("line", F.explode_outer("lines")).selectExpr(
        "bucket", "line", partner_expr
    )
    skewed_lines = buckets.filter(~within_limit).select(
        F.explode("lines").alias("line")
    )
    if hot_buckets is not None:
        skewed_lines = skewed_lines.union(
            common_pairs.join(hot_buckets, "bucket", "left_semi").select("line")
        )
    if skewed_lines.isEmpty():
        return members
    skewed_lines = materialize(
        semi_join_lines(lines.select("line", "length", "words"), skewed_lines)
    )
    return union_by_name(members, _bucket_by_rarest_words(skewed_lines, min_similarity))


def semi_join_lines(lines: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Semi-join on ``line``. If a Bloom filter of ``line_ids`` can be broadcast, most unmatched rows skip the shuffle."""
    line_ids = materialize(line_ids.select("line").distinct())
    return attach(
        prefilter_by_keys(lines, line_ids, ["line"]), line_ids, ["line"], "left_semi"
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` with a Bloom filter of the ``keys`` in ``keys_df``, which may leave a few false positives.

    Returns ``df`` unchanged if the filter is too large to broadcast.
    """
    num_keys = keys_df.count()
    if estimate_bloom_filter_bytes(num_keys) > MAX_BROADCAST_BYTES.get(df.sparkSession):
        return df
    return split_by_bloom_filter(df, keys_df, keys, num_keys)[0]


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor).cast("int")


def _map_and_sort(words: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Apply ``key_fn`` to each word and sort the results. Spark only avoids boxing if the elements are non-nullable."""
    return F.sort_array(
        F.transform(words, lambda word: F.coalesce(key_fn(word), F.lit(0)))
    )


def _sort_words_by_rarity(lines: DataFrame) -> tuple[Column, int]:
    """Remap a line's ``words`` one-to-one so that rarer words have smaller ids, and sort them.

    Also returns the id threshold at or above which words are frequent enough to form a hot bucket.
    """
    num_slots, shift = 2**_SLOT_BITS, 32 - _SLOT_BITS
    words = lines.select(F.explode("words").alias("word"))
    counts = dict(words.groupBy(F.shiftrightunsigned("word", shift)).count().collect())
    slots_by_frequency = sorted(range(num_slots), key=lambda slot: counts.get(slot, 0))
    masks = {
        slot: ((rank ^ slot) << shift) - 2**31
        for rank, slot in enumerate(slots_by_frequency)
    }
    # Pass the masks as one string, because a list would be sent to the JVM element by element.
    slot_to_rank = F.split(
        F.lit(",".join(str(masks[slot]) for slot in range(num_slots))), ","
    ).cast("array<int>")
    ranked = _map_and_sort(
        F.col("words"),
        lambda word: word.bitwiseXOR(slot_to_rank[F.shiftrightunsigned(word, shift)]),
    )
    num_common_slots = sum(count >= _HUGE for count in counts.values())
    return ranked, 2**31 - max(num_common_slots << shift, 1)


def _build_prefixes(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return each ``line`` with its ``rarest`` words, rehashed and sorted. A group is a range of these hashes.

    The longer line of a pair determines the number of ``groups``, so each line gets one row per possible number.
    A line that needs multiple groups allows 3 / 2 as many edits, which gives a lower bound on the shared words.
    """
    length = F.col("length").cast("long")

    def get_level(line_length: Column) -> Column:
        max_edits = max_edit_distance(line_length, min_similarity)
        return F.floor(
            F.log(
                3.0,
                F.greatest(
                    F.least(max_edits, line_length - max_edits) * 2 / 3, F.lit(1)
                ),
            )
        )

    max_length = F.least(
        F.floor(length * _SIMILARITY_SCALE / round(min_similarity * _SIMILARITY_SCALE)),
        F.lit(2**31 - 1),
    )
    max_edits = max_edit_distance(length, min_similarity).alias("edits")
    sorted_words, min_common_id = _sort_words_by_rarity(lines)
    # Append two sentinels that rank last, so that even single-word lines produce pairs.
    ranked = F.concat(sorted_words, F.lit([2**31 - 1] * 2)).alias("ranked")
    levels = lines.select(
        "line",
        "length",
        max_edits,
        ranked,
        F.sequence(get_level(length), get_level(max_length)).alias("levels"),
    )
    exploded = levels.withColumn("level", F.explode_outer("levels")).withColumn(
        "groups", F.expr("int(pow(3, level))")
    )

    threshold = round(min_similarity * _SIMILARITY_SCALE)
    min_overlap = f"if(groups > 1, (3L * groups + 1) div 2 * {threshold} div {max(_SIMILARITY_SCALE - threshold, 1)}, 0)"
    exploded = exploded.withColumn(
        "prefix",
        F.expr(
            f"slice(ranked, 1, int(least(edits, length - {min_overlap})) + groups + 2)"
        ),
    )
    prefix_hashes = _map_and_sort(F.col("prefix"), lambda word: F.hash(word))
    has_common_pair = F.element_at("prefix", -2) >= min_common_id
    return exploded.select(
        "line",
        "length",
        "groups",
        prefix_hashes.alias("rarest"),
        has_common_pair.alias("has_common_pair"),
    )


def _explode_word_pairs(prefixes: DataFrame) -> DataFrame:
    """Explode each prefix into one row per distinct word pair within a group, keyed by ``bucket``.

    A repeated word is also paired with its second and third occurrences.
    """

    def in_same_group(other: str) -> str:
        return f"({other} + {2**31}) * groups >> 32 = (word + {2**31}) * groups >> 32"

    left_words = prefixes.selectExpr("*", "posexplode(rarest) AS (place, word)")
    left_words = left_words.filter("word IS DISTINCT FROM get(rarest, place - 1)")
    when_clauses = (
        f"WHEN NOT {in_same_group(f'get(rarest, place + {n})')} THEN {n - 1}"
        for n in (3, 6, 16, 256, 4096)
    )
    following_expr = (
        f"slice(rarest, place + 2, CASE {' '.join(when_clauses)} ELSE size(rarest) END)"
    )
    pairs = left_words.selectExpr("*", f"{following_expr} AS following")
    # With a plain explode, Spark would evaluate each slice twice more for its inferred null and empty checks.
    pairs = pairs.selectExpr("*", "posexplode_outer(following) AS (gap, other)").filter(
        in_same_group("other")
    )
    distinct_pairs = pairs.filter(
        "if(other = word, gap < 2, other IS DISTINCT FROM get(following, gap - 1))"
    )
    return distinct_pairs.selectExpr(
        *prefixes.columns,
        "xxhash64(groups, word, other, if(other = word, gap, 0)) AS bucket",
    )


def _find_candidate_buckets(
    prefixes: DataFrame, hot_buckets: DataFrame | None, min_similarity: float
) -> DataFrame:
    """Return materialized arrays of the ``lines`` that share a word pair, excluding ``hot_buckets``.

    Small buckets are expanded into line pairs, which are kept if they pass the length filter and share a second
    bucket. Larger buckets are kept as ``shared_buckets`` returns them. Near-duplicates share many buckets, so
    identical arrays are deduplicated.
    """
    partition_id = f"shiftrightunsigned(line, {_ROW_BITS})"
    row_index = f"(line & {2**_ROW_BITS - 1})"
    stats = prefixes.selectExpr(
        f"max({partition_id}) + 1", f"max({row_index}) + 1", "sum(length)"
    ).first()
    num_partitions, max_rows, num_words = (value or 1 for value in stats)
    line_bits = (num_partitions * max_rows).bit_length()
    member_expr = f"shiftleft(least(length, {2**_LENGTH_BITS - 1}L), {line_bits}) + {partition_id} * {max_rows} + {row_index}"
    compact_id = f"(member & {2**line_bits - 1})"
    lines_expr = f"transform(members, member -> shiftleft({compact_id} div {max_rows}, {_ROW_BITS}) + {compact_id} % {max_rows}) AS lines"

    word_pairs = _explode_word_pairs(prefixes.withColumn("member", F.expr(member_expr)))
    if hot_buckets is not None:
        word_pairs = word_pairs.join(hot_buckets, "bucket", "left_anti")
    # A line produces about three pairs per allowed edit, and always at least a few.
    estimated_pairs = int(num_words * 3 * max(1 - min_similarity, 0.1))
    buckets = shared_buckets(
        word_pairs, estimated_pairs, line_bits + _LENGTH_BITS, _LARGE_BUCKET_SIZE
    )

    all_index_pairs = F.lit(
        [
            list(pair)
            for pair in sorted(combinations(range(_SMALL_BUCKET_SIZE), 2), key=max)
        ]
    )
    bucket_size = F.size("members")
    index_pairs = F.when(
        bucket_size <= _SMALL_BUCKET_SIZE,
        F.slice(all_index_pairs, 1, F.shiftright(bucket_size * (bucket_size - 1), 1)),
    )
    line_pair = [F.col("members")[F.col("couple")[side]] for side in range(2)]
    shorter, longer = (F.shiftright(member, line_bits) for member in line_pair)
    is_unexpanded = F.col("couple").isNull()
    has_similar_length = longer - shorter <= max_edit_distance(longer, min_similarity)
    candidates = buckets.withColumn("couple", F.explode_outer(index_pairs)).filter(
        is_unexpanded | (line_pair[0] != line_pair[1]) & has_similar_length
    )
    counts = candidates.groupBy(
        F.when(is_unexpanded, F.col("members"))
        .otherwise(F.array(*line_pair))
        .alias("members")
    ).count()
    with default_settings(
        prefixes.sparkSession,
        get_bucket_shuffle_settings(prefixes.sparkSession, estimated_pairs),
    ):
        return materialize(
            counts.filter(
                (bucket_size > _SMALL_BUCKET_SIZE) | (F.col("count") > 1)
            ).selectExpr(lines_expr)
        )


def _bucket_by_rarest_words(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Bucket each line by its k + 1 rarest words, where k is its maximum edit distance.

    At most k of a line's words are missing from a similar line, whether longer or shorter, so the rarest
    shared word is among the k + 1 rarest of both.
    """
    words = lines.select(
        "line", "length", F.explode(F.array_distinct("words")).alias("word")
    )
    with_counts = attach(words, words.groupBy("word").count(), ["word"])
    ranked = with_counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("line").orderBy("count", "word"))
    )
    rarest = ranked.filter(
        F.col("rank") <= max_edit_distance(F.col("length"), min_similarity) + 1
    ).filter("count > 1")
    return rarest.select(F.xxhash64(F.lit("word"), "word").alias("bucket"), "line")
