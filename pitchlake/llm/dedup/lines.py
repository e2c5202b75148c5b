"""Remove exact and near-duplicate lines across a corpus, using only DataFrame operations.

1. Normalise each line to its words: lowercased runs of letters and digits.
2. Bucket distinct lines by pairs of their rarest words, so that any two similar lines share a bucket.
3. Link lines in the same bucket if their word-level edit distance is small.
4. Keep only the first occurrence in each connected component.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.binding import let
from pitchlake.llm.corpus.documents import doc_order_key, join_results
from pitchlake.llm.dedup.components import (
    connected_components,
    find_unresolved_members,
    with_component,
)
from pitchlake.llm.dedup.packed_buckets import LIST_SETTINGS
from pitchlake.llm.dedup.word_pairs import (
    max_edit_distance,
    candidate_buckets,
    semi_join_lines,
    prefilter_by_keys,
)
from pitchlake.operators.keyed import attach, union_by_name
from pitchlake.runtime import default_settings, materialize, stores_its_result

_DOCUMENT_KEY = ["doc", "version"]
_LINE_KEY = [*_DOCUMENT_KEY, "line_no"]
_CONTENT_HASH_COLUMNS = ["high_hash", "low_hash"]

# Matches a letter, digit or combining mark.
_WORD_CHAR_PATTERN = r"[\p{L}\p{N}\p{M}]"

# Matches words and the spaces between them. Latin-1 characters are listed explicitly to avoid Unicode table lookups.
_PHRASE_PATTERN = f"(?! )(?:[ {''.join(filter(str.isalnum, map(chr, range(256))))}]+|{_WORD_CHAR_PATTERN}+)++"

# Number of words per segment when computing the edit distance between long lines.
_SEGMENT_LENGTH = 1024

# Long columns that together form a bitmap in which each word of a line sets one bit.
_BITMAP_COLUMNS = [f"bits_{n}" for n in range(4)]

_PARQUET_SETTINGS = {
    # Intermediate tables hold hashes, for which dictionary encoding is slow and saves little space.
    "parquet.enable.dictionary": "false",
    # The legacy format writes arrays without nulls with no wrapper group around each element.
    "spark.sql.parquet.writeLegacyFormat": "true",
    "parquet.size.statistics.enabled": "false",
    # Keep row groups small, because a task always reads whole row groups.
    "parquet.block.size": str(16 * 2**20),
    # AQE uses a shuffled hash join, avoiding a sort, if every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    **LIST_SETTINGS,
}


def remove_similar_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence (by ``doc_id`` and line number) in each cluster of similar lines.

    Two lines are linked if 1 - edit distance / max length, measured in words, is at least ``min_similarity``,
    which must be in (0, 1]. Lines without a letter or digit are always kept.

    ``text`` is rewritten, and ``n_lines`` and ``removed_lines`` (zero-based) describe the input; they overwrite
    columns of the same names. A null text stays null and has no lines. Null ids sort last, different texts with the
    same id are ordered by hash, and duplicate rows are treated as one document and get the same result.
    """
    if not 0 < round(min_similarity, 6) <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    join_keys = {"doc": doc_order_key(), "version": F.xxhash64("text")}
    texts = docs.select(
        *(value.alias(name) for name, value in join_keys.items()), "text"
    )
    with default_settings(docs.sparkSession, _PARQUET_SETTINGS):
        first_occurrences = _find_first_occurrences(texts, min_similarity)

    temp_col = "_" * (max(map(len, docs.columns)) + 1)
    docs = join_results(
        docs.drop("removed_lines"),
        first_occurrences.withColumnRenamed("first_lines", temp_col),
        **join_keys,
    )
    docs = docs.withColumn(
        temp_col,
        let(
            _split_lines(),
            lambda lines: _build_cleaned_columns(
                lines, F.coalesce(temp_col, F.array())
            ),
        ),
    )
    return docs.withColumns(
        {name: F.col(temp_col)[name] for name in ("text", "removed_lines", "n_lines")}
    ).drop(temp_col)


def _build_cleaned_columns(lines: Column, first_lines: Column) -> Column:
    """Build the output struct for a document's ``lines``, keeping ``first_lines`` and any lines without words."""
    line_numbers = F.sequence(F.lit(0), F.array_size(lines) - 1)

    def build_result(removed: Column) -> Column:
        cleaned_text = F.array_join(
            F.transform(
                F.array_except(line_numbers, removed), lambda line_no: lines[line_no]
            ),
            "\n",
        )
        return F.struct(
            F.when(F.size(removed) == 0, F.col("text"))
            .otherwise(cleaned_text)
            .alias("text"),
            removed.alias("removed_lines"),
            F.coalesce(F.array_size(lines), F.lit(0)).alias("n_lines"),
        )

    duplicates = F.filter(
        F.array_except(line_numbers, first_lines),
        lambda line_no: lines[line_no].rlike(_WORD_CHAR_PATTERN),
    )
    return let(F.coalesce(duplicates, F.array()), build_result)


@stores_its_result
def _find_first_occurrences(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return each document's ``first_lines``: the numbers of its lines that have words and are first in their cluster."""
    lines = materialize(
        _get_distinct_lines(_get_line_occurrences(texts), min_similarity)
    ).filter("length > 0")
    duplicates = _find_duplicate_positions(
        lines, _cluster_similar_lines(lines, min_similarity)
    )
    duplicate_positions = duplicates.select("first_place.*").withColumnRenamed(
        "line_no", "variant_no"
    )
    # A task rarely holds two lines of the same document, so partial aggregation before the shuffle would not help.
    positions_by_doc = (
        union_by_name(lines.select("first_place.*"), duplicate_positions)
        .repartition(*_DOCUMENT_KEY)
        .groupBy(_DOCUMENT_KEY)
    )
    return positions_by_doc.agg(
        F.array_except(F.collect_list("line_no"), F.collect_list("variant_no")).alias(
            "first_lines"
        )
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _normalise_lines(lines: DataFrame) -> DataFrame:
    """Replace ``content`` with its lowercased words, joined by single spaces.

    A regex match costs several times as much as splitting on a space, so the pattern matches whole phrases.
    """
    content = F.col("content")
    phrases = F.concat_ws(
        " ", F.regexp_extract_all(F.lower(content), F.lit(_PHRASE_PATTERN), 0)
    )
    single_spaced = F.when(
        content.contains("  "), F.regexp_replace(content, "  +", " ")
    ).otherwise(content)
    return lines.withColumn("content", phrases).withColumn(
        "content", F.rtrim(single_spaced)
    )


def _get_line_occurrences(texts: DataFrame) -> DataFrame:
    """Return one row per line with its position (``place``), ``content`` and a 128-bit content hash."""
    lines = texts.select(
        *_DOCUMENT_KEY, F.posexplode(_split_lines()).alias("line_no", "content")
    )
    hashes = (
        F.xxhash64(F.lit(name), "content").alias(name) for name in _CONTENT_HASH_COLUMNS
    )
    return lines.select(F.struct(*_LINE_KEY).alias("place"), "content", *hashes)


def _get_distinct_lines(occurrences: DataFrame, min_similarity: float) -> DataFrame:
    """Return one row per distinct line with an id (``line``), ``first_place``, ``copies`` and hashed ``words``.

    Lines too short to allow any edit also get a ``digest`` of their words. The ids are non-deterministic and only
    become stable once the result is materialized.
    """
    aggregations = (
        "min(place) AS first_place",
        "count(*) AS copies",
        "first(content) AS content",
    )
    distinct_lines = _normalise_lines(
        occurrences.groupBy(_CONTENT_HASH_COLUMNS).agg(*map(F.expr, aggregations))
    )
    word_hashes = F.when(
        F.col("content") != "",
        F.transform(F.split("content", " "), lambda word: F.hash(word)),
    )
    return distinct_lines.withColumn("words", word_hashes).select(
        F.monotonically_increasing_id().alias("line"),
        "first_place",
        "copies",
        "words",
        F.coalesce(F.array_size("words"), F.lit(0)).alias("length"),
        F.when(
            max_edit_distance(F.array_size("words"), min_similarity) == 0,
            F.xxhash64("content"),
        ).alias("digest"),
    )


def _get_linked_line_ids(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS line")


def _find_duplicate_positions(lines: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the ``first_place`` of each distinct line that is not the earliest in its cluster."""
    linked_lines = semi_join_lines(
        lines.select("line", "first_place"), _get_linked_line_ids(clusters)
    )
    positions = materialize(with_component(linked_lines, "line", clusters))
    earliest = positions.groupBy("component").agg(
        F.min("first_place").alias("earliest")
    )
    return (
        attach(positions, earliest, ["component"])
        .filter("first_place != earliest")
        .select("first_place")
    )


def _cluster_similar_lines(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Cluster similar lines, returning an edge from each ``src`` to the lowest line id in its cluster, ``dst``.

    Rows with a ``partner`` are already candidate pairs. In all other buckets, lines are first compared with just two
    pivots: the bucket's most frequent line and an arbitrary one. Lines left outside the bucket's largest cluster are
    then compared with the lines of every other cluster. This gives the same clusters as an all-pairs comparison, but
    takes linear time for a bucket of variants of a single line.
    """
    buckets = candidate_buckets(lines, min_similarity)
    candidate_ids = materialize(buckets.select("line").distinct())
    candidates = materialize(
        prefilter_by_keys(
            lines.select("line", "copies", "length", "digest", "words"),
            candidate_ids,
            ["line"],
        )
    )
    signatures = materialize(_build_line_bitmaps(candidates))
    signature_cols = ["line", "length", *_BITMAP_COLUMNS]

    partners = signatures.select(
        F.col("line").alias("partner"), F.struct(*signature_cols).alias("other")
    )
    direct_pairs = attach(
        attach(buckets.filter("line < partner"), signatures, ["line"]),
        partners,
        ["partner"],
    )
    members = materialize(
        attach(buckets.filter("partner IS NULL").drop("partner"), signatures, ["line"])
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        edges = pairs.filter(
            (F.col("line") != F.col("other.line"))
            & _passes_bitmap_filter(min_similarity)
        )
        edges = edges.selectExpr(
            "greatest(line, other.line) AS src", "least(line, other.line) AS dst"
        ).distinct()
        edges = materialize(edges)
        words = prefilter_by_keys(
            candidates.select("line", "digest", "words"),
            _get_linked_line_ids(edges),
            ["line"],
        )
        edges = attach(words.withColumnRenamed("line", "src"), edges, ["src"])
        edges = attach(edges, words.toDF("dst", "dst_digest", "dst_words"), ["dst"])
        is_similar = _are_similar(F.col("words"), F.col("dst_words"), min_similarity)
        return edges.filter(
            (F.col("digest") == F.col("dst_digest")) | is_similar
        ).select("src", "dst")

    hash_rank = "shiftrightunsigned(xxhash64(line), 40)"
    pivot_ids = f"array(max_by(line, {hash_rank}), max_by(line, shiftleft(copies, 24) + {hash_rank}))"
    pivots = members.groupBy("bucket").agg(
        F.expr(f"explode(array_distinct({pivot_ids})) AS partner")
    )
    pivot_pairs = attach(members, attach(pivots, partners, ["partner"]), ["bucket"])
    clusters = connected_components(
        verify_pairs(
            direct_pairs.select(*signature_cols, "other").union(
                pivot_pairs.select(*signature_cols, "other")
            )
        )
    )

    extra_edges = materialize(
        verify_pairs(
            _find_cross_group_pairs(
                find_unresolved_members(members, "bucket", "line", clusters),
                signature_cols,
            )
        )
    )
    return (
        connected_components(clusters.union(extra_edges))
        if extra_edges.count()
        else clusters
    )


def _find_cross_group_pairs(members: DataFrame, signature_cols: list[str]) -> DataFrame:
    """Return pairs of lines that share a bucket but not a cluster, with the second line in the ``other`` struct.

    Near-duplicates share many buckets. To reduce duplicate pairs, two lines that also share one of their next
    larger buckets are paired there instead.
    """
    size_window = Window.partitionBy("line").orderBy(F.desc("count"), "bucket")
    larger_buckets = {
        f"larger_{offset}": F.lag("bucket", offset).over(size_window)
        for offset in (1, 2, 3)
    }
    members = materialize(
        attach(members, members.groupBy("bucket").count(), ["bucket"]).withColumns(
            larger_buckets
        )
    )
    non_main_members = members.filter("NOT is_main").select(
        "bucket", F.struct(*signature_cols, "component", *larger_buckets).alias("other")
    )
    pairs = attach(members, non_main_members, ["bucket"]).filter(
        "is_main OR component < other.component"
    )
    return pairs.filter(
        " AND ".join(
            f"coalesce({left} != other.{right}, true)"
            for left in larger_buckets
            for right in larger_buckets
        )
    )


def _build_line_bitmaps(lines: DataFrame) -> DataFrame:
    """Build a word bitmap for each line, used to prune most candidate pairs before joining in their words."""

    def aggregate_bits(index: int) -> Column:
        return F.expr(
            f"bit_or(if(pmod(word >> 6, {len(_BITMAP_COLUMNS)}) = {index}, shiftleft(1L, word & 63), 0L))"
        )

    words_by_line = lines.withColumn("word", F.explode("words")).groupBy(
        "line", "copies", "length"
    )
    return words_by_line.agg(
        *(
            aggregate_bits(index).alias(name)
            for index, name in enumerate(_BITMAP_COLUMNS)
        )
    )


def _encode_words_as_chars(words: Column) -> Column:
    """Encode each of the ``words`` as one character, so that string edit distance counts words.

    The characters are 20-bit hashes, so two different words collide with a probability of about one in a million.
    """
    code_points = F.transform(
        words, lambda word: F.lpad(F.hex(F.pmod(word, 2**20) + 2**16), 8, "0")
    )
    return F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")


def _passes_bitmap_filter(min_similarity: float) -> Column:
    """Check whether a line's length and bitmap allow it to be similar to the ``other`` line.

    The length difference and the number of bits that only one line sets are both lower bounds on the edit distance.
    """
    bitmaps = [(F.col(name), F.col("other")[name]) for name in _BITMAP_COLUMNS]
    left_only_bits = reduce(
        add,
        (F.bit_count(left.bitwiseAND(F.bitwise_not(right))) for left, right in bitmaps),
    )
    right_only_bits = reduce(
        add,
        (F.bit_count(right.bitwiseAND(F.bitwise_not(left))) for left, right in bitmaps),
    )
    lower_bound = F.greatest(
        F.abs(F.col("length") - F.col("other.length")), left_only_bits, right_only_bits
    )
    return lower_bound <= max_edit_distance(
        F.greatest("length", "other.length"), min_similarity
    )


def _are_similar(a: Column, b: Column, min_similarity: float) -> Column:
    """Check whether two word arrays are within the edit distance that ``min_similarity`` allows.

    Edit distance takes quadratic time, so two linear-time bounds are tried first: the number of words missing from
    the other line (lower bound) and the number of positions that differ (upper bound). Lines too short to allow any
    edit return false here and are compared by digest instead, which is less prone to collisions.
    """
    max_edits = max_edit_distance(F.greatest(F.size(a), F.size(b)), min_similarity)
    lower_bound = F.greatest(F.size(F.array_except(a, b)), F.size(F.array_except(b, a)))
    upper_bound = F.size(
        F.array_remove(
            F.zip_with(a, b, lambda left, right: left.eqNullSafe(right)), True
        )
    )
    within_distance = let(
        F.array(_encode_words_as_chars(a), _encode_words_as_chars(b)),
        lambda pair: _within_edit_distance(pair[0], pair[1], max_edits),
    )
    return (
        F.when(max_edits == 0, False)
        .when(upper_bound <= max_edits, True)
        .when(lower_bound > max_edits, False)
        .otherwise(within_distance)
    )


def _within_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether the edit distance between two strings is at most ``max_edits``.

    Strings that repeat a few characters are pruned first, by counting the positions of ``a`` whose character occurs
    in ``b``. For long strings, the sum of per-segment distances is then tried as an upper bound.
    """
    max_length = F.greatest(F.length(a), F.length(b))
    max_matches = F.length(a) - F.length(F.call_function("translate", a, b, F.lit("")))

    def add_segment_distance(acc: Column, start: Column) -> Column:
        return acc + F.levenshtein(
            F.substring(a, start, _SEGMENT_LENGTH),
            F.substring(b, start, _SEGMENT_LENGTH),
        )

    upper_bound = F.aggregate(
        F.sequence(F.lit(1), max_length, F.lit(_SEGMENT_LENGTH)),
        F.lit(0),
        add_segment_distance,
    )
    within_distance = (max_length > _SEGMENT_LENGTH) & (upper_bound <= max_edits) | (
        F.call_function("levenshtein", a, b, max_edits) >= 0
    )
    return (max_length - max_matches <= max_edits) & within_distance
