"""Queries that apply the corpus operators to the ``documents`` and ``embeddings`` tables in a data directory.

Texts and token ids are reported as digests. Tokenizer files are loaded from ``tokenizer_dir``, which defaults to
the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.corpus.documents import sanitised_text
from pitchlake.llm.dedup.jaccard import cluster_similar_documents
from pitchlake.llm.dedup.lines import remove_similar_lines
from pitchlake.llm.dedup.substrings import remove_repeated_passages
from pitchlake.llm.dedup.suffixes import remove_duplicate_substrings
from pitchlake.llm.privacy.extraction import find_personal_data
from pitchlake.llm.privacy.mentions import PII_KINDS
from pitchlake.llm.quality import assess_quality
from pitchlake.llm.search import quantise_embeddings, top_inner_products
from pitchlake.llm.tokens import byte_pairs
from pitchlake.llm.tokens.counting import count_tokens
from pitchlake.llm.tokens.packing import pack, tokenize_into_chunks

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, which has at least the columns ``doc_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The file only needs to exist on the driver."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def build_training_chunks(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and split them into chunks that each fit in a training sequence."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return tokenize_into_chunks(
        docs_df, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH, by_word=True
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk to a position in a 4,096-token training sequence."""
    chunks_df = build_training_chunks(read_documents(spark, data_dir), tokenizer_dir)
    return pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    counts_df = count_tokens(
        read_documents(spark, data_dir), tokenizer_path, limit=1024
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    quality_df = assess_quality(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(
        *first_cols, *(name for name in quality_df.columns if name not in first_cols)
    )


def byte_pair_coding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE and return its token count and digests of the ids and decoded bytes."""
    vocabulary = byte_pairs.Vocabulary.read(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return byte_pairs.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(byte_pairs.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the spans matched by the seed rules."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.by_rule)
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_rule_spans, PII_KINDS),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_similar_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "removed_lines", "text"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in an earlier document, and summarise each result."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        F.octet_length(sanitised_text()).cast("long").alias("n_bytes"),
        (F.octet_length(sanitised_text()) - F.length("kept"))
        .cast("long")
        .alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 35 words that occur more than once, and summarise each result."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_words=35
    ).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    clusters_df = cluster_similar_documents(
        read_documents(spark, data_dir), shingle_words=5, threshold=0.75
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id")


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each embedding whose id is divisible by 50."""
    vectors_df = quantise_embeddings(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), scale=256
    )
    return top_inner_products(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)
