"""Pipeline that converts raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` must contain ``documents.parquet``. Every stage takes ``(spark, docs, data_dir)``, and all but the
last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.corpus.documents import transform_text
from pitchlake.llm.dedup.jaccard import drop_near_duplicates
from pitchlake.llm.dedup.lines import remove_similar_lines
from pitchlake.llm.privacy.extraction import redact_personal_data
from pitchlake.llm.quality import drop_low_quality
from pitchlake.llm.queries import SEQUENCE_LENGTH, read_documents, build_training_chunks
from pitchlake.llm.tokens.packing import pack
from pitchlake.runtime import get_session, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, too short, or dominated by symbols or repetition."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first line of each group of similar lines. Drop a document only if this leaves it blank."""
    is_unchanged_or_nonblank = (F.size("removed_lines") == 0) | F.col("text").rlike(
        r"\S"
    )
    return transform_text(
        docs,
        lambda texts_df: remove_similar_lines(texts_df).filter(
            is_unchanged_or_nonblank
        ),
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.75)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data with placeholders such as ``[EMAIL]``. No rows are dropped, and null text stays null."""
    return transform_text(docs, redact_personal_data)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a sequence."""
    return pack(
        build_training_chunks(docs).withColumn("ids_crc32", F.crc32("ids")),
        SEQUENCE_LENGTH,
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("personal_data", redact),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared directory for the next to read."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir).write.parquet(arguments.output)
