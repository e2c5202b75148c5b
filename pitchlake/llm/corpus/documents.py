"""Shared helpers for reading and enriching document tables, which have at least ``doc_id`` and ``text``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.keyed import attach

MAX_DOC_ID = 2**63 - 1


def sanitised_text() -> Column:
    """Return ``text`` as all operators read it: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def doc_order_key() -> Column:
    """Return the sort key that orders documents by ``doc_id``, nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def join_results(docs: DataFrame, results: DataFrame, **keys: Column) -> DataFrame:
    """Left-join ``results`` onto the documents, replacing existing columns of the same name.

    ``keys`` maps each join key column of ``results`` to an expression over ``docs``. Unmatched documents get
    nulls in the result columns.
    """
    prefix = "_" * (max(map(len, docs.columns)) + 1)
    docs = docs.drop(*(name for name in results.columns if name not in keys))
    keyed = docs.withColumns({prefix + name: value for name, value in keys.items()})
    aliases = {name: prefix + name for name in keys}
    return attach(
        keyed, results.withColumnsRenamed(aliases), list(aliases.values()), "left"
    ).drop(*aliases.values())


def transform_text(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which may rewrite ``text`` and filter rows, and restore the original columns.

    ``transform`` receives ``doc_id`` and ``text`` and must pass other columns through. ``n_chars`` is
    recomputed if present.
    """
    transformed = transform(
        docs.select("doc_id", "text", F.struct("*").alias("document"))
    )
    columns = {name: F.col("document")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return transformed.select(*(value.alias(name) for name, value in columns.items()))
