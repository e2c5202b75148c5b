"""Test the corpus queries and pipeline on the sample tables and edge-case documents."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pitchlake.llm import queries, statements
from pitchlake.runtime import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    generate_corpus_with_duplicates,
    collect_sorted_rows,
    add_conflicting_columns,
    word,
)
from tests.llm.test_repeats import compute_expected_substring_dedup

QUERY_SQL_PAIRS = [
    (queries.substring_dedup, statements.WORDS_OUTSIDE_REPEATED_PASSAGES),
    (queries.jaccard_join, statements.NEAR_DUPLICATE_GROUPS),
    (queries.top_k_search, statements.HIGHEST_INNER_PRODUCTS),
]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, small_data, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{small_data}/{name}.parquet'")
        assert_same_rows(
            query(spark, small_data).toArrow(), pa.table(conn.sql(statement))
        )


def test_suffix_array_dedup_digests_match_brute_force(spark, small_data):
    texts = dict(
        collect_sorted_rows(queries.read_documents(spark, small_data), "doc_id", "text")
    )
    assert collect_sorted_rows(
        queries.suffix_array_dedup(spark, small_data), "*"
    ) == sort_rows(
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, spans, kept_bytes in compute_expected_substring_dedup(
            list(texts.items()), 50
        )
    )


def test_spans_and_token_ids_are_reported_as_text_and_digests(spark, tmp_path):
    # The address is fictitious.
    create_documents_df(
        spark, [(1, "é a@b.cd 1.2.3.4"), (2, None), (3, "!#")]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(queries.personal_data(spark, str(tmp_path)), "*")[
        :2
    ] == [
        (1, 1, 1, 0, 0, sha256("email:2:8,ip:9:16"), "email:2:8,ip:9:16"),
        (2, 0, 0, 0, 0, sha256(""), ""),
    ]
    assert collect_sorted_rows(queries.byte_pair_coding(spark, str(tmp_path)), "*")[
        1:
    ] == [
        (2, 0, sha256(""), sha256("")),
        (3, 2, sha256("0,2"), sha256("!#")),
    ]


@pytest.mark.parametrize(
    "query", [queries.quality_rules, queries.token_counts, queries.byte_pair_coding]
)
def test_per_document_queries_do_not_shuffle(spark, small_data, capsys, query):
    query(spark, small_data).explain()
    plan = capsys.readouterr().out
    assert (
        "- Exchange" not in plan
        and len(re.findall("ArrowEvalPython|MapInArrow", plan)) == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.sequence_packing,
        queries.personal_data,
        queries.line_dedup,
        queries.jaccard_join,
    ],
)
def test_query_preserves_rows_when_all_text_is_null(spark, tmp_path, query):
    create_documents_df(spark, [(None, None), (1, None), (1, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sort_rows(
        (row.doc_id,) for row in query(spark, str(tmp_path)).collect()
    ) == [(1,), (1,), (None,)]


def test_pipeline_applies_every_stage(spark, tmp_path):
    def make_text(start: int, stop: int) -> str:
        return " ".join(map(word, range(start, stop)))

    # The email address is fictitious.
    rows = [
        (1, f"{make_text(0, 100)}\nAll rights reserved."),
        (2, "Too short."),
        (3, f"ALL RIGHTS RESERVED\n{make_text(100, 130)} me@example.org"),
        (4, f"{make_text(0, 50)}\n{make_text(50, 100)}"),
        (5, make_text(0, 100)),
        (6, None),
    ]
    create_documents_df(spark, rows + rows[:1]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in (rows[0], (3, f"{make_text(100, 130)} [EMAIL]")):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        ).tobytes()
        expected.append((doc_id, 0, ids, zlib.crc32(ids)))
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)),
            "doc_id",
            "sequence_id",
            "ids",
            "ids_crc32",
        )
        == expected
    )


def test_pipeline_drops_near_duplicate_with_edits_on_several_lines(spark, tmp_path):
    original = [[word(12 * line + n) for n in range(12)] for line in range(30)]
    near_duplicate = [
        [*line[:6], word(1000 + n), *line[7:]] if n % 5 == 0 else line
        for n, line in enumerate(original)
    ]
    texts = ("\n".join(map(" ".join, lines)) for lines in (original, near_duplicate))
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == [
        (0,)
    ]


@pytest.mark.parametrize(
    "rows", [generate_corpus_with_duplicates(16, size=20), []], ids=["odd", "empty"]
)
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_schema(spark, name, rows):
    conflicting_columns = ["document", "digest", "spans", "removed_lines", "kept", "id"]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        conflicting_columns,
    )
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    )
    assert result_df.dtypes == docs_df.dtypes
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in result_df.collect()
    )
    assert set(collect_sorted_rows(result_df, *conflicting_columns)) == (
        {("clash",) * len(conflicting_columns)} if rows else set()
    )
