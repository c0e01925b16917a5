"""Test the corpus queries against reference SQL, on held-out rows, and on empty or null tables."""

import os
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stayscore.llm import queries, queries_sql
from tests.comparing import assert_same_rows, run_sql

_TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


def _column(warehouse: str, table: str, column_name: str) -> dict:
    rows = pq.read_table(f"{warehouse}/{table}.parquet").to_pylist()
    return {row["doc_id"]: row[column_name] for row in rows}


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["archive", "near_duplicates", "repeats"],
)
def test_query_matches_reference_sql(spark, warehouse, query, definition):
    assert_same_rows(query(spark, warehouse), run_sql(warehouse, definition))


def test_language_id_accuracy_on_held_out_rows(spark, larger_warehouse):
    labels = _column(larger_warehouse, "documents", "lang")
    rows = queries.document_languages(spark, larger_warehouse).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_model_accuracy_on_held_out_rows(spark, larger_warehouse):
    labels = _column(larger_warehouse, "labels", "quality")
    rows = queries.quality_scores(spark, larger_warehouse).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(row.predicted == labels[row.doc_id] for row in eval_rows) >= 0.96 * len(
        eval_rows
    )


def test_token_stream_matches_sequential_encoding(spark, warehouse):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    expected, start = [], 0
    for doc_id, text in sorted(_column(warehouse, "documents", "text").items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        packed = b"".join(token_id.to_bytes(4, "little") for token_id in ids)
        expected.append((doc_id, start, len(ids), zlib.crc32(packed)))
        start += len(ids)
    assert sorted(queries.token_stream(spark, warehouse).collect()) == expected


def test_pretrained_vocabulary_covers_nearly_all_words(spark, warehouse):
    counts_df = queries.word_piece_counts(spark, warehouse)
    n_words, n_tokens, n_unknown = (
        counts_df.groupBy().sum("n_words", "n_tokens", "n_unknown").first()
    )
    assert 100 * n_unknown < n_words < n_tokens < 4 * n_words


@pytest.fixture(scope="module", params=[0, 2], ids=["empty", "null"])
def blank_warehouse(request, warehouse, tmp_path_factory) -> tuple[str, int]:
    """Write tables that are either empty or contain one all-null row and one ID-only row."""
    folder = tmp_path_factory.mktemp("blank")
    for name in _TABLES:
        schema = pq.read_schema(f"{warehouse}/{name}.parquet")
        rows = [{}, {schema.names[0]: 1}][: request.param]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder), request.param


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.near_duplicate_documents,
        queries.word_piece_counts,
        queries.benchmark_contamination,
        queries.source_mix,
        queries.near_duplicate_embeddings,
        queries.repeated_passages,
        queries.quality_scores,
        queries.token_stream,
        queries.document_languages,
    ],
)
def test_query_preserves_row_count_on_empty_or_null_tables(
    spark, blank_warehouse, query
):
    folder, n_rows = blank_warehouse
    assert len(query(spark, folder).collect()) == n_rows
