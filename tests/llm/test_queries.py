"""End-to-end tests for the named queries on typical, edge-case and empty corpora."""

import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from policylake.llm import queries
from policylake.llm.pieces import load_tokenizer, resolve_tokenizer_path
from tests.llm.support import (
    TABLE_SCHEMAS,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows, get_data_dir, to_sorted_tuples

QUERIES_WITH_SQL = (
    queries.near_duplicate_documents,
    queries.benchmark_overlap,
    queries.archived_pages,
)
QUERIES_WITHOUT_SQL = (
    queries.packed_token_ids,
    queries.nearest_embeddings,
    queries.raked_mixture,
    queries.quality_likeness,
    queries.document_languages,
    queries.document_token_counts,
)


@pytest.fixture(scope="module")
def corpora(tmp_path_factory) -> dict[str, str]:
    html_bodies = [None, "", "x" * 99, "x" * 99, "é" * 50, "é" * 50]
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=make_edge_case_documents()[:-1],
        benchmark=[
            {"item_id": n, "text": text}
            for n, text in enumerate([None, "one", generate_text(1)])
        ],
        pages=[{"page_id": -n, "html": html} for n, html in enumerate(html_bodies)],
    )
    empty_dir = write_corpus(tmp_path_factory.mktemp("empty"))
    return {"usual": get_data_dir("sf0.001"), "odd": edge_case_dir, "empty": empty_dir}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["usual", "odd", "empty"])
def test_queries_match_reference_sql(spark, corpora, query, data):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(
                str(Path(corpora[data], f"{name}.parquet"))
            ).create_view(name)
        expected = pa.table(connection.sql(queries.get_reference_sql(query.__name__)))
    assert_same_rows(query(spark, corpora[data]), expected)


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_queries_return_no_rows_for_empty_tables(spark, corpora, query):
    assert query(spark, corpora["empty"]).collect() == []


def test_token_queries_match_tokenizers_library(spark, corpora):
    rows = sorted(
        read_rows(corpora["usual"], "documents"), key=lambda row: row["doc_id"]
    )
    training_tokenizer, counting_tokenizer = (
        load_tokenizer(resolve_tokenizer_path(name))
        for name in (queries.TRAINING_TOKENIZER, queries.COUNTING_TOKENIZER)
    )
    expected_packed = []
    expected_counts = []
    offset = 0
    for row in rows:
        ids = [*training_tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        expected_packed.append(
            (row["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        offset += len(ids)
        n_tokens = len(counting_tokenizer.encode(row["text"], add_special_tokens=False))
        expected_counts.append(
            (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 512)
        )
    assert (
        to_sorted_tuples(queries.packed_token_ids(spark, corpora["usual"]))
        == expected_packed
    )
    assert (
        to_sorted_tuples(queries.document_token_counts(spark, corpora["usual"]))
        == expected_counts
    )


def test_nearest_embeddings_meets_target_recall(spark):
    rows = sorted(
        read_rows(get_data_dir("sf0.1"), "embeddings"), key=lambda row: row["vec_id"]
    )
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest_ids = ids[
        np.argsort(3 * np.eye(len(ids)) - vectors @ vectors.T, axis=1)[:, :5]
    ]
    expected = {
        (query_id, vec_id)
        for query_id, top_k in zip(ids, nearest_ids)
        if query_id % 50 == 0
        for vec_id in top_k
    }
    actual = to_sorted_tuples(
        queries.nearest_embeddings(spark, get_data_dir("sf0.1")), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_language_id_accuracy_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_rows(get_data_dir("sf0.01"), "documents")
    }
    predictions = queries.document_languages(spark, get_data_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
