"""Test cross-entropy difference scores against pure-Python reference n-gram models."""

import math
import re
from collections import Counter

import pytest

from policylake.llm import cross_entropy
from policylake.llm.cross_entropy import cross_entropy_difference
from policylake.session import session_settings
from tests.llm.support import (
    make_document,
    make_edge_case_documents,
    generate_text,
    make_documents_with_invalid_ids,
    table,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def compute_reference_scores(
    texts: list[str], target_ids: set[int], order: int, smoothing: float
) -> list[tuple]:
    tokens = [[*re.findall(r"\w+|[^\w\s]+", text.lower()), "</s>"] for text in texts]
    vocabulary = set().union(*tokens)
    padded_tokens = [["</s>"] * order + doc_tokens for doc_tokens in tokens]
    ngrams = [
        [
            [tuple(doc_tokens[i - n : i + 1]) for n in range(order)]
            for i in range(order, len(doc_tokens))
        ]
        for doc_tokens in padded_tokens
    ]

    def compute_loss(doc_id: int, training_ids: set[int], weight: float) -> float:
        counts = Counter(
            ngram
            for n in training_ids - {doc_id}
            for token_ngrams in ngrams[n]
            for ngram in token_ngrams
        )
        context_counts = Counter(ngram[:-1] for ngram in counts.elements())
        total_bits = 0.0
        for token_ngrams in ngrams[doc_id]:
            probability = 1 / len(vocabulary)
            for ngram in token_ngrams:
                prior = smoothing if len(ngram) > 1 else len(vocabulary) / 2
                ngram_count = weight * counts[ngram]
                context_count = weight * context_counts[ngram[:-1]]
                probability = (ngram_count + prior * probability) / (
                    context_count + prior
                )
            total_bits -= math.log2(probability)
        return total_bits / len(tokens[doc_id])

    all_ids = set(range(len(texts)))
    weight = sum(len(tokens[n]) for n in target_ids) / sum(map(len, tokens))
    losses = [
        (compute_loss(n, target_ids, 1), compute_loss(n, all_ids, weight))
        for n in range(len(texts))
    ]
    return [
        (n, n in target_ids, len(tokens[n]), a, b, a - b)
        for n, (a, b) in enumerate(losses)
    ]


@pytest.mark.parametrize("order, short_ids", [(1, 0), (2, 1000), (2, 20), (3, 20)])
def test_scores_match_reference_across_chunks_and_shards(
    spark, monkeypatch, order, short_ids
):
    monkeypatch.setattr(cross_entropy, "SHORT_IDS", short_ids)
    monkeypatch.setattr(cross_entropy, "CHUNK_BYTES", 700)
    monkeypatch.setattr(cross_entropy, "SHARD_NGRAMS", 300)
    texts = [
        f"{generate_text(n, n)}, {generate_text(n % 4, 9, 'south')}!!"
        for n in range(40)
    ] + ["", "Sk SK sk."]
    documents = table(
        spark, "documents", (make_document(n, text) for n, text in enumerate(texts))
    )
    scores = cross_entropy_difference(
        documents, documents.filter("doc_id % 3 = 1"), order, 5.0
    )
    expected = compute_reference_scores(texts, set(range(1, len(texts), 3)), order, 5.0)
    assert to_sorted_tuples(scores) == [pytest.approx(row) for row in expected]


def test_hot_shard_lookups_are_processed_across_arrow_batches(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "SHARD_NGRAMS", 500)
    texts = [f"the same {generate_text(n, 20)}" for n in range(40)]
    documents = table(
        spark, "documents", (make_document(n, text) for n, text in enumerate(texts))
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        scores = to_sorted_tuples(
            cross_entropy_difference(documents, documents.filter("doc_id < 9"), 2, 5.0)
        )
    assert scores == [
        pytest.approx(row)
        for row in compute_reference_scores(texts, set(range(9)), 2, 5.0)
    ]


def test_held_out_in_domain_documents_score_lowest(spark):
    rows = [
        make_document(n, generate_text(n, 80, "south" if n < 100 else "north"))
        for n in range(300)
    ]
    documents = table(spark, "documents", rows)
    scores = cross_entropy_difference(documents, documents.filter("doc_id < 50"))
    ranked = scores.filter("NOT in_target").orderBy("score").collect()
    assert {row.doc_id for row in ranked[:50]} == set(range(50, 100))
    assert ranked[49].score < 0 < ranked[50].score


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_documents() + make_documents_with_invalid_ids()
    documents = with_conflicting_columns(table(spark, "documents", rows))
    labels = table(
        spark, "labels", ({"doc_id": doc_id} for doc_id in (None, 0, 30, 30, 999))
    )
    scores = cross_entropy_difference(
        documents, with_conflicting_columns(labels)
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row["doc_id"] for row in rows
    )
    assert sorted(row.doc_id for row in scores if row.in_target) == [0, 30, 30, 30, 30]
    assert len({row for row in scores if row.doc_id == 30}) == 2
    token_counts = {row.doc_id: row.n_tokens for row in scores}
    assert [token_counts[doc_id] for doc_id in (0, 1, 2, 3, 20)] == [
        1,
        1,
        1,
        4,
        450_001,
    ]
    assert all(math.isfinite(row.score) for row in scores)


def test_empty_target_yields_zero_scores(spark):
    documents = table(spark, "documents", make_documents_with_invalid_ids())
    scores = cross_entropy_difference(documents, documents.limit(0))
    assert to_sorted_tuples(scores, "score") == [(0.0,)] * len(
        make_documents_with_invalid_ids()
    )
