"""Tests for raking (iterative proportional fitting) and mixture sampling."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from policylake.llm import mixing
from policylake.llm.mixing import (
    Marginal,
    Mixture,
    allocate_token_budget,
    build_corpus_marginals,
    rake,
    word_count,
)
from tests.llm.support import (
    make_document,
    make_edge_case_documents,
    make_documents_with_invalid_ids,
    table,
    with_conflicting_columns,
)
from tests.support import get_final_plan, to_sorted_tuples

TARGET_PROPORTIONS = {
    "source": {"0": 0.2, "1": 0.3, "2": 0.5},
    "lang": {"0": 0.5, "1": 0.3, None: 0.2},
    "topic": {"0": 0.6, "1": 0.4},
}


@pytest.fixture
def skewed(spark):
    """Rows skewed to source 0, with language correlated with source. Source 3 has no target."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "greatest(pmod(hash(id, 1), 7) - 3, 0) AS source",
        "nullif(pmod(least(pmod(hash(id, 2), 4), 2) + source, 3), 2) AS lang",
        "pmod(hash(id, 3), 2) AS topic",
        "pmod(hash(id, 4), 100) + 20 * source AS size",
    )


def test_rake_preserves_odds_ratios_and_matches_marginals():
    token_counts = np.array([400.0, 100, 200, 300])
    row_levels = [0, 0, 1, 1]
    column_levels = [0, 1, 0, 1]
    targets = [np.array([60.0, 40]), np.array([30.0, 70])]
    a, b, c, d = token_counts * rake(
        token_counts, [np.array(row_levels), np.array(column_levels)], targets
    )
    assert [a + b, c + d, a + c, a * d / (b * c)] == pytest.approx([60, 40, 30, 6])


def test_rake_compensates_for_cell_capped_at_probability_one():
    token_counts = np.array([10.0, 500, 500, 500])
    levels = list(np.array([[0, 0, 1, 1], [0, 1, 0, 1]]))
    probabilities = rake(token_counts, levels, [np.array([460.0, 500])] * 2)
    assert probabilities == pytest.approx([1, 0.9, 0.9, 0.1])


def test_first_marginal_takes_precedence_on_conflict():
    targets = [np.array([10.0, 30]), np.array([30.0, 10])]
    probabilities = rake(np.array([100.0, 100]), [np.arange(2)] * 2, targets)
    assert probabilities == pytest.approx([0.1, 0.3])


def test_budget_allocation_caps_at_available_tokens_and_redistributes_remainder():
    targets = allocate_token_budget(
        np.array([2.0, 1, 1, 0]), np.array([10.0, 30, 500, 500]), 100
    )
    assert targets.tolist() == [10, 30, 60, 0]


def test_sample_matches_target_proportions(spark, skewed):
    marginals = {
        name: Marginal(col(name), weights)
        for name, weights in TARGET_PROPORTIONS.items()
    }
    mixture = Mixture(skewed, marginals, col("size"), token_share=0.25)
    assert all(
        row.expected == pytest.approx(row.target)
        for row in mixture.report(spark).collect()
    )

    sample_df = mixture.sample(skewed)
    assert "hashpartitioning" not in get_final_plan(sample_df)
    sampled_tokens = Counter()
    for row, name in product(sample_df.collect(), TARGET_PROPORTIONS):
        sampled_tokens[name, None if row[name] is None else str(row[name])] += row[
            "size"
        ]
    budget = 0.25 * skewed.agg(F.sum("size")).first()[0]
    expected = {
        (name, level): budget * weights[level]
        for name, weights in TARGET_PROPORTIONS.items()
        for level in weights
    }
    assert sampled_tokens == pytest.approx(expected, rel=0.05)
    assert to_sorted_tuples(mixture.sample(skewed.repartition(5))) == to_sorted_tuples(
        sample_df
    )
    assert to_sorted_tuples(mixture.sample(skewed, seed=1)) != to_sorted_tuples(
        sample_df
    )


def test_raises_when_cell_count_exceeds_limit(skewed, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_CELLS", 100)
    with pytest.raises(ValueError, match="cells"):
        Mixture(skewed, {"id": Marginal(col("doc_id"))}, col("size"))


def test_handles_edge_case_rows(spark):
    topic_texts = ["Copyright a | b", "a | b @", "write to a@example.com"]
    rows = (
        make_edge_case_documents()
        + make_documents_with_invalid_ids()
        + [make_document(40 + n, topic_texts[n]) for n in range(3)]
    )
    documents_df = with_conflicting_columns(table(spark, "documents", rows))
    full_mixture, half_mixture = (
        Mixture(
            documents_df, build_corpus_marginals(), word_count(col("text")), token_share
        )
        for token_share in (1, 0.5)
    )
    assert to_sorted_tuples(full_mixture.sample(documents_df)) == to_sorted_tuples(
        documents_df
    )

    decisions = half_mixture.decisions(documents_df).collect()
    by_id = {row.doc_id: row for row in decisions}
    assert len(decisions) == len(rows)
    assert [by_id[n].n_tokens for n in (0, 1, 2, 3, 20)] == [0, 0, 0, 3, 450_000]
    assert [by_id[n].topic for n in (0, 40, 41, 42)] == [
        "general",
        "legal",
        "tables",
        "contacts",
    ]
    assert (by_id[-7].source, by_id[-7].probability) == (None, 1)
    assert (
        by_id[0].probability == by_id[20].probability == pytest.approx(0.5, abs=0.001)
    )
    assert half_mixture.sample(documents_df).count() == sum(
        row.sampled for row in decisions
    )
