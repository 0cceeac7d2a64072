"""Tests for b-bit MinHash and near-duplicate grouping against a brute-force reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from policylake.llm import frames, near_duplicates
from policylake.llm.minhash import MinHash
from policylake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from policylake.llm.tiles import find_local_components, find_spanning_edges
from tests.llm.support import (
    make_document,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    make_documents_with_invalid_ids,
    table,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def find_connected_components(n_nodes: int, edges) -> list[int]:
    roots = list(range(n_nodes))
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = [min_root if root == max_root else root for root in roots]
    return roots


def cluster_by_brute_force(texts: list[str], threshold_percent: int) -> list[tuple]:
    word_lists = [text.split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    edges = (
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    )
    roots = find_connected_components(len(texts), edges)
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)]


def make_numbered_words(start: int, n_shingles: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + n_shingles + 4))


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 8, 17])
def test_jaccard_estimates_are_corrected_for_hash_collisions(bits, shared):
    minhash = MinHash(0.85, bits=bits)
    texts = [make_numbered_words(100 * n, 20) for n in range(400)]
    texts += [
        make_numbered_words(100 * n, shared) if shared else f"other {n}"
        for n in range(400)
    ]
    signatures = b"".join(minhash.sketch(pa.array(texts))[2].to_pylist())
    assert len(signatures) == 800 * 256 * bits // 8
    left, right = np.frombuffer(signatures, np.uint64).reshape(2, 400, -1)
    estimates = minhash.estimates(left, right)
    match_prob = shared / 20 + (1 - shared / 20) / 2**bits
    assert estimates.mean() == pytest.approx(shared / 20, abs=0.01)
    assert estimates.std() < 1.15 * (match_prob * (1 - match_prob) / 256) ** 0.5 / (
        1 - 2**-bits
    )
    assert set(estimates >= minhash.least_estimate) == {shared == 17}


@pytest.mark.parametrize("count", [1, 2, 200])
def test_confirmed_matches_agree_with_exact_jaccard_similarity(count):
    texts = [generate_text(n, 1 + n % 25) for n in range(count)]
    matches = MinHash(0.2, shingle_words=1).confirmed([text.encode() for text in texts])
    word_sets = [set(text.split()) for text in texts]
    for i, words in enumerate(word_sets):
        expected = [
            5 * len(words & other_words) >= len(words | other_words)
            for other_words in word_sets
        ]
        assert matches(i, np.arange(count)).tolist() == expected


@given(st.sets(st.tuples(st.integers(0, 11), st.integers(0, 11))), st.integers(0, 4))
def test_local_components_match_brute_force(edges, n_preconnected):
    def matches(src, candidates):
        return np.array(
            [(src, dst) in edges or (dst, src) in edges for dst in candidates]
        )

    expected = find_connected_components(
        12, [*edges, *((0, node) for node in range(n_preconnected))]
    )
    assert find_local_components(12, n_preconnected, matches).tolist() == expected


def test_large_group_is_processed_in_bounded_tiles(spark):
    def make_matcher(payloads):
        assert len(payloads) <= 160
        values = np.array([int(payload) for payload in payloads])
        return lambda src, candidates: abs(values[candidates] - values[src]) <= 1

    # 900 identical values, a chain of values transitively connected to them, and isolated pairs.
    values = [0] * 900 + list(range(1, 101)) + [200 + 5 * (n // 2) for n in range(100)]
    members_df = spark.createDataFrame(
        list(enumerate(values)), "node long, value long"
    ).selectExpr(
        "1L group",
        "node",
        "1 weight",
        "-value centrality",
        "binary(string(value)) payload",
    )
    edges = to_sorted_tuples(
        find_spanning_edges(members_df, make_matcher, block_weight=50)
    )
    assert find_connected_components(1100, edges) == [0] * 1000 + [
        1000 + n // 2 * 2 for n in range(100)
    ]
    assert len(edges) < 10 * len(values)


@pytest.mark.parametrize("percent, small_blocks", [(85, False), (80, True)])
def test_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, percent, small_blocks
):
    if small_blocks:
        monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 30)
        monkeypatch.setattr(near_duplicates, "BLOCK_TEXT_BYTES", 40_000)
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    original = generate_text(0, 200)
    shared_prefix = generate_text(1, 80)
    texts = [
        *(replace_random_words(original, n, n % 7) for n in range(1, 150)),
        *(f"{shared_prefix} {generate_text(n, n % 30)}" for n in range(200, 260)),
        *(make_numbered_words(7 * n, 100) for n in range(40, 0, -1)),
        *(make_numbered_words(9000, n_shingles) for n_shingles in (100, percent)),
        *(make_numbered_words(8000, n_shingles) for n_shingles in (100, percent - 1)),
        *(generate_text(n) for n in range(300, 340)),
    ]
    documents_df = table(
        spark, "documents", (make_document(n, text) for n, text in enumerate(texts))
    )
    groups_df = find_near_duplicate_groups(documents_df, MinHash(percent / 100))
    assert to_sorted_tuples(groups_df) == cluster_by_brute_force(texts, percent)


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_documents() + make_documents_with_invalid_ids()
    rows += [
        make_document(21, rows[10]["text"] + " more"),
        make_document(22, "a A\na\ta a a a"),
    ]
    documents_df = with_conflicting_columns(table(spark, "documents", rows))
    groups = find_near_duplicate_groups(documents_df).toArrow()
    assert to_sorted_tuples(groups, "doc_id", "component_id", "kept") == [
        *[(None, None, True)] * 2,
        (None, 30, False),
        *((doc_id, doc_id, True) for doc_id in (-7, 0, 1, 2, 3, 4)),
        (5, 4, False),
        *((doc_id, doc_id, True) for doc_id in (6, 7, 20)),
        (21, 20, False),
        (22, 22, True),
        *[(30, 30, True)] * 4,
        (2**62, -7, False),
    ]
    shingle_counts = dict(to_sorted_tuples(groups, "doc_id", "n_shingles"))
    assert [shingle_counts[doc_id] for doc_id in (0, 1, 2, 3, 4, 22)] == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]

    deduplicated = drop_near_duplicates(documents_df).toArrow()
    assert set(to_sorted_tuples(deduplicated)) < set(to_sorted_tuples(documents_df))
    assert Counter(deduplicated["doc_id"].to_pylist()) == Counter(
        [None, None, -7, 0, 1, 2, 3, 4, 6, 7, 20, 22, 30, 30]
    )
