"""Tests for k-means tree nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from policylake.llm import neighbours
from policylake.llm.kmeans_tree import KMeansTree
from policylake.llm.neighbours import TreeIndex, find_nearest_neighbours
from tests.llm.support import table, with_conflicting_columns
from tests.support import to_sorted_tuples


def make_embeddings_df(spark, id_vector_pairs):
    rows = (
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in id_vector_pairs
    )
    return with_conflicting_columns(table(spark, "embeddings", rows))


def make_clustered_vectors(count: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 24))[rng.integers(0, 40, count)]
    scales = rng.uniform(0.1, 9, (count, 1))
    return ((centres + spread * rng.normal(size=(count, 24))) * scales).astype(
        np.float32
    )


def compute_cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(vectors))


def test_best_bin_first_visits_every_leaf_once():
    vectors = make_clustered_vectors(2000, 0.3).astype(float)
    tree = KMeansTree(vectors, branching=4, leaf_samples=30)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    visit_orders = [list(tree.best_bins_first(vector)) for vector in vectors[:100]]
    assert len(leaves) > 60 and all(sorted(order) == leaves for order in visit_orders)
    assert (
        np.mean([order[0] for order in visit_orders] == tree.leaves_of(vectors[:100]))
        > 0.9
    )


@pytest.mark.parametrize("spread, most_visited", [(0.3, 0.15), (50.0, 0.8)])
def test_calibrated_search_meets_target_recall(
    spark, monkeypatch, spread, most_visited
):
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 200)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 100)
    vectors = make_clustered_vectors(3000, spread)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = TreeIndex(embeddings_df, leaf_rows=40, sample_rows=1500)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    visits, recall = index.calibrate(queries_df, 5, recall=0.93, trial_queries=100)
    assert recall >= 0.93 and visits < most_visited * np.count_nonzero(index.sizes)
    assert index.sizes.sum() == len(vectors)

    results = to_sorted_tuples(index.search(queries_df, 5, visits))
    similarities = compute_cosine_similarities(vectors)
    assert [row[:2] for row in results] == [
        (q, r) for q in range(0, 3000, 10) for r in range(1, 6)
    ]
    assert all(
        math.isclose(score, similarities[q, v], abs_tol=1e-12)
        for q, _, v, score in results
    )
    nearest_ids = np.argsort(-similarities, axis=1)[:, :5]
    assert (
        np.mean([vec_id in nearest_ids[query_id] for query_id, _, vec_id, _ in results])
        >= 0.9
    )


def test_ties_in_multi_tile_leaf_are_broken_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 50)
    vectors = make_clustered_vectors(900, 1.0)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IN (3, 600)"), k=3
    )
    assert to_sorted_tuples(neighbours_df, "query_id", "rank", "vec_id") == [
        *((3, rank, vec_id) for rank, vec_id in enumerate((0, 6, 9), 1)),
        *((600, rank, vec_id) for rank, vec_id in enumerate((0, 3, 6), 1)),
    ]


def test_prunes_excess_duplicate_vectors_without_changing_results(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 50)
    vectors = make_clustered_vectors(900, 1.0)
    vectors[::3] = vectors[0]
    # These near-duplicates land in the same leaf as the exact duplicates but must not be pruned.
    vectors[1::3] = vectors[0] + 0.001 * vectors[1::3]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = TreeIndex(embeddings_df, leaf_rows=900)
    candidate_ids = [
        vec_id for (vec_id,) in to_sorted_tuples(index.contenders(3), "id")
    ]
    assert candidate_ids == [n for n in range(900) if n % 3 or n <= 9]

    results = to_sorted_tuples(
        index.search(embeddings_df, 3, visits=900), "query_id", "rank", "vec_id"
    )
    nearest_ids = np.argsort(
        -compute_cosine_similarities(vectors).round(13), axis=1, kind="stable"
    )[:, :3]
    assert [vec_id for _, _, vec_id in results] == nearest_ids.ravel().tolist()


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 1, 1],
    ]
    valid_vector_rows = [
        (1, [1, 0]),
        (2, [3e38, 3e38]),
        (3, [-1e-40, 0]),
        (3, [-1e-40, 0]),
        (None, [1, 0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)]
    )
    diagonal_cosines = pytest.approx(math.sqrt(0.5)), pytest.approx(-math.sqrt(0.5))
    assert to_sorted_tuples(find_nearest_neighbours(embeddings_df, embeddings_df)) == [
        (1, 1, 2, diagonal_cosines[0]),
        (1, 2, 3, -1),
        (2, 1, 1, diagonal_cosines[0]),
        (2, 2, 3, diagonal_cosines[1]),
        (3, 1, 2, diagonal_cosines[1]),
        (3, 2, 1, -1),
    ]


def test_returns_no_neighbours_without_other_vectors(spark):
    single_row_df = make_embeddings_df(spark, [(1, [2.0])])
    assert find_nearest_neighbours(single_row_df, single_row_df).isEmpty()
    assert find_nearest_neighbours(single_row_df.limit(0), single_row_df).isEmpty()
