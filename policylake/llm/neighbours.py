"""Approximate nearest neighbour search by cosine, using a k-means tree with calibrated recall.

The tree is fitted on a bounded sample and broadcast. Each vector is assigned to a leaf, and each
query lists the leaves it probes. Adjacent leaves are packed into cells, and the queries and vectors
of a cell are cogrouped in tiles of bounded size. To handle skew, a cell's vectors are hash-bucketed
into parts and its queries into lanes. Among duplicate vectors, only those that can win the
tie-break are scored.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from policylake.llm.arrays import to_list_array, concat_ranges, find_run_offsets
from policylake.llm.frames import (
    make_batch_builder,
    broadcast,
    column,
    join_narrow,
    map_batches,
    stored,
    deterministic_uniform,
    hash128,
)
from policylake.llm.kmeans_tree import KMeansTree, l2_normalize
from policylake.session import create_small_df

TILE_VECTORS = 4096
TILE_QUERIES = 4096
QUERIES_PER_BLOCK = 256
MIN_LEAF_SAMPLES = 8

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf int"
_MATCH_DTYPE = np.dtype(
    [("query_id", "i8"), ("vec_id", "i8"), ("score", "f8"), ("leaf", "i4")]
)


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the recall measured on the trial queries."""

    visits: int
    recall: float


class TreeIndex:
    """A k-means tree index over the valid vectors of a DataFrame.

    Rows with a null id are dropped from both vectors and queries. So are vectors that are null,
    empty or zero, contain a null or non-finite component, or differ from the most common indexed
    dimension. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other
    columns are ignored. The result is empty if there are no vectors or no queries.

    The tree is fitted on at most `sample_rows` vectors and targets `leaf_rows` vectors per leaf.
    """

    def __init__(
        self,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        branching: int = 32,
        leaf_rows: int = 128,
        sample_rows: int = 32_768,
    ) -> None:
        self.spark = vectors.sparkSession
        self.columns = (id_col, vector_col)
        dim_counts = (
            _filter_valid_vectors(vectors, *self.columns)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        self.length, total = dim_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        valid_df = self._usable(vectors)
        _, sample = _to_matrix(
            _sample_vectors(valid_df, total, sample_rows), self.length
        )
        leaf_samples = max(leaf_rows * len(sample) / max(total, 1), MIN_LEAF_SAMPLES)
        self.tree = KMeansTree(sample, branching, leaf_samples)
        self._shared_tree = tree_bc = broadcast(self.spark, self.tree)
        dim = self.length

        def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                yield *batch.columns, tree_bc.value.leaves_of(_to_matrix(batch, dim)[1])

        self.rows = stored(
            map_batches(
                _deduplicate_by_id(valid_df),
                assign_leaves,
                f"{_vector_schema_ddl(valid_df)}, leaf int",
            )
        )
        self.sizes = self._leaf_sizes(self.rows)
        self._contenders: dict[int, DataFrame] = {}

    def contenders(self, k: int) -> DataFrame:
        """Return the indexed rows that are candidates for a query's top k.

        Duplicate vectors tie, and ties are broken by the smaller id. Only the first k + 1
        duplicates in a leaf are needed: k, plus one in case the query itself is among them.
        """
        if k not in self._contenders:
            hashed = self.rows.withColumn("copies", hash128(col("leaf"), col("vector")))
            duplicate_rank = row_number().over(
                Window.partitionBy("copies").orderBy("id")
            )
            # Spark also applies this limit within each task, before the shuffle.
            cutoffs = hashed.withColumn("place", duplicate_rank).filter(
                col("place") == k + 1
            )
            with_cutoff = join_narrow(
                hashed, cutoffs.selectExpr("copies", "id AS last_id"), "copies"
            )
            candidates = with_cutoff.filter("last_id IS NULL OR id <= last_id")
            self._contenders[k] = candidates.select(self.rows.columns)
        return self._contenders[k]

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return query_id, rank, vec_id and score for each query's approximate k nearest vectors.

        Queries use the index's column names and never match their own id. Each probes `visits`
        leaves, or more if needed to reach k candidates. The score is the exact cosine similarity
        in double precision, and ties are broken by the smaller vec_id.
        """
        candidates = self.contenders(k)
        leaf_sizes = self._leaf_sizes(candidates)
        leaf_to_cell = _pack_leaves_into_cells(leaf_sizes)
        probes = stored(
            self._probes(
                _deduplicate_by_id(self._usable(queries)), leaf_to_cell, k, visits
            )
        )
        cell_sizes = np.bincount(leaf_to_cell, leaf_sizes)
        layout = [
            {
                "cell": cell,
                "parts": math.ceil(cell_sizes[cell] / TILE_VECTORS),
                "lanes": math.ceil(count / TILE_QUERIES),
            }
            for cell, count in probes.groupBy("cell").count().collect()
        ]

        def group_by_tile(
            df: DataFrame, vector_bucket: Column, query_bucket: Column
        ) -> GroupedData:
            # Build a separate DataFrame per side: the two sides of a cogroup must not share columns.
            layout_df = create_small_df(
                self.spark, layout, {"cell": "int", "parts": "int", "lanes": "int"}
            )
            tiled = df.join(F.broadcast(layout_df), "cell").withColumn(
                "part", vector_bucket
            )
            return tiled.withColumn("lane", query_bucket).groupBy(
                "cell", "part", "lane"
            )

        cell_lookup = [
            {"leaf": leaf, "cell": cell}
            for leaf, cell in enumerate(leaf_to_cell.tolist())
        ]
        cell_lookup = create_small_df(
            self.spark, cell_lookup, {"leaf": "int", "cell": "int"}
        )
        vectors = candidates.join(F.broadcast(cell_lookup), "leaf")
        tiles = group_by_tile(
            probes, _explode_buckets("parts"), _hash_bucket("lanes")
        ).cogroup(
            group_by_tile(vectors, _hash_bucket("parts"), _explode_buckets("lanes"))
        )
        build_batch = make_batch_builder(_MATCH_SCHEMA)
        dim = self.length

        def search_tile(probes: pa.Table, vectors: pa.Table) -> pa.Table:
            return pa.table(
                build_batch(_matches_to_columns(_search_tile(probes, vectors, dim, k)))
            )

        return _rank_top_k(tiles.applyInArrow(search_tile, _MATCH_SCHEMA), k).drop(
            "leaf"
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, trial_queries: int = 500
    ) -> Calibration:
        """Increase the probe count until recall minus two standard errors reaches the target.

        Recall is measured on at most `trial_queries` of the queries, against an exhaustive search.
        """
        if not 0 < recall <= 1 or k < 1:
            raise ValueError("recall must lie in (0, 1], and k be at least 1")
        queries = _deduplicate_by_id(self._usable(queries))
        ids, vectors = _to_matrix(
            _sample_vectors(queries, queries.count(), trial_queries), self.length
        )
        ground_truth = (
            self._exhaustive(ids, vectors, k).select("query_id", "leaf").toArrow()
        )
        query_ids, leaves = (values.to_numpy() for values in ground_truth)
        if not len(leaves):
            return Calibration(1, 1.0)
        required_visits = np.zeros(len(leaves), np.int64)
        for query_id, vector in zip(ids, vectors):
            query_mask = query_ids == query_id
            required_visits[query_mask] = self._visits_until(
                vector, leaves[query_mask].tolist()
            )
        visits = 1
        while True:
            trial_recall = float(np.mean(required_visits <= visits))
            if (
                trial_recall
                - 2
                * math.sqrt(trial_recall * (1 - trial_recall) / len(required_visits))
                >= recall
            ):
                return Calibration(visits, trial_recall)
            visits = math.ceil(visits * 1.05)

    def _leaf_sizes(self, df: DataFrame) -> np.ndarray:
        """Return row counts by tree node. The node count is less than twice the sample size."""
        sizes = np.zeros(len(self.tree.children), np.int64)
        for leaf, size in df.groupBy("leaf").count().collect():
            sizes[leaf] = size
        return sizes

    def _usable(self, vectors: DataFrame) -> DataFrame:
        return _filter_valid_vectors(vectors, *self.columns).filter(
            F.size("vector") == self.length
        )

    def _visits_until(self, query: np.ndarray, leaves: list[int]) -> list[int]:
        probe_ranks, remaining = {}, set(leaves)
        probe_order = (
            leaf for leaf in self.tree.best_bins_first(query) if self.sizes[leaf]
        )
        while remaining:
            leaf = next(probe_order)
            probe_ranks[leaf] = len(probe_ranks) + 1
            remaining.discard(leaf)
        return [probe_ranks[leaf] for leaf in leaves]

    def _exhaustive(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> DataFrame:
        queries_bc = broadcast(self.spark, (query_ids, queries))
        dim = self.length

        def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            top_k = _top_k_per_query([], k)
            for batch in batches:
                leaves = batch["leaf"].to_numpy()
                matches = _exact_knn(
                    *queries_bc.value, *_to_matrix(batch, dim), leaves, k
                )
                top_k = _top_k_per_query([top_k, matches], k)
            yield _matches_to_columns(top_k)

        return _rank_top_k(
            map_batches(self.contenders(k), scan_partition, _MATCH_SCHEMA), k
        )

    def _probes(
        self, queries: DataFrame, leaf_to_cell: np.ndarray, k: int, visits: int
    ) -> DataFrame:
        """Return one row per query and cell, listing the leaves to probe in that cell."""
        tree_bc, dim = self._shared_tree, self.length
        leaf_metadata_bc = broadcast(self.spark, (self.sizes.tolist(), leaf_to_cell))

        def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            leaf_sizes, leaf_to_cell = leaf_metadata_bc.value
            for batch in batches:
                for start in range(0, batch.num_rows, QUERIES_PER_BLOCK):
                    block = batch.slice(start, QUERIES_PER_BLOCK)
                    probe_orders = (
                        tree_bc.value.best_bins_first(row)
                        for row in _to_matrix(block, dim)[1]
                    )
                    probes = [
                        sorted(_select_probe_leaves(order, leaf_sizes, visits, k))
                        for order in probe_orders
                    ]
                    query_idx = np.repeat(
                        np.arange(len(probes)),
                        [len(query_leaves) for query_leaves in probes],
                    )
                    leaves = np.concatenate(probes).astype(np.int32)
                    offsets = find_run_offsets(query_idx << 32 | leaf_to_cell[leaves])
                    rows = block.take(query_idx[offsets[:-1]])
                    yield *rows.columns, leaf_to_cell[
                        leaves[offsets[:-1]]
                    ], to_list_array(leaves, offsets)

        return map_batches(
            queries,
            route_queries,
            f"{_vector_schema_ddl(queries)}, cell int, leaves array<int>",
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Build, calibrate and search an index. See TreeIndex for input filtering and output columns."""
    index = TreeIndex(vectors, id_col, vector_col)
    return index.search(queries, k, index.calibrate(queries, k, recall).visits)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(column(id_col).cast("bigint"), column(vector_col)).toDF(
        "id", "vector"
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    # A null component makes the sum null, and Spark treats NaN as greater than any number.
    return df.filter(col("id").isNotNull() & (F.abs(log(squared_norm)) < math.inf))


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _vector_schema_ddl(vectors: DataFrame) -> str:
    return f"id bigint, vector {dict(vectors.dtypes)['vector']}"


def _sample_vectors(vectors: DataFrame, total: int, max_rows: int) -> pa.Table:
    sampled = vectors.withColumn("draw", deterministic_uniform(col("id")))
    sampled = sampled.filter(col("draw") * total < 1.2 * max_rows + 20).distinct()
    return sampled.orderBy("draw", "vector").limit(max_rows).toArrow()


def _to_matrix(
    batch: pa.Table | pa.RecordBatch, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    values = pc.list_flatten(batch["vector"]).to_numpy().astype(np.float64)
    return batch["id"].to_numpy(), values.reshape(-1, dim)


def _hash_bucket(count: str) -> Column:
    return pmod(xxhash64(lit(count), "id"), col(count)).cast("int")


def _explode_buckets(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _pack_leaves_into_cells(leaf_sizes: np.ndarray) -> np.ndarray:
    """Return each node's cell, greedily packing consecutive leaves while they fit in one tile."""
    cells = np.zeros(len(leaf_sizes), np.int32)
    cell = 0
    cell_size = 0
    for node, size in enumerate(leaf_sizes.tolist()):
        if cell_size and cell_size + size > TILE_VECTORS:
            cell, cell_size = cell + 1, 0
        cells[node], cell_size = cell, cell_size + size
    return cells


def _select_probe_leaves(
    probe_order: Iterator[int], leaf_sizes: list[int], visits: int, k: int
) -> list[int]:
    leaves, num_candidates = [], 0
    for leaf in probe_order:
        if leaf_sizes[leaf]:
            leaves.append(leaf)
            num_candidates += leaf_sizes[leaf]
            if len(leaves) >= visits and num_candidates > k:
                break
    return leaves


def _search_tile(probes: pa.Table, vectors: pa.Table, dim: int, k: int) -> np.ndarray:
    (query_ids, queries), (ids, candidates) = _to_matrix(probes, dim), _to_matrix(
        vectors, dim
    )
    leaves = vectors["leaf"].to_numpy()
    probe_lists = probes["leaves"].combine_chunks()
    probe_rows = pc.list_parent_indices(probe_lists).to_numpy()
    probe_leaves = probe_lists.flatten().to_numpy()
    match_batches = []
    for leaf in np.unique(leaves):
        query_idx = probe_rows[probe_leaves == leaf]
        leaf_mask = leaves == leaf
        leaf_candidates = (ids[leaf_mask], candidates[leaf_mask], leaves[leaf_mask])
        match_batches.append(
            _exact_knn(query_ids[query_idx], queries[query_idx], *leaf_candidates, k)
        )
    return _top_k_per_query(match_batches, k)


def _exact_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vector_ids: np.ndarray,
    vectors: np.ndarray,
    leaves: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return each query's exact top k matches among the vectors.

    Rounding in a matrix product depends on position, so identical vectors can score differently.
    The product only shortlists candidates, which are then rescored pairwise to preserve ties.
    """
    unit_vectors = l2_normalize(vectors).T
    match_batches = []
    for start in range(0, len(queries), QUERIES_PER_BLOCK):
        block = slice(start, start + QUERIES_PER_BLOCK)
        approx_scores = l2_normalize(queries[block]) @ unit_vectors
        approx_scores[query_ids[block, None] == vector_ids] = -np.inf
        kth = max(len(vector_ids) - k, 0)
        thresholds = np.maximum(np.partition(approx_scores, kth, axis=1)[:, [kth]], -1)
        query_idx, vector_idx = np.nonzero(approx_scores >= thresholds - 1e-9)
        query_idx += start
        matches = np.empty(len(query_idx), _MATCH_DTYPE)
        matches["query_id"], matches["vec_id"] = (
            query_ids[query_idx],
            vector_ids[vector_idx],
        )
        matches["leaf"] = leaves[vector_idx]
        for offset in range(0, len(query_idx), TILE_VECTORS):
            chunk = slice(offset, offset + TILE_VECTORS)
            matches["score"][chunk] = _cosine_similarity(
                queries[query_idx[chunk]], vectors[vector_idx[chunk]]
            )
        match_batches.append(_top_k_per_query([matches], k))
    return _top_k_per_query(match_batches, k)


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )


def _top_k_per_query(match_batches: Iterable[np.ndarray], k: int) -> np.ndarray:
    matches = np.concatenate([np.empty(0, _MATCH_DTYPE), *match_batches])
    matches = matches[
        np.lexsort((matches["vec_id"], -matches["score"], matches["query_id"]))
    ]
    offsets = find_run_offsets(matches["query_id"])
    return matches[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]


def _matches_to_columns(matches: np.ndarray) -> list[np.ndarray]:
    return [matches[name] for name in _MATCH_DTYPE.names]


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score", "leaf")
    return ranked.filter(col("rank") <= k)
