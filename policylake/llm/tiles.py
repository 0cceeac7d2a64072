"""Connect matching members within groups of any size, without materializing all pairs.

Each group is split into blocks of bounded weight, and a task processes one tile (one or two blocks)
at a time. A tile emits only a spanning forest of its matches, with at most one edge per member.

The first pass replicates the group's most central member, the pivot, to every block. In a group of
near-duplicates almost all members connect to it and never need to be compared with each other. The
second pass compares the remaining members against all blocks, so no connection is missed.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from policylake.llm.frames import CHUNK_ROWS, iter_rows, map_batches, stored
from policylake.llm.minhash import Matcher
from policylake.operators.joins import lookup

# The first pass mostly compares against the pivot, so it can split a large group into blocks that
# are smaller by this factor.
REFINEMENT_FACTOR = 16


def find_spanning_edges(
    members: DataFrame,
    matcher_factory: Callable[[list[bytes]], Matcher],
    block_weight: int,
) -> DataFrame:
    """Return (node, root) edges with the same connected components as all within-group matches.

    `members` is read several times and has the columns group, node, weight, centrality and payload.
    `matcher_factory` builds a Matcher from the payloads of a tile.
    """

    def count_blocks(weight: Column) -> Column:
        return ceil(F.sum(weight) / block_weight)

    is_settled = col("settled")
    weight = col("weight")
    groups = members.groupBy("group").agg(
        count_blocks(weight * REFINEMENT_FACTOR).alias("blocks"),
        max_by("node", "centrality").alias("pivot"),
    )
    large_groups = stored(groups.filter(col("blocks") > REFINEMENT_FACTOR))
    is_pivot = col("node").eqNullSafe(col("pivot"))
    block = coalesce(_assign_block(col("blocks")), lit(0))
    tile_ids = when(is_pivot, _index_sequence(col("blocks"))).otherwise(array(block))
    pass_input = lookup(members, large_groups, ["group"]).withColumn(
        "settled", lit(False)
    )
    first_pass_edges = stored(
        _connect_within_tiles(pass_input, tile_ids, is_pivot, matcher_factory)
    )
    if large_groups.isEmpty():
        return first_pass_edges.select("node", "root")

    with_roots = lookup(
        lookup(members, large_groups, ["group"], "inner"),
        first_pass_edges,
        ["group", "node"],
    )
    with_roots = stored(
        with_roots.withColumn("settled", coalesce("root", "node") == col("pivot"))
    )
    block_counts = with_roots.groupBy("group").agg(
        count_blocks(when(~is_settled, weight)).alias("open_blocks"),
        count_blocks(when(is_settled, weight)).alias("settled_blocks"),
    )
    pass_input = lookup(
        with_roots, block_counts.filter("open_blocks > 0"), ["group"], "inner"
    )
    second_pass_edges = stored(
        _connect_within_tiles(
            pass_input, _block_pair_tiles(), is_settled, matcher_factory
        )
    )
    return first_pass_edges.unionByName(second_pass_edges).select("node", "root")


def find_local_components(
    num_nodes: int, num_connected: int, matcher: Matcher
) -> np.ndarray:
    """Label each node with the smallest index in its connected component.

    The first `num_connected` nodes start in one component. The outer loop skips nodes already
    connected to node 0, because all other nodes are compared with them in their own iterations.
    """
    roots = np.arange(num_nodes)
    unvisited = np.ones(num_nodes, bool)
    roots[:num_connected] = 0
    for node in range(num_connected, num_nodes):
        if node and not roots[node]:
            continue
        unvisited[node] = False
        candidates = np.flatnonzero(unvisited & (roots != roots[node]))
        if len(candidates) and len(matches := candidates[matcher(node, candidates)]):
            merge_mask = np.zeros(num_nodes, bool)
            merge_mask[roots[matches]] = merge_mask[roots[node]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return roots


def _index_sequence(count: Column) -> Column:
    return sequence(expr("0L"), count - 1)


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _block_pair_tiles() -> Column:
    """Return a member's tile ids, one for each pairing of its block with another block.

    Pairs of settled blocks (already connected to the pivot) are skipped. Open blocks are numbered
    first.
    """
    is_settled = col("settled")
    open_blocks = col("open_blocks")
    total_blocks = open_blocks + col("settled_blocks")
    block = when(
        is_settled, open_blocks + _assign_block(col("settled_blocks"))
    ).otherwise(_assign_block(open_blocks))
    other_blocks = array_remove(
        _index_sequence(when(is_settled, open_blocks).otherwise(total_blocks)), block
    )
    return transform(
        other_blocks,
        lambda other: least(block, other) * total_blocks + greatest(block, other),
    )


def _connect_within_tiles(
    members: DataFrame,
    tile_ids: Column,
    sort_first: Column,
    matcher_factory: Callable[[list[bytes]], Matcher],
) -> DataFrame:
    """Return an edge from each non-root member to the root of its component within each tile."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        edges = []
        for (group, _), tile_rows in groupby(iter_rows(batches), itemgetter(0, 1)):
            _, _, nodes, is_settled, payloads = zip(*tile_rows)
            roots = find_local_components(
                len(nodes), sum(is_settled), matcher_factory(list(payloads))
            ).tolist()
            edges += [
                (group, nodes[i], nodes[root])
                for i, root in enumerate(roots)
                if i != root
            ]
            if len(edges) >= CHUNK_ROWS:
                yield list(zip(*edges))
                edges = []
        if edges:
            yield list(zip(*edges))

    partitioned = members.withColumn("tile", explode(tile_ids)).repartition(
        "group", "tile"
    )
    sort_keys = ["group", "tile", sort_first.desc(), desc("centrality"), "node"]
    sorted_df = partitioned.sortWithinPartitions(sort_keys).select(
        "group", "tile", "node", "settled", "payload"
    )
    return map_batches(sorted_df, emit_edges, "group bigint, node bigint, root bigint")
