"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the length of the longest chain, and no iteration adds edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from policylake.operators.joins import lookup
from policylake.storage import snapshot

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    input_edges: DataFrame, edge_count: int | None = None
) -> DataFrame:
    """Return (node, root) rows, where root is the smallest node ID in the node's component.

    The input must have two bigint columns. Roots and nodes with only self-loops are omitted from
    the result. If `edge_count` is given, edges are coalesced to about one full chunk per task,
    which reduces the number of iterations.
    """
    src, dst = (col(name) for name in input_edges.columns)
    edges = input_edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        edges = edges.distinct()
        if edge_count is not None:
            edges = edges.coalesce(edge_count // EDGES_PER_CHUNK + 1)
        edges = snapshot(_contract_chunks(edges, EDGES_PER_CHUNK))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    roles = edges.selectExpr("stack(2, node, 1, 0, root, 0, 1) AS (id, roots, members)")
    counts = roles.groupBy("id").agg(
        F.sum("roots").alias("roots"), F.max("members").alias("members")
    )
    return counts.filter("roots + members > 1").isEmpty()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, min_neighbours, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return lookup(edges, _get_min_neighbours(edges), ["node"]).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _contract_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Contract components locally, in bounded chunks of each partition, to save iterations."""

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        node_ids, inverse = np.unique(endpoints, return_inverse=True)
        high, low = inverse.reshape(endpoints.shape)
        parent = np.arange(len(node_ids))
        while len(high):
            np.minimum.at(parent, high, low)
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            low, high = np.sort([parent[high], parent[low]], axis=0)
            low, high = low[low != high], high[low != high]
        non_root_mask = parent != np.arange(len(node_ids))
        return pa.record_batch(
            {"node": node_ids[non_root_mask], "root": node_ids[parent[non_root_mask]]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            num_rows += batch.num_rows
            if num_rows >= edges_per_chunk:
                yield contract_chunk(chunk)
                chunk, num_rows = [], 0
        if num_rows:
            yield contract_chunk(chunk)

    return edges.mapInArrow(contract_partition, "node bigint, root bigint")
