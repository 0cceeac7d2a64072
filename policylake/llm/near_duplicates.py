"""Near-duplicate detection using b-bit MinHash, with every match verified on full shingle sets.

1. Sketch all texts in one scan. Documents with identical shingle sets become a single node.
2. Compare the signatures of nodes that share an LSH band, and cluster the candidate matches.
3. Fetch text for clustered nodes only, and build connected components from the verified matches.

Both comparisons run in bounded tiles (see `tiles`), without capping groups or listing all pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from policylake.llm.frames import (
    annotate_text,
    column,
    join_narrow,
    stored,
    row_struct,
    hash128,
)
from policylake.llm.minhash import SKETCH_SCHEMA, MinHash
from policylake.llm.tiles import find_spanning_edges
from policylake.operators.components import connected_components
from policylake.operators.joins import lookup

BLOCK_SIGNATURES = 4096
BLOCK_TEXT_BYTES = 2**20
# Overhead added to each text's size, to bound the number of members in a block of short texts.
MEMBER_BYTES = 512


def find_near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row.

    The full text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    size forms one shingle. Null, empty and blank texts have no shingles and never match.
    component_id is the smallest id in the connected component (nulls last), and `kept` is true when
    it equals the row's id. Rows that share an id are evaluated on their own text, so duplicate rows
    get the same result. Other columns are ignored, and empty input yields empty output.
    """
    return _assign_representatives(documents, minhash, id_col, text_col).select(
        "doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        col("doc_id").eqNullSafe(col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per group found by find_near_duplicate_groups.

    The row with the smallest id is kept, with ties broken by a hash of the text. Rows with the same
    id and text are deduplicated to one.
    """
    assignments = _assign_representatives(documents, minhash, id_col, text_col)
    is_leader = (col("row_key") == col("leader.row_key")).alias("stays")
    duplicates = stored(
        assignments.groupBy("row_key", is_leader)
        .count()
        .filter("NOT stays OR count > 1")
    )
    keyed_df = documents.select(
        row_struct(), _row_key(column(id_col), column(text_col))
    )
    deduped_df = join_narrow(
        keyed_df, duplicates.select("row_key"), "row_key", "left_anti"
    )
    duplicate_leader_keys = duplicates.filter("stays").select("row_key")
    if not duplicate_leader_keys.isEmpty():
        leader_copies = join_narrow(
            keyed_df, duplicate_leader_keys, "row_key", "left_semi"
        )
        deduped_df = deduped_df.unionByName(leader_copies.dropDuplicates(["row_key"]))
    return deduped_df.select("row.*")


def _row_key(doc_id: Column, text: Column) -> Column:
    """Build a 128-bit surrogate key from id and text, since ids may be null or duplicated."""
    return hash128(doc_id.isNull(), doc_id, text).alias("row_key")


def _assign_representatives(
    documents: DataFrame, minhash: MinHash, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's doc_id, row_key, n_shingles and group representative (`leader`)."""
    texts = documents.select(
        column(id_col).alias("doc_id"),
        _row_key(column(id_col), column(text_col)),
        column(text_col).alias("text"),
    )
    sketches = stored(
        annotate_text(texts, col("text"), minhash.sketch, SKETCH_SCHEMA).drop("text")
    )
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "row_key")
    nodes = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    nodes = nodes.agg(
        F.min(sort_key).alias("leader"),
        count("*").alias("copies"),
        first("signature").alias("signature"),
        first("bands").alias("bands"),
    )
    # Materialize the generated node ids so that recomputation cannot change them.
    nodes = stored(nodes.withColumn("node", monotonically_increasing_id()))

    clusters = _build_candidate_groups(nodes, minhash)
    components = _confirmed(texts, clusters, minhash)
    nodes = nodes.select("node", "fingerprint", "leader", "copies").join(
        components, "node", "left"
    )
    nodes = stored(
        nodes.filter("copies > 1 OR root IS NOT NULL").withColumn(
            "root", _root_or_self()
        )
    )
    leaders = nodes.groupBy("root").agg(F.min("leader").alias("leader"))
    leaders = lookup(nodes.select("fingerprint", "root"), leaders, ["root"]).drop(
        "root"
    )
    df = sketches.select("doc_id", "row_key", "n_shingles", "fingerprint")
    return lookup(df, leaders, ["fingerprint"]).withColumn(
        "leader", coalesce("leader", sort_key)
    )


def _root_or_self() -> Column:
    return coalesce("root", "node")


def _build_candidate_groups(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the group, centrality and row_key of every node with a candidate match.

    Centrality is the total size of a node's LSH buckets. It is highest for the original of a
    heavily copied document.
    """
    entries = nodes.select(explode("bands").alias("group"), "node")
    shared_buckets = entries.groupBy("group").count().filter("count > 1")
    entries = lookup(entries, shared_buckets, ["group"], "inner")
    # A node is in one bucket per band, so the collected list stays small.
    candidates = entries.groupBy("node").agg(
        collect_list("group").alias("groups"), F.sum("count").alias("centrality")
    )
    candidates = stored(
        candidates.join(nodes.select("node", "signature", "leader.row_key"), "node")
    )
    members = candidates.selectExpr(
        "explode(groups) AS group",
        "node",
        "1 AS weight",
        "centrality",
        "signature AS payload",
    )
    clusters = _find_components(
        find_spanning_edges(members, minhash.plausible, BLOCK_SIGNATURES)
    )
    return clusters.join(candidates, "node").selectExpr(
        "root AS group", "node", "centrality", "row_key"
    )


def _confirmed(texts: DataFrame, clusters: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the component of every node with a match verified by exact Jaccard similarity."""
    members = join_narrow(texts, clusters, "row_key", "inner").dropDuplicates(["node"])
    members = members.select(
        "group",
        "node",
        (octet_length("text").cast("bigint") + MEMBER_BYTES).alias("weight"),
        "centrality",
        col("text").cast("binary").alias("payload"),
    )
    return _find_components(
        find_spanning_edges(stored(members), minhash.confirmed, BLOCK_TEXT_BYTES)
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node with an edge, including the roots."""
    non_roots = connected_components(edges, edges.count())
    return non_roots.unionByName(
        non_roots.selectExpr("root AS node", "root").distinct()
    )
