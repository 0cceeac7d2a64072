"""Skew-resistant joins that spread hot keys across multiple tasks."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from policylake.operators.sizes import get_broadcast_threshold, can_broadcast
from policylake.session import get_shuffle_partitions
from policylake.storage import snapshot

# The most frequent keys in a sample of the facts are salted, which adds at most
# MAX_SALTED_KEYS * NUM_SALTS rows to the lookup table. All other keys are joined unsalted.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
MAX_SALTED_KEYS = 500
NUM_SALTS = 256

MAX_BROADCAST_IDS = 500_000
TILE_ROWS = 1000


def lookup(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join arbitrarily skewed facts to a lookup table with one row per key.

    `how` is inner, left, left_semi or left_anti. No broadcast hint is added: Spark broadcasts the
    table only if it is below the broadcast threshold. Otherwise, adaptive query execution (AQE)
    splits skewed partitions, or hot keys are salted if AQE is disabled. AQE detects skew by
    compressed size, so prefer salted_lookup when the facts may be mostly duplicates of one row.

    Spark splits a skewed join only if both inputs come directly from a shuffle. A table that was
    just aggregated by the join key would keep its partitioning and prevent this, so the key's hash
    is added as an extra join column to force a new shuffle.
    """
    if not _is_skew_join_enabled(facts):
        return salted_lookup(facts, table, on, how)
    hash_expr = _key_hash(facts, on)
    facts, table = (df.selectExpr("*", hash_expr) for df in (facts, table))
    return facts.join(table, ["_key_hash", *on], how).drop("_key_hash")


def sampled(df: DataFrame) -> DataFrame:
    """Return a sample for detecting hot keys."""
    return df.sample(SAMPLE_FRACTION, seed=0)


def salted_lookup(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    sample: DataFrame | None = None,
    per_batch: bool = False,
) -> DataFrame:
    """Join like lookup, but without relying on AQE, which stateful streams do not support.

    If the table is too large to broadcast, hot keys are salted across many tasks, and only their
    lookup rows are replicated. Detecting hot keys requires a scan of the facts. If that is
    expensive or the facts are streaming, pass the `sampled` rows of a DataFrame with the same keys
    as `sample`. Set `per_batch` for joins that run in every micro-batch, so that only very small
    tables are broadcast.
    """
    if can_broadcast(table, per_batch):
        # This path is unsalted, so force a broadcast regardless of any join hint on the table.
        return facts.join(broadcast(table), list(on), how)
    hash_expr = _key_hash(facts, on)
    sample = sampled(facts) if sample is None else sample
    key_counts = (
        sample.groupBy(expr(hash_expr)).count().filter(col("count") >= MIN_SAMPLED_ROWS)
    )
    hot_key_hashes = [
        key_hash
        for key_hash, _ in key_counts.orderBy(desc("count")).take(MAX_SALTED_KEYS)
    ]
    salt_count = when(_isin_numbers("_key_hash", hot_key_hashes), NUM_SALTS).otherwise(
        1
    )
    # The partition ID spreads duplicate rows across salts. A random salt would change on retry.
    salt = pmod(F.hash(*facts.columns, spark_partition_id()), salt_count)
    salted_facts = facts.selectExpr("*", hash_expr).withColumn("_salt", salt)
    salted_table = table.selectExpr("*", hash_expr).withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    salted_table = force_shuffle_join(salted_table) if per_batch else salted_table
    return salted_facts.join(salted_table, ["_key_hash", "_salt", *on], how).drop(
        "_key_hash", "_salt"
    )


def force_shuffle_join(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is collected on one machine for a broadcast."""
    return table.hint("merge")


def semi_join(facts: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the facts whose join key appears in `keys`, which may contain duplicates."""
    return lookup(facts, keys.select(*on).distinct(), on, "left_semi")


def filter_to_batch_ids(
    table: DataFrame, batch: DataFrame, id_col: str, batch_size: int
) -> DataFrame:
    """Pre-filter a large table to a small batch's IDs to avoid shuffling all of it in a join."""
    if batch_size > MAX_BROADCAST_IDS or can_broadcast(table, per_batch=True):
        return table
    return table.join(broadcast(batch.select(id_col).distinct()), id_col, "left_semi")


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join that tolerates skew on both sides.

    On each side, a key's rows are hashed into buckets of about TILE_ROWS. Each pair of buckets is
    joined as a separate tile, which limits a key's output to about TILE_ROWS squared rows per
    tile. Each side is read twice.
    """
    keys = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    bucket_counts = keys.groupBy(*on).agg(
        ceil(count_if(col("_is_left")) / TILE_ROWS).alias("_lefts"),
        ceil(count_if(~col("_is_left")) / TILE_ROWS).alias("_rights"),
    )
    bucket_counts = snapshot(bucket_counts.filter("_lefts > 0 AND _rights > 0"))
    tile_key = [*on, "_left", "_right"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        bucket = pmod(xxhash64(*df.columns), col(f"{side}s")).alias(side)
        other_buckets = expr(
            f"explode(sequence(0L, {other_side}s - 1)) AS {other_side}"
        )
        tiled = lookup(df, bucket_counts, on, "inner").select(
            *df.columns, bucket, other_buckets
        )
        # Set the partition count explicitly, since Spark would derive it from the small input.
        return tiled.repartition(get_shuffle_partitions(df.sparkSession), *tile_key)

    joined = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left"), tile_key
    )
    return joined.drop("_left", "_right")


class AffectedKeys:
    """The distinct keys affected by a batch, used to filter a large history table.

    The keys are checkpointed, measured, and broadcast if small enough. Without this, Spark would
    only learn their size after it had started shuffling the history.
    """

    def __init__(self, keys: DataFrame, on: Sequence[str]) -> None:
        self.rows, self.on = snapshot(keys), on
        (size_bytes,) = self.rows.selectExpr(
            "sum(octet_length(to_json(struct(*))))"
        ).first()
        self.is_small = (size_bytes or 0) <= get_broadcast_threshold(keys)

    def find(self, history: DataFrame) -> DataFrame:
        """Return the history rows that match an affected key."""
        keys = broadcast(self.rows) if self.is_small else self.rows
        return lookup(history, keys, self.on, "left_semi")


def _key_hash(facts: DataFrame, on: Sequence[str]) -> str:
    """Build the SQL for _key_hash, casting so that equal keys of different widths hash the same."""
    dtypes = dict(facts.dtypes)
    key_sql = ", ".join(f"try_cast(`{name}` AS {dtypes[name]})" for name in on)
    return f"xxhash64({key_sql}) AS _key_hash"


def _isin_numbers(column: str, numbers: Iterable[int]) -> Column:
    """Build an IN predicate in SQL, since Column.isin makes one JVM call per value."""
    literals = ", ".join(f"{number:d}L" for number in numbers)
    return expr(f"`{column}` IN ({literals})" if literals else "false")


def _is_skew_join_enabled(df: DataFrame) -> bool:
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(df.sparkSession.conf.get(name).lower() == "true" for name in config_keys)
