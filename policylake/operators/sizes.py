"""Helpers for estimating DataFrame sizes and balancing partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

# Spark's minimum file split size, which can hold 100,000 compressed messages.
MIN_SPLIT_BYTES = 4 * 2**20
REPARTITION_TASK_BYTES = 512 * 2**10
# A broadcast collects the whole table on the driver, and a stream repeats it every micro-batch.
# This limit applies to file size; the rows can be more than ten times larger in memory.
BATCH_BROADCAST_BYTES = 64 * 2**10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan broadcasts, which is very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(df: DataFrame) -> int:
    """The session's spark.sql.autoBroadcastJoinThreshold in bytes."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def can_broadcast(df: DataFrame, per_batch: bool = False) -> bool:
    """Return whether `df` is small enough to broadcast once, or every batch if `per_batch`."""
    threshold = get_broadcast_threshold(df)
    return estimate_size_bytes(df) <= (
        min(threshold, BATCH_BROADCAST_BYTES) if per_batch else threshold
    )


def repartition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by`, staying balanced even if most rows share a sort key.

    The source partition ID breaks ties. Unlike a random number, it is stable across task retries.
    """
    with_partition_id = df.withColumn("_source", spark_partition_id())
    return with_partition_id.repartitionByRange(*order_by, "_source").drop("_source")


def repartition_if_small(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition an input with too few splits to use all cores, before expensive per-row work.

    Streaming inputs and inputs large enough to use all cores are never shuffled.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // REPARTITION_TASK_BYTES,
    )
    return (
        df.repartition(num_partitions, partition_col)
        if num_partitions > 2 * (size_bytes // MIN_SPLIT_BYTES + 1)
        else df
    )
