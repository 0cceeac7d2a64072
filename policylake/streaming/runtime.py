"""Helpers for starting streaming queries and running several of them as one service."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import (
    FIRST_COMPLETED,
    FIRST_EXCEPTION,
    ThreadPoolExecutor,
    wait,
)
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from policylake.session import session_settings
from policylake.sources.tables import VersionedTable
from policylake.storage import Location

TRIGGER_INTERVAL = "10 seconds"

# On a mounted disk, Spark's default checkpoint file manager spawns several processes per file.
_CHECKPOINT_MANAGER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and state partition settings for a streaming query.

    With an interval, the query triggers a micro-batch at that interval until stopped. Without one,
    it processes the available data and terminates. The state partition count is fixed on first
    start; it defaults to the session's shuffle partitions if set, otherwise to one per core.
    """

    interval: str | None = None
    state_partitions: int | None = None


CATCH_UP = StreamConfig()
LOW_LATENCY = StreamConfig("50 milliseconds")


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: Location,
    config: StreamConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a foreachBatch query, resuming from its checkpoint if there is one.

    The last batch is replayed after a failure, so `write_batch` must be idempotent.
    """
    spark = df.sparkSession
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    shuffle_partitions_key = "spark.sql.shuffle.partitions"
    settings = {
        shuffle_partitions_key: config.state_partitions
        or spark.conf.get(shuffle_partitions_key, None)
        or spark.sparkContext.defaultParallelism,
        # Run a no-data micro-batch whenever the watermark advances. It evicts state and ensures
        # the next batch filters late rows by the new watermark instead of the previous one.
        "spark.sql.streaming.noDataMicroBatches.enabled": True,
        **(
            _CHECKPOINT_MANAGER_SETTINGS
            if checkpoint_dir.uri().startswith("file:")
            else {}
        ),
    }
    name = checkpoint_dir.path.rpartition("/")[2]
    with session_settings(spark, settings):
        return (
            df.writeStream.queryName(f"{name}-{uuid.uuid4().hex[:8]}")
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint_dir.path)
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )


def begin_run_if_no_checkpoint(table: VersionedTable, checkpoint_dir: Location) -> None:
    """Begin a new table run if the stream that writes to it has no checkpoint."""
    if not checkpoint_dir.exists():
        table.begin_run()


def run_service(
    queries: Iterable[StreamingQuery], config: StreamConfig = CATCH_UP
) -> None:
    """Await a group of streaming queries and stop all of them on exit.

    If a query fails, the service exits and raises its exception. Otherwise it exits when all
    queries have caught up or, with an interval trigger, when any query is stopped.
    """
    started_queries = []
    with ThreadPoolExecutor(max_workers=32) as pool:
        try:
            started_queries.extend(queries)
            futures = [pool.submit(query.awaitTermination) for query in started_queries]
            wait(
                futures,
                return_when=FIRST_COMPLETED if config.interval else FIRST_EXCEPTION,
            )
        finally:
            for query in started_queries:
                query.stop()
    for future in futures:
        future.result()


@contextmanager
def kept_running(queries: Iterable[StreamingQuery]) -> Iterator[Callable[[], None]]:
    """Yield a function that waits for each query to catch up, in order. Stop all queries on exit."""
    started_queries = []

    def process_all_available() -> None:
        for query in started_queries:
            query.processAllAvailable()

    with ExitStack() as stack:
        for query in queries:
            stack.callback(query.stop)
            started_queries.append(query)
        yield process_all_available
