"""Replay recorded tables in batches to simulate stops, restarts and late-arriving data."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from policylake.functions.times import timestamp_lit
from policylake.schemas import ORDER_TABLES
from policylake.session import run_concurrently
from policylake.sources.dataset import Dataset
from policylake.storage import COMPRESSION

# The arrival timestamp column of each table.
ARRIVAL_COLUMNS = {
    "topic_messages": "record_time",
    "user_events": "ingested_at",
    "offset_commits": "committed_at",
    "dq_results": "ts",
    **dict.fromkeys(ORDER_TABLES, "created_at"),
}


def deliver_batches(
    tables: Mapping[str, DataFrame], target: Dataset, cutoffs: Sequence[datetime]
) -> Iterator[int]:
    """Deliver the tables in batches split at the cutoff times, yielding each 1-based batch number.

    Each table is read once. Its batches are then moved into the target dataset as whole
    directories, so even a running stream picks up each one in a single micro-batch.
    """
    staging_dir = target.folder / "waiting"

    def stage_batches(name: str) -> None:
        arrival_time = col(ARRIVAL_COLUMNS[name])
        batch_cases = (
            when(arrival_time < timestamp_lit(cutoff), batch_number)
            for batch_number, cutoff in enumerate(cutoffs, start=1)
        )
        batched_df = tables[name].withColumn(
            "delivery", coalesce(*batch_cases, lit(len(cutoffs) + 1))
        )
        writer = batched_df.write.option("compression", COMPRESSION).partitionBy(
            "delivery"
        )
        writer.parquet((staging_dir / name).path)
        target.location(name).make_folder()

    run_concurrently(target.spark, (partial(stage_batches, name) for name in tables))
    for batch_number in range(1, len(cutoffs) + 2):
        for name in tables:
            batch_dir = staging_dir / name / f"delivery={batch_number}"
            if batch_dir.exists():
                batch_dir.move_to(
                    target.location(name).numbered("delivery", batch_number)
                )
        yield batch_number
