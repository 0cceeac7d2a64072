"""Consume an event backlog from any message source in batches with a bounded message count.

A file source can only limit the files per batch, not the rows. The backlog is therefore split into
chunks up front, and each chunk is fed to the event log stream once the previous one is processed.
"""

import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, lit

from policylake.operators.running import row_number, with_running_aggregates
from policylake.schemas import EVENT_TOPIC, MESSAGES
from policylake.sources.broker import (
    Intake,
    MessageArchive,
    MessageSource,
    MessageRange,
    get_partition_offset,
)
from policylake.sources.tables import TableSpec
from policylake.storage import Location
from policylake.streaming.event_log import start_event_log
from policylake.streaming.runtime import LOW_LATENCY, kept_running
from policylake.warehouse import Warehouse

CONSUMER_GROUP = "backlog_reader"
# One row per message, with its batch number (1-based) and its partition's lag after that batch.
CONSUMPTION_LOG = TableSpec(
    {
        "partition_id": "bigint",
        "msg_offset": "bigint",
        "outcome": "string",
        "batch_no": "bigint",
        "lag_after": "bigint",
    },
    key=("partition_id", "msg_offset"),
)


class BacklogConsumer:
    """An event topic consumer that populates the event log and records each consumed message."""

    def __init__(
        self,
        source: MessageSource,
        users: Callable[[], DataFrame],
        warehouse: Warehouse,
    ) -> None:
        self.source = source
        self.users = users
        self.warehouse = warehouse
        self.record = warehouse.table("intake_record", CONSUMPTION_LOG)
        self._folder = warehouse.root / "backlog"
        self._ends = self._folder / "_ends.json"

    def work_off(self, options: Intake = Intake(), batches: int | None = None) -> None:
        """Consume the entire backlog, or at most `batches` batches. Later calls resume from there."""
        input_dir = self._folder / "taken"
        input_dir.make_folder()
        messages = MessageArchive(input_dir).stream(
            [EVENT_TOPIC], Intake(file_limit=None)
        )
        query = start_event_log(
            messages,
            self.users,
            self.warehouse,
            LOW_LATENCY,
            CONSUMER_GROUP,
            after_batch=self._note,
        )
        with kept_running([query]) as process_all_available:
            process_all_available()
            if not self._portions():
                self._cut(options)
            for chunk in self._portions()[:batches]:
                chunk.move_to(input_dir / uuid.uuid4().hex)
                process_all_available()

    def _portions(self) -> list[Location]:
        """List the pending chunk directories in order."""
        pending_dir = self._folder / "waiting"
        return [
            pending_dir / split_id / name
            for split_id in pending_dir.names()
            for name in (pending_dir / split_id).names()
        ]

    def _cut(self, options: Intake) -> None:
        """Split unread messages into chunks, round-robin across topic partitions."""
        start = options.starting_offsets
        if start == "latest":
            raise ValueError("there is no backlog after the latest message")
        start_offsets = {} if start == "earliest" else start.get(EVENT_TOPIC, {})
        unread_range = MessageRange(
            {**start_offsets, **self.warehouse.committed_offsets(CONSUMER_GROUP)}
        )
        end_offsets = self.source.ends({EVENT_TOPIC: 1}).groupBy("partition_id")
        end_offsets = dict(end_offsets.agg(F.max("msg_offset") + 1).collect())
        self._ends.save_state(end_offsets)
        messages = self.source.read(
            [EVENT_TOPIC], replace(unread_range, end_offsets=end_offsets)
        )
        messages = with_running_aggregates(
            messages, ["partition_id"], ["msg_offset"], turn=row_number()
        )
        messages = with_running_aggregates(
            messages, ["topic"], ["turn", "partition_id"], place=row_number()
        )
        chunk_id = format_string("%012d", expr(f"(place - 1) div {options.limit:d}"))
        chunks = messages.select(*MESSAGES, chunk_id.alias("portion")).hint(
            "rebalance", "portion"
        )
        with (self._folder / "waiting" / uuid.uuid4().hex).drafted() as staging_dir:
            chunks.write.partitionBy("portion").parquet(staging_dir.path)

    def _note(self, decoded: DataFrame, batch_no: int) -> None:
        end_offsets = {
            int(partition): end for partition, end in self._ends.load_state().items()
        }
        committed_offsets = self.warehouse.committed_offsets(CONSUMER_GROUP)
        self.record.append(
            decoded.select(
                "partition_id",
                "msg_offset",
                expr("if(reason IS NULL, 'accepted', 'quarantined') AS outcome"),
                lit(batch_no + 1).cast("bigint").alias("batch_no"),
                (
                    get_partition_offset(end_offsets)
                    - get_partition_offset(committed_offsets)
                ).alias("lag_after"),
            )
        )
