"""Run lag and shape checks incrementally on growing topics, reading each message only once.

A stream maintains only the state these checks need: a sample of each topic's latest messages, the
last message in each partition, and each consumer group's latest offset commits.
"""

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from policylake.operators.versions import first_by_key
from policylake.plans.offsets import PARTITION_KEY, get_latest_commits
from policylake.plans.orders import union_tables
from policylake.quality.broker_checks import (
    run_lag_checks,
    run_shape_checks,
    get_latest_messages,
    get_topic_sample_sizes,
)
from policylake.schemas import MESSAGES, OFFSET_COMMITS
from policylake.sources.broker import MessageSource
from policylake.sources.tables import DimensionTable, TableSpec
from policylake.storage import snapshot
from policylake.streaming.runtime import CATCH_UP, run_service, start_stream
from policylake.warehouse import Warehouse

MONITOR_RESULTS = TableSpec(
    {
        "run_no": "int",
        "check_name": "string",
        "check_type": "string",
        "status": "string",
        "check_value": "bigint",
        "sampled": "bigint",
        "examples": "string",
    },
    key=("run_no", "check_name"),
)


class TopicMonitor:
    """A monitor for the topics referenced by `checks`. `results` has one row per run and check."""

    def __init__(self, checks: DataFrame, warehouse: Warehouse) -> None:
        self.checks = checks
        self.needs = get_topic_sample_sizes(checks)
        self.results = warehouse.table("topic_watch", MONITOR_RESULTS)
        # Different topics or sample sizes require different state, so they get a new checkpoint.
        config_hash = hashlib.sha256(
            json.dumps(self.needs, sort_keys=True).encode()
        ).hexdigest()
        self._progress = warehouse.progress(f"topic_watch_{config_hash[:12]}")
        self._ends = DimensionTable(
            self._progress / "ends", TableSpec({**MESSAGES, **OFFSET_COMMITS})
        )

    def run(self, source: MessageSource, commits: DataFrame) -> None:
        """Ingest new messages and offset commits, then run the checks."""
        if self.needs:
            stream_df = union_tables([source.stream(list(self.needs)), commits])
            run_service(
                [start_stream(stream_df, self._take_in, self._progress, CATCH_UP)]
            )
        messages, committed_offsets = _split_messages_and_commits(self._ends.read())
        outcomes = union_tables(
            [
                run_lag_checks(
                    self.checks, lambda sample_sizes: messages, committed_offsets
                ),
                run_shape_checks(self.checks, lambda sample_sizes: messages),
            ]
        )
        results = outcomes.join(
            self.checks.select("check_name", "check_type"), "check_name"
        )
        run_no = lit(self.results.run_no() + 1)
        self.results.append(
            results.withColumn("run_no", run_no).select(*MONITOR_RESULTS.columns)
        )
        self.results.begin_run()

    def _take_in(self, batch_df: DataFrame, batch_no: int) -> None:
        """Idempotently merge the batch's latest messages and commits into the stored state."""
        batch_state = snapshot(self._reduced(batch_df))
        self._ends.replace(
            self._reduced(batch_state.unionByName(self._ends.read()).distinct())
        )

    def _reduced(self, df: DataFrame) -> DataFrame:
        messages, commits = _split_messages_and_commits(df)
        latest_messages = get_latest_messages(messages, self.needs).select(*MESSAGES)
        last_per_partition = first_by_key(messages, PARTITION_KEY, [desc("msg_offset")])
        return union_tables(
            [
                latest_messages.union(last_per_partition).distinct(),
                get_latest_commits(commits),
            ]
        )


def _split_messages_and_commits(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a unioned DataFrame into messages and offset commits."""
    is_commit = col("consumer_group").isNotNull()
    return df.filter(~is_commit).select(*MESSAGES), df.filter(is_commit).select(
        *OFFSET_COMMITS
    )
