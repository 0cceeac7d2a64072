"""Tests for the broadcast, shuffle and storage behavior of streaming micro-batches."""

import os
import re

import pyarrow.parquet as pq
import pytest
from policylake.sources.broker import Intake, MessageArchive
from policylake.sources.tables import StreamBuffer
from policylake.streaming.backlog import BacklogConsumer
from tests.support import (
    append_rows,
    event,
    make_event_json,
    get_final_plan,
    financial,
    make_message,
    to_sorted_tuples,
    user,
)

BROADCAST_JOIN_PATTERN = re.compile("BroadcastHashJoin .*LeftOuter")


@pytest.fixture
def many_users(inbox):
    """Return a loader for a users table of about 1 MB, below Spark's auto-broadcast threshold."""
    append_rows(
        inbox.folder.path, "users", (user(n, f"Town {n}") for n in range(100_000))
    )
    return lambda: inbox["users"]


def capture_plans(monkeypatch, target, name: str) -> list[str]:
    """Patch a function to record each input DataFrame's physical plan in the returned list."""
    plans, original_func = [], getattr(target, name)

    def record_plan(df, *args):
        plans.append(get_final_plan(df))
        return original_func(df, *args)

    monkeypatch.setattr(target, name, record_plan)
    return plans


def test_stream_buffer_stays_within_parallel_listing_threshold(spark, warehouse):
    buffer = StreamBuffer(warehouse.root / "relay", {"id": "bigint"})
    spark.range(1).write.parquet((buffer.location / "batch=0").path)
    for batch_id in [*range(35), 34]:
        buffer.pass_on(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert to_sorted_tuples(buffer.read()) == [(n,) for n in range(35)]
    threshold = int(
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold")
    )
    assert (
        max(len(subdirs) for _, subdirs, _ in os.walk(buffer.location.path))
        <= threshold
    )


def test_backlog_consumer_broadcasts_only_distinct_user_ids(
    inbox, warehouse, many_users, monkeypatch
):
    messages = [
        make_message(n, make_event_json("10:00", user_id=n // 3, session_id=str(n)))
        for n in range(6)
    ]
    append_rows(inbox.folder.path, "topic_messages", messages)
    plans = capture_plans(monkeypatch, warehouse.event_log, "upsert")
    BacklogConsumer(MessageArchive.of(inbox), many_users, warehouse).work_off(
        Intake(limit=3)
    )
    assert (
        to_sorted_tuples(warehouse.event_log.read(), "city")
        == [("Town 0",)] * 3 + [("Town 1",)] * 3
    )
    assert len(plans) == 2
    for plan in plans:
        (broadcast,) = re.findall(r"BroadcastExchange .*\n(.*)", plan)
        assert re.search(
            r"HashAggregate\(keys=\[user_id#\d+L\], functions=\[\]", broadcast
        )
