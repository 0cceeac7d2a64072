"""Tests that backfills and repairs modify only the targeted data."""

from pathlib import Path

import pytest

from policylake.jobs.event_log import (
    BackfillReport,
    backfill,
    import_events,
    reenrich_events,
)
from policylake.jobs.mirror_repair import repair_mirror
from policylake.jobs.rollup import rebuild_rollup, repair_rollup
from policylake.plans.revenue import aggregate_hourly_revenue
from policylake.sources.broker import MessageArchive, MessageRange
from tests.support import (
    append_rows,
    list_data_files,
    event,
    make_event_json,
    financial,
    make_input_df,
    make_message,
    parse_timestamp,
    to_sorted_tuples,
    user,
)


@pytest.fixture
def replay(inbox, warehouse):
    def run_backfill(
        message_range: MessageRange = MessageRange(), **kwargs
    ) -> BackfillReport:
        source = MessageArchive.of(inbox)
        quarantine = warehouse.quarantine("backfill")
        return backfill(
            source,
            message_range,
            inbox["users"],
            warehouse.event_log,
            quarantine,
            **kwargs
        )

    return run_backfill


def test_backfill_overwrites_existing_values_and_is_idempotent(
    spark, inbox, warehouse, replay
):
    event_log = warehouse.event_log
    existing_events = [
        event("10:00", ingested_at=parse_timestamp("2999-01-01")),
        event("09:00"),
    ]
    import_events(
        make_input_df(spark, "user_events", existing_events), inbox["users"], event_log
    )
    payloads = [
        make_event_json("08:00"),
        make_event_json("10:00", channel=None),
        None,
        make_event_json("11:00"),
    ]
    append_rows(
        inbox.folder.path,
        "topic_messages",
        [make_message(*entry) for entry in enumerate(payloads)],
    )
    for run_no in (2, 3):
        assert replay(MessageRange({0: 1}, {0: 3})) == BackfillReport(2, 1, 1, run_no)
        events = to_sorted_tuples(event_log.current(), "event_time", "channel")
        assert events == [
            (parse_timestamp("09:00"), "web"),
            (parse_timestamp("10:00"), None),
        ]
    assert to_sorted_tuples(
        warehouse.quarantine("backfill").current(), "msg_offset"
    ) == [(2,)]


def test_backfill_of_empty_range_writes_nothing(inbox, warehouse, replay):
    append_rows(
        inbox.folder.path, "topic_messages", [make_message(5, make_event_json("10:00"))]
    )
    assert replay(MessageRange({0: 9}, {0: 2})) == BackfillReport(0, 0, 0, None)
    assert replay(
        period=(parse_timestamp("09:00"), parse_timestamp("10:00"))
    ) == BackfillReport(1, 0, 0, None)
    assert not warehouse.root.exists()


def test_backfill_preserves_staging_dir_of_concurrent_stream(inbox, warehouse, replay):
    payloads = [make_event_json("2025-09-30 23:00"), make_event_json("10:00")]
    append_rows(
        inbox.folder.path,
        "topic_messages",
        [make_message(*entry) for entry in enumerate(payloads)],
    )
    replay()
    staging_dir = Path(
        warehouse.event_log.location.path, "_temporary", "0", "task_of_the_stream"
    )
    staging_dir.mkdir(parents=True)
    replay(beside_stream=True)
    assert staging_dir.exists()
    assert to_sorted_tuples(warehouse.event_log.current(), "run_no") == [(2,), (2,)]
    assert warehouse.event_log.read_months([202509]).count() == 2


def test_reenrich_events_rewrites_only_partitions_in_range(spark, warehouse):
    event_log = warehouse.event_log
    event_times = (
        "2025-09-30 23:59",
        "2025-10-01 00:00",
        "2025-10-20 00:00",
        "2025-11-01 00:00",
    )
    events_df = make_input_df(spark, "user_events", map(event, event_times))
    import_events(events_df, make_input_df(spark, "users", [user(1, "Old")]), event_log)
    files_before = list_data_files(event_log.location.path)
    updated_users_df = make_input_df(spark, "users", [user(1, "New")])
    reenrich_events(
        event_log,
        updated_users_df,
        parse_timestamp("2025-10-10"),
        parse_timestamp("2025-11-01"),
    )
    cities = [
        city for _, city in to_sorted_tuples(event_log.current(), "event_time", "city")
    ]
    assert cities == ["Old", "Old", "New", "Old"]
    assert {
        file.parent.name
        for file in files_before ^ list_data_files(event_log.location.path)
    } == {"month=202510"}


def test_repair_rollup_writes_only_changed_groups(spark, inbox, warehouse, replay):
    event_log = warehouse.event_log
    rollup = warehouse.revenue_hourly
    existing_events = [
        event("2025-09-01 10:00"),
        event("10:00"),
        event("10:05", channel="app"),
    ]
    import_events(
        make_input_df(spark, "user_events", existing_events), inbox["users"], event_log
    )
    rebuild_rollup(event_log.current(), rollup)
    september_files = list_data_files(Path(rollup.location.path, "month=202509"))
    append_rows(
        inbox.folder.path,
        "topic_messages",
        [make_message(0, make_event_json("10:00", channel=None))],
    )

    changes_df = repair_rollup(event_log, replay().run_no, rollup)
    assert to_sorted_tuples(changes_df, "channel", "merge_action") == [
        (None, "insert"),
        ("web", "delete"),
    ]
    assert to_sorted_tuples(rollup.contents()) == to_sorted_tuples(
        aggregate_hourly_revenue(event_log.current())
    )
    assert rollup.read().count() == 5
    assert (
        list_data_files(Path(rollup.location.path, "month=202509")) == september_files
    )
    assert repair_rollup(event_log, replay().run_no, rollup).isEmpty()
