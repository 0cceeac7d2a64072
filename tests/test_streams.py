"""Tests for streaming jobs across micro-batches, restarts, batch retries and late data."""

import itertools
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from policylake.queries import streams
from policylake.queries.sql import build_statement
from policylake.schemas import ENRICHED_EVENT
from policylake.sources.dataset import Dataset
from policylake.sources.deliveries import deliver_batches
from policylake.streaming.critical_alerts import critical_alerts, start_critical_alerts
from policylake.streaming.order_pairs import OrderPairingStream
from policylake.streaming.runtime import StreamConfig, run_service, start_stream
from policylake.streaming.unpaid_alerts import UnpaidPurchaseAlerts
from tests.support import (
    append_rows,
    assert_same_rows,
    event,
    financial,
    parse_timestamp,
    run_sql,
    query_rows,
    to_sorted_tuples,
    user,
)

BATCH_CUTOFFS = [datetime(2025, 10, 15, 0, 0, 1), datetime(2025, 10, 24)]


@pytest.fixture
def awkward(spark, folders) -> Dataset:
    return Dataset(spark, folders["awkward"])


@pytest.fixture
def assert_as_stated(folders):
    def assert_matches_reference(df, query_name: str) -> None:
        expected = run_sql(folders["awkward"], build_statement(query_name))
        assert_same_rows(df.select(*expected.column_names), expected)

    return assert_matches_reference


def fail_once_after_write(monkeypatch, table, method_name: str) -> None:
    """Patch a write method to raise once after writing, so that Spark replays the batch."""
    original_write = getattr(table, method_name)

    def write_and_fail(*args):
        monkeypatch.setattr(table, method_name, original_write)
        original_write(*args)
        raise ConnectionError("lost before the commit")

    monkeypatch.setattr(table, method_name, write_and_fail)


@pytest.mark.parametrize(
    "data, limit", [("usual", 400), ("awkward", 900), ("empty", None)]
)
def test_rate_limit_defers_backlog_without_dropping_messages(
    spark, folders, data, limit
):
    results = to_sorted_tuples(
        streams.backlog_catch_up_stream(spark, folders[data], limit)
    )
    messages = query_rows(folders[data], "judged_events")
    validated = to_sorted_tuples(messages, "partition_id", "msg_offset", "reason")
    expected = [
        (*position, "quarantined" if reason else "accepted")
        for *position, reason in validated
    ]
    assert [row[:3] for row in results] == expected
    assert sorted(row[3] for row in results) == [
        n // limit + 1 for n in range(len(results))
    ]
    for _, partition_rows in itertools.groupby(results, lambda row: row[0]):
        partition_rows = list(partition_rows)
        last_offsets = {
            batch_no: offset for _, offset, _, batch_no, _ in partition_rows
        }
        assert [row[3] for row in partition_rows] == sorted(
            row[3] for row in partition_rows
        )
        assert all(
            lag == partition_rows[-1][1] - last_offsets[batch_no]
            for *_, batch_no, lag in partition_rows
        )


def test_order_pairing_resumes_and_evicts_buffered_rows(
    awkward, warehouse, assert_as_stated
):
    inbox = warehouse.dataset("inbox")
    pairing_stream = OrderPairingStream(warehouse)
    tables = {name: awkward[name] for name in ("user_events", "financial_order")}
    for _, cutoff in zip(
        deliver_batches(tables, inbox, BATCH_CUTOFFS),
        [*BATCH_CUTOFFS, datetime(2026, 1, 1)],
    ):
        run_service([pairing_stream.start(*map(inbox.stream, tables))])
        state_size_before = pairing_stream.waiting.size()
        pairing_stream.release(cutoff)
        assert pairing_stream.waiting.size() < state_size_before
    assert_as_stated(pairing_stream.pairs.current(), "purchase_order_interval_stream")


def test_unpaid_alerts_are_emitted_on_time_and_exactly_once(
    awkward, warehouse, assert_as_stated, monkeypatch
):
    inbox = warehouse.dataset("inbox")
    alert_stream = UnpaidPurchaseAlerts(warehouse)
    tables = {name: awkward[name] for name in ("user_events", "financial_order")}
    for batch_no in deliver_batches(tables, inbox, BATCH_CUTOFFS):
        if batch_no == 2:
            assert not alert_stream.alerts.read().isEmpty()
            fail_once_after_write(monkeypatch, alert_stream.alerts, "append")
            with pytest.raises(StreamingQueryException):
                run_service([alert_stream.start(*map(inbox.stream, tables))])
        run_service([alert_stream.start(*map(inbox.stream, tables))])
    alert_stream.close()
    alert_stream.close()
    assert_as_stated(alert_stream.alerts.read(), "unmatched_purchase_alert_stream")


def test_pairs_and_alerts_are_independent_of_arrival_order(awkward, inbox, warehouse):
    events, orders = (
        awkward[name].toArrow() for name in ("user_events", "financial_order")
    )
    events = events.to_pylist()
    orders = orders.sort_by("financial_id").to_pylist()
    orders[1]["created_at"] = datetime(2031, 1, 1)
    pairing_stream = OrderPairingStream(warehouse)
    alert_stream = UnpaidPurchaseAlerts(warehouse)
    batch_size = len(orders) // 3
    for i in range(4):
        append_rows(inbox.folder.path, "user_events", events[i::4])
        append_rows(
            inbox.folder.path,
            "financial_order",
            orders[i * batch_size : (i + 1) * batch_size],
        )
        sources = [inbox.stream(name) for name in ("user_events", "financial_order")]
        run_service([pairing_stream.start(*sources), alert_stream.start(*sources)])
    alert_stream.close()
    for df, query_name in (
        (pairing_stream.pairs.current(), "purchase_order_interval_stream"),
        (alert_stream.alerts.contents(), "unmatched_purchase_alert_stream"),
    ):
        assert_same_rows(df, run_sql(inbox.folder.path, build_statement(query_name)))
    assert not alert_stream.alerts.read().filter("deleted").isEmpty()


def test_only_payment_within_deadline_retracts_alert(inbox, warehouse):
    alert_stream = UnpaidPurchaseAlerts(warehouse)

    def process_batch(events: list[dict], orders: list[dict]) -> list[int]:
        append_rows(inbox.folder.path, "user_events", events)
        append_rows(inbox.folder.path, "financial_order", orders)
        run_service(
            [
                alert_stream.start(
                    inbox.stream("user_events"), inbox.stream("financial_order")
                )
            ]
        )
        return [
            user_id
            for (user_id,) in to_sorted_tuples(alert_stream.alerts.current(), "user_id")
        ]

    future_order = financial(1, "2031-01-01", user_id=9)
    assert (
        process_batch([event("10:00", user_id=n) for n in (1, 2)], [future_order]) == []
    )
    assert process_batch(
        [event("11:01", user_id=3)], [financial(2, "11:01", user_id=3)]
    ) == [1, 2]
    assert process_batch(
        [], [financial(3, "10:59"), financial(4, "11:00:01", user_id=2)]
    ) == [2]


def test_critical_alerts_preserve_state_across_restarts(
    awkward, warehouse, assert_as_stated
):
    inbox = warehouse.dataset("inbox")
    for _ in deliver_batches(
        {"dq_results": awkward["dq_results"]}, inbox, BATCH_CUTOFFS
    ):
        run_service([start_critical_alerts(inbox.stream("dq_results"), warehouse)])
    assert_as_stated(critical_alerts(warehouse).read(), "critical_alert_stream")


def test_check_run_split_across_batches_is_evaluated_as_one_run(inbox, warehouse):
    def make_result(time: str, status: str) -> dict:
        return {
            "check_name": "a",
            "severity": "critical",
            "status": status,
            "ts": parse_timestamp(time),
        }

    for results in (
        [make_result("10:00", "fail"), make_result("11:00", "pass")],
        [make_result("11:00", "error")],
    ):
        append_rows(inbox.folder.path, "dq_results", results)
        run_service([start_critical_alerts(inbox.stream("dq_results"), warehouse)])
    assert to_sorted_tuples(critical_alerts(warehouse).contents()) == [
        ("a", parse_timestamp("10:00"), "raised", 1)
    ]


def test_service_terminates_when_any_stream_stops_or_fails(spark, inbox, warehouse):
    config = StreamConfig("1 second")

    def start_query(name: str, write_batch=lambda df, batch_no: None):
        return start_stream(
            inbox.stream("users"), write_batch, warehouse.progress(name), config
        )

    stopped_query = start_query("stopped")
    stopped_query.stop()
    run_service([start_query("steady"), stopped_query], config)
    assert not spark.streams.active
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_service(
            [start_query("steady"), start_query("failing", lambda df, batch_no: 1 / 0)],
            config,
        )
    assert not spark.streams.active
