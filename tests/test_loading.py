"""Tests for loading CSV feeds and publishing events and order records."""

import itertools
import json
from collections import Counter, defaultdict

import pytest
from policylake.queries import loading
from policylake.reports.orders import find_amount_violations, find_integrity_issues
from policylake.schemas import EVENT, ORDER_ID_COLUMNS
from tests.support import (
    assert_same_rows,
    financial,
    order_json,
    query_rows,
    to_sorted_tuples,
    user,
)


def make_event_lines(count: int) -> list[str]:
    return [f"2025-10-01 10:00:00,{n},s,purchase,web,{1000 + n}" for n in range(count)]


@pytest.mark.parametrize("data", ["usual", "awkward"])
def test_published_events_preserve_values_and_per_user_ordering(spark, folders, data):
    published = loading.event_file_publish(spark, folders[data]).toArrow()
    expected = query_rows(folders[data], "filed_events")
    assert_same_rows(published.select(expected.column_names), expected)
    offset_counters = defaultdict(itertools.count)
    key_positions = Counter()
    partition_by_key = {}
    sort_keys = [(name, "ascending") for name in ("event_time", "file_id", "line_no")]
    for row in published.sort_by(sort_keys).to_pylist():
        key = row["msg_key"]
        partition = row["partition_id"]
        key_positions[key] += 1
        assert (
            key == str(row["user_id"])
            and partition_by_key.setdefault(key, partition) == partition
        )
        assert row["msg_offset"] == next(offset_counters[partition])
        assert row["key_position"] == key_positions[key]
        fields = {name: row[name] for name in EVENT} | {
            "event_time": str(row["event_time"])
        }
        assert json.loads(row["payload"]) == fields
    assert set(partition_by_key.values()) == {0, 1, 2}


@pytest.mark.parametrize("data", ["usual", "awkward"])
def test_derived_orders_match_purchases_and_follow_pricing_rules(spark, folders, data):
    expected = query_rows(folders[data], "numbered_purchase_lines")
    orders = loading.orders_from_purchases(spark, folders[data]).toArrow()
    assert_same_rows(orders.select(expected.column_names), expected)
    counts_by_product = Counter()
    for order in orders.sort_by("financial_id").to_pylist():
        counts_by_product[order["product_type"]] += 1
        premium = order["premium_amount"]
        discount = order["discount_amount"]
        assert order["order_id"] == counts_by_product[order["product_type"]]
        assert min(0, 15 * premium) <= 100 * discount <= max(0, 15 * premium)
        assert order["final_amount"] == premium + order["tax_amount"] - discount


@pytest.mark.parametrize("data", ["usual", "awkward", "empty"])
def test_change_feeds_publish_each_row_once_in_ascending_id_order(spark, folders, data):
    expected = []
    for topic, id_column in sorted(ORDER_ID_COLUMNS.items()):
        table = query_rows(folders[data], topic).sort_by(id_column)
        for offset, row in enumerate(
            map(json.loads, map(order_json, table.to_pylist()))
        ):
            fields = (row["user_id"], row["event_time"], row["created_at"])
            expected.append(
                (topic, row[id_column], offset, offset // 1000 + 1, row, *fields)
            )
    published = to_sorted_tuples(loading.change_feed_publish(spark, folders[data]))
    assert [(*row[:4], json.loads(row[4]), *row[5:]) for row in published] == expected
