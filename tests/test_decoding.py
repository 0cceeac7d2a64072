"""Tests comparing message, CSV, timestamp and money handling with pure Python reference results.

The payloads and CSV lines are synthetic, and many are intentionally malformed.
"""

import hashlib
import json
import random
import re
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from policylake.functions import times
from policylake.functions.json_fields import field_names_sql
from policylake.functions.money import percent_of, sum_amount, sum_amount_decimal
from policylake.plans.events import event_hash
from policylake.plans.messages import (
    decode_events,
    decode_orders,
    get_purchase_messages,
)
from policylake.schemas import EVENT
from policylake.session import session_settings
from policylake.sources.csv_files import read_csv_lines
from tests.awkward_tables import NON_OBJECT_PAYLOADS, EDGE_CASE_JSON_VALUES
from tests.support import (
    event,
    make_event_json,
    get_final_plan,
    financial,
    make_input_df,
    make_message,
    parse_timestamp,
    order_json,
    to_sorted_tuples,
)


def parse_json_object(payload: str | None) -> dict | None:
    try:
        parsed = json.loads(payload or "", parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def decode_expected_event(payload: str | None) -> tuple:
    """Return the expected rejection reason and six decoded field values for a payload."""

    def parse_time(value):
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d", parse_string(value) or ""
        ):
            try:
                return datetime.strptime(value.replace("T", " "), "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return None

    def parse_string(value):
        return value if isinstance(value, str) else None

    def parse_bigint(value):
        return value if type(value) is int and -(2**63) <= value < 2**63 else None

    fields = parse_json_object(payload)
    if fields is None:
        return ("not_object", *[None] * 6)
    values = []
    for name, parser in zip(
        EVENT,
        (
            parse_time,
            parse_bigint,
            parse_string,
            parse_string,
            parse_string,
            parse_bigint,
        ),
    ):
        values.append(parser(fields.get(name)))
        is_allowed_null = (
            name in ("channel", "premium_amount") and fields.get(name) is None
        )
        if values[-1] is None and not is_allowed_null:
            return (name, *[None] * 6)
    return (None, *values)


@pytest.fixture(scope="module")
def payloads() -> list[str | None]:
    """Generate payloads with every edge case in every field, month boundaries and fuzzed JSON."""
    cases = list(NON_OBJECT_PAYLOADS)
    rng = random.Random(0)
    for name in (*EVENT, "extra"):
        for value in (*EDGE_CASE_JSON_VALUES, str(2**63 - 1), str(-(2**63))):
            cases.append(make_event_json("10:00", **{name: "?"}).replace('"?"', value))
            cases.append(make_event_json("10:00")[:-1] + f', "{name}": {value}}}')
    for year in (2024, 2100):
        for month in range(14):
            for day in (0, 1, 28, 29, 30, 31, 32):
                cases.append(
                    make_event_json(
                        "10:00", event_time=f"{year}-{month:02}-{day:02} 23:59:59"
                    )
                )
    valid_payloads = [
        make_event_json("10:00"),
        make_event_json("10:00", extra={"a": ['x\\"y', 1.5]}),
    ]
    for _ in range(4000):
        characters = list(rng.choice(valid_payloads))
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters))
            characters[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *'"\\{}[],: \t0-.eé']
            )
        cases.append("".join(characters))
    return [*cases, make_event_json("10:00", extra='a "long" text ' * 20_000)]


@pytest.fixture(scope="module")
def messages(spark, payloads):
    return make_input_df(
        spark, "topic_messages", [make_message(*entry) for entry in enumerate(payloads)]
    )


def test_decode_events_matches_strict_json_parser(messages, payloads):
    decoded_rows = to_sorted_tuples(
        decode_events(messages), "msg_offset", "reason", *EVENT
    )
    for row, payload in zip(decoded_rows, payloads, strict=True):
        assert row[1:] == decode_expected_event(payload), payload


def test_field_names_sql_returns_top_level_keys(messages, payloads):
    rows = to_sorted_tuples(
        messages.selectExpr("msg_offset", f"sort_array({field_names_sql()}) AS names")
    )
    for (_, field_names), payload in zip(rows, payloads, strict=True):
        expected = parse_json_object(payload)
        assert field_names == (None if expected is None else sorted(expected)), payload


def test_purchase_prefilter_keeps_all_purchases(messages, payloads):
    expected = [
        (n,)
        for n, payload in enumerate(payloads)
        if decode_expected_event(payload)[4] == "purchase"
    ]
    assert to_sorted_tuples(get_purchase_messages(messages), "msg_offset") == expected


def test_filter_on_decoded_fields_does_not_reparse_payload(inbox):
    plan = get_final_plan(get_purchase_messages(inbox["topic_messages"]))
    assert not any("regexp" in line for line in plan.splitlines() if "Filter" in line)


def test_decode_orders_validates_against_mirror_schema(spark):
    cases = [
        (
            {"installments_count": 255, "user_id": -1, "created_at": 4_294_967_295_999},
            None,
            None,
        ),
        ({"installments_count": 256}, "out_of_range", "installments_count"),
        ({"created_at": 4_294_967_296_000}, "out_of_range", "created_at"),
        ({"tax_amount": -1, "payment_method": None}, "out_of_range", "tax_amount"),
        ({"payment_method": None}, "missing", "payment_method"),
        ({"order_id": "7"}, "wrong_type", "order_id"),
        ({"session_id": 7}, "wrong_type", "session_id"),
    ]
    order_messages = [
        make_message(
            offset,
            order_json(financial(1, "10:00:00.999", **overrides)),
            "financial_order",
        )
        for offset, (overrides, *_) in enumerate(cases)
    ]
    decoded_df = decode_orders(
        make_input_df(spark, "topic_messages", order_messages), "financial_order"
    )
    rows = to_sorted_tuples(
        decoded_df, "msg_offset", "reason", "field_name", "event_time"
    )
    assert [row[1:3] for row in rows] == [case[1:] for case in cases]
    assert rows[0][3] == parse_timestamp("10:00")


def test_read_csv_lines_preserves_line_numbers_across_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text("".join(f"a{n}\n" for n in range(1, 3001)))
    (tmp_path / "b.csv").write_bytes(b"b1\r\n\r\nb3")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        lines = to_sorted_tuples(
            read_csv_lines(spark, str(tmp_path), "users").drop("feed")
        )
    assert lines[:3000] == [(1, n, f"a{n}") for n in range(1, 3001)]
    assert lines[3000:] == [(2, 1, "b1"), (2, 2, ""), (2, 3, "b3")]


@pytest.mark.parametrize(
    "text",
    ["2025-10-05 02:30:15.75", "1969-12-31 23:59:59.999999", "0987-06-05 04:03:02"],
)
def test_time_functions_ignore_session_timezone_and_round_down(spark, text):
    timestamp = parse_timestamp(text)
    event_key = f"{timestamp.replace(microsecond=0)}|1|s|purchase"
    result_df = make_input_df(spark, "user_events", [event(text)]).select(
        times.floor_time("event_time", times.HOUR),
        times.epoch_millis("event_time"),
        times.month_of("event_time"),
        times.from_watermark_time(times.to_watermark_time("event_time")),
        event_hash(),
    )
    assert tuple(result_df.first()) == (
        timestamp.replace(minute=0, second=0, microsecond=0),
        (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1),
        times.to_year_month(timestamp),
        timestamp,
        hashlib.sha1(event_key.encode()).hexdigest(),
    )


def test_as_utc_converts_timezone_aware_timestamps():
    assert times.as_utc("2025-10-01T13:30:00+03:30") == times.as_utc("2025-10-01 10:00")
    assert times.as_utc(
        parse_timestamp("10:00").replace(tzinfo=UTC)
    ) == parse_timestamp("10:00")
    assert (
        times.as_utc(
            parse_timestamp("12:00").replace(tzinfo=timezone(timedelta(hours=2)))
        ).hour
        == 10
    )


def test_money_arithmetic_is_exact_and_raises_on_overflow(spark):
    amounts = [-(2**63), -199, -11, 0, 11, 199, 2**53 + 1, 2**63 - 1]
    amounts_df = spark.createDataFrame([(amount,) for amount in amounts], "amount long")
    expected_taxes = [
        (abs(amount) * 9 // 100 * (-1 if amount < 0 else 1),) for amount in amounts
    ]
    assert (
        to_sorted_tuples(amounts_df.select(percent_of("amount", 9))) == expected_taxes
    )
    positive_df = amounts_df.filter(col("amount") > 0)
    assert positive_df.agg(sum_amount_decimal("amount")).first()[0] == sum(amounts[4:])
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        positive_df.agg(sum_amount("amount")).first()
