"""Decoding, validating and encoding the JSON messages of the event and order topics.

Decoders keep every message. They add the typed fields and a `reason` that is null for a valid
message, so that one pass feeds both a table and its quarantine.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, to_json

from policylake.functions.json_fields import Field, case_by_topic, parse_payloads
from policylake.functions.times import (
    MICROS_PER_SECOND,
    epoch_millis,
    from_epoch_micros,
    format_timestamp,
)
from policylake.operators.sizes import repartition_if_small
from policylake.schemas import (
    EVENT,
    EVENT_TOPIC,
    ORDER_TABLES,
    PURCHASE,
    TIME,
    widen_column_types,
)

ENVELOPE_COLUMNS = ("topic", "partition_id", "msg_offset", "record_time")

# Upper bounds for the mirror tables' unsigned columns. Per-field limits override per-type limits.
FIELD_MAX_VALUES = {"vehicle_year": 65_535, "property_area_m2": 2_147_483_647}
TYPE_MAX_VALUES = {"int": 255, TIME: 4_294_967_295_999, "bigint": 2**63 - 1}


def _build_order_field(name: str, dtype: str) -> Field:
    """Build the change-feed field for an order column: text for strings, otherwise integer."""
    if dtype == "string":
        return Field(name, "text")
    max_value = FIELD_MAX_VALUES.get(name, TYPE_MAX_VALUES[dtype])
    return Field(name, "integer", signed=name == "user_id", greatest=max_value)


TOPIC_FIELDS = {
    EVENT_TOPIC: [
        Field("event_time", "time"),
        Field("user_id", "integer"),
        Field("session_id", "text"),
        Field("event_type", "text"),
        Field("channel", "text", required=False),
        Field("premium_amount", "integer", required=False),
    ],
    **{
        topic: [_build_order_field(name, dtype) for name, dtype in columns.items()]
        for topic, columns in ORDER_TABLES.items()
    },
}


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode event messages. The reason is 'not_object' or the name of the first invalid field."""
    messages = repartition_if_small(messages, "msg_offset")
    parsed = parse_payloads(messages, {EVENT_TOPIC: TOPIC_FIELDS[EVENT_TOPIC]})
    return _finalize_decoding(
        parsed, _build_field_exprs(EVENT_TOPIC), reason="coalesce(field_name, reason)"
    )


def decode_orders(messages: DataFrame, topic: str) -> DataFrame:
    """Decode the change feed of one order table. Timestamps are truncated to whole seconds.

    The reason is 'not_object', or 'missing', 'wrong_type' or 'out_of_range' for the first invalid
    field, which is reported in `field_name`. Numbers are never wrapped or clamped.
    """
    field_exprs = _build_field_exprs(topic)
    timestamp_cols = {}
    for name, dtype in widen_column_types(ORDER_TABLES[topic]).items():
        if dtype == "int":
            field_exprs[name] = f"int({field_exprs[name]})"
        elif dtype == TIME:
            timestamp_cols[name] = from_epoch_micros(
                expr(f"{name} div 1000 * {MICROS_PER_SECOND}")
            )
    return _finalize_decoding(
        parse_payloads(messages, {topic: TOPIC_FIELDS[topic]}), field_exprs
    ).withColumns(timestamp_cols)


def decode(messages: DataFrame, topic: str) -> DataFrame:
    """Filter messages to the given event or order topic and decode them."""
    topic_messages = messages.filter(col("topic") == topic)
    return (
        decode_events(topic_messages)
        if topic == EVENT_TOPIC
        else decode_orders(topic_messages, topic)
    )


def validate_messages(
    messages: DataFrame, topics: Iterable[str], **columns: Mapping[str, str]
) -> DataFrame:
    """Filter messages to the given topics and validate them in one pass, adding `reason`.

    Each keyword argument names an output column and maps each topic to its source field.
    """
    fields_by_topic = {topic: TOPIC_FIELDS[topic] for topic in topics}
    field_exprs = {
        name: case_by_topic(
            {
                topic: _build_field_exprs(topic)[source_fields[topic]]
                for topic in fields_by_topic
            }
        )
        for name, source_fields in columns.items()
    }
    return _finalize_decoding(
        parse_payloads(
            messages.filter(col("topic").isin(*fields_by_topic)), fields_by_topic
        ),
        field_exprs,
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded messages with their log positions and fields."""
    return decoded.filter("reason IS NULL").drop(
        "topic", "reason", "field_name", "payload"
    )


def refused(decoded: DataFrame) -> DataFrame:
    """Return the invalid decoded messages in the quarantine schema."""
    return decoded.filter("reason IS NOT NULL").select(
        *ENVELOPE_COLUMNS, "reason", "field_name", "payload"
    )


def get_valid_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Return the valid messages of one topic, including duplicates."""
    return accepted(decode(messages, topic))


def may_be_purchase() -> Column:
    """Return a cheap pre-filter for payloads that could be purchases.

    JSON can only encode the event type literally or with Unicode escapes, so most payloads can be
    skipped without decoding.
    """
    return expr(rf"contains(payload, '{PURCHASE}') OR contains(payload, r'\u')")


def get_purchase_messages(messages: DataFrame) -> DataFrame:
    """Return the valid purchase event messages, including duplicates."""
    candidates = messages.filter(may_be_purchase())
    return get_valid_messages(candidates, EVENT_TOPIC).filter(
        col("event_type") == PURCHASE
    )


def encode_event_payload() -> Column:
    """Encode a row's event columns as a JSON payload."""
    return _encode_payload(
        format_timestamp(name).alias(name) if EVENT[name] == TIME else name
        for name in EVENT
    )


def encode_row_payload(df: DataFrame) -> Column:
    """Encode all columns as a change-feed payload, with timestamps as epoch milliseconds."""
    return _encode_payload(
        epoch_millis(name).alias(name) if dtype == TIME else name
        for name, dtype in df.dtypes
    )


def _encode_payload(fields: Iterable[Column | str]) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _build_field_exprs(topic: str) -> dict[str, str]:
    """Build SQL to extract each of a topic's fields as sent, or null for an invalid message."""
    fields = enumerate(TOPIC_FIELDS[topic])
    return {
        field.name: field.value(f"tokens[{position}]") for position, field in fields
    }


def _finalize_decoding(
    parsed: DataFrame, field_exprs: Mapping[str, str], reason: str = "reason"
) -> DataFrame:
    """Select the decoded output columns. Only invalid messages retain their payload."""
    return parsed.selectExpr(
        *ENVELOPE_COLUMNS,
        *(f"{sql} AS {name}" for name, sql in field_exprs.items()),
        f"{reason} AS reason",
        "field_name",
        "if(tokens IS NULL, payload, NULL) AS payload",
    )
