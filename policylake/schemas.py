"""Schemas and keys of the input tables. Schemas are never inferred from data."""

from collections.abc import Mapping

Columns = Mapping[str, str]

TIME = "timestamp_ntz"
MONEY_TOTAL_TYPE = "decimal(38,0)"
# Default SQL literals for missing product details, by data type.
TYPE_DEFAULTS = {"string": "''", "int": "0", "bigint": "0L"}

EVENT_TOPIC = "user_events"
FINANCIAL_TOPIC = "financial_order"
PURCHASE = "purchase"

MESSAGES = {
    "topic": "string",
    "partition_id": "bigint",
    "msg_offset": "bigint",
    "record_time": TIME,
    "msg_key": "string",
    "payload": "string",
}
MESSAGE_KEY = ("topic", "partition_id", "msg_offset")
# Ordering columns for messages about the same entity; the highest value is the latest.
MESSAGE_POSITION = {
    "record_time": TIME,
    "partition_id": "bigint",
    "msg_offset": "bigint",
}

EVENT = {
    "event_time": TIME,
    "user_id": "bigint",
    "session_id": "string",
    "event_type": "string",
    "channel": "string",
    "premium_amount": "bigint",
}
USER_EVENTS = {**EVENT, "ingested_at": TIME}
SESSION_KEY = ("user_id", "session_id")
PURCHASE_KEY = ("event_time", *SESSION_KEY)
EVENT_KEY = (*PURCHASE_KEY, "event_type")
# Event versions are ordered by ingestion time; the other columns are only tie-breakers.
EVENT_VERSION = ("ingested_at", "premium_amount", "channel")

USERS = {
    "user_id": "bigint",
    "signup_date": "date",
    "city": "string",
    "device_type": "string",
}
USER_ATTRIBUTES = {"city": "string", "device_type": "string", "signup_date": "date"}
ENRICHED_EVENT = {**EVENT, **USER_ATTRIBUTES, "event_hash": "string"}

CSV_LINES = {
    "file_id": "bigint",
    "line_no": "bigint",
    "feed": "string",
    "line_text": "string",
}
LINE_KEY = ("file_id", "line_no")

# Product-specific columns describing the purchased coverage.
PRODUCT_DETAILS = {
    "third": {
        "vehicle_type": "string",
        "vehicle_usage": "string",
        "no_claim_discount_pct": "int",
        "coverage_amount": "bigint",
    },
    "body": {
        "vehicle_make": "string",
        "vehicle_model": "string",
        "vehicle_year": "int",
        "coverage_amount": "bigint",
        "has_natural_disaster_cover": "int",
    },
    "medical": {
        "plan_tier": "string",
        "num_insured": "int",
        "has_dental": "int",
        "has_vision": "int",
        "annual_limit": "bigint",
    },
    "fire": {
        "property_type": "string",
        "property_area_m2": "int",
        "building_value": "bigint",
        "contents_value": "bigint",
    },
}
PRODUCT_TABLES = {product: f"{product}_order" for product in PRODUCT_DETAILS}
ORDER_BASE_COLUMNS = {
    "order_id": "bigint",
    "user_id": "bigint",
    "session_id": "string",
    "event_time": TIME,
}

FINANCIAL_ORDER = {
    "financial_id": "bigint",
    "order_id": "bigint",
    "product_type": "string",
    "user_id": "bigint",
    "session_id": "string",
    "event_time": TIME,
    "premium_amount": "bigint",
    "discount_amount": "bigint",
    "tax_amount": "bigint",
    "final_amount": "bigint",
    "payment_method": "string",
    "payment_status": "string",
    "installments_count": "int",
    "created_at": TIME,
}
# Each product has its own ID sequence, so order_id is only unique within a product type.
ORDER_KEY = ("order_id", "product_type")

ORDER_TABLES = {
    FINANCIAL_TOPIC: FINANCIAL_ORDER,
    **{
        PRODUCT_TABLES[product]: {
            **ORDER_BASE_COLUMNS,
            **details,
            "insurer": "string",
            "created_at": TIME,
        }
        for product, details in PRODUCT_DETAILS.items()
    },
}
# The unique, monotonically increasing ID column of each order table.
ORDER_ID_COLUMNS = {
    FINANCIAL_TOPIC: "financial_id",
    **dict.fromkeys(PRODUCT_TABLES.values(), "order_id"),
}

OFFSET_COMMITS = {
    "consumer_group": "string",
    "topic": "string",
    "partition_id": "bigint",
    "committed_offset": "bigint",
    "committed_at": TIME,
}

CHECKS = {
    "check_name": "string",
    "check_type": "string",
    "severity": "string",
    "interval_seconds": "int",
    "metric": "string",
    "layer_a": "string",
    "layer_b": "string",
    "tolerance": "bigint",
    "min_value": "bigint",
    "max_value": "bigint",
    "target_table": "string",
    "expected_sha256": "string",
    "topic": "string",
    "consumer_group": "string",
    "max_lag": "bigint",
    "sample_size": "int",
    "required_fields": "array<string>",
    "forbid_extra": "boolean",
}

CHECK_RESULTS = {
    "check_name": "string",
    "check_type": "string",
    "severity": "string",
    "status": "string",
    "check_value": "double",
    "expected": "string",
    "message": "string",
    "duration_ms": "float",
    "ts": TIME,
}

INPUT_TABLES = {
    "topic_messages": MESSAGES,
    "user_events": USER_EVENTS,
    "users": USERS,
    "csv_lines": CSV_LINES,
    **ORDER_TABLES,
    "offset_commits": OFFSET_COMMITS,
    "dq_checks": CHECKS,
    "dq_results": CHECK_RESULTS,
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def widen_column_types(columns: Columns) -> dict[str, str]:
    """Widen property_area_m2 to bigint to match the order schema of the analytical tables."""
    return {
        name: "bigint" if name == "property_area_m2" else dtype
        for name, dtype in columns.items()
    }
