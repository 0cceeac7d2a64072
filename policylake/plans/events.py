"""Event hashing, deduplication and enrichment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, sha1

from policylake.functions.times import format_timestamp
from policylake.operators.joins import lookup
from policylake.operators.versions import latest_by_key
from policylake.schemas import (
    EVENT_KEY,
    EVENT_VERSION,
    MESSAGE_POSITION,
    PURCHASE,
    PURCHASE_KEY,
)


def event_hash() -> Column:
    """Return the SHA-1 hash of an event's time, user, session and type, joined by '|'."""
    return sha1(
        concat_ws(
            "|", format_timestamp("event_time"), "user_id", "session_id", "event_type"
        )
    )


def is_purchase() -> Column:
    """Return a predicate for purchase events. The event type must match exactly."""
    return col("event_type") == PURCHASE


def current_events(user_events: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the latest stored version of each event."""
    return latest_by_key(user_events, EVENT_KEY, EVENT_VERSION, **extra_aggs)


def get_latest_purchases(user_events: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the latest stored version of each purchase."""
    return latest_by_key(
        user_events.filter(is_purchase()), PURCHASE_KEY, EVENT_VERSION, **extra_aggs
    )


def get_distinct_purchase_keys(user_events: DataFrame) -> DataFrame:
    """Return distinct purchase keys (time, user, session) for callers that need no other columns."""
    return user_events.filter(is_purchase()).select(*PURCHASE_KEY).distinct()


def get_latest_event_messages(events: DataFrame) -> DataFrame:
    """Deduplicate valid event messages, keeping the latest for each event."""
    return latest_by_key(events, EVENT_KEY, MESSAGE_POSITION)


def with_user_attributes(
    df: DataFrame, users: DataFrame, *attributes: str
) -> DataFrame:
    """Left join the given user attributes (all by default). They are null for unknown users."""
    return lookup(
        df, users.select("user_id", *attributes) if attributes else users, ["user_id"]
    )


def enrich_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Add the event hash and user attributes."""
    return with_user_attributes(events, users).withColumn("event_hash", event_hash())
