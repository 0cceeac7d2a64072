"""Loading and publishing: CSV files, change feeds and quarantine tables.

Each entry point runs its job against a temporary warehouse and returns the stored output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline

from policylake.jobs.change_feed import FEED_HEADERS, ChangeFeed
from policylake.jobs.derived_orders import derive_orders, order_tables_in
from policylake.jobs.event_files import EVENT_HEADERS, publish_event_files
from policylake.jobs.users import refresh_users
from policylake.plans.csv_feeds import FEED_FIELDS, decode_lines, refused_lines
from policylake.plans.messages import decode, validate_messages, refused
from policylake.plans.orders import union_tables
from policylake.schemas import (
    EVENT,
    EVENT_TOPIC,
    FINANCIAL_TOPIC,
    LINE_KEY,
    MESSAGE_KEY,
    ORDER_TABLES,
    to_ddl,
)
from policylake.sources.dataset import Dataset
from policylake.streaming.mirrors import start_change_feed
from policylake.streaming.runtime import run_service
from policylake.warehouse import Warehouse


def users_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the users table from the CSV export and return the result."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.users.replace(data["users"])
    refresh_users(data["csv_lines"], warehouse.users, warehouse.refused_lines)
    return warehouse.users.read()


def event_file_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event files and return each message with its source line and parsed payload."""
    warehouse = Warehouse.temporary(spark)
    archive = warehouse.archive()
    publish_event_files(
        Dataset(spark, data_dir)["csv_lines"], archive, warehouse.refused_lines
    )
    event = from_json(
        "payload", to_ddl(EVENT), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    )
    position_cols = ("msg_key", "key_position", "partition_id", "msg_offset")
    return archive.read_all(EVENT_HEADERS).select(
        *LINE_KEY, *position_cols, "payload", inline(array(event))
    )


def orders_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an order from each purchase in the event files and return the financial table."""
    warehouse = Warehouse.temporary(spark)
    tables = order_tables_in(warehouse.dataset("derived_orders"))
    derive_orders(
        Dataset(spark, data_dir)["csv_lines"], tables, warehouse.refused_lines
    )
    excluded_cols = (
        "payment_method",
        "payment_status",
        "installments_count",
        "created_at",
    )
    return tables[FINANCIAL_TOPIC].read().drop(*excluded_cols)


def change_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five order tables' change feeds without a cursor and return the published messages."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    archive = warehouse.archive()
    feed = ChangeFeed(archive, warehouse.progress("change_feed"))
    run_service(
        [start_change_feed({name: data.stream(name) for name in ORDER_TABLES}, feed)]
    )
    order = from_json("payload", "user_id bigint, event_time bigint, created_at bigint")
    return (
        archive.read_all(FEED_HEADERS)
        .select(
            "topic",
            "source_id",
            "msg_offset",
            "poll_no",
            "payload",
            inline(array(order)),
        )
        .withColumnsRenamed(
            {"event_time": "event_time_ms", "created_at": "created_at_ms"}
        )
    )


def change_feed_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume feeds from cursors recovered from the topics; return newly sent and skipped rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    archive = warehouse.archive()
    tables = data.order_tables()
    feed = ChangeFeed(archive, warehouse.progress("change_feed"))
    unsent = feed.unsent(tables, feed.recover(data["topic_messages"]))
    feed.restarted_tables(feed.greatest_ids(tables))
    feed.poll(tables)
    published = archive.read_all(FEED_HEADERS).select("topic", *FEED_HEADERS)
    return unsent.join(published, ["topic", "source_id"], "left").select(
        "topic", "source_id", "cursor_id", "feed_state", "poll_no", "created_at"
    )


def csv_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the CSV lines that the loaders reject and return each with its rejection reason."""
    lines = Dataset(spark, data_dir)["csv_lines"]
    quarantine = Warehouse.temporary(spark).refused_lines
    quarantine.append(
        union_tables(refused_lines(decode_lines(lines, feed)) for feed in FEED_FIELDS)
    )
    return quarantine.read().select(*LINE_KEY, "feed", "reason", "line_text")


def event_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable event messages and return each with its first invalid field."""
    quarantine = Warehouse.temporary(spark).quarantine(EVENT_TOPIC)
    quarantine.append(
        refused(decode(Dataset(spark, data_dir)["topic_messages"], EVENT_TOPIC))
    )
    return quarantine.read().select(
        "partition_id", "msg_offset", "record_time", "reason", "payload"
    )


def order_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return order messages that are malformed or violate their mirror's schema."""
    messages = Dataset(spark, data_dir)["topic_messages"]
    quarantine = Warehouse.temporary(spark).quarantine("orders")
    quarantine.append(refused(validate_messages(messages, ORDER_TABLES)))
    return quarantine.read().select(*MESSAGE_KEY, "reason", "field_name", "payload")
