"""Entry points for table loads, backfills, repairs and storage layouts.

Each entry point runs its job against a temporary warehouse and queries the stored output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from policylake.functions.times import TimeRange
from policylake.jobs import layouts
from policylake.jobs.analyst_views import build_analyst_view, publish_analyst_views
from policylake.jobs.event_log import (
    backfill,
    classify_events_by_origin,
    import_events,
    reenrich_events,
)
from policylake.jobs.mirror_repair import repair_mirror
from policylake.jobs.rollup import rebuild_rollup, repair_rollup
from policylake.operators.joins import salted_lookup
from policylake.plans.csv_feeds import exported_users
from policylake.plans.events import get_latest_purchases, is_purchase
from policylake.plans.offsets import committed_offsets
from policylake.plans.orders import get_latest_mirror_orders
from policylake.plans.purchases import (
    WIDE_PURCHASE,
    MatchMode,
    join_purchases_to_orders,
    build_wide_purchases,
)
from policylake.plans.revenue import ROLLUP, ROLLUP_KEY, get_purchases_with_city
from policylake.queries import dates
from policylake.reports.ingestion import summarize_months
from policylake.schemas import (
    ENRICHED_EVENT,
    EVENT,
    EVENT_TOPIC,
    FINANCIAL_TOPIC,
    ORDER_KEY,
    PURCHASE,
    PURCHASE_KEY,
    USER_ATTRIBUTES,
)
from policylake.sources.broker import MessageArchive, MessageRange
from policylake.sources.dataset import Dataset
from policylake.warehouse import Warehouse


def backfill_by_record_time(
    spark: SparkSession, data_dir: str, record_period: TimeRange = dates.OUTAGE
) -> DataFrame:
    """Backfill the messages in a record time range and return the full event log."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    import_events(data["user_events"], data["users"], warehouse.event_log)
    run_no = _run_backfill(
        data,
        warehouse,
        MessageRange(start_time=record_period[0], end_time=record_period[1]),
    )
    return classify_events_by_origin(warehouse.event_log, run_no).select(
        *ENRICHED_EVENT, "origin"
    )


def backfill_by_offsets(
    spark: SparkSession,
    data_dir: str,
    lagging_group: str = "standby_loader",
    leading_group: str = "rollup_writer",
) -> DataFrame:
    """Backfill a new event log with the messages between two consumer groups' committed offsets."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    start_offsets = committed_offsets(
        data["offset_commits"], lagging_group, EVENT_TOPIC
    )
    end_offsets = committed_offsets(data["offset_commits"], leading_group, EVENT_TOPIC)
    _run_backfill(data, warehouse, MessageRange(start_offsets, end_offsets))
    return warehouse.event_log.current().select(*ENRICHED_EVENT)


def backfill_by_event_time(
    spark: SparkSession, data_dir: str, period: TimeRange = dates.OUTAGE
) -> DataFrame:
    """Backfill an event time range, regardless of record time, and return the full event log."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    import_events(data["user_events"], data["users"], warehouse.event_log)
    run_no = _run_backfill(data, warehouse, MessageRange(), period)
    return classify_events_by_origin(warehouse.event_log, run_no).select(
        *ENRICHED_EVENT, "origin"
    )


def event_log_reenrich(
    spark: SparkSession, data_dir: str, period: TimeRange = dates.REENRICHED_MONTH
) -> DataFrame:
    """Re-enrich one period from the users export and return the full event log."""
    data = Dataset(spark, data_dir)
    event_log = Warehouse.temporary(spark).event_log
    import_events(data["user_events"], data["users"], event_log)
    reenrich_events(event_log, exported_users(data["csv_lines"]), *period)
    old_users = data["users"].withColumnsRenamed(
        {name: f"old_{name}" for name in USER_ATTRIBUTES}
    )
    is_unchanged = " AND ".join(f"{name} <=> old_{name}" for name in USER_ATTRIBUTES)
    return salted_lookup(event_log.read(), old_users, ["user_id"]).selectExpr(
        *EVENT, *USER_ATTRIBUTES, f"NOT ({is_unchanged}) AS changed"
    )


def event_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the append-only event log to the latest version of each event."""
    events = Dataset(spark, data_dir)["user_events"]
    return layouts.compact_events(events, Warehouse.temporary(spark)).read()


def event_log_monthly_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log partitioned by month and sorted by key, then summarize each month."""
    events = Dataset(spark, data_dir)["user_events"]
    return summarize_months(
        layouts.store_events_by_month(events, Warehouse.temporary(spark)).read()
    )


def user_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the numbered events of users with a failed payment in a log clustered by user."""
    data = Dataset(spark, data_dir)
    events_by_user = layouts.store_events_by_user(
        data["user_events"], Warehouse.temporary(spark)
    )
    return layouts.user_histories(events_by_user, _get_failed_payments(data))


def event_type_skip_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's event types and whether a signup or purchase query must scan it."""
    events = Dataset(spark, data_dir)["user_events"]
    index = layouts.index_event_types(events, Warehouse.temporary(spark))
    return index.read().select(
        "hour_start",
        "row_count",
        "type_count",
        array_join("types", "|").alias("event_types"),
        *(
            layouts.may_hold_type(event_type).alias(f"must_read_{event_type}")
            for event_type in ("signup", PURCHASE)
        ),
    )


def user_skip_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily Bloom filter results with actual presence for users with a failed payment."""
    data = Dataset(spark, data_dir)
    index = layouts.index_users(data["user_events"], Warehouse.temporary(spark))
    active_days = (
        layouts.user_days(data["user_events"]).distinct().withColumn("seen", lit(True))
    )
    return (
        layouts.days_to_read(index, _get_failed_payments(data))
        .join(active_days, ["user_id", "event_day"], "left")
        .selectExpr("user_id", "event_day", "seen IS TRUE AS is_present", "may_contain")
    )


def mirror_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the source into the financial mirror and return each order's action and final state."""
    data = Dataset(spark, data_dir)
    mirror = Warehouse.temporary(spark).mirrors[FINANCIAL_TOPIC]
    mirror.load(get_latest_mirror_orders(data["topic_messages"]))
    merge_actions = repair_mirror(data["financial_order"], mirror)
    repaired = mirror.current().select(
        *ORDER_KEY, "financial_id", "premium_amount", "payment_status"
    )
    return merge_actions.join(repaired, list(ORDER_KEY), "left")


def purchase_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the wide purchase table from all stored events and orders."""
    return (
        _build_purchase_warehouse(Dataset(spark, data_dir))
        .purchases.read()
        .select(*WIDE_PURCHASE)
    )


def exact_purchase_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide table with only the purchases that match an order on the exact timestamp."""
    warehouse = _build_purchase_warehouse(Dataset(spark, data_dir), match="event")
    return warehouse.purchases.read().select(*WIDE_PURCHASE)


def analyst_purchase_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyst view of the wide purchase table, which excludes payment details."""
    data = Dataset(spark, data_dir)
    warehouse = _build_purchase_warehouse(data)
    import_events(data["user_events"], data["users"], warehouse.event_log)
    rebuild_rollup(
        warehouse.event_log.read().filter(is_purchase()), warehouse.revenue_hourly
    )
    publish_analyst_views(warehouse)
    return build_analyst_view(warehouse, "purchases")


def product_ordered_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a copy of the purchases sorted by product and time for single-product dashboards."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    purchases = join_purchases_to_orders(
        get_latest_purchases(data["user_events"]),
        data["financial_order"],
        "final_amount",
    )
    columns = (*PURCHASE_KEY, "channel", "premium_amount", "order_id", "final_amount")
    sorted_table = layouts.store_purchases_by_product(
        purchases.select("product_type", *columns), warehouse
    )
    return sorted_table.read().select("product_type", "product_row_no", *columns)


def revenue_rollup_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hourly revenue rollup from the deduplicated purchases in the event log."""
    data = Dataset(spark, data_dir)
    rollup = Warehouse.temporary(spark).revenue_hourly
    rebuild_rollup(get_purchases_with_city(data["user_events"], data["users"]), rollup)
    return rollup.read().select(*ROLLUP)


def rollup_repair_after_backfill(
    spark: SparkSession, data_dir: str, record_period: TimeRange = dates.OUTAGE
) -> DataFrame:
    """Return old and new values for rollup groups whose count or premium changed in a backfill."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    event_log = warehouse.event_log
    rollup = warehouse.revenue_hourly
    import_events(data["user_events"].filter(is_purchase()), data["users"], event_log)
    rebuild_rollup(event_log.read(), rollup)
    run_no = _run_backfill(
        data,
        warehouse,
        MessageRange(start_time=record_period[0], end_time=record_period[1]),
    )
    measures = (
        f"coalesce({side}.{column}, 0L) AS {side}_{name}"
        for name, column in {
            "count": "purchase_count",
            "premium": "total_premium",
        }.items()
        for side in ("old", "new")
    )
    return (
        repair_rollup(event_log, run_no, rollup)
        .selectExpr(*ROLLUP_KEY, "merge_action", *measures)
        .filter("old_count != new_count OR old_premium != new_premium")
    )


def _run_backfill(
    data: Dataset,
    warehouse: Warehouse,
    message_range: MessageRange,
    period: TimeRange | None = None,
) -> int | None:
    event_log = warehouse.event_log
    quarantine = warehouse.quarantine("backfill")
    source = MessageArchive.of(data)
    return backfill(
        source, message_range, data["users"], event_log, quarantine, period=period
    ).run_no


def _build_purchase_warehouse(data: Dataset, match: MatchMode = "session") -> Warehouse:
    warehouse = Warehouse.temporary(data.spark)
    inputs = (
        data["user_events"],
        data["users"],
        data["financial_order"],
        data.products(),
    )
    warehouse.purchases.reload(build_wide_purchases(*inputs, match))
    return warehouse


def _get_failed_payments(data: Dataset) -> DataFrame:
    return data["financial_order"].filter(col("payment_status") == "failed")
