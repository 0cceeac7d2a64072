"""Entry points that run the streaming queries over recorded traffic until they catch up.

Each entry point writes to a temporary warehouse and returns the final table. Some split the
traffic into deliveries (input batches) and fully stop and restart their queries between them.
"""

import math
import uuid
from bisect import bisect_right
from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from policylake.functions.times import TimeRange, in_time_range
from policylake.jobs.analyst_views import publish_analyst_views
from policylake.jobs.event_log import backfill
from policylake.jobs.rollup import repair_rollup
from policylake.plans.csv_feeds import exported_users
from policylake.plans.offsets import committed_offsets
from policylake.plans.orders import union_tables, union_products
from policylake.plans.purchases import WIDE_PURCHASE
from policylake.plans.revenue import ROLLUP, ROLLUP_KEY, build_rollup_key
from policylake.queries import dates
from policylake.reports.revenue import (
    compute_daily_view_totals,
    reconcile_log_with_rollup,
)
from policylake.schemas import (
    ENRICHED_EVENT,
    EVENT,
    EVENT_TOPIC,
    FINANCIAL_ORDER,
    FINANCIAL_TOPIC,
    ORDER_BASE_COLUMNS,
    ORDER_KEY,
    PRODUCT_DETAILS,
    PRODUCT_TABLES,
    PURCHASE_KEY,
    USER_ATTRIBUTES,
    USER_EVENTS,
)
from policylake.sources.broker import (
    Intake,
    MessageArchive,
    MessageSource,
    MessageRange,
)
from policylake.sources.dataset import Dataset
from policylake.sources.deliveries import deliver_batches
from policylake.sources.tables import MonthPartitioning, StoredTable, TableSpec
from policylake.storage import snapshot
from policylake.streaming.backlog import BacklogConsumer
from policylake.streaming.convergence import (
    PurchaseParts,
    purchase_changes,
    start_purchase_convergence,
)
from policylake.streaming.critical_alerts import critical_alerts, start_critical_alerts
from policylake.streaming.event_log import start_event_log
from policylake.streaming.layouts import LayoutUpkeep
from policylake.streaming.order_pairs import OrderPairingStream
from policylake.streaming.rollup import (
    start_deduplicated_rollup,
    start_purchase_locator,
    start_revenue_rollup,
)
from policylake.streaming.runtime import (
    LOW_LATENCY,
    StreamConfig,
    kept_running,
    run_service,
)
from policylake.streaming.services import Services
from policylake.streaming.unpaid_alerts import UnpaidPurchaseAlerts
from policylake.warehouse import Warehouse

# Approximate number of micro-batches for a backlog too large for the default batch size.
BACKLOG_BATCHES = 20


def event_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event topic into the event log and return the enriched events."""
    services = _build_services(spark, data_dir)
    services.run_event_log()
    return services.warehouse.event_log.current().select(*ENRICHED_EVENT)


def revenue_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all purchase messages and return the hourly revenue rollup."""
    services = _build_services(spark, data_dir)
    services.run_rollup()
    return services.warehouse.revenue_hourly.contents()


def rollup_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming rollup with deduplication, keeping the first message per purchase."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_service(
        [start_deduplicated_rollup(_read_event_stream(data), data["users"], warehouse)]
    )
    return warehouse.revenue_hourly.contents()


def rollup_update_log_stream(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = dates.ROLLUP_CUTOFFS,
) -> DataFrame:
    """Return every row version written by the rollup stream, with its delivery number."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    inbox = warehouse.dataset("inbox")
    rollup = warehouse.revenue_hourly
    for delivery_no in deliver_batches(_read_event_messages(data), inbox, cutoffs):
        if delivery_no > 1:
            rollup.begin_run()
        Services(
            MessageArchive.of(inbox), lambda: data["users"], warehouse
        ).run_rollup()
    return rollup.read().select(col("run_no").alias("delivery_no"), *ROLLUP)


def rollup_with_large_dimension(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = dates.DAILY_ROLLUP_CUTOFFS,
    refresh_time: datetime = dates.ROLLUP_USERS_REFRESH,
) -> DataFrame:
    """Run the rollup without restarts across many deliveries and a user dimension refresh."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    inbox = warehouse.dataset("inbox")
    warehouse.users.replace(data["users"])
    inbox.location("topic_messages").make_folder()
    streams = [
        start_purchase_locator(
            _read_event_stream(inbox), warehouse.users.read, warehouse, LOW_LATENCY
        ),
        # State holds one row per open hourly window, channel and city, regardless of volume.
        start_revenue_rollup(
            warehouse, StreamConfig(LOW_LATENCY.interval, state_partitions=2)
        ),
    ]
    with kept_running(streams) as catch_up:
        for delivery_no in deliver_batches(_read_event_messages(data), inbox, cutoffs):
            catch_up()
            if delivery_no == bisect_right(cutoffs, refresh_time):
                warehouse.users.replace(exported_users(data["csv_lines"]))
    return warehouse.revenue_hourly.contents()


def outage_recovery_stream(
    spark: SparkSession, data_dir: str, outage: TimeRange = dates.MISSED_MESSAGES_PERIOD
) -> DataFrame:
    """Return the rollup after an outage, a repair from backfilled messages and a restart."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    source = MessageArchive.of(data)
    inbox = warehouse.dataset("inbox")
    event_log = warehouse.event_log
    rollup = warehouse.revenue_hourly
    live_messages = source.read([EVENT_TOPIC]).filter(
        ~in_time_range("record_time", *outage)
    )
    for delivery_no in deliver_batches(
        {"topic_messages": live_messages}, inbox, outage[:1]
    ):
        if delivery_no == 2:
            message_range = MessageRange(start_time=outage[0], end_time=outage[1])
            report = backfill(
                source,
                message_range,
                data["users"],
                event_log,
                warehouse.quarantine("backfill"),
            )
            repair_rollup(event_log, report.run_no, rollup)
        Services(
            MessageArchive.of(inbox), lambda: data["users"], warehouse
        ).run_ingest()
    repaired_keys = rollup.corrections.current().select(
        build_rollup_key(), lit(True).alias("repaired")
    )
    groups = (
        rollup.current()
        .select("*", build_rollup_key())
        .join(repaired_keys, "rollup_key", "left")
    )
    return groups.select(
        *ROLLUP_KEY, "purchase_count", "total_premium", "repaired"
    ).fillna({"total_premium": 0, "repaired": False})


def backlog_catch_up_stream(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Drain a backlog and return each event message with its batch and the remaining lag."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    consumer = BacklogConsumer(
        MessageArchive.of(data), lambda: data["users"], warehouse
    )
    read_options = Intake(
        limit=limit or _compute_backlog_batch_size(consumer.source.read([EVENT_TOPIC]))
    )
    consumer.work_off(read_options, batches=1)
    consumer.work_off(read_options)
    return consumer.record.current()


def live_broker_ingest(
    spark: SparkSession,
    data_dir: str,
    consumer_group: str = "standby_loader",
    source: MessageSource | None = None,
) -> DataFrame:
    """Backfill the event log up to a stopped consumer's offsets, then stream from those offsets."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    source = source or MessageArchive.of(data)
    event_log = warehouse.event_log
    offsets = committed_offsets(data["offset_commits"], consumer_group, EVENT_TOPIC)
    # Start at offset 0, even though the earliest messages may be past retention.
    backfill_range = MessageRange(dict.fromkeys(offsets, 0), offsets)
    backfill(
        source,
        backfill_range,
        data["users"],
        event_log,
        warehouse.quarantine("backfill"),
    )
    limit = _compute_backlog_batch_size(
        source.read([EVENT_TOPIC], MessageRange(offsets))
    )
    BacklogConsumer(source, lambda: data["users"], warehouse).work_off(
        Intake({EVENT_TOPIC: offsets}, limit)
    )
    origin_expr = "if(batch_no < 0, 'backfill', 'stream') AS origin"
    return event_log.current().selectExpr(*ENRICHED_EVENT, origin_expr)


def ingest_service_restart(
    spark: SparkSession, data_dir: str, stop_time: datetime = dates.SERVICE_STOP
) -> DataFrame:
    """Reconcile hourly purchases between the event log and rollup after a service restart."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    inbox = warehouse.dataset("inbox")
    for _ in deliver_batches(_read_event_messages(data), inbox, [stop_time]):
        Services(
            MessageArchive.of(inbox), lambda: data["users"], warehouse
        ).run_ingest()
    return reconcile_log_with_rollup(
        warehouse.event_log.current(), warehouse.revenue_hourly.current()
    )


def event_replay_recovery(
    spark: SparkSession,
    data_dir: str,
    checkpoint_loss_time: datetime = dates.CHECKPOINT_LOSS,
    oldest_retained: datetime = dates.OLDEST_RETAINED,
) -> DataFrame:
    """Return the event log after a checkpoint loss and a replay of all retained messages."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    runs = {
        "log_writer": (None, checkpoint_loss_time),
        "recovered_log_writer": (oldest_retained, None),
    }
    for reader, (start, end) in runs.items():
        messages = _read_event_stream(data).filter(
            in_time_range("record_time", start, end)
        )
        run_service(
            [start_event_log(messages, warehouse.users.read, warehouse, reader=reader)]
        )
    return warehouse.event_log.current().select(*EVENT, "event_hash", "run_no")


def dimension_refresh_stream(
    spark: SparkSession, data_dir: str, refresh_time: datetime = dates.USERS_REFRESH
) -> DataFrame:
    """Refresh the user dimension while the stream is running and return the event log."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    inbox = warehouse.dataset("inbox")
    warehouse.users.replace(data["users"])
    deliveries = deliver_batches(_read_event_messages(data), inbox, [refresh_time])
    next(deliveries)
    stream = start_event_log(
        _read_event_stream(inbox), warehouse.users.read, warehouse, LOW_LATENCY
    )
    with kept_running([stream]) as catch_up:
        catch_up()
        warehouse.users.replace(exported_users(data["csv_lines"]))
        next(deliveries)
        catch_up()
    return warehouse.event_log.current().select(
        *EVENT, "dimension_version", *USER_ATTRIBUTES
    )


def financial_mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the financial order topic and return its typed mirror."""
    services = _build_services(spark, data_dir)
    services.run_mirrors([FINANCIAL_TOPIC])
    return (
        services.warehouse.mirrors[FINANCIAL_TOPIC].current().select(*FINANCIAL_ORDER)
    )


def product_mirrors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the four product topics and return the union of their typed mirrors."""
    services = _build_services(spark, data_dir)
    services.run_mirrors(list(PRODUCT_TABLES.values()))
    mirrors = services.warehouse.mirrors
    products = {
        product: mirrors[topic].current() for product, topic in PRODUCT_TABLES.items()
    }
    detail_columns = dict.fromkeys(
        name for columns in PRODUCT_DETAILS.values() for name in columns
    )
    return union_products(products).select(
        "product_type", *ORDER_BASE_COLUMNS, "insurer", "created_at", *detail_columns
    )


def purchase_convergence_stream(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = dates.CONVERGENCE_CUTOFFS,
) -> DataFrame:
    """Replay events and orders by original arrival time and return the wide purchase table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    inbox = warehouse.dataset("inbox")
    inputs = PurchaseParts.in_dataset(inbox, lambda: data["users"])
    for _ in deliver_batches(
        {"user_events": data["user_events"], **data.order_tables()}, inbox, cutoffs
    ):
        run_service([start_purchase_convergence(inputs, warehouse)])
    return warehouse.purchases.current().select(*WIDE_PURCHASE)


def purchase_change_log_stream(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = dates.CHANGE_LOG_CUTOFFS,
) -> DataFrame:
    """Return the wide purchase rows inserted, updated or deleted by each delivery."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    inbox = warehouse.dataset("inbox")
    change_log = purchase_changes(warehouse)
    inputs = PurchaseParts.in_dataset(inbox, lambda: data["users"])
    for _ in deliver_batches(
        {"user_events": data["user_events"], **data.order_tables()}, inbox, cutoffs
    ):
        change_log.begin_run()
        run_service([start_purchase_convergence(inputs, warehouse, log_changes=True)])
    event_columns = (*PURCHASE_KEY, "change_kind", "channel", "premium_amount", "city")
    order_columns = (
        *ORDER_KEY,
        "financial_id",
        "final_amount",
        "payment_status",
        "insurer",
    )
    return change_log.current().select(
        col("run_no").alias("delivery_no"), *event_columns, *order_columns
    )


def analyst_views_stream(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = dates.ROLLUP_CUTOFFS,
) -> DataFrame:
    """Publish the analyst views up front and snapshot their daily totals after each delivery."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    inbox, snapshots = warehouse.dataset("inbox"), []
    services = Services(MessageArchive.of(inbox), lambda: data["users"], warehouse)
    views = publish_analyst_views(warehouse, prefix=f"rehearsal_{uuid.uuid4().hex}_")
    for delivery_no in deliver_batches(
        {"topic_messages": data["topic_messages"]}, inbox, cutoffs
    ):
        services.run_purchases(with_rollup=True)
        totals = compute_daily_view_totals(*map(spark.table, views))
        snapshots.append(
            snapshot(totals.select(lit(delivery_no).alias("delivery_no"), "*"))
        )
    for view in views:
        spark.catalog.dropTempView(view)
    return union_tables(snapshots)


def layout_upkeep_stream(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = dates.LAYOUT_CUTOFFS,
) -> DataFrame:
    """Return the periods each delivery refreshed in both indexes and the product-sorted copy."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    inputs = PurchaseParts.in_dataset(warehouse.dataset("inbox"), warehouse.users.read)
    table_spec = TableSpec(
        USER_EVENTS, folders=MonthPartitioning("event_time"), sort_by=("event_time",)
    )
    event_log = StoredTable(inputs.events.location, table_spec)
    copy_columns = (
        *PURCHASE_KEY,
        *ORDER_KEY,
        "channel",
        "premium_amount",
        "final_amount",
    )
    maintenance = LayoutUpkeep(event_log, warehouse, copy_columns)
    for period in pairwise([None, *cutoffs, None]):
        event_log.append(
            data["user_events"].filter(in_time_range("ingested_at", *period))
        )
        inputs.financial.append(
            data["financial_order"].filter(in_time_range("created_at", *period))
        )
        maintenance.renewals.begin_run()
        run_service([start_purchase_convergence(inputs, warehouse)])
        run_service([maintenance.start()])
    measures = (
        "layout_name",
        "period_start",
        "row_count",
        "value_count",
        "premium_total",
    )
    return maintenance.renewals.current().select(
        col("run_no").alias("delivery_no"), *measures
    )


def purchases_from_topics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline over all six topics and return the wide table's main columns."""
    services = _build_services(spark, data_dir)
    services.run_purchases()
    event_columns = (*PURCHASE_KEY, "event_hash", "channel", "premium_amount", "city")
    order_columns = (
        *ORDER_KEY,
        "financial_id",
        "final_amount",
        "payment_status",
        "insurer",
    )
    return services.warehouse.purchases.current().select(*event_columns, *order_columns)


def purchase_order_interval_stream(
    spark: SparkSession, data_dir: str, stop_time: datetime = dates.SERVICE_STOP
) -> DataFrame:
    """Join same-session purchases and financial rows that arrived within an hour of each other."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    inbox = warehouse.dataset("inbox")
    pairing = OrderPairingStream(warehouse)
    tables = {name: data[name] for name in ("user_events", "financial_order")}
    for delivery_no in deliver_batches(tables, inbox, [stop_time]):
        if delivery_no == 2:
            pairing.release(stop_time)
        run_service([pairing.start(*map(inbox.stream, tables))])
    return pairing.pairs.current()


def unmatched_purchase_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for purchases whose session received no financial row within an hour."""
    data = Dataset(spark, data_dir)
    monitor = UnpaidPurchaseAlerts(Warehouse.temporary(spark))
    run_service(
        [monitor.start(data.stream("user_events"), data.stream("financial_order"))]
    )
    monitor.close()
    return monitor.alerts.contents()


def critical_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts raised when a critical check starts failing and cleared when it recovers."""
    warehouse = Warehouse.temporary(spark)
    run_service(
        [
            start_critical_alerts(
                Dataset(spark, data_dir).stream("dq_results"), warehouse
            )
        ]
    )
    return critical_alerts(warehouse).contents()


def _read_event_stream(data: Dataset) -> DataFrame:
    """Stream the event topic without a rate limit so that each delivery is one micro-batch."""
    return MessageArchive.of(data).stream([EVENT_TOPIC], Intake(file_limit=None))


def _compute_backlog_batch_size(messages: DataFrame) -> int:
    return max(Intake().limit, math.ceil(messages.count() / BACKLOG_BATCHES))


def _read_event_messages(data: Dataset) -> dict[str, DataFrame]:
    return {"topic_messages": MessageArchive.of(data).read([EVENT_TOPIC])}


def _build_services(spark: SparkSession, data_dir: str) -> Services:
    data = Dataset(spark, data_dir)
    return Services(
        MessageArchive.of(data), lambda: data["users"], Warehouse.temporary(spark)
    )
