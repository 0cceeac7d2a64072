"""Subcommand handlers. Docstrings are used as help text, and handlers may return an exit status."""

import json
from argparse import Namespace as Arguments
from dataclasses import asdict
from datetime import timedelta

from policylake.deployment import Deployment, NotConfigured
from policylake.functions.times import utc_now
from policylake.jobs import (
    analyst_views,
    derived_orders,
    event_files,
    event_log,
    layouts,
    mirror_repair,
    rollup,
    users,
)
from policylake.plans.csv_feeds import EVENTS_FEED, USERS_FEED
from policylake.plans.events import is_purchase
from policylake.quality import history, schema_checks, suite
from policylake.queries.catalog import discover_entry_points
from policylake.schemas import FINANCIAL_TOPIC
from policylake.sources.broker import Intake, MessageRange
from policylake.sources.csv_files import read_csv_lines
from policylake.sources.tables import VersionedTable
from policylake.storage import Location
from policylake.streaming.backlog import BacklogConsumer
from policylake.streaming.convergence import load_purchases
from policylake.streaming.critical_alerts import start_critical_alerts
from policylake.streaming.layouts import LayoutUpkeep
from policylake.streaming.order_pairs import OrderPairingStream
from policylake.streaming.runtime import StreamConfig, run_service
from policylake.streaming.services import Services
from policylake.streaming.unpaid_alerts import UnpaidPurchaseAlerts
from policylake.warehouse import EVENT_LOG


def load_users(deployment: Deployment, args: Arguments) -> None:
    """Overwrite the users table with the valid rows of a CSV export."""
    lines = read_csv_lines(deployment.spark, args.source, USERS_FEED)
    _print_counts(
        users.refresh_users(
            lines, deployment.users_table, deployment.warehouse.refused_lines
        )
    )


def publish_events(deployment: Deployment, args: Arguments) -> None:
    """Publish the valid rows of event CSV files as messages keyed by user."""
    lines = read_csv_lines(deployment.spark, args.source, EVENTS_FEED)
    _print_counts(
        event_files.publish_event_files(
            lines,
            deployment.messages,
            deployment.warehouse.refused_lines,
            args.topic,
            args.partitions,
        )
    )


def derive_orders(deployment: Deployment, args: Arguments) -> None:
    """Overwrite the five order tables with orders derived from purchases in event CSV files."""
    lines = read_csv_lines(deployment.spark, args.source, EVENTS_FEED)
    _print_counts(
        derived_orders.derive_orders(
            lines, deployment.order_tables, deployment.warehouse.refused_lines
        )
    )


def first_load(deployment: Deployment, args: Arguments) -> None:
    """Run a new deployment's end-to-end initial load from the users export and event files."""
    user_lines = read_csv_lines(deployment.spark, args.users, USERS_FEED)
    event_lines = read_csv_lines(deployment.spark, args.events, EVENTS_FEED)
    _print_counts(deployment.fill_from_files(user_lines.unionByName(event_lines)))


def publish_changes(deployment: Deployment, args: Arguments) -> int:
    """Publish new order table rows to their topics. Exits with 1 if a table's ids were reset."""
    report = deployment.publish_changes(args.recover)
    _print_counts(report)
    return int(bool(report["restarted"]))


def ingest(deployment: Deployment, args: Arguments) -> None:
    """Stream event messages into the event log and the revenue rollup."""
    _build_services(
        deployment, args, window=args.window, lateness=args.lateness
    ).run_ingest()


def work_off_backlog(deployment: Deployment, args: Arguments) -> None:
    """Drain the message backlog into the event log in bounded batches and record consumer lag."""
    read_options = Intake(args.starting_offsets, args.intake_limit)
    BacklogConsumer(
        deployment.messages, deployment.users, deployment.warehouse
    ).work_off(read_options, args.batches)


def mirror(deployment: Deployment, args: Arguments) -> None:
    """Stream the five order topics into their mirror tables."""
    _build_services(deployment, args).run_mirrors()


def converge(deployment: Deployment, args: Arguments) -> None:
    """Keep the wide purchase table up to date from the event log and mirror tables."""
    options = {"match": args.match, "log_changes": args.log_changes}
    deployment.services(pace=_build_trigger_config(args), **options).run_convergence()


def stream_all(deployment: Deployment, args: Arguments) -> None:
    """Run the event log, rollup, mirror and wide purchase table streams as one service."""
    options = {"window": args.window, "lateness": args.lateness, "match": args.match}
    _build_services(
        deployment, args, log_changes=args.log_changes, **options
    ).run_purchases(with_rollup=True)


def alert(deployment: Deployment, args: Arguments) -> None:
    """Stream alerts for critical data quality checks from the check results."""
    warehouse = deployment.warehouse
    config = _build_trigger_config(args)
    run_service(
        [start_critical_alerts(warehouse.check_results.tail(), warehouse, config)],
        config,
    )


def pair_orders(deployment: Deployment, args: Arguments) -> None:
    """Run a streaming join of purchases and financial rows created within an hour of each other."""
    warehouse = deployment.warehouse
    config = _build_trigger_config(args)
    events = warehouse.event_log.tail()
    financial = warehouse.mirrors[FINANCIAL_TOPIC].tail()
    # Join on event time: during a backlog, events reach the log long after the order is created.
    run_service(
        [OrderPairingStream(warehouse).start(events, financial, config, "event_time")],
        config,
    )


def alert_unpaid(deployment: Deployment, args: Arguments) -> None:
    """Stream alerts for purchases whose session has no financial row within an hour."""
    warehouse = deployment.warehouse
    config = _build_trigger_config(args)
    events = warehouse.event_log.tail()
    financial = warehouse.mirrors[FINANCIAL_TOPIC].tail()
    run_service(
        [UnpaidPurchaseAlerts(warehouse).start(events, financial, config)], config
    )


def backfill(deployment: Deployment, args: Arguments) -> None:
    """Replay a range of the event topic into an event log."""
    warehouse = deployment.warehouse
    log = VersionedTable(warehouse.root / args.target_table, EVENT_LOG)
    message_range = MessageRange(
        args.start_offsets, args.end_offsets, args.start_time, args.end_time
    )
    quarantine = warehouse.quarantine("backfill")
    options = {
        "topic": args.topic,
        "period": args.event_times,
        "beside_stream": args.beside_stream,
    }
    report = event_log.backfill(
        deployment.messages,
        message_range,
        deployment.users(),
        log,
        quarantine,
        **options,
    )
    if args.repair_rollup and report.rows_written:
        rollup.repair_rollup(log, report.run_no, warehouse.revenue_hourly)
    _print_counts(asdict(report))


def import_events(deployment: Deployment, args: Arguments) -> None:
    """Load historical events from the data directory into the event log."""
    event_log.import_events(
        deployment.data["user_events"],
        deployment.users(),
        deployment.warehouse.event_log,
    )


def reenrich(deployment: Deployment, args: Arguments) -> None:
    """Re-enrich logged events in a time range with current user attributes."""
    event_log.reenrich_events(
        deployment.warehouse.event_log, deployment.users(), args.start, args.end
    )


def rebuild_purchases(deployment: Deployment, args: Arguments) -> None:
    """Rebuild the wide purchase table from the full history."""
    load_purchases(deployment.warehouse, args.match)


def rebuild_rollup(deployment: Deployment, args: Arguments) -> None:
    """Rebuild the revenue rollup from the event log."""
    warehouse = deployment.warehouse
    purchases = warehouse.event_log.current().filter(is_purchase())
    rollup.rebuild_rollup(purchases, warehouse.revenue_hourly)


def repair_mirror(deployment: Deployment, args: Arguments) -> None:
    """Merge the financial table's inserts, updates and deletes into its mirror."""
    target = deployment.warehouse.mirrors[FINANCIAL_TOPIC]
    actions = mirror_repair.repair_mirror(deployment.orders(FINANCIAL_TOPIC), target)
    _print_counts(dict(actions.groupBy("merge_action").count().collect()))


def compact(deployment: Deployment, args: Arguments) -> None:
    """Rewrite a versioned table without its superseded rows."""
    table = deployment.warehouse.named_tables().get(args.table)
    if not isinstance(table, VersionedTable):
        raise NotConfigured(f"there is no versioned table named {args.table}")
    table.compact(args.months)


def lay_out(deployment: Deployment, args: Arguments) -> None:
    """Incrementally maintain the by-product copy and the event type and user indexes."""
    warehouse = deployment.warehouse
    config = _build_trigger_config(args)
    run_service([LayoutUpkeep(warehouse.event_log, warehouse).start(config)], config)


def copy_by_user(deployment: Deployment, args: Arguments) -> None:
    """Rebuild the copy of the events sorted by user."""
    layouts.store_events_by_user(deployment.warehouse.events(), deployment.warehouse)


def export_for_analysts(deployment: Deployment, args: Arguments) -> None:
    """Export the analyst views to a directory that analysts can be granted access to."""
    analyst_views.export_analyst_tables(
        deployment.warehouse, Location(deployment.spark, args.target)
    )


def check(deployment: Deployment, args: Arguments) -> int:
    """Run the data quality checks once. Exits with 1 if a critical check fails or errors."""
    checks = suite.read_checks(deployment.spark, args.checks)
    results_table = deployment.warehouse.check_results
    if args.bootstrap_schemas:
        schema_checks.schema_pins(checks, deployment.subjects().stored)
        return 0
    now = args.now or utc_now()
    if args.only_due:
        due_checks = history.get_check_schedule(
            checks, results_table.read(), now
        ).filter("is_due")
        checks = checks.join(due_checks, "check_name", "left_semi")
    results = suite.run_checks(checks, deployment.subjects(), now)
    suite.record_results(results, results_table)
    critical_failures = results.filter(
        "severity = 'critical' AND status IN ('fail', 'error')"
    )
    return int(not critical_failures.isEmpty())


def expire_results(deployment: Deployment, args: Arguments) -> None:
    """Delete check results older than the retention period."""
    retention = timedelta(days=args.days)
    history.expire_results(
        deployment.warehouse.check_results, args.now or utc_now(), retention
    )


def query(deployment: Deployment, args: Arguments) -> None:
    """Run a named query against the data directory, or list the available queries."""
    if args.name is None:
        for name, query_fn in discover_entry_points().items():
            print(f"{name}: {query_fn.__doc__}")
        return
    result = discover_entry_points()[args.name](
        deployment.spark, deployment.data.folder.path
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_trigger_config(args: Arguments) -> StreamConfig:
    return StreamConfig(None if args.catch_up else args.interval, args.state_partitions)


def _build_services(
    deployment: Deployment, args: Arguments, **options: str
) -> Services:
    read_options = Intake(args.starting_offsets, args.intake_limit, args.file_limit)
    return deployment.services(
        pace=_build_trigger_config(args), intake=read_options, **options
    )


def _print_counts(counts: dict) -> None:
    print(json.dumps(counts))
