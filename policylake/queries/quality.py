"""Entry points for reconciliation, configured data quality checks and check result history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from policylake.deployment import Deployment
from policylake.functions.times import month_of
from policylake.quality import history, layers
from policylake.quality.broker_checks import run_lag_checks, run_shape_checks
from policylake.quality.layer_checks import EQUALITY, THRESHOLD, run_layer_checks
from policylake.quality.schema_checks import check_schemas, schema_pins
from policylake.quality.suite import (
    INPUT_CHECKS,
    WAREHOUSE_CHECKS,
    Subjects,
    read_checks,
    record_results,
    run_checks,
)
from policylake.queries.dates import AS_OF, MONITOR_CUTOFFS
from policylake.sources.broker import MessageArchive
from policylake.sources.dataset import Dataset
from policylake.sources.deliveries import deliver_batches
from policylake.streaming.topic_watch import TopicMonitor
from policylake.warehouse import Warehouse

_IS_EQUALITY = f"check_type = '{EQUALITY}'"
_IS_FRESHNESS = f"check_type = '{THRESHOLD}' AND metric <=> 'age'"


def four_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and premium across source, mirror, logged and enriched purchases."""
    return layers.reconcile_layers(Dataset(spark, data_dir))


def daily_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and premium for the four layers per business day."""
    return layers.reconcile_days(Dataset(spark, data_dir))


def reconciliation_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the two-minute source-to-mirror reconciliation check over the full history."""
    data = Dataset(spark, data_dir)
    return layers.reconcile_over_time(data["financial_order"], data["topic_messages"])


def quality_suite_run(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run every configured check once, then print, store and return the results."""
    data = Dataset(spark, data_dir)
    results = run_checks(data["dq_checks"], Subjects.of_dataset(data), now)
    record_results(results, Warehouse.temporary(spark).check_results)
    return results


def free_form_sql_checks(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the custom SQL checks on the input tables."""
    subjects = Subjects.of_dataset(Dataset(spark, data_dir))
    return run_checks(read_checks(spark, INPUT_CHECKS), subjects, now).drop(
        "duration_ms"
    )


def first_load_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a full deployment from only the CSV files and run the warehouse checks."""
    deployment = Deployment.temporary(spark)
    deployment.fill_from_files(Dataset(spark, data_dir)["csv_lines"])
    checks = read_checks(spark, WAREHOUSE_CHECKS)
    return run_checks(checks, deployment.subjects()).drop("duration_ms", "ts")


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured checks that two layers have equal row counts or premium."""
    return _run_matching_layer_checks(spark, data_dir, _IS_EQUALITY, AS_OF).select(
        "check_name", "value_a", "value_b", "check_value", "status"
    )


def check_volume_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured checks that a layer's row count or premium is in bounds or positive."""
    return _run_matching_layer_checks(
        spark, data_dir, f"NOT ({_IS_EQUALITY} OR {_IS_FRESHNESS})", AS_OF
    ).select("check_name", "check_type", "check_value", "status")


def check_freshness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the configured freshness checks on the seconds since a layer last received a row."""
    return _run_matching_layer_checks(spark, data_dir, _IS_FRESHNESS, now).select(
        "check_name", "newest_at", col("check_value").cast("bigint"), "status"
    )


def check_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured checks that a table's schema still matches its pinned digest."""
    data = Dataset(spark, data_dir)
    return check_schemas(data["dq_checks"], Subjects.of_dataset(data).stored).select(
        "check_name", "target_table", "table_definition", "status"
    )


def schema_pin_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print all schema digests and return those for checks whose pin is unset or outdated."""
    data = Dataset(spark, data_dir)
    return schema_pins(data["dq_checks"], Subjects.of_dataset(data).stored)


def check_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured topic volume and consumer lag checks."""
    data = Dataset(spark, data_dir)
    results = run_lag_checks(
        data["dq_checks"], MessageArchive.of(data).ends, data["offset_commits"]
    )
    return results.drop("message")


def check_message_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured checks that a topic's latest messages have the required fields."""
    data = Dataset(spark, data_dir)
    return run_shape_checks(data["dq_checks"], MessageArchive.of(data).ends).drop(
        "message"
    )


def topic_watch_stream(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = MONITOR_CUTOFFS
) -> DataFrame:
    """Run the lag and message shape checks after each delivery of messages and offset commits."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    inbox = warehouse.dataset("inbox")
    monitor = TopicMonitor(data["dq_checks"], warehouse)
    tables = {name: data[name] for name in ("topic_messages", "offset_commits")}
    for _ in deliver_batches(tables, inbox, cutoffs):
        monitor.run(MessageArchive.of(inbox), inbox.stream("offset_commits"))
    return monitor.results.current().withColumnRenamed("run_no", "delivery_no")


def checks_due(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Report which configured checks are due to run."""
    data = Dataset(spark, data_dir)
    return history.get_check_schedule(data["dq_checks"], data["dq_results"], now)


def check_results_retention(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Apply the 30-day retention policy and return the remaining check results."""
    results_table = Warehouse.temporary(spark).check_results
    results_table.replace(Dataset(spark, data_dir)["dq_results"])
    history.expire_results(results_table, now)
    return results_table.read().withColumn("result_month", month_of("ts"))


def check_pass_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's daily outcomes, pass rate, values and duration."""
    return history.compute_daily_pass_rates(Dataset(spark, data_dir)["dq_results"])


def check_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's latest status and when it last passed."""
    data = Dataset(spark, data_dir)
    return history.get_latest_statuses(data["dq_results"], data["dq_checks"])


def check_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each check's consecutive failures into incidents with a start, end and duration."""
    return history.find_failure_incidents(Dataset(spark, data_dir)["dq_results"])


def _run_matching_layer_checks(
    spark: SparkSession, data_dir: str, condition: str, now: datetime
) -> DataFrame:
    data = Dataset(spark, data_dir)
    return run_layer_checks(data["dq_checks"].filter(condition), data, now)
