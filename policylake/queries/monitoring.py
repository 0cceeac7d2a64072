"""Operational monitoring reports for the broker, ingestion and the order tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from policylake.models.load import forecast_load
from policylake.queries import dates
from policylake.reports import broker, ingestion, matching, orders
from policylake.sources.dataset import Dataset


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the broker log."""
    return broker.find_offset_gaps(Dataset(spark, data_dir)["topic_messages"])


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's lag at each offset commit."""
    data = Dataset(spark, data_dir)
    return broker.compute_lag_at_commits(data["offset_commits"], data["topic_messages"])


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and the hottest key in each partition."""
    return broker.compute_partition_skew(Dataset(spark, data_dir)["topic_messages"])


def user_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event messages that are out of time order for their user within a partition."""
    return broker.find_out_of_order_events(Dataset(spark, data_dir)["topic_messages"])


def late_purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase messages that arrived too late for a streaming rollup."""
    return broker.find_late_purchases(Dataset(spark, data_dir)["topic_messages"])


def broken_message_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where a mirror would halt with an error budget of one malformed message per block."""
    return broker.evaluate_block_error_budget(
        Dataset(spark, data_dir)["topic_messages"]
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared and undeclared payload fields observed per topic and day."""
    return broker.profile_daily_fields(Dataset(spark, data_dir)["topic_messages"])


def sampled_payload_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's invalid message rate from a uniform sample."""
    return broker.estimate_invalid_shares(Dataset(spark, data_dir)["topic_messages"])


def missing_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancies between the event topic and the stored event log."""
    data = Dataset(spark, data_dir)
    return ingestion.find_event_discrepancies(
        data["topic_messages"], data["user_events"]
    )


def unknown_user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who have events but are missing from the user dimension."""
    data = Dataset(spark, data_dir)
    return ingestion.find_unknown_users(data["user_events"], data["users"])


def users_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users that a full refresh would insert, delete or update."""
    data = Dataset(spark, data_dir)
    return ingestion.diff_users(data["users"], data["csv_lines"])


def ingest_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion latency per stage and business day."""
    data = Dataset(spark, data_dir)
    return ingestion.compute_daily_latency(data["user_events"], data.order_tables())


def ingest_stalls(
    spark: SparkSession, data_dir: str, now: datetime = dates.AS_OF
) -> DataFrame:
    """Return intervals in which a stage received no data for longer than the freshness target."""
    data = Dataset(spark, data_dir)
    stages = (data["user_events"], data["financial_order"], data["topic_messages"])
    return ingestion.find_ingestion_stalls(*stages, now)


def hourly_load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's ingestion volume with the same hour on previous days."""
    return ingestion.detect_volume_anomalies(Dataset(spark, data_dir)["user_events"])


def hourly_load_forecast(
    spark: SparkSession, data_dir: str, start: datetime = dates.FORECAST_START
) -> DataFrame:
    """Return a one-week forecast of hourly event counts with bounds and actual counts."""
    return forecast_load(Dataset(spark, data_dir)["user_events"], start)


def order_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose financial and product rows do not match one-to-one."""
    data = Dataset(spark, data_dir)
    return orders.find_integrity_issues(data["financial_order"], data.products())


def order_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return financial rows that violate the tax, discount, total or instalment rules."""
    return orders.find_amount_violations(Dataset(spark, data_dir)["financial_order"])


def session_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each purchase's candidate orders to show the fan-out of a join on session."""
    data = Dataset(spark, data_dir)
    return matching.rank_match_candidates(data["user_events"], data["financial_order"])


def purchase_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each purchase was matched to an order and whether their premiums agree."""
    data = Dataset(spark, data_dir)
    return matching.assess_match_quality(data["user_events"], data["financial_order"])


def unclaimed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are unmatched or matched more than once in the wide table."""
    data = Dataset(spark, data_dir)
    return matching.find_order_match_anomalies(
        data["user_events"], data["financial_order"]
    )


def purchase_order_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair purchases and orders one-to-one by their position in the session."""
    data = Dataset(spark, data_dir)
    return matching.pair_by_position(data["user_events"], data["financial_order"])


def enrichment_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which input of a wide purchase row tends to arrive last, and its latency."""
    data = Dataset(spark, data_dir)
    return matching.summarize_last_arrivals(
        data["user_events"], data["financial_order"], data.products()
    )
