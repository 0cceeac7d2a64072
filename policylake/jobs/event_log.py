"""Batch jobs for the enriched event log: historical import, backfill and re-enrichment."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every, lit, some, when

from policylake.functions.times import TimeRange, to_year_month, in_time_range
from policylake.jobs.intake import screened_messages
from policylake.operators.joins import salted_lookup, sampled
from policylake.operators.versions import latest_by_key
from policylake.plans.events import current_events, event_hash
from policylake.plans.messages import decode_events
from policylake.schemas import EVENT_TOPIC, MESSAGE_POSITION, USER_ATTRIBUTES
from policylake.sources.broker import MessageSource, MessageRange
from policylake.sources.tables import StoredTable, VersionedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillReport:
    """Summary of a backfill. run_no identifies the row versions it wrote, if any."""

    messages_read: int
    messages_refused: int
    rows_written: int
    run_no: int | None


def build_event_log_rows(
    events: DataFrame,
    users: DataFrame,
    dimension_version: int | None = None,
    sample: DataFrame | None = None,
    per_batch: bool = False,
) -> DataFrame:
    """Build enriched event log rows, with message position and user dimension version if known.

    Shared by streams, backfills and imports. The join tasks also hash and write the rows, so hot
    user keys are explicitly salted to avoid skew. See salted_lookup for `sample` and `per_batch`.
    """
    existing_columns = events.columns
    missing_columns = {
        name: dtype
        for name, dtype in MESSAGE_POSITION.items()
        if name not in existing_columns
    }
    enriched = salted_lookup(
        events, users, ["user_id"], sample=sample, per_batch=per_batch
    )
    return enriched.withColumns(
        {
            "event_hash": event_hash(),
            "dimension_version": lit(dimension_version).cast("int"),
            **{name: lit(None).cast(dtype) for name, dtype in missing_columns.items()},
        }
    )


def import_events(
    user_events: DataFrame, users: DataFrame, log: VersionedTable
) -> None:
    """Load the latest version of each historical event into the log, preserving arrival times."""
    log.load(
        build_event_log_rows(
            current_events(user_events), users, sample=sampled(user_events)
        )
    )


def backfill(
    source: MessageSource,
    message_range: MessageRange,
    users: DataFrame,
    log: VersionedTable,
    quarantine: StoredTable,
    topic: str = EVENT_TOPIC,
    period: TimeRange | None = None,
    beside_stream: bool = False,
) -> BackfillReport:
    """Replay a range of the event topic into the log using the same transformations as the stream.

    Rows are written as a new run, so they supersede existing versions of the same events. If the
    range has no valid messages, the log is unchanged. `message_range` selects messages by when they
    were sent; `period` further filters by event time. Set `beside_stream` if the stream is writing
    to the log concurrently; this costs one pass per month.
    """
    with screened_messages(
        decode_events(source.read([topic], message_range)), quarantine
    ) as batch:
        events = (
            batch.rows.filter(in_time_range("event_time", *period))
            if period
            else batch.rows
        )
        row_count = events.count() if period else batch.accepted
        run_no = (
            log.load(build_event_log_rows(events, users), beside_stream)
            if row_count
            else None
        )
    report = BackfillReport(batch.read, batch.refused, row_count, run_no)
    logger.info("backfill of %s into %s: %s", topic, log.location.path, report)
    return report


def classify_events_by_origin(log: VersionedTable, run_no: int | None) -> DataFrame:
    """Label current events by a run's effect on them: 'added', 'replaced' or 'stored' (none)."""
    is_from_run = col("run_no").eqNullSafe(lit(run_no))
    origin = (
        when(every(is_from_run), "added")
        .when(some(is_from_run), "replaced")
        .otherwise("stored")
    )
    return latest_by_key(log.read(), log.spec.key, log.rank, origin=origin).filter(
        "NOT deleted"
    )


def reenrich_events(
    log: VersionedTable, users: DataFrame, start: datetime, end: datetime
) -> None:
    """Re-enrich events in [start, end) from `users`, rewriting only affected month partitions."""
    first_month = to_year_month(start)
    last_month = to_year_month(end - timedelta(microseconds=1))
    months = [month for month in log.months() if first_month <= month <= last_month]
    existing_events = log.read_months(months)
    in_range = in_time_range("event_time", start, end)
    reenriched = build_event_log_rows(
        existing_events.filter(in_range).drop(*USER_ATTRIBUTES), users
    )
    log.replace_months(
        reenriched.unionByName(existing_events.filter(~in_range)), months
    )
