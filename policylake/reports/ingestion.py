"""Reports on ingestion completeness, volume and freshness."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    lead,
    lit,
    sequence,
    some,
    sort_array,
    struct,
    when,
)

from policylake.functions.money import sum_amount, sum_amount_decimal
from policylake.functions.times import (
    DAY,
    HOUR,
    timestamp_lit,
    day_of,
    floor_time,
    month_of,
    seconds,
    seconds_between,
)
from policylake.operators.joins import lookup, salted_lookup
from policylake.operators.running import with_running_aggregates, running_sum
from policylake.operators.versions import diff_by_key
from policylake.plans.csv_feeds import exported_users
from policylake.plans.events import (
    current_events,
    is_purchase,
    get_latest_event_messages,
)
from policylake.plans.messages import get_valid_messages
from policylake.plans.orders import union_tables
from policylake.schemas import EVENT, EVENT_KEY, EVENT_TOPIC, USERS
from policylake.storage import snapshot

FRESHNESS_SECONDS = 300
DELAY_PERCENTILES = (50, 95, 99)
BASELINE_DAYS = 7


def find_event_discrepancies(messages: DataFrame, user_events: DataFrame) -> DataFrame:
    """Return events that are missing from the topic or the log, or differ between the two."""
    topic_events = get_latest_event_messages(
        get_valid_messages(messages, EVENT_TOPIC)
    ).select(*EVENT)
    return diff_by_key(current_events(user_events), topic_events, EVENT_KEY).selectExpr(
        *EVENT_KEY,
        """CASE merge_action WHEN 'insert' THEN 'missing_in_log'
            WHEN 'delete' THEN 'missing_in_topic' ELSE 'differs' END AS finding""",
        "new.channel AS topic_channel",
        "old.channel AS log_channel",
        "new.premium_amount AS topic_premium",
        "old.premium_amount AS log_premium",
    )


def diff_users(users: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Return the users that a full refresh from the CSV export would add, remove or change."""
    attributes = [name for name in USERS if name != "user_id"]
    return diff_by_key(users, exported_users(csv_lines), ["user_id"]).selectExpr(
        "user_id",
        """CASE merge_action WHEN 'insert' THEN 'added'
            WHEN 'delete' THEN 'removed' ELSE 'changed' END AS change_kind""",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in attributes
            for side in ("old", "new")
        ),
    )


def find_unknown_users(user_events: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize the events and purchases of users missing from the user dimension."""
    # Most users are known, so anti-join first to reduce the rows to deduplicate.
    unmatched_events = salted_lookup(
        user_events, users.select("user_id"), ["user_id"], "left_anti"
    )
    return (
        current_events(unmatched_events)
        .groupBy("user_id")
        .agg(
            count("*").alias("event_count"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count_if(is_purchase()).alias("purchases"),
            sum_amount("premium_amount", is_purchase()).alias("purchase_premium"),
            some(col("event_type") == "signup").alias("has_signup"),
        )
    )


def summarize_months(events: DataFrame) -> DataFrame:
    """Summarize hashed events by month: row and user counts, premium, and first and last key."""
    sort_key = struct("event_time", "event_hash")
    return events.groupBy(month_of("event_time").alias("event_month")).agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("user_count"),
        sum_amount_decimal("premium_amount").alias("premium_total"),
        F.min(sort_key)["event_time"].alias("first_time"),
        F.min(sort_key)["event_hash"].alias("first_hash"),
        F.max(sort_key)["event_time"].alias("last_time"),
        F.max(sort_key)["event_hash"].alias("last_hash"),
    )


def compute_daily_latency(
    user_events: DataFrame, order_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute exact percentiles of event-to-ingestion latency in seconds, per stage and day.

    Percentiles are derived from a histogram to avoid collecting each group's values.
    """
    events = user_events.groupBy(*EVENT_KEY).agg(
        F.min("ingested_at").alias("created_at")
    )
    delays = union_tables(
        df.select(
            lit(stage).alias("stage"),
            day_of("event_time").alias("event_day"),
            seconds_between("event_time", "created_at").alias("delay"),
        )
        for stage, df in {"user_events": events, **order_tables}.items()
    )
    group_keys = ["stage", "event_day"]
    histogram = snapshot(delays.groupBy(*group_keys, "delay").count())
    group_sizes = histogram.groupBy(*group_keys).agg(F.sum("count").alias("row_count"))
    cumulative_counts = with_running_aggregates(
        histogram, group_keys, ["delay"], stored=True, up_to=running_sum(col("count"))
    )
    percentiles = (
        expr(
            f"min(if(100 * up_to >= {percentile} * row_count, delay, NULL)) AS p{percentile}_seconds"
        )
        for percentile in DELAY_PERCENTILES
    )
    return (
        lookup(cumulative_counts, group_sizes, group_keys)
        .groupBy(*group_sizes.columns)
        .agg(
            *percentiles,
            F.max("delay").alias("max_seconds"),
            sum_amount("count", col("delay") > FRESHNESS_SECONDS).alias("over_target"),
        )
    )


def find_ingestion_stalls(
    user_events: DataFrame,
    financial: DataFrame,
    messages: DataFrame,
    now: datetime,
    target_seconds: int = FRESHNESS_SECONDS,
) -> DataFrame:
    """Return intervals up to `now` in which a stage received no data for over `target_seconds`.

    A stall cannot fit within a time bucket of that length, so only each bucket's first and last
    arrival matter. This reduces the window's input to a few hundred rows per stage and day.
    """

    def select_arrivals(df: DataFrame, stage: Column, time_col: str) -> DataFrame:
        return df.select(stage.alias("stage"), col(time_col).alias("arrived_at"))

    stage_arrivals = [
        select_arrivals(user_events, lit("log"), "ingested_at"),
        select_arrivals(financial, lit("source"), "created_at"),
        select_arrivals(messages, concat(lit("topic:"), "topic"), "record_time"),
    ]
    next_arrival = lead("first").over(Window.partitionBy("stage").orderBy("slot"))
    return (
        union_tables(stage_arrivals)
        .filter(col("arrived_at") < timestamp_lit(now))
        .groupBy("stage", floor_time("arrived_at", target_seconds).alias("slot"))
        .agg(
            F.min("arrived_at").alias("first"), F.max("arrived_at").alias("silent_from")
        )
        .select(
            "stage",
            "silent_from",
            coalesce(next_arrival, timestamp_lit(now)).alias("silent_until"),
        )
        .filter(col("silent_until") > col("silent_from") + seconds(target_seconds))
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
        .withColumn("ongoing", col("silent_until") == timestamp_lit(now))
    )


def detect_volume_anomalies(user_events: DataFrame) -> DataFrame:
    """Compare hourly ingestion volume with the same hour's median over the previous seven days."""
    hourly_counts = snapshot(
        user_events.groupBy(floor_time("ingested_at", HOUR).alias("hour")).count()
    )
    last_hour = hourly_counts.agg(F.max("hour")).scalar()
    days_later = col("days_later")
    prior_counts = sort_array(
        collect_list(when(days_later > 0, col("count"))), asc=False
    )
    verdict_sql = """CASE WHEN baseline = 0 THEN 'no_baseline' WHEN 2 * row_count < baseline THEN 'low'
        WHEN row_count > 2 * baseline THEN 'high' ELSE 'normal' END"""
    return (
        hourly_counts.withColumn(
            "days_later", explode(sequence(lit(0), lit(BASELINE_DAYS)))
        )
        .groupBy((col("hour") + seconds(DAY) * days_later).alias("hour_start"))
        .agg(
            sum_amount("count", days_later == 0).alias("row_count"),
            # Empty hours are absent, but their zeros would sort last, so the median index holds.
            coalesce(get(prior_counts, BASELINE_DAYS // 2), lit(0)).alias("baseline"),
        )
        .filter(
            (col("hour_start") <= last_hour) & (col("row_count") + col("baseline") > 0)
        )
        .withColumn("verdict", expr(verdict_sql))
    )
