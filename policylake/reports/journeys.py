"""User journey reports: sessions, funnels, attribution and activity."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    struct,
    when,
)

from policylake.functions.money import safe_ratio, sum_amount
from policylake.functions.times import day_of, seconds_between
from policylake.operators.absorption import compute_success_probabilities
from policylake.operators.components import connected_components
from policylake.operators.joins import lookup, salted_lookup
from policylake.operators.running import previous_non_null, with_running_aggregates
from policylake.plans.events import current_events, is_purchase, with_user_attributes
from policylake.plans.orders import union_tables
from policylake.schemas import EVENT_KEY, PURCHASE, PURCHASE_KEY, SESSION_KEY
from policylake.sources.tables import TableSpec
from policylake.storage import snapshot

SIGNUP = "signup"
QUOTE = "quote_view"
# Funnel steps in order, mapping each event type to its user count column.
FUNNEL = {
    SIGNUP: "signed_up",
    QUOTE: "quoted",
    "click": "clicked",
    PURCHASE: "purchased",
}

# An HLL sketch with 2^14 buckets takes at most 16 KB and has a standard error of 0.8%.
USER_SKETCH_BITS = 14
ACTIVE_DAYS = 7
USER_SKETCHES = TableSpec(
    {
        "event_day": "date",
        "channel": "string",
        "row_count": "bigint",
        "users": "binary",
    },
    sort_by=("event_day", "channel"),
)


def summarize_sessions(user_events: DataFrame) -> DataFrame:
    """Return one row per session with its time range, entry channel, event counts and revenue."""
    event = struct("event_time", "event_type", "channel")
    steps = {"quotes": QUOTE, "clicks": "click", "purchases": PURCHASE}
    return (
        current_events(user_events)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.min(event)["channel"].alias("entry_channel"),
            F.max(event)["event_type"].alias("exit_type"),
            count("*").alias("event_count"),
            *(
                count_if(col("event_type") == event_type).alias(name)
                for name, event_type in steps.items()
            ),
            sum_amount("premium_amount", is_purchase()).alias("purchase_premium"),
        )
    )


def attribute_to_quotes(user_events: DataFrame) -> DataFrame:
    """Attribute each purchase to the user's last quote view at or before it, across sessions."""
    events = current_events(
        user_events.filter(col("event_type").isin(QUOTE, PURCHASE))
    ).select(*PURCHASE_KEY, "channel", "premium_amount", is_purchase().alias("buys"))
    quote = when(~col("buys"), struct("event_time", "session_id", "channel"))
    return (
        with_running_aggregates(
            events,
            ["user_id"],
            ["event_time", "buys", "session_id"],
            quote=previous_non_null(quote),
        )
        .filter("buys")
        .select(
            *PURCHASE_KEY,
            "channel",
            "premium_amount",
            col("quote.event_time").alias("quote_time"),
            col("quote.session_id").alias("quote_session_id"),
            col("quote.channel").alias("quote_channel"),
            seconds_between("quote.event_time", "event_time").alias(
                "seconds_since_quote"
            ),
        )
    )


def group_linked_accounts(user_events: DataFrame) -> DataFrame:
    """Group users into connected components linked by shared, non-empty session IDs."""
    user_sessions = user_events.filter(col("session_id") != "").select(*SESSION_KEY)
    # Linking to the session's minimum user ID connects all its users with one edge per user.
    shared_sessions = (
        user_sessions.groupBy("session_id")
        .agg(F.min("user_id").alias("least"), F.max("user_id").alias("greatest"))
        .filter("least < greatest")
    )
    edges = salted_lookup(
        user_sessions, shared_sessions, ["session_id"], "inner"
    ).select("user_id", "least")
    components = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        user_events.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .withColumn("group_id", coalesce("group_id", "user_id"))
    )
    return lookup(members, group_sizes, ["group_id"]).selectExpr(
        "user_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def build_signup_funnel(user_events: DataFrame, users: DataFrame) -> DataFrame:
    """Count the users who reach each funnel step in order, by city and device type."""

    def select_events(event_type: str) -> DataFrame:
        return user_events.filter(col("event_type") == event_type).select(
            "user_id", "event_time"
        )

    step_users = (
        select_events(SIGNUP)
        .groupBy("user_id")
        .agg(
            F.min("event_time").alias("signup_at"),
            F.min("event_time").alias("reached_at"),
        )
    )
    steps = []
    for step, next_step in itertools.pairwise(FUNNEL):
        step_users = snapshot(step_users)
        steps.append(step_users.withColumn("step", lit(step)))
        step_users = (
            salted_lookup(select_events(next_step), step_users, ["user_id"], "inner")
            .filter("event_time >= reached_at")
            .groupBy("user_id", "signup_at")
            .agg(F.min("event_time").alias("reached_at"))
        )
    steps.append(step_users.withColumn("step", lit(PURCHASE)))
    seconds_to_purchase = when(
        col("step") == PURCHASE, seconds_between("signup_at", "reached_at")
    )
    return (
        with_user_attributes(union_tables(steps), users, "city", "device_type")
        .groupBy("city", "device_type")
        .agg(
            *(
                count_if(col("step") == step).alias(name)
                for step, name in FUNNEL.items()
            ),
            avg(seconds_to_purchase).alias("avg_seconds_to_purchase"),
        )
    )


def compute_purchase_probabilities(user_events: DataFrame) -> DataFrame:
    """Compute the probability that a session converts from each (channel, event_type) state."""
    transitions = snapshot(_count_transitions(user_events))
    states = transitions.groupBy("state").agg(
        F.sum("moves").alias("moves"),
        safe_ratio(sum_amount("moves", col("succeeds")), F.sum("moves")).alias(
            "direct_share"
        ),
    )
    return states.join(compute_success_probabilities(transitions), "state").select(
        "state.*", "moves", "direct_share", col("chance").alias("purchase_probability")
    )


def build_user_sketches(user_events: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size HLL sketch of user IDs per day and channel."""
    return user_events.groupBy(day_of("event_time").alias("event_day"), "channel").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("users"),
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active users per channel from HLL sketches."""
    is_same_day = col("days_later") == 0
    return (
        sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(ACTIVE_DAYS - 1)))
        )
        .groupBy(date_add("event_day", "days_later").alias("event_day"), "channel")
        .agg(
            F.max(when(is_same_day, col("row_count"))).alias("row_count"),
            F.max(when(is_same_day, hll_sketch_estimate("users"))).alias("daily_users"),
            hll_sketch_estimate(hll_union_agg("users")).alias("weekly_users"),
        )
        .filter("row_count IS NOT NULL")
    )


def _count_transitions(user_events: DataFrame) -> DataFrame:
    """Count transitions from each (channel, event_type) to the next state, a purchase or exit."""
    state = struct("channel", "event_type")
    events = current_events(user_events).select(*EVENT_KEY, "channel")
    events_with_source = with_running_aggregates(
        events,
        SESSION_KEY,
        ["event_time", "event_type"],
        source=previous_non_null(state),
    )
    transition_counts = events_with_source.groupBy(
        "source", state.alias("target")
    ).count()
    # Count every event as an exit from its state, then subtract those followed by another event.
    return (
        transition_counts.selectExpr(
            "stack(3, source, target, count, target, NULL, count, source, NULL, -count)"
            " AS (state, following, moves)"
        )
        .filter(col("state.event_type") != PURCHASE)
        .withColumn("succeeds", col("following.event_type").eqNullSafe(PURCHASE))
        .groupBy("state", expr("if(succeeds, NULL, following) AS target"), "succeeds")
        .agg(F.sum("moves").alias("moves"))
        .filter("moves > 0")
    )
