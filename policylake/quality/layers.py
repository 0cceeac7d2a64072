"""Reconciliation of row counts and premium totals across the layers of the purchase pipeline.

source     every row of the operational financial table
mirror     the latest valid change feed message for each order
log        the current version of each stored event
purchases  the purchases in the log
enriched   the purchases whose session has an order in the mirror

The layers are unioned and aggregated per session rather than joined. This scans each input once,
and partial aggregation reduces skewed sessions before the shuffle.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lit, when

from policylake.functions.money import sum_amount_decimal
from policylake.functions.times import day_of, floor_time, seconds
from policylake.operators.running import with_running_aggregates, running_sum
from policylake.operators.versions import latest_by_key
from policylake.plans.events import is_purchase
from policylake.plans.messages import get_valid_messages
from policylake.plans.orders import get_latest_mirror_orders, union_tables
from policylake.schemas import (
    EVENT_KEY,
    FINANCIAL_TOPIC,
    MESSAGE_POSITION,
    MONEY_TOTAL_TYPE,
    ORDER_KEY,
    SESSION_KEY,
)

LAYERS = ("source", "mirror", "log", "purchases", "enriched")
RECONCILED_LAYERS = ("source", "mirror", "purchases", "enriched")
RECONCILIATION_SECONDS = 120

# Predicates that select each layer's rows from the union.
_LAYER_FILTERS = {
    "source": "kind = 'source'",
    "mirror": "kind = 'mirror'",
    "log": "kind IN ('purchase', 'other_event')",
    "purchases": "kind = 'purchase'",
    "enriched": "kind = 'purchase' AND order_arrived_at IS NOT NULL",
}


def compute_layer_metrics(
    tables: Mapping[str, DataFrame], layers: Collection[str]
) -> DataFrame:
    """Return `row_count`, `premium_total` and `newest_at` per layer, including empty layers.

    Only the tables required by the given layers are read.
    """
    return _unpivot_layers(_aggregate_layers(tables, layers, []), layers)


def reconcile_layers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each layer's row count and premium total, and their differences from the source."""
    totals = _aggregate_layers(tables, RECONCILED_LAYERS, [])
    return _unpivot_layers(
        totals, RECONCILED_LAYERS, "source_rows", "source_premium"
    ).selectExpr(
        "layer_name",
        "row_count",
        "premium_total",
        "row_count - source_rows AS row_gap",
        "premium_total - source_premium AS premium_gap",
        "row_count = source_rows AND premium_total = source_premium AS agrees",
    )


def reconcile_days(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the four layers' row counts and premiums per business day to locate mismatches."""
    columns = [
        f"{layer}_{metric}"
        for layer in RECONCILED_LAYERS
        for metric in ("rows", "premium")
    ]
    totals_match = " AND ".join(
        f"{name} = source_{name.partition('_')[2]}" for name in columns
    )
    return _aggregate_layers(tables, RECONCILED_LAYERS, ["event_day"]).selectExpr(
        "event_day", *columns, f"{totals_match} AS agrees"
    )


def reconcile_over_time(
    financial_orders: DataFrame,
    messages: DataFrame,
    bucket_seconds: int = RECONCILIATION_SECONDS,
) -> DataFrame:
    """Compare source and mirror totals as of the end of each time bucket in which either changed.

    Each order version contributes its delta from the previous version, so a single running sum
    reconstructs the full history.
    """

    def get_bucket_end(time_col: str) -> Column:
        return (floor_time(time_col, bucket_seconds) + seconds(bucket_seconds)).alias(
            "checked_at"
        )

    premium = col("premium_amount").cast(MONEY_TOTAL_TYPE)
    versions = get_valid_messages(messages, FINANCIAL_TOPIC).select(
        *ORDER_KEY, get_bucket_end("record_time"), *MESSAGE_POSITION, "premium_amount"
    )
    # After deduplication, each order's window partition holds at most one row per time bucket.
    previous_premium = lag(premium).over(
        Window.partitionBy(*ORDER_KEY).orderBy("checked_at")
    )
    mirror = latest_by_key(
        versions, [*ORDER_KEY, "checked_at"], MESSAGE_POSITION
    ).select(
        "checked_at",
        previous_premium.isNull().cast("int").alias("mirror_rows"),
        (premium - coalesce(previous_premium, lit(0))).alias("mirror_premium"),
    )
    source = financial_orders.select(
        get_bucket_end("created_at"),
        lit(1).alias("source_rows"),
        premium.alias("source_premium"),
    )
    metric_cols = ("source_rows", "mirror_rows", "source_premium", "mirror_premium")
    deltas = (
        union_tables([source, mirror])
        .groupBy("checked_at")
        .agg(*(F.sum(name).alias(f"added_{name}") for name in metric_cols))
    )
    totals = {name: running_sum(col(f"added_{name}")) for name in metric_cols}
    totals_match = "source_rows = mirror_rows AND source_premium = mirror_premium"
    return with_running_aggregates(deltas, [], ["checked_at"], **totals).selectExpr(
        "checked_at", *metric_cols, f"if({totals_match}, 'pass', 'fail') AS status"
    )


def _union_layers(
    tables: Mapping[str, DataFrame], layers: Collection[str]
) -> DataFrame:
    """Union the layers' input rows. The session key is null unless 'enriched' needs to match it."""

    def normalize(df: DataFrame, kind: Column, arrival_col: str) -> DataFrame:
        needs_session_key = kind.isin("mirror", "purchase") & lit("enriched" in layers)
        return df.select(
            kind.alias("kind"),
            *(when(needs_session_key, col(name)).alias(name) for name in SESSION_KEY),
            day_of("event_time").alias("event_day"),
            "premium_amount",
            col(arrival_col).alias("arrived_at"),
        )

    dfs = []
    if "source" in layers:
        dfs.append(normalize(tables["financial_order"], lit("source"), "created_at"))
    if {"mirror", "enriched"} & set(layers):
        required_cols = (*SESSION_KEY, "event_time", "premium_amount")
        mirror = get_latest_mirror_orders(tables["topic_messages"], *required_cols)
        dfs.append(normalize(mirror, lit("mirror"), "record_time"))
    if {"log", "purchases", "enriched"} & set(layers):
        version_cols = ["ingested_at", "premium_amount"]
        events = tables["user_events"].select(*EVENT_KEY, *version_cols)
        events = events if "log" in layers else events.filter(is_purchase())
        kind = when(is_purchase(), "purchase").otherwise("other_event")
        dfs.append(
            normalize(
                latest_by_key(events, EVENT_KEY, version_cols), kind, "ingested_at"
            )
        )
    return union_tables(dfs)


def _aggregate_layers(
    tables: Mapping[str, DataFrame], layers: Collection[str], group_cols: list[str]
) -> DataFrame:
    """Compute `<layer>_rows`, `<layer>_premium` and `<layer>_newest` for each group."""
    # After aggregation, each session's window partition holds at most two rows per day.
    order_arrival = F.max(when(col("kind") == "mirror", col("arrived_at")))
    sessions = (
        _union_layers(tables, layers)
        .groupBy(*SESSION_KEY, "kind", *group_cols)
        .agg(
            count("*").alias("row_count"),
            sum_amount_decimal("premium_amount").alias("premium"),
            F.max("arrived_at").alias("arrived_at"),
        )
        .withColumn(
            "order_arrived_at", order_arrival.over(Window.partitionBy(*SESSION_KEY))
        )
    )
    agg_exprs = []
    for layer in layers:
        filter_clause = f"FILTER (WHERE {_LAYER_FILTERS[layer]})"
        arrival = (
            "greatest(arrived_at, order_arrived_at)"
            if layer == "enriched"
            else "arrived_at"
        )
        agg_exprs += [
            f"coalesce(sum(row_count) {filter_clause}, 0) AS {layer}_rows",
            f"coalesce(sum(premium) {filter_clause}, 0) AS {layer}_premium",
            f"max({arrival}) {filter_clause} AS {layer}_newest",
        ]
    return sessions.groupBy(*group_cols).agg(*map(expr, agg_exprs))


def _unpivot_layers(
    totals: DataFrame, layers: Collection[str], *extra_cols: str
) -> DataFrame:
    rows = ", ".join(
        f"'{name}', {name}_rows, {name}_premium, {name}_newest" for name in layers
    )
    return totals.selectExpr(
        f"stack({len(layers)}, {rows}) AS (layer_name, row_count, premium_total, newest_at)",
        *extra_cols,
    )
