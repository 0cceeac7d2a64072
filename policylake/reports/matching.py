"""Audits of purchase-to-order matching.

The wide table sums the event's premium, so reconciling totals cannot detect a purchase matched to
the wrong order. These reports expose such mismatches.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
)

from policylake.functions.times import seconds_between
from policylake.operators.joins import lookup
from policylake.operators.running import (
    previous_non_null,
    row_number,
    with_running_aggregates,
)
from policylake.plans.events import (
    get_latest_purchases,
    get_distinct_purchase_keys,
    is_purchase,
)
from policylake.plans.orders import get_latest_orders, union_tables, union_products
from policylake.plans.purchases import match_orders, join_purchases_to_orders
from policylake.schemas import ORDER_KEY, PURCHASE_KEY, SESSION_KEY
from policylake.session import get_shuffle_partitions
from policylake.storage import snapshot

TILE_ROWS = 256


def rank_match_candidates(
    user_events: DataFrame, financial: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Rank all orders in each purchase's session by the wide table's match priority.

    The output fans out to n * m rows per session and can be far larger than the input. Ranks are
    therefore computed before the join, and each session's pairs are generated in bounded-size
    tiles distributed across all tasks. The joined pairs are never shuffled.
    """
    orders = snapshot(
        with_running_aggregates(
            get_latest_orders(financial, *PURCHASE_KEY),
            SESSION_KEY,
            ["financial_id"],
            order_no=row_number(),
        )
    )
    purchases = get_distinct_purchase_keys(user_events)
    sessions = snapshot(
        union_tables([purchases, orders])
        .groupBy(*SESSION_KEY)
        .agg(
            count("order_no").alias("candidates"),
            ceil(count_if(isnull("order_no")) / tile_rows).alias("bands"),
        )
        .filter("candidates > 0 AND bands > 0")
    )
    rank_ranges = lookup(
        _build_rank_ranges(purchases, orders), sessions, SESSION_KEY, "inner"
    ).selectExpr(
        "* EXCEPT (bands, last_no)",
        "least(last_no, candidates) AS up_to",
        "pmod(xxhash64(event_time), bands) AS band",
    )
    blocks_sql = f"sequence(first_no div {tile_rows:d}, up_to div {tile_rows:d})"
    left = rank_ranges.filter("first_no <= up_to").withColumn(
        "block", explode(expr(blocks_sql))
    )
    right = lookup(orders, sessions, SESSION_KEY, "inner").selectExpr(
        "* EXCEPT (event_time, candidates, bands)",
        "event_time AS order_time",
        f"order_no div {tile_rows:d} AS block",
        "explode(sequence(0L, bands - 1)) AS band",
    )
    # Set the partition count explicitly; Spark would otherwise base it on the small join input.
    join_keys = [*SESSION_KEY, "band", "block"]
    num_partitions = get_shuffle_partitions(orders.sparkSession)
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .filter("order_no BETWEEN first_no AND up_to")
        .select(
            *PURCHASE_KEY,
            "financial_id",
            *ORDER_KEY,
            seconds_between("event_time", "order_time").alias("seconds_apart"),
            "candidates",
            expr(
                "if(order_time = event_time, exact_no, order_no + ahead) AS candidate_rank"
            ),
        )
    )


def assess_match_quality(user_events: DataFrame, financial: DataFrame) -> DataFrame:
    """Classify each purchase's order match (event time, session or none) and compare premiums."""
    orders = get_latest_orders(financial, *PURCHASE_KEY, "premium_amount")
    return match_orders(get_latest_purchases(user_events), orders).selectExpr(
        *PURCHASE_KEY,
        """CASE WHEN `order` IS NULL THEN 'none' WHEN `order`.event_time = event_time THEN 'event'
            ELSE 'session' END AS match_kind""",
        "`order`.financial_id",
        "premium_amount AS event_premium",
        "`order`.premium_amount AS order_premium",
        "(event_premium = order_premium) IS TRUE AS premium_agrees",
    )


def find_order_match_anomalies(
    user_events: DataFrame, financial: DataFrame
) -> DataFrame:
    """Return orders that are unmatched or matched to multiple purchases."""
    purchases = get_distinct_purchase_keys(user_events)
    orders = get_latest_orders(financial, *PURCHASE_KEY, "premium_amount")
    match_counts = (
        match_orders(purchases, orders)
        .groupBy("order.financial_id")
        .agg(count("*").alias("taken_by"))
    )
    sessions = purchases.groupBy(*SESSION_KEY).agg(
        count("*").alias("session_purchases")
    )
    anomalous_orders = orders.join(match_counts, "financial_id", "left").filter(
        "NOT taken_by <=> 1"
    )
    return (
        lookup(anomalous_orders, sessions, SESSION_KEY)
        .fillna(0, ["taken_by", "session_purchases"])
        .selectExpr(
            "financial_id",
            *ORDER_KEY,
            "premium_amount",
            "taken_by",
            "session_purchases",
            """CASE WHEN session_purchases = 0 THEN 'no_purchase'
                WHEN taken_by = 0 THEN 'passed_over' ELSE 'shared' END AS finding""",
        )
    )


def pair_by_position(user_events: DataFrame, financial: DataFrame) -> DataFrame:
    """Pair the n-th purchase of a session with its n-th order, keeping unmatched rows."""
    purchases = get_distinct_purchase_keys(user_events).withColumnRenamed(
        "event_time", "purchase_time"
    )
    orders = get_latest_orders(financial, *PURCHASE_KEY).selectExpr(
        *SESSION_KEY, "financial_id", "event_time AS order_time"
    )
    return with_running_aggregates(
        purchases, SESSION_KEY, ["purchase_time"], pair_no=row_number()
    ).join(
        with_running_aggregates(
            orders, SESSION_KEY, ["order_time", "financial_id"], pair_no=row_number()
        ),
        [*SESSION_KEY, "pair_no"],
        "full",
    )


def summarize_last_arrivals(
    user_events: DataFrame, financial: DataFrame, products: Mapping[str, DataFrame]
) -> DataFrame:
    """Summarize which source of a wide-table row arrives last and the wait for a complete row."""
    purchases = (
        user_events.filter(is_purchase())
        .groupBy(*PURCHASE_KEY)
        .agg(F.min("ingested_at").alias("event_at"))
    )
    product_arrivals = union_products(products).selectExpr(
        *ORDER_KEY, "created_at AS product_at"
    )
    arrival_cols = ("event_at", "created_at", "product_at")
    wait_seconds = seconds_between(least(*arrival_cols), greatest(*arrival_cols))
    last_side_sql = """CASE WHEN product_at IS NULL THEN 'no_product'
        WHEN product_at > greatest(event_at, created_at) THEN 'product'
        WHEN created_at > event_at THEN 'financial' ELSE 'event' END AS last_side"""
    return (
        lookup(
            join_purchases_to_orders(purchases, financial, "created_at"),
            product_arrivals,
            ORDER_KEY,
        )
        .groupBy("product_type", expr(last_side_sql))
        .agg(
            count("*").alias("purchases"),
            avg(wait_seconds).alias("avg_wait_seconds"),
            F.max(wait_seconds).alias("max_wait_seconds"),
        )
    )


def _build_rank_ranges(purchases: DataFrame, orders: DataFrame) -> DataFrame:
    """For each purchase, split its session's order numbers into ranges ending at exact matches.

    An exact match has the purchase's event time and ranks as `exact_no`. Other orders in the range
    are offset by `ahead`, the number of exact matches after them. A final open-ended range covers
    the orders whose rank equals their order number.
    """
    ranked_orders = with_running_aggregates(
        orders.select(*PURCHASE_KEY, "order_no"),
        PURCHASE_KEY,
        ["order_no"],
        stored=True,
        exact_no=row_number(),
        exact_before=previous_non_null(col("order_no")),
    )
    exact_match_stats = orders.groupBy(*PURCHASE_KEY).agg(
        count("*").alias("exact_orders"), F.max("order_no").alias("last_exact")
    )
    purchases = purchases.join(exact_match_stats, list(PURCHASE_KEY), "left")
    closed_ranges = lookup(ranked_orders, purchases, PURCHASE_KEY, "inner").selectExpr(
        *PURCHASE_KEY,
        "coalesce(exact_before, 0) + 1 AS first_no",
        "order_no AS last_no",
        "exact_no",
        "exact_orders - exact_no + 1 AS ahead",
    )
    open_range_exprs = ("coalesce(last_exact, 0) + 1 AS first_no", "0L AS ahead")
    return union_tables(
        [closed_ranges, purchases.selectExpr(*PURCHASE_KEY, *open_range_exprs)]
    )
