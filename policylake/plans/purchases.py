"""The wide purchase table: purchases denormalized with user, order and product details."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from policylake.operators.joins import lookup
from policylake.plans.events import get_latest_purchases, enrich_events
from policylake.plans.orders import get_latest_orders, union_products
from policylake.schemas import (
    TYPE_DEFAULTS,
    ENRICHED_EVENT,
    FINANCIAL_ORDER,
    ORDER_KEY,
    PRODUCT_DETAILS,
    PURCHASE_KEY,
    SESSION_KEY,
    USER_ATTRIBUTES,
    widen_column_types,
)

MatchMode = Literal["session", "event"]

_EVENT_COLUMNS = (
    *PURCHASE_KEY,
    "channel",
    "premium_amount",
    "event_hash",
    *USER_ATTRIBUTES,
)
_ORDER_COLUMNS = (
    *ORDER_KEY,
    "financial_id",
    "discount_amount",
    "tax_amount",
    "final_amount",
    "payment_method",
    "payment_status",
    "installments_count",
)
_DETAIL_COLUMNS = [
    (product, name, dtype)
    for product, details in PRODUCT_DETAILS.items()
    for name, dtype in widen_column_types(details).items()
]
WIDE_PURCHASE = {
    **{name: ENRICHED_EVENT[name] for name in _EVENT_COLUMNS},
    **{name: FINANCIAL_ORDER[name] for name in _ORDER_COLUMNS},
    "insurer": "string",
    **{f"{product}_{name}": dtype for product, name, dtype in _DETAIL_COLUMNS},
}


def match_orders(
    purchases: DataFrame, orders: DataFrame, match_mode: MatchMode = "session"
) -> DataFrame:
    """Add an `order` struct with each purchase's matching order, or null if there is none.

    A purchase matches an order in the same session, preferring the same event time and then the
    lowest financial_id. With match_mode='event', the event time must match. Orders are deduplicated
    to one per event time and one per session before joining, so a session with n purchases and m
    orders costs n + m rows rather than n * m.
    """
    sort_cols = ("financial_id", *ORDER_KEY)
    order_struct = struct(
        *sort_cols,
        *(name for name in orders.columns if name not in (*sort_cols, *SESSION_KEY)),
    )
    orders_by_time = orders.groupBy(*PURCHASE_KEY).agg(
        F.min(order_struct).alias("order")
    )
    matched = purchases.join(orders_by_time, list(PURCHASE_KEY), "left")
    if match_mode == "event":
        return matched
    orders_by_session = orders_by_time.groupBy(*SESSION_KEY).agg(
        F.min("order").alias("first_order")
    )
    return (
        lookup(matched, orders_by_session, SESSION_KEY)
        .withColumn("order", coalesce("order", "first_order"))
        .drop("first_order")
    )


def join_purchases_to_orders(
    purchases: DataFrame, financial_orders: DataFrame, *columns: str
) -> DataFrame:
    """Return purchases that match an order, with the order key and the given financial columns."""
    matched = match_orders(
        purchases, get_latest_orders(financial_orders, *PURCHASE_KEY, *columns)
    )
    return matched.filter(col("order").isNotNull()).select(
        *purchases.columns, *(f"order.{name}" for name in (*ORDER_KEY, *columns))
    )


def denormalize_purchases(
    purchases: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    match_mode: MatchMode = "session",
) -> DataFrame:
    """Add order and product details to each purchase. financial_id is null if no order matches.

    All inputs must contain only current rows, and `products` must be the union of the product
    tables. Detail columns default to '' or 0 for other product types and for product rows that
    have not arrived yet.
    """
    purchase_cols = purchases.columns
    matched = match_orders(
        purchases, orders.select(*PURCHASE_KEY, *_ORDER_COLUMNS), match_mode
    ).selectExpr(
        *purchase_cols,
        *(f"`order`.{name}" for name in _ORDER_COLUMNS),
        "`order`.event_time AS order_time",
    )
    details = products.selectExpr(
        *ORDER_KEY,
        "insurer",
        *(
            f"if(product_type = '{product}', cast({name} AS {dtype}), NULL) AS {product}_{name}"
            for product, name, dtype in _DETAIL_COLUMNS
        ),
    )
    return lookup(matched, details, ORDER_KEY).selectExpr(
        *purchase_cols,
        *_ORDER_COLUMNS,
        "order_time",
        "insurer",
        *(
            f"coalesce({product}_{name}, {TYPE_DEFAULTS[dtype]}) AS {product}_{name}"
            for product, name, dtype in _DETAIL_COLUMNS
        ),
    )


def build_wide_purchases(
    user_events: DataFrame,
    users: DataFrame,
    financial_orders: DataFrame,
    products: Mapping[str, DataFrame],
    match_mode: MatchMode = "session",
) -> DataFrame:
    """Build the wide purchase table from the unmerged event log and the operational order tables.

    Users are joined last so that the first join can reuse the partitioning by purchase key.
    """
    denormalized = denormalize_purchases(
        get_latest_purchases(user_events),
        get_latest_orders(financial_orders),
        union_products(products),
        match_mode,
    )
    return enrich_events(denormalized.filter("financial_id IS NOT NULL"), users).select(
        *WIDE_PURCHASE
    )
