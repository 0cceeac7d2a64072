"""Transformations for orders' financial records, mirror records and product details."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from policylake.operators.versions import latest_by_key
from policylake.plans.messages import get_valid_messages
from policylake.schemas import FINANCIAL_TOPIC, MESSAGE_POSITION, ORDER_KEY


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def get_latest_orders(
    financial_orders: DataFrame, *columns: str, **extra_aggs: Column
) -> DataFrame:
    """Return the latest financial record for each order, so that a retried payment counts once.

    `columns` lists the columns to select besides the order key and financial_id (all by default).
    """
    df = (
        financial_orders.select(*ORDER_KEY, "financial_id", *columns)
        if columns
        else financial_orders
    )
    return latest_by_key(df, ORDER_KEY, ["financial_id"], **extra_aggs)


def get_latest_mirror_orders(messages: DataFrame, *columns: str) -> DataFrame:
    """Return each order's latest valid financial change-feed message, with its log position.

    `columns` lists the columns to select besides the order key and position (all by default).
    """
    df = get_valid_messages(messages, FINANCIAL_TOPIC)
    df = df.select(*ORDER_KEY, *MESSAGE_POSITION, *columns) if columns else df
    return latest_by_key(df, ORDER_KEY, MESSAGE_POSITION)


def union_products(products: Mapping[str, DataFrame]) -> DataFrame:
    """Union the product tables with a product_type column, so that one join covers them all."""
    return union_tables(
        df.select(lit(product).alias("product_type"), "*")
        for product, df in products.items()
    )
