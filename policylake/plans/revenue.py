"""The revenue rollup: purchases and premiums per hour, channel and city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from policylake.functions.money import safe_ratio, sum_amount
from policylake.functions.times import HOUR, floor_time
from policylake.plans.events import get_latest_purchases, with_user_attributes
from policylake.schemas import TIME

ROLLUP = {
    "window_start": TIME,
    "channel": "string",
    "city": "string",
    "purchase_count": "int",
    "total_premium": "bigint",
    "avg_premium": "double",
}
ROLLUP_DIMENSIONS = ("channel", "city")
ROLLUP_KEY = ("window_start", *ROLLUP_DIMENSIONS)
# Partial aggregates for a rollup row, which can be added and subtracted for incremental updates.
PARTIAL_AGG_COLUMNS = {"purchases": "bigint", "priced": "bigint", "premium": "bigint"}


def build_premium_aggs() -> list[Column]:
    """Build the sum and average of non-null premiums. Both are null if there are none."""
    total_premium = F.sum("premium_amount")
    return [
        total_premium.alias("total_premium"),
        safe_ratio(total_premium, count("premium_amount")).alias("avg_premium"),
    ]


def build_rollup_aggs() -> list[Column]:
    """Build the purchase count and premium aggregates for a rollup row."""
    return [count("*").cast("int").alias("purchase_count"), *build_premium_aggs()]


def build_partial_aggs(condition: Column) -> list[Column]:
    """Build the PARTIAL_AGG_COLUMNS aggregates over purchases that satisfy `condition`."""
    return [
        count_if(condition).alias("purchases"),
        count_if(condition & isnotnull("premium_amount")).alias("priced"),
        sum_amount("premium_amount", condition).alias("premium"),
    ]


def finalize_partial_aggs(partial_aggs: DataFrame) -> DataFrame:
    """Convert each group's PARTIAL_AGG_COLUMNS into a final rollup row."""
    return partial_aggs.select(
        *ROLLUP_KEY,
        col("purchases").cast("int").alias("purchase_count"),
        when(col("priced") > 0, col("premium")).alias("total_premium"),
        safe_ratio("premium", "priced").alias("avg_premium"),
    )


def build_rollup_key() -> Column:
    """Build the rollup key as a struct, so that null channels and cities match in joins."""
    return struct(*ROLLUP_KEY).alias("rollup_key")


def get_purchase_window(window_seconds: int = HOUR) -> Column:
    """Return the start of a purchase's rollup window, which is hourly by default."""
    return floor_time("event_time", window_seconds).alias("window_start")


def get_purchases_with_city(user_events: DataFrame, users: DataFrame) -> DataFrame:
    """Return deduplicated purchases with the user's city."""
    return with_user_attributes(get_latest_purchases(user_events), users, "city")


def aggregate_hourly_revenue(
    purchases: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Roll up city-enriched purchases. Null channels and cities form their own groups."""
    return purchases.groupBy(
        get_purchase_window(window_seconds), *ROLLUP_DIMENSIONS
    ).agg(*build_rollup_aggs())
