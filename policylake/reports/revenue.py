"""Revenue reports. Purchases are deduplicated to their latest version."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from policylake.functions.money import safe_ratio, sum_amount, sum_amount_decimal
from policylake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    day_of,
    epoch_micros,
    floor_div,
    month_of,
)
from policylake.plans.events import (
    get_latest_purchases,
    is_purchase,
    with_user_attributes,
)
from policylake.plans.orders import union_tables
from policylake.plans.revenue import (
    ROLLUP_DIMENSIONS,
    ROLLUP_KEY,
    get_purchases_with_city,
    get_purchase_window,
)
from policylake.schemas import EVENT_VERSION

TRAILING_HOURS = 24
WEEK_HOURS = 168
TOP_BUYER_COUNT = 10


def reconcile_log_with_rollup(events: DataFrame, rollup: DataFrame) -> DataFrame:
    """Compare hourly purchase counts and premiums between the event log and the streaming rollup.

    They differ by design: the rollup counts duplicate messages and drops late ones.
    """
    log_totals = (
        events.filter(is_purchase())
        .groupBy(get_purchase_window())
        .agg(
            count("*").alias("log_purchases"),
            sum_amount("premium_amount").alias("log_premium"),
        )
    )
    rollup_totals = rollup.groupBy("window_start").agg(
        sum_amount("purchase_count").alias("rollup_purchases"),
        sum_amount("total_premium").alias("rollup_premium"),
    )
    return log_totals.join(rollup_totals, "window_start", "left").fillna(0)


def compute_daily_restatements(user_events: DataFrame) -> DataFrame:
    """Compare each day's revenue as of the end of that day with its current value."""
    is_on_time = day_of("ingested_at") <= day_of("event_time")
    is_restated = F.expr(
        "reported IS NOT NULL AND NOT reported.premium_amount <=> premium_amount"
    )
    return (
        get_latest_purchases(
            user_events, reported=F.max(when(is_on_time, struct(*EVENT_VERSION)))
        )
        .groupBy(day_of("event_time").alias("event_day"))
        .agg(
            count("reported").alias("reported_count"),
            sum_amount("reported.premium_amount").alias("reported_premium"),
            count("*").alias("final_count"),
            sum_amount("premium_amount").alias("final_premium"),
            count_if(is_restated).alias("restated"),
        )
    )


def compute_monthly_subtotals(user_events: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate monthly revenue and distinct buyers by channel, by city, by both and overall."""
    buyer_totals = (
        get_latest_purchases(user_events)
        .groupBy(month_of("event_time").alias("event_month"), "channel", "user_id")
        .agg(
            count("*").alias("bought"),
            count("premium_amount").alias("priced"),
            F.sum("premium_amount").alias("premium"),
        )
    )
    grain = F.expr(
        "array('channel_city', 'channel', 'city', 'total')[int(grouping_id())]"
    )
    grouping_sets = [
        ["event_month", *dims]
        for dims in (ROLLUP_DIMENSIONS, ["channel"], ["city"], [])
    ]
    measures = {
        "purchases": F.sum("bought"),
        "buyers": count_distinct("user_id"),
        "total_premium": F.sum("premium"),
        "avg_premium": safe_ratio(F.sum("premium"), F.sum("priced")),
    }
    return (
        with_user_attributes(buyer_totals, users, "city")
        .groupingSets(grouping_sets, "event_month", *ROLLUP_DIMENSIONS)
        .agg(
            grain.alias("grain"), *(expr.alias(name) for name, expr in measures.items())
        )
        .select("event_month", "grain", *ROLLUP_DIMENSIONS, *measures)
    )


def compute_hourly_trends(user_events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute trailing 24-hour totals and the same hour's premium a week earlier per rollup group."""
    hourly_totals = (
        get_purchases_with_city(user_events, users)
        .groupBy(get_purchase_window(), *ROLLUP_DIMENSIONS)
        .agg(
            count("*").alias("purchases"),
            sum_amount("premium_amount").alias("total_premium"),
        )
    )
    # Window partitions hold at most one row per hour, even for a high-volume channel or city.
    epoch_hour = floor_div(epoch_micros("window_start"), HOUR * MICROS_PER_SECOND)
    hourly_window = Window.partitionBy(*ROLLUP_DIMENSIONS).orderBy(epoch_hour)

    def sum_over_range(column: str, start: int, end: int) -> Column:
        return coalesce(
            F.sum(column).over(hourly_window.rangeBetween(start, end)), lit(0)
        )

    return hourly_totals.select(
        *ROLLUP_KEY,
        "total_premium",
        sum_over_range("purchases", 1 - TRAILING_HOURS, 0).alias("trailing_purchases"),
        sum_over_range("total_premium", 1 - TRAILING_HOURS, 0).alias(
            "trailing_premium"
        ),
        sum_over_range("total_premium", -WEEK_HOURS, -WEEK_HOURS).alias(
            "week_before_premium"
        ),
    )


def aggregate_cohort_revenue(user_events: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate purchases by monthly signup cohort and months since signup."""
    user_cohorts = users.select(
        "user_id", trunc("signup_date", "month").alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    monthly_buyer_totals = (
        get_latest_purchases(user_events)
        .groupBy("user_id", trunc(day_of("event_time"), "month").alias("month"))
        .agg(count("*").alias("bought"), sum_amount("premium_amount").alias("premium"))
    )
    months_since_sql = (
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    measures = {
        "buyers": count("*"),
        "purchases": F.sum("bought"),
        "total_premium": F.sum("premium"),
    }
    return (
        monthly_buyer_totals.join(user_cohorts, "user_id")
        .groupBy("cohort_month", F.expr(months_since_sql).alias("months_since"))
        .agg(*(expr.alias(name) for name, expr in measures.items()))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", *measures)
        .withColumn("buyer_share", safe_ratio("buyers", "cohort_size"))
    )


def get_top_buyers(
    user_events: DataFrame, users: DataFrame, top_n: int = TOP_BUYER_COUNT
) -> DataFrame:
    """Return each city's top buyers and their revenue share. Unknown users are grouped as one city."""
    buyer_totals = (
        get_latest_purchases(user_events)
        .groupBy("user_id")
        .agg(
            count("*").alias("purchases"),
            sum_amount("premium_amount").alias("total_premium"),
        )
    )
    buyers = with_user_attributes(buyer_totals, users, "city")
    city_totals = buyers.groupBy(col("city").alias("place")).agg(
        sum_amount_decimal("total_premium").alias("city_premium")
    )
    # Filtering on the rank lets each task keep only its local top N rows before the shuffle.
    rank_window = Window.partitionBy("city").orderBy(desc("total_premium"), "user_id")
    return (
        buyers.withColumn("buyer_rank", row_number().over(rank_window))
        .filter(col("buyer_rank") <= top_n)
        .join(city_totals, F.expr("city <=> place"))
        .select(
            "city",
            "buyer_rank",
            "user_id",
            "purchases",
            "total_premium",
            safe_ratio("total_premium", "city_premium").alias("city_share"),
        )
    )


def compute_daily_view_totals(
    events: DataFrame, purchases: DataFrame, rollup: DataFrame
) -> DataFrame:
    """Compute daily row counts and revenue for the event log, the wide table and the rollup."""
    is_purchase_event = is_purchase()
    premium = col("premium_amount")
    views = {
        "event_log": (
            events,
            "event_time",
            is_purchase_event.cast("int"),
            when(is_purchase_event, premium),
        ),
        "wide_purchases": (purchases, "event_time", lit(1), premium),
        "rollup": (rollup, "window_start", col("purchase_count"), col("total_premium")),
    }
    columns = ("view_name", "event_day", "city", "purchases", "premium")
    combined = union_tables(
        view.select(lit(name), day_of(time_column), "city", *measures).toDF(*columns)
        for name, (view, time_column, *measures) in views.items()
    )
    return combined.groupBy("view_name", "event_day").agg(
        count("*").alias("row_count"),
        count_distinct("city").alias("cities"),
        F.sum("purchases").alias("purchases"),
        sum_amount_decimal("premium").alias("purchase_premium"),
    )
