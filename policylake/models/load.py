"""Forecast hourly event counts for the next week, with prediction intervals for load checks.

Spark aggregates the history into totals by day and by hour of day. The forecast is the product of
a daily level with a trend, a weekday factor, and the hour's share of daily traffic. The level,
trend and factors are medians, which makes them robust to outliers such as campaigns and outages.
"""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    percentile,
    pmod,
    posexplode,
    sqrt,
)

from policylake.functions.times import (
    HOUR,
    timestamp_lit,
    floor_div,
    seconds,
    seconds_between,
    in_time_range,
)
from policylake.schemas import EVENT_KEY
from policylake.session import create_small_df
from policylake.storage import snapshot

FORECAST_DAYS = 7
# Fraction of historical hours covered by the prediction interval, before the drift allowance.
COVERAGE = 0.88
DRIFT_ALLOWANCE = 0.05


def forecast_load(user_events: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast the week starting at the cutoff from all earlier events, alongside actual counts."""
    hourly_counts = snapshot(count_hourly_events(user_events, cutoff))
    joined_df = (
        _predict_hourly_counts(hourly_counts.filter("day < 0"))
        .join(hourly_counts, ["day", "hour"], "left")
        .fillna(0)
    )
    expected = col("expected")
    scale = sqrt(col("expected") + 1)
    scaled_error = F.abs(col("events") - expected) / scale
    (error_quantile,) = (
        joined_df.filter("day < 0").agg(percentile(scaled_error, COVERAGE)).first()
    )
    margin = (error_quantile or 0.0) * scale + DRIFT_ALLOWANCE * expected
    return joined_df.filter("day >= 0").select(
        (timestamp_lit(cutoff) + seconds(HOUR) * expr("day * 24 + hour")).alias(
            "hour_start"
        ),
        col("events").alias("actual_events"),
        expected.alias("forecast"),
        greatest(expected - margin, lit(0.0)).alias("lower_bound"),
        (expected + margin).alias("upper_bound"),
    )


def count_hourly_events(user_events: DataFrame, cutoff: datetime) -> DataFrame:
    """Count distinct events by day and hour relative to the cutoff, up to the forecast horizon."""
    hour_offset = floor_div(seconds_between(timestamp_lit(cutoff), "event_time"), HOUR)
    return (
        user_events.filter(
            in_time_range("event_time", None, cutoff + timedelta(days=FORECAST_DAYS))
        )
        .select(*EVENT_KEY)
        .distinct()
        .groupBy(
            floor_div(hour_offset, 24).alias("day"),
            pmod(hour_offset, lit(24)).alias("hour"),
        )
        .agg(count("*").alias("events"))
    )


def _predict_hourly_counts(history: DataFrame) -> DataFrame:
    """Predict hourly counts for historical days with events and for the forecast days."""
    # Both results are safe to collect: their size depends on the date range, not on event volume.
    daily_totals = dict(sorted(history.groupBy("day").sum("events").collect()))
    hourly_totals = dict(history.groupBy("hour").sum("events").collect())
    shares = [
        hourly_totals.get(hour, 0) / max(sum(hourly_totals.values()), 1)
        for hour in range(24)
    ]
    days = np.array([*daily_totals, *range(FORECAST_DAYS)])
    levels = (
        _estimate_daily_levels(daily_totals, days)
        if daily_totals
        else np.zeros(len(days))
    )
    rows = (
        {"day": day, "level": level}
        for day, level in zip(days.tolist(), levels.tolist())
    )
    return (
        create_small_df(
            history.sparkSession, rows, {"day": "bigint", "level": "double"}
        )
        .select("*", posexplode(lit(shares)).alias("hour", "share"))
        .selectExpr("day", "hour", "level * share AS expected")
    )


def _estimate_daily_levels(
    daily_totals: dict[int, int], days: np.ndarray
) -> np.ndarray:
    """Estimate event counts for `days` from the totals of active days, given in date order."""
    active_days = np.array(list(daily_totals))
    log_totals = np.log(list(daily_totals.values()))
    # Estimate the trend from pairs of days that share a weekday and are half the history apart.
    slopes = []
    for weekday in range(7):
        indices = np.flatnonzero(active_days % 7 == weekday)
        early = indices[: len(indices) // 2]
        late = indices[(len(indices) + 1) // 2 :]
        slopes.extend(
            (log_totals[late] - log_totals[early])
            / (active_days[late] - active_days[early])
        )
    trend = np.median(slopes) if len(slopes) >= 7 else 0.0
    detrended = log_totals - trend * active_days
    weekday_levels = np.array(
        [
            np.median(
                detrended[indices]
                if (indices := active_days % 7 == day).any()
                else detrended
            )
            for day in range(7)
        ]
    )
    # Clip so that extrapolating across a long data gap cannot go far outside the observed range.
    return np.exp(
        np.clip(
            weekday_levels[days % 7] + trend * days,
            log_totals.min() - 1,
            log_totals.max() + 1,
        )
    )
