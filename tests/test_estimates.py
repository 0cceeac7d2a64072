"""Tests validating sketches, sampling and models against exact results or holdout data."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from policylake.models.load import forecast_load
from policylake.models.premiums import estimate_premiums
from policylake.models.propensity import score_sessions
from policylake.queries import business, dates, maintenance, monitoring
from policylake.reports.broker import estimate_invalid_shares
from policylake.reports.journeys import estimate_active_users, build_user_sketches
from policylake.reports.orders import estimate_premium_quantiles
from tests.support import (
    append_rows,
    get_data_dir,
    event,
    make_event_json,
    financial,
    make_input_df,
    query_rows,
    third_order,
    to_sorted_tuples,
    user,
)

parametrize_datasets = pytest.mark.parametrize("data", ["usual", "awkward", "empty"])


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def count_events_per_hour(data_dir: str) -> Counter:
    event_times = to_sorted_tuples(query_rows(data_dir, "current_events"), "event_time")
    return Counter(
        time.replace(minute=0, second=0, microsecond=0) for (time,) in event_times
    )


@parametrize_datasets
def test_approx_active_users_are_close_to_exact_counts(spark, folders, data):
    events = to_sorted_tuples(
        query_rows(folders[data], "user_events"), "event_time", "channel", "user_id"
    )
    activity = [(time.date(), channel, user_id) for time, channel, user_id in events]
    event_counts = Counter((day, channel) for day, channel, _ in activity)
    result = to_sorted_tuples(business.approx_active_users(spark, folders[data]))
    assert (
        Counter({(day, channel): count for day, channel, count, *_ in result})
        == event_counts
    )
    for day, channel, _, daily, weekly in result:
        for window_days, estimate in ((1, daily), (7, weekly)):
            active_users = {
                user_id
                for event_day, event_channel, user_id in activity
                if event_channel == channel
                and 0 <= (day - event_day).days < window_days
            }
            assert estimate == pytest.approx(len(active_users), rel=0.03, abs=1)


def test_user_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    events_df = spark.range(300_000).selectExpr(
        "TIMESTAMP_NTZ '2025-10-01' + INTERVAL 1 DAY * (id div 100000) AS event_time",
        "id % 150000 AS user_id",
        "string(NULL) AS channel",
    )
    sketches_df = build_user_sketches(events_df)
    assert all(
        len(sketch) < 17_000 for (sketch,) in to_sorted_tuples(sketches_df, "users")
    )
    weekly_users = [
        row[1]
        for row in to_sorted_tuples(
            estimate_active_users(sketches_df), "event_day", "weekly_users"
        )
    ]
    assert weekly_users == pytest.approx([100_000, 150_000, 150_000], rel=0.03)


@parametrize_datasets
def test_premium_quantiles_are_observed_values_with_correct_rank(spark, folders, data):
    groups = to_sorted_tuples(query_rows(folders[data], "monthly_premiums"))
    result = to_sorted_tuples(business.approx_premium_quantiles(spark, folders[data]))
    for row, (*key, premiums) in zip(result, groups, strict=True):
        assert row[:5] == (*key, len(premiums), premiums[0], premiums[-1])
        for estimate, quantile in zip(row[5:], (0.5, 0.9, 0.99)):
            assert premiums.index(estimate) <= quantile * len(premiums)
            assert sum(premium <= estimate for premium in premiums) >= quantile * len(
                premiums
            )


def test_premium_quantile_rank_error_is_bounded_for_large_group(spark):
    orders_df = spark.range(400_000).selectExpr(
        "id AS financial_id",
        "id AS order_id",
        "'third' AS product_type",
        "TIMESTAMP_NTZ '2025-10-01' AS event_time",
        f"id + {2**60} AS premium_amount",
    )
    (row,) = to_sorted_tuples(estimate_premium_quantiles(orders_df))
    ranks = [(premium - 2**60) / 400_000 for premium in row[5:]]
    assert ranks == pytest.approx([0.5, 0.9, 0.99], abs=0.002)


@parametrize_datasets
def test_user_skip_index_has_no_false_negatives_and_few_false_positives(
    spark, folders, data
):
    result = to_sorted_tuples(maintenance.user_skip_index(spark, folders[data]))
    assert [row[:3] for row in result] == to_sorted_tuples(
        query_rows(folders[data], "probed_user_days")
    )
    assert all(may_contain for *_, is_present, may_contain in result if is_present)
    false_positive_flags = [
        may_contain for *_, is_present, may_contain in result if not is_present
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


@parametrize_datasets
def test_invalid_rate_is_exact_when_all_messages_are_sampled(spark, folders, data):
    result = to_sorted_tuples(monitoring.sampled_payload_validity(spark, folders[data]))
    expected = to_sorted_tuples(query_rows(folders[data], "invalid_shares"))
    assert result == [
        (topic, count, count, pytest.approx(rate)) for topic, count, rate in expected
    ]


def test_sampling_is_uniform_and_deterministic(spark):
    # All invalid messages are at the end of a single partition.
    messages_df = spark.range(60_000).selectExpr(
        "'user_events' AS topic",
        "id % 3 AS partition_id",
        "id AS msg_offset",
        "TIMESTAMP_NTZ '2025-10-01' AS record_time",
        f"if(id % 3 = 0 AND id >= 30000, NULL, '{make_event_json('10:00')}') AS payload",
    )
    (row,) = to_sorted_tuples(estimate_invalid_shares(messages_df))
    assert row == ("user_events", 60_000, 5000, pytest.approx(1 / 6, abs=0.02))
    assert to_sorted_tuples(estimate_invalid_shares(messages_df.repartition(5))) == [
        row
    ]


@parametrize_datasets
def test_purchase_probabilities_match_reference_markov_chain(spark, folders, data):
    columns = ("user_id", "session_id", "event_time", "event_type", "channel")
    events = to_sorted_tuples(query_rows(folders[data], "current_events"), *columns)
    sessions = defaultdict(list)
    transitions = defaultdict(list)
    for user_id, session_id, _, event_type, channel in events:
        state = "bought" if event_type == "purchase" else (channel, event_type)
        sessions[user_id, session_id].append(state)
    for states in sessions.values():
        for state, next_state in zip(states, [*states[1:], "left"]):
            if state != "bought":
                transitions[state].append(next_state)
    probabilities = defaultdict(float, bought=1.0)
    for _ in range(1000):
        for state, targets in transitions.items():
            probabilities[state] = sum(
                probabilities[target] for target in targets
            ) / len(targets)

    result = to_sorted_tuples(
        business.funnel_purchase_probability(spark, folders[data])
    )
    assert len(result) == len(transitions)
    for channel, event_type, *metrics in result:
        targets = transitions[channel, event_type]
        direct_probability = targets.count("bought") / len(targets)
        assert metrics == pytest.approx(
            [len(targets), direct_probability, probabilities[channel, event_type]]
        )


@parametrize_datasets
def test_models_return_valid_predictions_for_all_holdout_rows(spark, folders, data):
    data_dir = folders[data]
    cutoff = dates.TRAINING_END
    scored_sessions = to_sorted_tuples(
        business.purchase_propensity_model(spark, data_dir)
    )
    sessions = to_sorted_tuples(query_rows(data_dir, "session_outcomes"))
    assert [row[:4] for row in scored_sessions] == [
        row[:4] for row in sessions if row[2] >= cutoff
    ]
    assert all(0 <= row[4] <= 1 for row in scored_sessions)

    estimates = to_sorted_tuples(business.premium_estimate_model(spark, data_dir))
    orders = to_sorted_tuples(query_rows(data_dir, "priced_orders"))
    assert [row[:3] for row in estimates] == [
        row[:3] for row in orders if row[3] >= cutoff
    ]
    for *_, premium, predicted, ratio in estimates:
        assert 0 < predicted < math.inf and ratio == pytest.approx(premium / predicted)

    forecast = to_sorted_tuples(monitoring.hourly_load_forecast(spark, data_dir))
    counts = count_events_per_hour(data_dir)
    forecast_hours = [
        dates.FORECAST_START + timedelta(hours=hour) for hour in range(168)
    ]
    assert [row[:2] for row in forecast] == [
        (hour, counts.get(hour, 0)) for hour in forecast_hours
    ]
    assert all(
        0 <= lower <= predicted <= upper < math.inf
        for *_, predicted, lower, upper in forecast
    )


def test_propensity_model_beats_channel_baseline_on_holdout(spark):
    rng, events = random.Random(1), []
    channel_rates = {"web": 0.2, "app": 0.4, None: 0.1}
    device_factors = {"pc": 1.8, "phone": 0.5}
    users = [
        {**user(n), "device_type": device} for n, device in enumerate(device_factors)
    ]
    for i in range(4000):
        channel = rng.choice(list(channel_rates))
        user_id = rng.randrange(3)
        session_fields = {
            "user_id": user_id,
            "session_id": f"{i} {channel}",
            "channel": channel,
        }
        day = rng.choice(["2025-10-20", "2025-10-21", "2025-10-30"])
        events.append(event(f"{day} 10:00", "click", **session_fields))
        if (
            rng.random()
            < channel_rates[channel] * [*device_factors.values(), 1][user_id]
        ):
            events.append(event(f"{day} 10:05", **session_fields))
    scored_pdf = score_sessions(
        make_input_df(spark, "user_events", events),
        make_input_df(spark, "users", users),
        datetime(2025, 10, 28),
    ).toPandas()
    baseline_scores = scored_pdf.session_id.map(
        lambda session_id: channel_rates.get(session_id.split()[1], channel_rates[None])
    )
    baseline_auc = compute_roc_auc(baseline_scores, scored_pdf.purchased)
    assert (
        baseline_auc + 0.03
        < compute_roc_auc(scored_pdf.score, scored_pdf.purchased)
        < 0.9
    )
    assert scored_pdf.score.mean() == pytest.approx(
        scored_pdf.purchased.mean(), abs=0.04
    )


def test_premium_model_learns_pricing_and_detects_outlier(inbox):
    rng = random.Random(2)
    financial_orders = []
    product_orders = []
    for order_id in range(600):
        vehicle = rng.choice(["van", "truck", ""])
        coverage = rng.choice([1000, 4000, 9000])
        premium = {"van": 100, "truck": 300, "": 50}[vehicle] * coverage**0.5
        time = "2025-10-20 10:00" if order_id < 400 else "2025-10-30 10:00"
        premium *= 10 if order_id == 500 else rng.uniform(0.95, 1.05)
        financial_orders.append(financial(order_id, time, premium_amount=int(premium)))
        product_orders.append(
            third_order(order_id, time, vehicle_type=vehicle, coverage_amount=coverage)
        )
    product_orders[599].update(vehicle_type="airship", coverage_amount=-1)
    append_rows(inbox.folder.path, "financial_order", financial_orders)
    append_rows(inbox.folder.path, "third_order", product_orders)
    estimates_df = estimate_premiums(
        inbox["financial_order"], inbox.products(), dates.TRAINING_END
    )
    ratios = dict(to_sorted_tuples(estimates_df, "financial_id", "premium_ratio"))
    assert ratios.pop(500) > 8 and 0 < ratios.pop(599) < math.inf
    assert len(ratios) == 198 and all(0.9 < ratio < 1.1 for ratio in ratios.values())


def test_load_forecast_captures_daily_and_weekly_seasonality_despite_spike(spark):
    hours = np.arange(35 * 24)
    base_rates = (20 + 15 * np.sin(hours / 24 * 2 * np.pi)) * np.where(
        hours // 24 % 7 < 5, 1, 0.5
    )
    counts = np.random.default_rng(3).poisson(
        base_rates * np.where(hours // 24 == 22, 4, 1)
    )
    events_df = spark.createDataFrame(
        pd.DataFrame({"hour": hours, "events": counts})
    ).selectExpr(
        "TIMESTAMP_NTZ '2025-10-05' + INTERVAL 1 HOUR * hour AS event_time",
        "posexplode(array_repeat('s', int(events))) AS (user_id, session_id)",
        "'click' AS event_type",
    )
    forecast_pdf = forecast_load(events_df, datetime(2025, 11, 2)).toPandas()
    baseline_mae = (forecast_pdf.actual_events - counts[: 28 * 24].mean()).abs().mean()
    assert (
        forecast_pdf.actual_events - forecast_pdf.forecast
    ).abs().mean() < 0.5 * baseline_mae
    assert (
        forecast_pdf.actual_events.between(
            forecast_pdf.lower_bound, forecast_pdf.upper_bound
        ).mean()
        > 0.85
    )
    assert (
        forecast_pdf.upper_bound - forecast_pdf.lower_bound
    ).mean() < 2.5 * baseline_mae
    train_only_forecast_df = forecast_load(
        events_df.where("date(event_time) < '2025-11-02'"), datetime(2025, 11, 2)
    )
    assert list(train_only_forecast_df.toPandas().forecast) == list(
        forecast_pdf.forecast
    )


def test_load_forecast_uses_full_history(spark):
    def run_forecast(hourly_count_sql: str):
        events_df = spark.range(200 * 24).selectExpr(
            "TIMESTAMP_NTZ '2025-11-02' - INTERVAL 1 HOUR * (id + 1) AS event_time",
            f"posexplode(array_repeat('s', {hourly_count_sql})) AS (user_id, session_id)",
            "'click' AS event_type",
        )
        return (
            forecast_load(events_df, datetime(2025, 11, 2))
            .sort("hour_start")
            .toPandas()
            .forecast
        )

    assert list(run_forecast("if(id < 112 * 24, 0, 3)")) == pytest.approx([3] * 168)
    seasonal_forecast = run_forecast("if(id < 60 * 24, 2, if(id % 24 < 12, 4, 0))")
    assert seasonal_forecast[23] > 5 * seasonal_forecast[0] > 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_models_beat_baselines_on_shop_holdout_data(spark, scale):
    data_dir = get_data_dir(scale)
    cutoff = dates.TRAINING_END
    sessions_pdf = (
        query_rows(data_dir, "session_outcomes").to_pandas().fillna({"channel": "?"})
    )
    train_pdf = sessions_pdf[sessions_pdf.started_at < cutoff]
    scored_pdf = (
        business.purchase_propensity_model(spark, data_dir)
        .toPandas()
        .merge(sessions_pdf)
    )
    channel_rates = scored_pdf.channel.map(
        train_pdf.groupby("channel").purchased.mean()
    )
    baseline_auc = compute_roc_auc(
        channel_rates.fillna(train_pdf.purchased.mean()), scored_pdf.purchased
    )
    assert compute_roc_auc(scored_pdf.score, scored_pdf.purchased) > baseline_auc
    assert scored_pdf.score.mean() == pytest.approx(
        scored_pdf.purchased.mean(), abs=0.05
    )

    orders_pdf = query_rows(data_dir, "priced_orders").to_pandas()
    train_pdf = orders_pdf[orders_pdf.event_time < cutoff]
    estimates_pdf = business.premium_estimate_model(spark, data_dir).toPandas()
    product_means = estimates_pdf.product_type.map(
        train_pdf.groupby("product_type").premium_amount.mean()
    )
    model_mae = (
        (estimates_pdf.premium_amount - estimates_pdf.predicted_premium).abs().mean()
    )
    assert model_mae < 0.7 * (estimates_pdf.premium_amount - product_means).abs().mean()


def test_load_forecast_beats_mean_baseline_on_shop_holdout_week(spark):
    data_dir = get_data_dir("sf0.1")
    start = dates.FORECAST_START
    train_counts = {
        hour: count
        for hour, count in count_events_per_hour(data_dir).items()
        if hour < start
    }
    hourly_mean = sum(train_counts.values()) / (
        (start - min(train_counts)) / timedelta(hours=1)
    )
    forecast_pdf = monitoring.hourly_load_forecast(spark, data_dir).toPandas()
    baseline_mae = (forecast_pdf.actual_events - hourly_mean).abs().mean()
    assert (
        forecast_pdf.actual_events - forecast_pdf.forecast
    ).abs().mean() < 0.7 * baseline_mae
    assert (
        forecast_pdf.actual_events.between(
            forecast_pdf.lower_bound, forecast_pdf.upper_bound
        ).mean()
        >= 0.8
    )
    assert (
        forecast_pdf.upper_bound - forecast_pdf.lower_bound
    ).mean() < 3 * baseline_mae
