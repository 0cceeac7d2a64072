"""Reports and models for analysts: revenue, products and customer journeys."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from policylake.models.premiums import estimate_premiums
from policylake.models.propensity import score_sessions
from policylake.queries import dates
from policylake.reports import journeys, orders, revenue
from policylake.sources.dataset import Dataset
from policylake.warehouse import Warehouse


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue as reported at end of day with its current value."""
    return revenue.compute_daily_restatements(Dataset(spark, data_dir)["user_events"])


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by channel and city, with all subtotals."""
    data = Dataset(spark, data_dir)
    return revenue.compute_monthly_subtotals(data["user_events"], data["users"])


def revenue_trailing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly revenue with its trailing 24 hours and the same hour a week earlier."""
    data = Dataset(spark, data_dir)
    return revenue.compute_hourly_trends(data["user_events"], data["users"])


def signup_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyers and revenue for each signup cohort."""
    data = Dataset(spark, data_dir)
    return revenue.aggregate_cohort_revenue(data["user_events"], data["users"])


def top_buyers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten buyers in each city."""
    data = Dataset(spark, data_dir)
    return revenue.get_top_buyers(data["user_events"], data["users"])


def product_insurer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per product and insurer, with each insurer's share."""
    data = Dataset(spark, data_dir)
    return orders.aggregate_insurer_revenue(
        data["user_events"], data["financial_order"], data.products()
    )


def product_cover_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insured amounts and premiums by coverage type and city."""
    data = Dataset(spark, data_dir)
    return orders.summarize_coverage(
        data["financial_order"], data.products(), data["users"]
    )


def payment_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed, paid, pending and failed amounts per month, product and payment method."""
    return orders.aggregate_payments(Dataset(spark, data_dir)["financial_order"])


def product_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers of each product who later buy another."""
    return orders.summarize_cross_sales(Dataset(spark, data_dir)["financial_order"])


def approx_premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail premium quantiles per product and month."""
    return orders.estimate_premium_quantiles(
        Dataset(spark, data_dir)["financial_order"]
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table used by the conversion reports."""
    return journeys.summarize_sessions(Dataset(spark, data_dir)["user_events"])


def purchase_quote_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the last quote the user had viewed."""
    return journeys.attribute_to_quotes(Dataset(spark, data_dir)["user_events"])


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are connected by shared session IDs."""
    return journeys.group_linked_accounts(Dataset(spark, data_dir)["user_events"])


def signup_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reach each funnel step: signup, quote, click and purchase."""
    data = Dataset(spark, data_dir)
    return journeys.build_signup_funnel(data["user_events"], data["users"])


def funnel_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a visit ends in a purchase, by channel and funnel step."""
    return journeys.compute_purchase_probabilities(
        Dataset(spark, data_dir)["user_events"]
    )


def purchase_propensity_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = dates.TRAINING_END
) -> DataFrame:
    """Score sessions started since the cutoff with a model trained on earlier sessions."""
    data = Dataset(spark, data_dir)
    return score_sessions(data["user_events"], data["users"], cutoff)


def premium_estimate_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = dates.TRAINING_END
) -> DataFrame:
    """Compare premiums since the cutoff with predictions from a model trained on earlier orders."""
    data = Dataset(spark, data_dir)
    return estimate_premiums(data["financial_order"], data.products(), cutoff)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active users per channel from stored daily sketches."""
    sketches = Warehouse.temporary(spark).table("user_sketches", journeys.USER_SKETCHES)
    sketches.replace(
        journeys.build_user_sketches(Dataset(spark, data_dir)["user_events"])
    )
    return journeys.estimate_active_users(sketches.read())
