"""Exact arithmetic on monetary amounts, which are always integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from policylake.schemas import MONEY_TOTAL_TYPE

# The shop's pricing rules.
TAX_PERCENT = 9
MAX_DISCOUNT_PERCENT = 15
INSTALLMENT_COUNTS = (1, 3, 6, 12)


def percent_of(amount: str, percent: int) -> Column:
    """Return a percentage of an amount, truncated toward zero. Divides first to avoid overflow."""
    return expr(
        f"`{amount}` div 100 * {percent:d} + `{amount}` % 100 * {percent:d} div 100"
    )


def sum_amount(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum the amounts, optionally filtered by a condition. Returns 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return coalesce(
        F.sum(amount if condition is None else when(condition, amount)), lit(0)
    )


def sum_amount_decimal(amount: str, condition: Column | None = None) -> Column:
    """Like sum_amount, but with 38-digit precision for full-table sums."""
    return sum_amount(F.col(amount).cast(MONEY_TOTAL_TYPE), condition)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return numerator / denominator as a double, or null if the denominator is 0."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return when(denominator != 0, numerator.cast("double") / denominator.cast("double"))
