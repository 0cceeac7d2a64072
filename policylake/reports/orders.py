"""Data quality audits and product and payment reports for the order tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    greatest,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    struct,
    when,
)

from policylake.functions.money import (
    INSTALLMENT_COUNTS,
    MAX_DISCOUNT_PERCENT,
    TAX_PERCENT,
    percent_of,
    safe_ratio,
    sum_amount,
    sum_amount_decimal,
)
from policylake.functions.times import month_of, seconds_between
from policylake.operators.joins import lookup, tiled_join
from policylake.plans.events import get_latest_purchases, with_user_attributes
from policylake.plans.orders import get_latest_orders, union_products
from policylake.plans.purchases import join_purchases_to_orders
from policylake.schemas import MONEY_TOTAL_TYPE, ORDER_KEY, PRODUCT_DETAILS, SESSION_KEY
from policylake.storage import snapshot

# Maps each product to its coverage segment column and the columns that total the sum insured.
COVERAGE_COLUMNS = {
    "third": ("vehicle_type", ["coverage_amount"]),
    "body": ("vehicle_make", ["coverage_amount"]),
    "medical": ("plan_tier", ["annual_limit"]),
    "fire": ("property_type", ["building_value", "contents_value"]),
}
PAYMENT_STATUSES = ("paid", "pending", "failed")
PREMIUM_PERCENTILES = (50, 90, 99)
# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096


def find_integrity_issues(
    financial: DataFrame, products: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per integrity violation between an order's financial and product rows."""
    buyer = struct(*SESSION_KEY).alias("buyer")
    combined = financial.select(
        *ORDER_KEY, buyer, lit(True).alias("is_financial")
    ).unionByName(
        union_products(products).select(
            *ORDER_KEY, buyer, lit(False).alias("is_financial")
        )
    )
    orders = combined.groupBy(*ORDER_KEY).agg(
        count_if("is_financial").alias("financial_rows"),
        (~every("is_financial")).alias("has_product"),
        (F.min("buyer") != F.max("buyer")).alias("buyers_vary"),
    )
    is_known_product = col("product_type").isin(*PRODUCT_DETAILS)
    issue_conditions = {
        "unknown_product": ~is_known_product,
        "no_product_row": is_known_product & ~col("has_product"),
        "no_financial_row": col("financial_rows") == 0,
        "several_financial_rows": col("financial_rows") > 1,
        "buyer_differs": col("has_product") & col("buyers_vary"),
    }
    issues = array_compact(
        array(
            *(when(condition, issue) for issue, condition in issue_conditions.items())
        )
    )
    return orders.select(
        "product_type", "order_id", explode(issues).alias("issue"), "financial_rows"
    )


def find_amount_violations(financial: DataFrame) -> DataFrame:
    """Return financial rows that violate a pricing rule, with one flag per rule."""
    premium = col("premium_amount")
    discount = col("discount_amount")
    zero = lit(0)
    max_discount = percent_of("premium_amount", MAX_DISCOUNT_PERCENT)
    expected_total = premium.cast(MONEY_TOTAL_TYPE) + col("tax_amount") - discount
    installments = col("installments_count")
    is_installment_plan = col("payment_method") == "installments"
    has_valid_installments = when(
        is_installment_plan, installments.isin(*INSTALLMENT_COUNTS)
    ).otherwise(installments == 1)
    flags = {
        "premium_negative": premium < 0,
        "tax_wrong": col("tax_amount") != percent_of("premium_amount", TAX_PERCENT),
        "discount_wrong": ~discount.between(
            least(max_discount, zero), greatest(max_discount, zero)
        ),
        "final_wrong": col("final_amount") != expected_total,
        "installments_wrong": ~has_valid_installments,
    }
    return (
        financial.withColumns(flags)
        .select("financial_id", *ORDER_KEY, *flags)
        .filter(" OR ".join(flags))
    )


def aggregate_insurer_revenue(
    user_events: DataFrame, financial: DataFrame, products: Mapping[str, DataFrame]
) -> DataFrame:
    """Aggregate monthly purchases, buyers, premium and market share by product and insurer."""
    purchases = join_purchases_to_orders(get_latest_purchases(user_events), financial)
    market_keys = ["event_month", "product_type"]
    insurer_totals = snapshot(
        lookup(
            purchases, union_products(products).select(*ORDER_KEY, "insurer"), ORDER_KEY
        )
        .groupBy(month_of("event_time").alias("event_month"), "product_type", "insurer")
        .agg(
            count("*").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            sum_amount("premium_amount").alias("total_premium"),
        )
    )
    market_totals = insurer_totals.groupBy(*market_keys).agg(
        sum_amount_decimal("total_premium").alias("market_premium")
    )
    return lookup(insurer_totals, market_totals, market_keys).select(
        *insurer_totals.columns,
        safe_ratio("total_premium", "market_premium").alias("premium_share"),
    )


def summarize_coverage(
    financial: DataFrame, products: Mapping[str, DataFrame], users: DataFrame
) -> DataFrame:
    """Aggregate orders, premium and sum insured by product, coverage segment and city."""
    coverage = union_products(
        {
            product: products[product].select(
                "order_id",
                col(segment_col).alias("segment"),
                sum(col(name).cast(MONEY_TOTAL_TYPE) for name in amount_cols).alias(
                    "insured"
                ),
            )
            for product, (segment_col, amount_cols) in COVERAGE_COLUMNS.items()
        }
    )
    orders = get_latest_orders(financial, "user_id", "premium_amount").join(
        coverage, list(ORDER_KEY)
    )
    return (
        with_user_attributes(orders, users, "city")
        .groupBy("product_type", "segment", "city")
        .agg(
            count("*").alias("order_count"),
            sum_amount_decimal("premium_amount").alias("total_premium"),
            sum_amount_decimal("insured").alias("total_insured"),
        )
        .withColumn("premium_rate", safe_ratio("total_premium", "total_insured"))
    )


def aggregate_payments(financial: DataFrame) -> DataFrame:
    """Aggregate billed, collected and outstanding amounts by month, product and payment method."""
    amount_cols = ("discount_amount", "tax_amount", "final_amount")
    required_cols = ("event_time", "payment_method", "payment_status", *amount_cols)
    return (
        get_latest_orders(financial, *required_cols, attempts=count("*"))
        .groupBy(
            month_of("event_time").alias("event_month"),
            "product_type",
            "payment_method",
        )
        .agg(
            count("*").alias("order_count"),
            count_if(col("attempts") > 1).alias("retried_orders"),
            sum_amount("discount_amount").alias("total_discount"),
            sum_amount("tax_amount").alias("total_tax"),
            sum_amount("final_amount").alias("total_billed"),
            *(
                sum_amount("final_amount", col("payment_status") == status).alias(
                    f"{status}_amount"
                )
                for status in PAYMENT_STATUSES
            ),
        )
    )


def summarize_cross_sales(financial: DataFrame) -> DataFrame:
    """Compute the cross-sell rate and mean time between first paid orders for each product pair.

    Orders are aggregated to one row per user and product before the self-join.
    """
    first_paid_orders = snapshot(
        get_latest_orders(financial, "user_id", "event_time", "payment_status")
        .filter(col("payment_status") == "paid")
        .groupBy("user_id", "product_type")
        .agg(F.min("event_time"))
    )
    first_products = first_paid_orders.toDF("user_id", "first_product", "first_start")
    next_products = first_paid_orders.toDF("user_id", "next_product", "next_start")
    customer_counts = first_products.groupBy("first_product").agg(
        count("first_start").alias("first_product_users")
    )
    return (
        tiled_join(first_products, next_products, ["user_id"])
        .filter("next_start > first_start")
        .groupBy("first_product", "next_product")
        .agg(
            count("*").alias("user_count"),
            avg(seconds_between("first_start", "next_start")).alias(
                "avg_seconds_between"
            ),
        )
        .join(customer_counts, "first_product")
        .select(
            "first_product",
            "next_product",
            "user_count",
            "first_product_users",
            safe_ratio("user_count", "first_product_users").alias("cross_sell_rate"),
            "avg_seconds_between",
        )
    )


def estimate_premium_quantiles(financial: DataFrame) -> DataFrame:
    """Estimate median and tail premiums per product and month using bounded-size KLL sketches."""
    sketch = kll_sketch_agg_bigint("premium_amount", QUANTILE_SKETCH_SIZE)
    estimates = (
        kll_sketch_get_quantile_bigint(sketch, lit(percentile / 100)).alias(
            f"p{percentile}_premium"
        )
        for percentile in PREMIUM_PERCENTILES
    )
    return (
        get_latest_orders(financial, "event_time", "premium_amount")
        .groupBy("product_type", month_of("event_time").alias("event_month"))
        .agg(
            count("*").alias("order_count"),
            F.min("premium_amount").alias("min_premium"),
            F.max("premium_amount").alias("max_premium"),
            *estimates,
        )
    )
