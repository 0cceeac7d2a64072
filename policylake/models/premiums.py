"""Estimate the typical premium for a policy from its product details.

Rating factors are multiplicative, so the model is a linear regression on the log premium.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, greatest, least, lit

from policylake.functions.times import timestamp_lit
from policylake.plans.orders import get_latest_orders, union_products
from policylake.schemas import ORDER_KEY, PRODUCT_DETAILS, PURCHASE_KEY
from policylake.storage import snapshot

# These columns are log-transformed because their effect is multiplicative rather than additive.
SIZE_COLUMNS = (
    "coverage_amount",
    "num_insured",
    "annual_limit",
    "property_area_m2",
    "building_value",
    "contents_value",
)
# Small enough for the normal equation solver, which fits the model in a single pass over the data.
NUM_HASHED_FEATURES = 512
RIDGE_PENALTY = 1e-3


def build_coverage_features() -> tuple[dict[str, str], dict[str, str]]:
    """Return SQL for categorical and numeric features. Each detail is null for other products."""
    categorical_features = {"product": "product_type", "seller": "lower(trim(insurer))"}
    numeric_features = {}
    for product, details in PRODUCT_DETAILS.items():
        is_product = f"product_type = '{product}'"
        for name, dtype in details.items():
            if dtype == "string":
                categorical_features[f"{product}_{name}"] = (
                    f"if({is_product}, {name}, NULL)"
                )
            else:
                value = (
                    f"ln(greatest({name}, 1))"
                    if name in SIZE_COLUMNS
                    else f"double({name})"
                )
                numeric_features[f"{product}_{name}"] = (
                    f"if({is_product} AND {name} >= 0, {value}, NULL)"
                )
    return categorical_features, numeric_features


def estimate_premiums(
    financial: DataFrame, products: Mapping[str, DataFrame], cutoff: datetime
) -> DataFrame:
    """Train on orders before the cutoff and compare actual and predicted premiums for the rest."""
    categorical_features, numeric_features = build_coverage_features()
    orders = snapshot(
        get_latest_orders(financial, "event_time", "premium_amount")
        .filter("premium_amount > 0")
        .join(
            union_products(products).drop(*PURCHASE_KEY, "created_at"), list(ORDER_KEY)
        )
    ).selectExpr(
        "*",
        "ln(premium_amount) AS label",
        *(
            f"{sql} AS {name}"
            for name, sql in (categorical_features | numeric_features).items()
        ),
    )
    is_train = col("event_time") < timestamp_lit(cutoff)
    min_label, max_label, *means = (
        orders.filter(is_train)
        .agg(F.min("label"), F.max("label"), *map(avg, numeric_features))
        .first()
    )
    # Mean-center numeric features so missing values and other products' features can be set to 0.
    orders = orders.withColumns(
        {
            name: coalesce(col(name) - mean, lit(0.0))
            for name, mean in zip(numeric_features, means)
        }
    )
    scoring_df = orders.filter(~is_train)
    if min_label != max_label:
        stages = [
            FeatureHasher(
                inputCols=list(categorical_features),
                outputCol="hashed",
                numFeatures=NUM_HASHED_FEATURES,
            ),
            VectorAssembler(
                inputCols=["hashed", *numeric_features], outputCol="features"
            ),
            LinearRegression(solver="normal", regParam=RIDGE_PENALTY),
        ]
        scoring_df = (
            Pipeline(stages=stages).fit(orders.filter(is_train)).transform(scoring_df)
        )
        # Clamp to the training label range so outlier features cannot produce extreme premiums.
        log_premium = least(greatest("prediction", lit(min_label)), lit(max_label))
    else:
        log_premium = lit(min_label or 0.0)
    return scoring_df.select(
        "financial_id",
        "product_type",
        "premium_amount",
        exp(log_premium).alias("predicted_premium"),
    ).withColumn("premium_ratio", col("premium_amount") / col("predicted_premium"))
