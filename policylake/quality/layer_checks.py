"""Layer metric checks: equality, threshold, non-zero and freshness.

Each layer's metrics are computed once, regardless of how many checks reference it.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from policylake.functions.times import timestamp_lit, seconds_between, utc_now
from policylake.plans.orders import union_tables
from policylake.quality.layers import LAYERS, compute_layer_metrics
from policylake.schemas import MONEY_TOTAL_TYPE, TIME
from policylake.session import create_small_df
from policylake.storage import snapshot

EQUALITY = "sql_equality"
THRESHOLD = "sql_threshold"
NONZERO = "sql_nonzero"
VALUE_CHECK_TYPES = (EQUALITY, THRESHOLD, NONZERO)

_METRICS = ("rows", "premium", "age")
_METRIC_COLUMNS = {
    "layer": "string",
    "metric": "string",
    "value": MONEY_TOTAL_TYPE,
    "newest_at": TIME,
    "fault": "string",
}


def format_error_message(error: Exception) -> str:
    """Format an exception as a single-line message for a check result."""
    return f"{type(error).__name__}: {str(error).strip()}".splitlines()[0]


def evaluate_value_checks(checks: DataFrame) -> DataFrame:
    """Add `check_value`, `status` and `message` based on `value_a`, `value_b` and `problem`.

    A non-null `problem` yields an error status. Bounds and tolerance are inclusive. A freshness
    check fails if the age is null (an empty layer) or negative (clock skew).
    """
    value_sql = f"if(check_type = '{EQUALITY}', abs(value_a - value_b), value_a)"
    failure_sql = f"""CASE check_type
        WHEN '{EQUALITY}' THEN check_value > coalesce(tolerance, 0)
        WHEN '{NONZERO}' THEN check_value <= 0
        ELSE check_value < min_value OR check_value > max_value
            OR (metric = 'age' AND coalesce(check_value < 0, true))
        END"""
    text_a, text_b = (
        rf"regexp_replace(string(value_{side}), r'\.0+$', '')" for side in "ab"
    )
    message_sql = f"""if(check_type = '{EQUALITY}', format_string('%s against %s', {text_a}, {text_b}),
        format_string('measured %s', coalesce({text_a}, 'nothing')))"""
    with_value = checks.withColumn(
        "check_value", expr(f"if(problem IS NULL, {value_sql}, NULL)")
    )
    return with_value.withColumns(
        {
            "value_a": expr("if(problem IS NULL, value_a, NULL)"),
            "value_b": expr("if(problem IS NULL, value_b, NULL)"),
            "status": expr(
                f"if(problem IS NULL, if({failure_sql}, 'fail', 'pass'), 'error')"
            ),
            "message": expr(f"coalesce(problem, {message_sql})"),
        }
    )


def run_layer_checks(
    checks: DataFrame, tables: Mapping[str, DataFrame], now: datetime | None
) -> DataFrame:
    """Run the checks that evaluate a metric on one or two layers."""
    checks = checks.filter(col("check_type").isin(*VALUE_CHECK_TYPES))
    layer_col = explode(
        expr(f"array(layer_a, if(check_type = '{EQUALITY}', layer_b, NULL))")
    )
    valid_layers = (
        checks.select(layer_col.alias("layer"))
        .filter(col("layer").isin(*LAYERS))
        .distinct()
    )
    layers = sorted(layer for (layer,) in valid_layers.collect())
    metrics = _collect_metrics(checks.sparkSession, layers, tables, now)
    metrics_a, metrics_b = (
        metrics.selectExpr(
            *(f"{name} AS {name}_{side}" for name in ("layer", "value", "fault")),
            f"true AS has_{side}",
            *extra_cols,
        )
        for side, extra_cols in (("a", ["metric", "newest_at"]), ("b", ["metric"]))
    )
    error_sql = f"""CASE
        WHEN has_a IS NULL OR (check_type = '{EQUALITY}' AND has_b IS NULL)
            THEN 'unknown metric or layer'
        WHEN metric = 'age' AND check_type != '{THRESHOLD}' THEN 'an age can only have bounds'
        ELSE coalesce(fault_a, if(check_type = '{EQUALITY}', fault_b, NULL))
        END"""
    return evaluate_value_checks(
        checks.join(metrics_a, ["layer_a", "metric"], "left")
        .join(metrics_b, ["layer_b", "metric"], "left")
        .withColumn("problem", expr(error_sql))
    )


def _collect_metrics(
    spark: SparkSession,
    layers: list[str],
    tables: Mapping[str, DataFrame],
    now: datetime | None,
) -> DataFrame:
    """Compute all layer metrics. On failure, retry each layer alone and record errors in `fault`."""
    if not layers:
        return create_small_df(spark, [], _METRIC_COLUMNS)
    try:
        layer_totals = compute_layer_metrics(tables, layers)
        metrics = layer_totals.select(
            col("layer_name").alias("layer"),
            "newest_at",
            lit(None).cast("string").alias("fault"),
            col("row_count").alias("rows"),
            col("premium_total").alias("premium"),
            seconds_between("newest_at", timestamp_lit(now or utc_now())).alias("age"),
        )
        unpivoted = metrics.unpivot(
            ["layer", "newest_at", "fault"], _METRICS, "metric", "value"
        )
        return snapshot(unpivoted)
    except Exception as error:
        if len(layers) > 1:
            return union_tables(
                _collect_metrics(spark, [layer], tables, now) for layer in layers
            )
        error_row = {"layer": layers[0], "fault": format_error_message(error)}
        return create_small_df(
            spark,
            ({**error_row, "metric": metric} for metric in _METRICS),
            _METRIC_COLUMNS,
        )
