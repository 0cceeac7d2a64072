"""Checks whose values come from user-defined SQL queries.

Each check declares `query_a`; equality checks also declare `query_b`. A query runs either in Spark
SQL over the stored tables, with :now bound to the run timestamp, or in the database named by
`source_a` or `source_b`. Queries execute with the job's privileges, so they must be trusted.
"""

import re
from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from policylake.functions.times import timestamp_lit, utc_now
from policylake.quality.layer_checks import (
    EQUALITY,
    VALUE_CHECK_TYPES,
    format_error_message,
    evaluate_value_checks,
)
from policylake.session import run_concurrently, create_small_df
from policylake.sources.database import Database

SQL_COLUMNS = {
    "query_a": "string",
    "source_a": "string",
    "query_b": "string",
    "source_b": "string",
}

# Exact for monetary totals, with enough scale for fractional rates.
_VALUE_TYPE = "decimal(37,9)"


def build_scalar_query(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame], now: datetime | None
) -> DataFrame:
    """Bind `sql` to the tables it references. It runs as a subquery, so commands fail to parse."""
    referenced = {
        name: tables[name]
        for name in tables
        if re.search(rf"\b{name}\b", sql, re.IGNORECASE)
    }
    query = f"SELECT * FROM (\n{sql}\n)"
    if referenced:
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced)
        query = f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}")
    return spark.sql(query, {"now": timestamp_lit(now or utc_now())}, **referenced)


def run_sql_checks(
    checks: DataFrame,
    tables: Mapping[str, DataFrame],
    databases: Mapping[str, Database],
    now: datetime | None,
) -> DataFrame:
    """Run the checks that declare queries. Queries are deduplicated and executed concurrently.

    An empty or null result counts as 0, except for the 'age' metric, where it fails the check. A
    query that raises sets an error status only on the checks that use it.
    """
    spark = checks.sparkSession
    checks = (
        checks.filter(col("check_type").isin(*VALUE_CHECK_TYPES))
        .filter("query_a IS NOT NULL")
        .fillna("", ["source_a", "source_b"])
    )

    def run_query(source: str, sql: str) -> dict[str, Any]:
        try:
            if source:
                result = {"value": _collect_scalar(databases[source].query(sql))}
            else:
                result = {
                    "value": _collect_scalar(
                        build_scalar_query(spark, sql, tables, now)
                    )
                }
        except Exception as error:
            result = {"problem": format_error_message(error)}
        return {"source": source, "query": sql, **result}

    queries = checks.selectExpr(
        "stack(2, source_a, query_a, source_b, query_b) AS (source, query)"
    )
    distinct_queries = queries.dropna().distinct().collect()
    query_results = create_small_df(
        spark,
        run_concurrently(
            spark, (partial(run_query, source, sql) for source, sql in distinct_queries)
        ),
        {
            "source": "string",
            "query": "string",
            "value": _VALUE_TYPE,
            "problem": "string",
        },
    )
    for side in "ab":
        side_results = query_results.toDF(
            *(f"{name}_{side}" for name in query_results.columns)
        )
        checks = checks.join(
            side_results, [f"source_{side}", f"query_{side}"], "left"
        ).withColumn(
            f"value_{side}",
            expr(f"coalesce(value_{side}, if(metric = 'age', NULL, 0))"),
        )
    error_b_sql = "if(query_b IS NULL, 'an equality needs two queries', problem_b)"
    error_col = expr(
        f"coalesce(problem_a, if(check_type = '{EQUALITY}', {error_b_sql}, NULL))"
    )
    return evaluate_value_checks(checks.withColumn("problem", error_col))


def _collect_scalar(result: DataFrame) -> Decimal | None:
    if len(result.columns) != 1:
        raise ValueError("the query must return one column")
    rows = result.toDF("value").select(col("value").cast(_VALUE_TYPE)).take(2)
    if len(rows) > 1:
        raise ValueError("the query must return at most one row")
    return rows[0].value if rows else None
