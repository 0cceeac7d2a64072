"""Check result history: scheduling, retention, trends and incidents."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    max_by,
    nanvl,
    some,
    when,
)

from policylake.functions.times import timestamp_lit, day_of, seconds, seconds_between
from policylake.operators.joins import lookup
from policylake.operators.running import with_running_aggregates, running_max
from policylake.operators.versions import earliest_by_key
from policylake.sources.tables import StoredTable, get_distinct_months

DEFAULT_INTERVAL_SECONDS = 60
RETENTION = timedelta(days=30)
# A check can write several results with the same timestamp. They count as a single run.
RUN_KEY = ("check_name", "ts")


def get_check_schedule(
    checks: DataFrame, results: DataFrame, now: datetime
) -> DataFrame:
    """Return each declared check's last run time, next due time and whether it is due."""
    past_results = results.filter(col("ts") <= timestamp_lit(now))
    last_runs = past_results.groupBy("check_name").agg(F.max("ts").alias("last_run"))
    interval = coalesce("interval_seconds", lit(DEFAULT_INTERVAL_SECONDS))
    next_due = col("last_run") + seconds(1) * interval
    return checks.join(last_runs, "check_name", "left").select(
        "check_name",
        interval.alias("interval_seconds"),
        "last_run",
        next_due.alias("next_due"),
        coalesce(next_due <= timestamp_lit(now), lit(True)).alias("is_due"),
    )


def expire_results(
    history: StoredTable, now: datetime, retention: timedelta = RETENTION
) -> None:
    """Delete results older than the retention period, rewriting only the affected months."""
    cutoff = now - retention
    months = get_distinct_months(history.read(end=cutoff), "ts")
    history.replace_months(
        history.read_months(months).filter(col("ts") >= timestamp_lit(cutoff)), months
    )


def compute_daily_pass_rates(results: DataFrame) -> DataFrame:
    """Aggregate statuses, values and durations per check and day, without deduplicating runs."""
    statuses = {"passes": "pass", "warns": "warn", "fails": "fail", "errors": "error"}
    counts = {
        name: count_if(col("status") == status) for name, status in statuses.items()
    }
    value = nanvl("check_value", lit(None))
    return results.groupBy("check_name", day_of("ts").alias("run_day")).agg(
        F.count("*").alias("runs"),
        *(count.alias(name) for name, count in counts.items()),
        (counts["passes"] / F.count("*")).alias("pass_rate"),
        avg(value).alias("avg_value"),
        F.max(value).alias("max_value"),
        avg("duration_ms").alias("avg_duration_ms"),
    )


def get_run_outcomes(results: DataFrame) -> DataFrame:
    """Return one row per run, with `is_bad` set if any of its results is a failure or an error."""
    return results.groupBy(*RUN_KEY).agg(
        some(col("status").isin("fail", "error")).alias("is_bad")
    )


def get_latest_statuses(results: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the latest status and last pass time of every declared or previously run check."""
    severity = "CASE status WHEN 'error' THEN 1 WHEN 'fail' THEN 2 WHEN 'warn' THEN 3 ELSE 4 END"
    runs = earliest_by_key(
        results.selectExpr(*RUN_KEY, f"{severity} AS gravity", "status"),
        RUN_KEY,
        ["gravity"],
    )
    latest = runs.groupBy("check_name").agg(
        F.max("ts").alias("last_run"),
        max_by("status", "ts").alias("status"),
        F.max(when(col("status") == "pass", col("ts"))).alias("last_pass"),
    )
    is_after_last_pass = coalesce(col("ts") > col("last_pass"), lit(True))
    return (
        lookup(runs.select(*RUN_KEY), latest, ["check_name"])
        .groupBy(*latest.columns)
        .agg(count_if(is_after_last_pass).alias("runs_since_pass"))
        .join(
            checks.select("check_name", lit(True).alias("declared")),
            "check_name",
            "full",
        )
        .fillna({"declared": False, "runs_since_pass": 0})
        .select(
            "check_name",
            "declared",
            "last_run",
            "status",
            "last_pass",
            "runs_since_pass",
        )
    )


def find_failure_incidents(results: DataFrame) -> DataFrame:
    """Group each check's consecutive failed or errored runs into incidents, open or resolved."""
    failed_at = expr("if(is_bad, ts, NULL)")
    ok_at = expr("if(is_bad, NULL, ts)")
    # An incident's failed runs and its resolving run share the same preceding healthy run.
    last_ok_at = running_max(ok_at, includes_row=False)
    return (
        with_running_aggregates(
            get_run_outcomes(results), ["check_name"], ["ts"], last_good=last_ok_at
        )
        .groupBy("check_name", "last_good")
        .agg(
            F.min(failed_at).alias("started_at"),
            F.max(failed_at).alias("last_bad_at"),
            F.count(failed_at).alias("bad_runs"),
            F.max(ok_at).alias("resolved_at"),
        )
        .filter("bad_runs > 0")
        .drop("last_good")
        .withColumn("open_seconds", seconds_between("started_at", "resolved_at"))
    )
