"""Alert once when a critical check starts failing, and once when it recovers.

A check's state is its latest alert in the alert table. Storing it there instead of in a stateful
operator allows a check with many results to be scanned in parallel, and a run to be re-evaluated
when its remaining rows arrive in a later batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from policylake.operators.joins import lookup
from policylake.operators.running import (
    previous_non_null,
    with_running_aggregates,
    running_sum,
)
from policylake.operators.versions import diff_by_key, latest_by_key
from policylake.quality.history import RUN_KEY, get_run_outcomes
from policylake.schemas import TIME
from policylake.sources.tables import MonthPartitioning, TableSpec, VersionedTable
from policylake.storage import snapshot
from policylake.streaming.runtime import (
    CATCH_UP,
    StreamConfig,
    begin_run_if_no_checkpoint,
    start_stream,
)
from policylake.warehouse import Warehouse

RUNS = TableSpec(
    {"check_name": "string", "ts": TIME, "is_bad": "boolean"},
    key=RUN_KEY,
    version=("is_bad",),
    folders=MonthPartitioning("ts"),
    sort_by=("ts",),
)
ALERTS = TableSpec(
    {"check_name": "string", "ts": TIME, "alert": "string", "alert_no": "bigint"},
    key=RUN_KEY,
    folders=MonthPartitioning("ts"),
    sort_by=RUN_KEY,
)


def critical_alerts(warehouse: Warehouse) -> VersionedTable:
    """Return the alert table. A 'cleared' row shares the `alert_no` of the alert it clears."""
    return VersionedTable(warehouse.root / "critical_alerts", ALERTS)


def start_critical_alerts(
    results: DataFrame, warehouse: Warehouse, config: StreamConfig = CATCH_UP
) -> StreamingQuery:
    """Stream check results and append an alert whenever a critical check changes state."""
    alerts = critical_alerts(warehouse)
    checkpoint_dir = warehouse.progress("critical_alerts")
    runs = warehouse.table("critical_runs", RUNS)

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        new_runs = snapshot(get_run_outcomes(batch_df))
        (min_ts,) = new_runs.agg(F.min("ts")).first()
        if min_ts is None:
            return
        runs.append(new_runs)
        min_ts_by_check = new_runs.groupBy("check_name").agg(F.min("ts").alias("since"))
        is_affected = col("ts") >= col("since")
        existing_alerts = lookup(
            alerts.contents(), min_ts_by_check, ["check_name"], "inner"
        )
        candidate_runs = lookup(
            runs.current(start=min_ts), min_ts_by_check, ["check_name"], "inner"
        )
        expected_alerts = _detect_state_changes(
            candidate_runs.filter(is_affected), existing_alerts.filter(~is_affected)
        )
        alerts.apply(
            diff_by_key(existing_alerts.filter(is_affected), expected_alerts, RUN_KEY),
            batch_no,
        )

    begin_run_if_no_checkpoint(alerts, checkpoint_dir)
    return start_stream(
        results.filter("severity = 'critical'"), write_batch, checkpoint_dir, config
    )


def _detect_state_changes(runs: DataFrame, prior_alerts: DataFrame) -> DataFrame:
    """Return an alert per state transition, starting from each check's latest prior alert."""
    initial_states = latest_by_key(prior_alerts, ["check_name"], ["ts"]).selectExpr(
        "check_name", "alert = 'raised' AS started_bad", "alert_no AS raised_before"
    )
    runs_with_previous = with_running_aggregates(
        runs, ["check_name"], ["ts"], was_bad=previous_non_null(col("is_bad"))
    )
    transitions = lookup(runs_with_previous, initial_states, ["check_name"]).filter(
        "is_bad != coalesce(was_bad, started_bad, false)"
    )
    return with_running_aggregates(
        transitions,
        ["check_name"],
        ["ts"],
        raised=running_sum(col("is_bad").cast("int")),
    ).selectExpr(
        *RUN_KEY,
        "if(is_bad, 'raised', 'cleared') AS alert",
        "coalesce(raised_before, 0) + raised AS alert_no",
    )
