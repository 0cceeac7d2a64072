"""End-to-end tests for setting up, running, checking and repairing a deployment via the CLI."""

import json

import pytest

from policylake.cli import main
from policylake.queries.catalog import discover_entry_points
from tests.support import to_sorted_tuples

# Synthetic input files. The last event line is intentionally malformed.
USERS_CSV = """user_id,signup_date,city,device_type
1,2025-01-01,Oakmere,phone
2,2025-02-01,"Old Quay, North",desktop
"""
EVENTS_CSV = """event_time,user_id,session_id,event_type,channel,premium_amount
2025-10-01 10:20:00,1,a,purchase,web,1000
2025-10-01 10:00:00,1,a,click,web,
2025-10-01 10:40:00,1,a,purchase,web,500
2025-11-02 09:00:00,3,b,purchase,app,70
2025-11-02 09:00:00,three,b,purchase,app,70
"""
EXPECTED_ROLLUP = [(None, 1, 70), ("Oakmere", 2, 1500)]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a helper that runs a CLI command, asserts its exit status and returns stdout lines."""
    (tmp_path / "users.csv").write_text(USERS_CSV)
    (tmp_path / "events.csv").write_text(EVENTS_CSV)
    path_options = [
        f"--{name}={tmp_path / name}" for name in ("warehouse", "data", "archive")
    ]

    def run_command(*args, status: int = 0) -> list[str]:
        assert main([*path_options, *map(str, args)], spark) == status
        return capsys.readouterr().out.splitlines()

    return run_command


def rollup(warehouse) -> list[tuple]:
    return to_sorted_tuples(
        warehouse.revenue_hourly.current(), "city", "purchase_count", "total_premium"
    )


def get_failed_checks(lines: list[str]) -> set[str]:
    return {
        result["check_name"]
        for result in map(json.loads, lines)
        if result["status"] != "pass"
    }


def test_pipeline_runs_end_to_end_from_csv_to_alerts(spark, run, tmp_path, warehouse):
    assert json.loads(*run("load-users", tmp_path / "users.csv"))["lines_read"] == 2
    publish_stats = json.loads(*run("publish-events", tmp_path / "events.csv"))
    assert publish_stats == {"messages_sent": 4, "lines_refused": 1}
    assert (
        json.loads(*run("derive-orders", tmp_path / "events.csv"))["financial_order"]
        == 3
    )
    assert json.loads(*run("publish-changes"))["sent"]["financial_order"] == 3
    run("ingest", "--catch-up")
    run("mirror", "--catch-up")
    assert rollup(warehouse) == EXPECTED_ROLLUP
    assert "wide_table_keeps_premium" in get_failed_checks(run("check", status=1))

    run("converge", "--catch-up")
    assert get_failed_checks(run("check")) == {"event_log_volume", "wide_table_volume"}
    assert "event_log_volume" not in "".join(run("check", "--only-due"))
    assert len(run("check", "--bootstrap-schemas")) == 4
    run("alert", "--catch-up")
    alerts_df = spark.read.parquet((warehouse.root / "critical_alerts").path)
    premium_alerts_df = alerts_df.filter("check_name = 'wide_table_keeps_premium'")
    assert [
        alert for _, alert in to_sorted_tuples(premium_alerts_df, "ts", "alert")
    ] == ["raised", "cleared"]
    run("expire-results", "--days=0")
    assert warehouse.check_results.read().isEmpty()


def test_queries_are_listed_and_run_by_name(spark, run, folders, tmp_path):
    assert len(run("query")) == len(discover_entry_points())
    output_path = str(tmp_path / "result")
    run(
        f"--data={folders['usual']}",
        "query",
        "four_layer_reconciliation",
        "--output",
        output_path,
    )
    assert spark.read.parquet(output_path).count() == 4


@pytest.mark.parametrize(
    "arguments",
    [
        ["backfill", "--start-offsets=earliest", "--start-time=2025-10-01"],
        ["compact", "users"],
        ["import-events"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(run, folders, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(f"--data={folders['empty']}", *arguments)
