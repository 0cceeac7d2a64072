"""Tests for data quality check execution and result retention."""

import json
from pathlib import Path

import pytest
from policylake.jobs.event_log import import_events
from policylake.quality import broker_checks
from policylake.quality.history import expire_results
from policylake.queries import quality
from policylake.queries.dates import AS_OF
from policylake.session import session_settings
from tests.support import (
    append_rows,
    make_csv_line_rows,
    list_data_files,
    event,
    get_final_plan,
    financial,
    make_input_df,
    parse_timestamp,
    query_rows,
    to_sorted_tuples,
)

RESULT_COLUMNS = ("check_name", "check_type", "severity", "status", "check_value")
LOW_VOLUME_CHECKS = {"event_log_volume", "wide_table_volume"}


def get_failed_checks(results_df) -> set[str]:
    statuses = dict(to_sorted_tuples(results_df, "check_name", "status"))
    assert set(statuses.values()) <= {"pass", "fail"}
    return {name for name, status in statuses.items() if status == "fail"}


@pytest.mark.parametrize("data", ["usual", "awkward", "empty"])
def test_suite_returns_and_prints_one_result_per_check(spark, folders, data, capsys):
    results_df = quality.quality_suite_run(spark, folders[data])
    assert to_sorted_tuples(results_df, *RESULT_COLUMNS) == to_sorted_tuples(
        query_rows(folders[data], "check_outcomes")
    )
    log_records = map(json.loads, capsys.readouterr().out.splitlines())
    assert sorted(
        (record["check_name"],) for record in log_records
    ) == to_sorted_tuples(results_df, "check_name")
    assert results_df.drop("check_value").dropna().count() == results_df.count()


def test_suite_runs_without_broadcast_joins_or_aqe(spark, folders):
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, conf):
        results = to_sorted_tuples(
            quality.quality_suite_run(spark, folders["awkward"]), *RESULT_COLUMNS
        )
    assert results == to_sorted_tuples(query_rows(folders["awkward"], "check_outcomes"))


@pytest.mark.parametrize("data", ["usual", "awkward"])
@pytest.mark.parametrize(
    "query, stated",
    [
        (quality.free_form_sql_checks, "input_check_values"),
        (quality.first_load_acceptance, "first_load_values"),
    ],
)
def test_builtin_check_values_match_reference_sql(spark, folders, data, query, stated):
    (expected_row,) = query_rows(folders[data], stated).to_pylist()
    results_df = query(spark, folders[data])
    metrics_df = results_df.filter(
        "check_value IS NOT NULL AND check_name NOT LIKE '%_is_fresh'"
    )
    actual = dict(to_sorted_tuples(metrics_df, "check_name", "check_value"))
    expected = {name: float(value) for name, value in expected_row.items()}
    assert actual == pytest.approx(expected, rel=1e-15, abs=1e-8)
    assert results_df.filter(
        "check_type NOT LIKE 'sql%' AND status != 'pass'"
    ).isEmpty()
    if query is quality.first_load_acceptance:
        nonzero_checks = {
            name for name in expected if expected[name] and not name.endswith("_volume")
        }
        assert (
            results_df.count() == 16
            and get_failed_checks(results_df) == nonzero_checks | LOW_VOLUME_CHECKS
        )


def test_valid_files_fail_only_volume_checks(spark, inbox):
    purchase_lines = [
        f"2025-10-01 1{n}:00:00,{n % 2},s{n % 3},purchase,web,{100 * n}"
        for n in range(9)
    ]
    csv_rows = make_csv_line_rows("users", "1,2025-01-01,Oakmere,pc")
    csv_rows += make_csv_line_rows("user_events", *purchase_lines, file_id=2)
    append_rows(inbox.folder.path, "csv_lines", csv_rows)
    results_df = quality.first_load_acceptance(spark, inbox.folder.path)
    assert (
        results_df.count() == 16 and get_failed_checks(results_df) == LOW_VOLUME_CHECKS
    )


def test_get_latest_messages_scans_once_and_supports_large_limits(
    spark, folders, monkeypatch
):
    messages_df = spark.read.parquet(f"{folders['usual']}/topic_messages.parquet")
    topic_limits = {"user_events": 1001, "fire_order": 2}
    latest_df = broker_checks.get_latest_messages(messages_df, topic_limits)
    plan = get_final_plan(latest_df)
    assert (
        plan.count("FileScan") == 1
        and "1001, Partial" in plan
        and latest_df.count() == 1003
    )
    monkeypatch.setattr(broker_checks, "MAX_RANKED_MESSAGES", 1000)
    assert to_sorted_tuples(
        broker_checks.get_latest_messages(messages_df, topic_limits)
    ) == to_sorted_tuples(latest_df)


def test_expire_results_skips_partitions_without_expired_rows(spark, warehouse):
    history = warehouse.check_results
    timestamps = [
        parse_timestamp(day)
        for day in ("2025-09-30", "2025-10-09", "2025-10-10", "2025-11-20")
    ]
    history.append(
        make_input_df(
            spark, "dq_results", [{"check_name": "a", "ts": ts} for ts in timestamps]
        )
    )
    november_files = list_data_files(Path(history.location.path, "month=202511"))
    expire_results(history, AS_OF)
    files_after_expiry = list_data_files(history.location.path)
    expire_results(history, AS_OF)
    assert to_sorted_tuples(history.read(), "ts") == [(ts,) for ts in timestamps[2:]]
    assert november_files < files_after_expiry == list_data_files(history.location.path)
