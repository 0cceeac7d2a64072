"""Tests for table versioning, file layout, data skipping and shared storage."""

import re
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, raise_error
from policylake.jobs.analyst_views import (
    RESTRICTED_COLUMNS,
    build_analyst_view,
    publish_analyst_views,
)
from policylake.jobs.event_log import import_events
from policylake.queries import maintenance
from policylake.schemas import TIME
from policylake.session import create_small_df
from policylake.sources.tables import (
    MonthPartitioning,
    ColumnMismatchError,
    TableSpec,
    VersionedTable,
)
from policylake.storage import get_shared_dir, snapshot, create_temp_dir
from policylake.warehouse import USERS
from tests.support import (
    event,
    get_final_plan,
    make_input_df,
    parse_timestamp,
    to_sorted_tuples,
    user,
)

NOTES_SPEC = TableSpec(
    {"time": TIME, "name": "string", "value": "int"},
    key=("time", "name"),
    folders=MonthPartitioning("time"),
    sort_by=("time", "name"),
)
SEPTEMBER, OCTOBER, NOVEMBER = (
    parse_timestamp(f"2025-{month:02}-01") for month in (9, 10, 11)
)


@pytest.fixture
def table(warehouse) -> VersionedTable:
    return VersionedTable(warehouse.root / "notes", NOTES_SPEC)


@pytest.fixture
def notes(spark):
    def make_notes_df(*rows):
        return create_small_df(
            spark,
            (dict(zip(NOTES_SPEC.columns, row)) for row in rows),
            NOTES_SPEC.columns,
        )

    return make_notes_df


def test_later_batches_and_runs_take_precedence(table, notes):
    table.begin_run()
    table.upsert(notes((OCTOBER, None, 2), (OCTOBER, "b", 2)), batch_no=8)
    table.upsert(notes((OCTOBER, None, 1)), batch_no=7)
    table.begin_run()
    table.upsert(notes((OCTOBER, "b", None)), batch_no=0)
    assert to_sorted_tuples(table.contents(), "name", "value") == [
        (None, 2),
        ("b", None),
    ]


def test_compaction_preserves_current_rows(table, notes):
    table.load(notes((SEPTEMBER, "a", 1), (OCTOBER, "a", 1), (NOVEMBER, "a", 1)))
    table.load(notes((OCTOBER, "a", 2), (NOVEMBER, "a", 2)))
    table.upsert(
        notes((SEPTEMBER, "a", 1)).withColumn("deleted", lit(True)), batch_no=0
    )
    expected = [(OCTOBER, "a", 2), (NOVEMBER, "a", 2)]
    table.compact([202509, 202510])
    assert to_sorted_tuples(table.contents()) == expected and table.read().count() == 3
    table.compact()
    assert to_sorted_tuples(table.contents()) == expected and table.read().count() == 2


def test_columns_are_matched_by_name_and_type(table, notes):
    df = notes((OCTOBER, "a", 1))
    table.load(df.select("value", "name", "time"))
    for invalid_df in (
        df.drop("value"),
        df.selectExpr("*", "1 AS more"),
        df.toDF(*"abc"),
    ):
        with pytest.raises(ColumnMismatchError):
            table.load(invalid_df)
    with pytest.raises(ColumnMismatchError):
        table.load(df.withColumn("value", lit("1")))
    assert to_sorted_tuples(table.contents()) == [(OCTOBER, "a", 1)]


def test_replace_does_not_overwrite_data_with_different_schema(spark, warehouse):
    target = warehouse.table("customers", USERS)
    spark.range(3).write.parquet(target.location.path)
    with pytest.raises(ColumnMismatchError):
        target.replace(make_input_df(spark, "users", [user(1)]))
    assert target.as_stored().count() == 3


def test_failed_overwrite_preserves_existing_rows(spark, warehouse, table, notes):
    def inject_failure(df, column):
        return df.repartition(2).withColumn(
            column, raise_error("no luck").cast("string")
        )

    users_df = make_input_df(spark, "users", [user(1)])
    for target in (warehouse.users, warehouse.table("customers", USERS)):
        target.replace(users_df)
        with pytest.raises(Exception, match="no luck"):
            target.replace(inject_failure(users_df, "city"))
        assert to_sorted_tuples(target.read()) == to_sorted_tuples(users_df)
    table.reload(notes((OCTOBER, "a", 1)))
    with pytest.raises(Exception, match="no luck"):
        table.reload(inject_failure(notes((OCTOBER, "a", 2)), "name"))
    assert to_sorted_tuples(table.contents()) == [(OCTOBER, "a", 1)]


def test_users_refresh_does_not_affect_existing_readers(spark, warehouse):
    warehouse.users.replace(make_input_df(spark, "users", [user(1)]))
    pre_refresh_df = warehouse.users.read()
    warehouse.users.replace(make_input_df(spark, "users", [user(2)]))
    assert to_sorted_tuples(pre_refresh_df, "user_id") == [(1,)]
    assert (
        to_sorted_tuples(warehouse.users.read(), "user_id") == [(2,)]
        and warehouse.users.load_no() == 2
    )


def test_read_periods_covers_large_number_of_requested_periods(table, notes):
    hours = [OCTOBER + timedelta(hours=n) for n in range(900)]
    table.load(notes(*((hour, "a", 1) for hour in hours)))
    requested_hours = hours[:400:2] + hours[-1:]
    returned_hours = {
        time
        for (time,) in to_sorted_tuples(
            table.read_periods(requested_hours, 3600), "time"
        )
    }
    assert set(requested_hours) < returned_hours < {*hours[:400], hours[-1]}
    assert table.read_periods([], 3600).isEmpty()


def test_event_log_lookups_use_bloom_filters_and_column_pruning(spark, warehouse):
    events_df = make_input_df(
        spark, "user_events", [event("10:00", user_id=n * 2) for n in range(100)]
    )
    import_events(events_df, make_input_df(spark, "users", []), warehouse.event_log)
    file_glob = f"{warehouse.event_log.location.path}/*/*.parquet"
    probe_sql = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{file_glob}', 'user_id', 51)"
    assert set(duckdb.sql(probe_sql).fetchall()) == {(True,)}
    plan = get_final_plan(
        warehouse.event_log.current().filter("user_id = 50").select("channel")
    )
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "EqualTo(user_id,50)" in scan and not re.search("city|event_hash", scan)


def test_publishes_three_analyst_views_without_payment_details(spark, warehouse):
    view_names = publish_analyst_views(warehouse)
    assert view_names == [
        "analyst_event_log",
        "analyst_purchases",
        "analyst_revenue_hourly",
    ]
    assert not set(spark.table("analyst_purchases").columns) & set(RESTRICTED_COLUMNS)
    with pytest.raises(PermissionError):
        build_analyst_view(warehouse, "financial_order_mirror")
    for column in (*RESTRICTED_COLUMNS, "PAYMENT_METHOD", "*"):
        with pytest.raises(PermissionError):
            build_analyst_view(warehouse, "purchases", ["city", column])


def test_analyst_views_are_populated_and_reflect_new_rows(
    spark, folders, monkeypatch, warehouse
):
    monkeypatch.setattr(maintenance.Warehouse, "temporary", lambda spark: warehouse)
    maintenance.analyst_purchase_view(spark, folders["usual"])
    for name in ("event_log", "purchases", "revenue_hourly"):
        table = warehouse.named_tables()[name]
        count_before = spark.table(f"analyst_{name}").count()
        time_col = table.spec.folders.column
        new_row_df = (
            table.contents()
            .limit(1)
            .withColumn(time_col, expr("TIMESTAMP_NTZ '2030-01-01'"))
        )
        table.load(snapshot(new_row_df))
        assert spark.table(f"analyst_{name}").count() == count_before + 1 > 1
        assert to_sorted_tuples(spark.table(f"analyst_{name}")) == to_sorted_tuples(
            build_analyst_view(warehouse, name)
        )


def test_checkpoints_and_temp_dirs_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(create_temp_dir(spark).path).parent == Path(checkpoint_dir)
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = snapshot(spark.range(5))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
        and df.count() == 5
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
