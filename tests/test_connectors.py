"""Tests for the Kafka and JDBC connectors that need no external server.

JDBC tests use the in-memory Derby database bundled with Spark, running in the session's JVM.
"""

import json
import uuid

import pytest
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from policylake.quality.broker_checks import run_lag_checks, run_shape_checks
from policylake.schemas import FINANCIAL_ORDER, USERS
from policylake.sources.broker import (
    Intake,
    KafkaBroker,
    MessageArchive,
    MessageRange,
    from_kafka_records,
    to_kafka_records,
)
from policylake.sources.database import Database
from policylake.sources.tables import ColumnMismatchError
from tests.support import (
    list_data_files,
    get_final_plan,
    financial,
    make_input_df,
    get_max_task_share,
    make_message,
    parse_timestamp,
    corrupt_files,
    to_sorted_tuples,
    user,
)

END_OFFSETS = {"user_events": {0: 1000, 1: 2000, 2: 0}, "fire_order": {0: 2**34}}


@pytest.fixture
def broker(spark, monkeypatch) -> KafkaBroker:
    """Return a KafkaBroker with stubbed partition end offsets."""
    monkeypatch.setattr(
        KafkaBroker,
        "end_offsets",
        lambda _, topics: {t: END_OFFSETS[t] for t in topics},
    )
    return KafkaBroker(
        spark, "broker.example:9092", topic_prefixes={"fire_order": "shop."}
    )


@pytest.fixture
def database(spark) -> Database:
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )


def create_table(database: Database, name: str, df):
    """Create a table from `df` with its columns intentionally reordered.

    Column names are uppercased because Derby resolves unquoted identifiers as uppercase.
    """
    columns = (f"{column} AS {column.upper()}" for column in sorted(df.columns))
    df.selectExpr(*columns).write.jdbc(database.url, name)
    return database.table(name)


def test_stream_options_set_rate_limit_and_tolerate_data_loss(broker):
    read_options = Intake({"fire_order": {0: 2**33}})
    options = broker.stream_options(["user_events", "fire_order"], read_options)
    assert options["subscribe"] == "user_events,shop.fire_order"
    assert json.loads(options["startingOffsets"]) == {
        "user_events": {"0": -2, "1": -2, "2": -2},
        "shop.fire_order": {"0": 2**33},
    }
    assert (options["maxOffsetsPerTrigger"], options["failOnDataLoss"]) == (
        "5000",
        "false",
    )


def test_range_options_use_utc_timestamps_or_offsets(broker):
    message_range = MessageRange(
        start_time=parse_timestamp("1970-01-01 02:00:01+02:00"), end_offsets={1: 7}
    )
    options = broker.range_options(["user_events"], message_range)
    assert options["startingTimestamp"] == "1000" and "startingOffsets" not in options
    assert json.loads(options["endingOffsets"]) == {
        "user_events": {"0": -1, "1": 7, "2": -1}
    }
    options = broker.range_options(["user_events"], MessageRange({0: 5, 1: 6, 9: 7}))
    assert json.loads(options["startingOffsets"]) == {
        "user_events": {"0": 5, "1": 6, "2": -2}
    }
    defaults = broker.range_options(["user_events"], MessageRange())
    assert (defaults["startingOffsets"], defaults["endingOffsets"]) == (
        "earliest",
        "latest",
    )


def test_end_offsets_are_read_from_streaming_query_progress(spark, monkeypatch):
    class IdleTopic(DataSource, DataSourceStreamReader):
        """Empty streaming source that reports offsets in the Kafka connector's format."""

        def schema(self):
            return "value binary"

        def streamReader(self, schema):
            return self

        def latestOffset(self):
            return {"shop.fire_order": {"0": 2**34, "1": 0}}

        initialOffset = latestOffset

        def partitions(self, start, end):
            assert self.options["startingOffsets"] == "latest"
            return [InputPartition(0)]

        def read(self, partition):
            return iter(())

    spark.dataSource.register(IdleTopic)
    monkeypatch.setattr(
        KafkaBroker,
        "records",
        lambda _, reader, options: reader.load(None, "IdleTopic", **options),
    )
    broker = KafkaBroker(
        spark, "broker.example:9092", topic_prefixes={"fire_order": "shop."}
    )
    assert broker.end_offsets(["fire_order"]) == {"fire_order": {0: 2**34, 1: 0}}


def test_broker_checks_read_only_partition_tails(spark, broker, monkeypatch):
    requested_offsets = []

    def fake_records(_, reader, options):
        start_offsets, end_offsets = (
            json.loads(options[f"{bound}Offsets"]) for bound in ("starting", "ending")
        )
        requested_offsets.append(start_offsets.pop(options["subscribe"]))
        # Partition 1 has a message only at every tenth offset.
        partition_offsets = [
            (int(partition), offset)
            for partition, end in end_offsets["user_events"].items()
            for offset in range(requested_offsets[-1][partition], end)
            if partition != "1" or offset % 10 == 9
        ]
        return spark.createDataFrame(
            partition_offsets, "partition int, offset long"
        ).selectExpr(
            "*",
            "'user_events' topic",
            "timestamp(offset) timestamp",
            "'7' key",
            "'{}' value",
        )

    monkeypatch.setattr(KafkaBroker, "records", fake_records)
    check_configs = [
        {
            "check_name": check_type,
            "check_type": check_type,
            "topic": "user_events",
            "sample_size": 3,
        }
        for check_type in ("kafka_lag", "kafka_message_shape")
    ]
    checks_df = make_input_df(
        spark,
        "dq_checks",
        ({**config, "required_fields": ["a"]} for config in check_configs),
    )
    lag_results_df = run_lag_checks(
        checks_df, broker.ends, make_input_df(spark, "offset_commits", [])
    )
    assert to_sorted_tuples(lag_results_df, "check_value") == [(3000,)]
    assert to_sorted_tuples(run_shape_checks(checks_df, broker.ends), "examples") == [
        ("1:1999,1:1989,1:1979",)
    ]
    assert [list(start_offsets.values()) for start_offsets in requested_offsets] == [
        [999, 1999, 0],
        [997, 1997, 0],
        [997, 1952, 0],
    ]


def test_kafka_records_are_balanced_across_tasks_and_ordered_per_key(spark):
    messages = (
        make_message(n, str(n), msg_key=str(n % 60), partition_id=n % 3)
        for n in range(600, 0, -1)
    )
    records_df = to_kafka_records(make_input_df(spark, "topic_messages", messages))
    assert get_max_task_share(records_df) < 0.3
    rows = records_df.selectExpr(
        "key", "int(value) AS number", "spark_partition_id() task"
    ).collect()
    for key in {row.key for row in rows}:
        offsets, task_ids = zip(*(row[1:] for row in rows if row.key == key))
        assert list(offsets) == sorted(offsets) and len(set(task_ids)) == 1


def test_archive_read_prunes_partitions_by_topic(spark, warehouse):
    archive = MessageArchive(warehouse.root / "topics")
    messages = [make_message(0, "a"), make_message(0, "b", "fire_order")]
    archive.publish(make_input_df(spark, "topic_messages", messages))
    corrupt_files(list_data_files((archive.location / "of_topic=user_events").path))
    assert to_sorted_tuples(archive.read(["fire_order"]), "payload") == [("b",)]
    assert archive.read(["body_order"]).isEmpty()


@pytest.mark.parametrize("end", ["start", "end"])
def test_message_range_rejects_offsets_and_time_for_same_bound(end):
    with pytest.raises(ValueError, match="either"):
        MessageRange(**{f"{end}_offsets": {}, f"{end}_time": parse_timestamp("10:00")})


def test_messages_round_trip_through_kafka_records(spark):
    messages = [
        make_message(offset, "é", msg_key="7", record_time=parse_timestamp("10:00"))
        for offset in (1, 0)
    ]
    messages_df = make_input_df(
        spark, "topic_messages", [messages[0], {**messages[1], "payload": None}]
    )
    records_df = to_kafka_records(messages_df).selectExpr(
        "topic",
        "partition",
        "binary(key) AS key",
        "binary(value) AS value",
        "monotonically_increasing_id() % 1024 AS offset",
        "TIMESTAMP '2025-10-01 10:00:00Z' AS timestamp",
    )
    assert to_sorted_tuples(from_kafka_records(records_df)) == to_sorted_tuples(
        messages_df
    )


def test_jdbc_writes_match_columns_by_name(spark, database):
    table = create_table(database, "users", make_input_df(spark, "users", [user(1)]))
    table.append(make_input_df(spark, "users", [user(2, "")]))
    assert to_sorted_tuples(table.read(USERS, "user_id"), "user_id", "city") == [
        (1, "Oakmere"),
        (2, ""),
    ]
    with pytest.raises(ColumnMismatchError, match="town"):
        table.append(
            make_input_df(spark, "users", [user(3)]).withColumnRenamed("city", "town")
        )
    table.replace(make_input_df(spark, "users", [user(4)]))
    assert to_sorted_tuples(table.as_stored().select("user_id")) == [(4,)]


def test_incremental_jdbc_read_is_partitioned_and_pushes_down_predicate(
    spark, database
):
    orders_df = make_input_df(
        spark, "financial_order", [financial(n, "10:00") for n in range(100)]
    )
    table = create_table(database, "financial_order", orders_df)
    incremental_df = table.read(FINANCIAL_ORDER, "financial_id", above=69)
    assert to_sorted_tuples(incremental_df) == to_sorted_tuples(orders_df)[70:]
    assert "numPartitions=3" in get_final_plan(incremental_df)
    assert "GreaterThan(FINANCIAL_ID,69)" in get_final_plan(incremental_df)
