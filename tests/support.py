"""Helpers for building test data, running SQL queries and comparing results."""

import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from policylake.queries.sql import prepend_ctes
from policylake.schemas import INPUT_TABLES
from policylake.session import create_small_df

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to 2025-10-01 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2025-10-01 {text}")


def append_rows(data_dir: Path | str, table: str, rows: Iterable[Mapping]) -> None:
    """Append rows to an input table as a new Parquet file. Missing fields are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in INPUT_TABLES[table].items()}
    )
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{uuid.uuid4()}.parquet"
    )


def event(time: str, event_type: str = "purchase", **values) -> dict:
    """Build a user_events row with no ingestion delay, unless overridden by `values`."""
    defaults = {
        "user_id": 1,
        "session_id": "s",
        "channel": "web",
        "premium_amount": 100,
    }
    timestamps = {
        "event_time": parse_timestamp(time),
        "ingested_at": parse_timestamp(time),
    }
    return {**timestamps, "event_type": event_type, **defaults, **values}


def make_event_json(time: str, event_type: str = "purchase", **values) -> str:
    fields = {
        **event(time, event_type),
        "event_time": str(parse_timestamp(time)),
        **values,
    }
    field_order = (
        "event_time",
        "user_id",
        "session_id",
        "event_type",
        "channel",
        "premium_amount",
    )
    return json.dumps({name: fields[name] for name in (*field_order, *values)})


def financial(financial_id: int, time: str, **values) -> dict:
    """Build a valid financial_order row referencing the third-party order with the same ID."""
    defaults = {
        "financial_id": financial_id,
        "order_id": financial_id,
        "product_type": "third",
        "user_id": 1,
        "session_id": "s",
        "event_time": parse_timestamp(time),
        "premium_amount": 100,
        "discount_amount": 0,
        "tax_amount": 9,
        "final_amount": 109,
        "payment_method": "card",
        "payment_status": "paid",
        "installments_count": 1,
        "created_at": parse_timestamp(time),
    }
    return {**defaults, **values}


def third_order(order_id: int, time: str, **values) -> dict:
    defaults = {
        "order_id": order_id,
        "user_id": 1,
        "session_id": "s",
        "event_time": parse_timestamp(time),
        "vehicle_type": "van",
        "vehicle_usage": "private",
        "no_claim_discount_pct": 10,
        "coverage_amount": 5000,
        "insurer": "Example Mutual",
        "created_at": parse_timestamp(time),
    }
    return {**defaults, **values}


def epoch_millis(time: datetime) -> int:
    elapsed = time - datetime(1970, 1, 1)
    return (
        elapsed.days * 86_400 + elapsed.seconds
    ) * 1000 + elapsed.microseconds // 1000


def order_json(row: Mapping) -> str:
    return json.dumps(row, default=epoch_millis, separators=(",", ":"))


def make_message(
    offset: int, payload: str | None, topic: str = "user_events", **values
) -> dict:
    """Build a message in partition 0 whose record timestamp increases with its offset."""
    timestamp = datetime(2025, 10, 2, 0, offset // 60 % 60, offset % 60)
    defaults = {
        "topic": topic,
        "partition_id": 0,
        "msg_offset": offset,
        "record_time": timestamp,
    }
    return {**defaults, "payload": payload, **values}


def make_csv_line_rows(feed: str, *lines: str, file_id: int = 1) -> list[dict]:
    """Build the csv_lines rows for a file containing a header followed by `lines`."""
    return [
        {"file_id": file_id, "line_no": line_no, "feed": feed, "line_text": line}
        for line_no, line in enumerate(["header", *lines], start=1)
    ]


def user(user_id: int, city: str = "Oakmere") -> dict:
    return {
        "user_id": user_id,
        "signup_date": date(2025, 1, 1),
        "city": city,
        "device_type": "pc",
    }


def make_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create an in-memory DataFrame with the schema of the given input table."""
    return create_small_df(spark, rows, INPUT_TABLES[table])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(conn.sql(sql))


def query_rows(data_dir: str, name: str) -> pa.Table:
    """Return all rows of an input table or shared CTE."""
    return run_sql(data_dir, prepend_ctes(f"SELECT * FROM {name}"))


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as sorted tuples, with nulls first and floats compared last."""
    data = data.select(list(columns)) if columns else data
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = table.schema.types
    key_indices = sorted(
        range(len(types)), key=lambda i: pa.types.is_floating(types[i])
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in key_indices])


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.schema.names == expected.schema.names, expected.schema.names
    assert actual.schema.types == expected.schema.types, expected.schema.types
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_max_task_share(df: DataFrame) -> float:
    """Measure skew as the largest fraction of rows produced by a single task in the final stage."""
    partition_ids = df.selectExpr("spark_partition_id()", "hash(*)").toArrow().column(0)
    return max(Counter(partition_ids.to_pylist()).values()) / len(partition_ids)


def list_data_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("part-*.parquet"))


def corrupt_files(files: Iterable[Path]) -> None:
    """Corrupt the files so that a query succeeds only if it never opens them."""
    for file in files:
        file.write_bytes(b"damaged on purpose")


def _sort_key(value):
    return (0, 0) if value is None else (2, 0) if value != value else (1, value)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
