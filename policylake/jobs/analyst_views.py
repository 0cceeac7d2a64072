"""Analyst views exposing the current rows of three tables, excluding payment details.

The views are for users who share a Spark session with the warehouse. If analysts must not access
the underlying files, export the tables to a separate directory and grant access only to that.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from policylake.plans.purchases import WIDE_PURCHASE
from policylake.plans.revenue import ROLLUP
from policylake.schemas import ENRICHED_EVENT
from policylake.sources.tables import StoredTable
from policylake.storage import Location
from policylake.warehouse import Warehouse

VIEW_PREFIX = "analyst_"
RESTRICTED_COLUMNS = ("payment_method", "financial_id", "installments_count")
ANALYST_COLUMNS = {
    "event_log": tuple(ENRICHED_EVENT),
    "purchases": tuple(
        name for name in WIDE_PURCHASE if name not in RESTRICTED_COLUMNS
    ),
    "revenue_hourly": tuple(ROLLUP),
}


def build_analyst_view(
    warehouse: Warehouse, table: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Select some or all allowed columns of an allowed table, or raise PermissionError."""
    if table not in ANALYST_COLUMNS:
        raise PermissionError(f"analysts may not read table {table}")
    denied_columns = [name for name in columns if name not in ANALYST_COLUMNS[table]]
    if denied_columns:
        raise PermissionError(
            f"analysts may not read {', '.join(denied_columns)} of {table}"
        )
    return (
        warehouse.named_tables()[table]
        .current()
        .select(*(columns or ANALYST_COLUMNS[table]))
    )


def publish_analyst_views(warehouse: Warehouse, prefix: str = VIEW_PREFIX) -> list[str]:
    """Register temporary views that reflect later table changes, and return their names."""
    for table, columns in ANALYST_COLUMNS.items():
        query = f"SELECT {', '.join(columns)} FROM ({warehouse.named_tables()[table].current_sql()})"
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {prefix}{table} AS {query}"
        )
    return [prefix + table for table in ANALYST_COLUMNS]


def export_analyst_tables(warehouse: Warehouse, target: Location) -> None:
    """Export the views as plain Parquet tables, each with the same layout as its source table."""
    for table in ANALYST_COLUMNS:
        df = build_analyst_view(warehouse, table)
        source_spec = warehouse.named_tables()[table].spec
        export_spec = replace(source_spec, columns=dict(df.dtypes), key=(), version=())
        StoredTable(target / table, export_spec).replace(df)
