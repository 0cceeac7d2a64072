"""Reconcile the financial mirror with its source, which an insert-only feed cannot do."""

from pyspark.sql import DataFrame

from policylake.functions.times import floor_time
from policylake.operators.versions import compare_by_key
from policylake.plans.orders import get_latest_orders
from policylake.schemas import FINANCIAL_ORDER, ORDER_KEY, TIME
from policylake.sources.tables import VersionedTable
from policylake.storage import snapshot


def repair_mirror(source_df: DataFrame, mirror: VersionedTable) -> DataFrame:
    """Insert, update and delete mirror rows to match the latest orders in the source.

    Returns each order's merge_action and, for an update, its changed_columns.
    """
    truncated_times = {
        name: floor_time(name, 1)
        for name, dtype in FINANCIAL_ORDER.items()
        if dtype == TIME
    }
    orders_df = get_latest_orders(source_df).withColumns(truncated_times)
    merge_df = snapshot(compare_by_key(mirror.contents(), orders_df, ORDER_KEY))
    mirror.begin_run()
    mirror.apply(merge_df)
    changed_columns_sql = ", ".join(
        f"if(old.{name} != new.{name}, '{name}', NULL)"
        for name in FINANCIAL_ORDER
        if name not in ORDER_KEY
    )
    return merge_df.selectExpr(
        *ORDER_KEY,
        "merge_action",
        f"concat_ws(',', {changed_columns_sql}) AS changed_columns",
    )
