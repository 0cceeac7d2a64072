"""Join streams of purchases and financial records by session, regardless of arrival order.

A watermarked join would drop late rows, and one future-dated row would make all others late. The
query is therefore stateless. Rows are buffered in shared storage by time bucket, and each batch
reads only the buckets within the join tolerance of its rows (the latest two for on-time data).
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from policylake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    timestamp_lit,
    epoch_micros,
    floor_div,
    seconds,
)
from policylake.operators.joins import tiled_join
from policylake.plans.events import is_purchase
from policylake.plans.orders import union_tables
from policylake.schemas import (
    FINANCIAL_ORDER,
    ORDER_KEY,
    PURCHASE_KEY,
    SESSION_KEY,
    TIME,
)
from policylake.sources.keyed_history import KeyedHistory
from policylake.sources.tables import MonthPartitioning, TableSpec
from policylake.storage import snapshot
from policylake.streaming.runtime import CATCH_UP, StreamConfig, start_stream
from policylake.warehouse import Warehouse

PAIR_KEY = (*PURCHASE_KEY, "financial_id")
PAIRS = TableSpec(
    {
        **{name: FINANCIAL_ORDER[name] for name in (*PAIR_KEY, *ORDER_KEY)},
        "matched_at": TIME,
    },
    key=PAIR_KEY,
    version=("matched_at",),
    keeps_first=True,
    folders=MonthPartitioning("event_time"),
    sort_by=PAIR_KEY,
)
_JOIN_KEY = (*SESSION_KEY, "slot")


class OrderPairingStream:
    """The order pairing stream and its tables. `pairs` keeps the earliest match for each pair."""

    def __init__(self, warehouse: Warehouse, tolerance_seconds: int = HOUR) -> None:
        self.pairs = warehouse.table("order_pairs", PAIRS)
        self.reach_seconds = tolerance_seconds
        self._progress = warehouse.progress(f"order_pairs_within_{tolerance_seconds:d}")
        self.waiting = KeyedHistory(
            self._progress / "waiting", _JOIN_KEY, place=["slot"]
        )

    def start(
        self,
        user_events: DataFrame,
        financial_records: DataFrame,
        config: StreamConfig = CATCH_UP,
        purchase_time_col: str = "ingested_at",
    ) -> StreamingQuery:
        """Join rows by session where `purchase_time_col` and `created_at` are within tolerance."""
        buckets = array(*(self._slot(purchase_time_col, shift) for shift in (-1, 1)))
        purchases = user_events.filter(is_purchase()).select(
            *PURCHASE_KEY,
            col(purchase_time_col).alias("time"),
            explode(buckets).alias("slot"),
        )
        orders = financial_records.select(
            *SESSION_KEY,
            "financial_id",
            *ORDER_KEY,
            col("created_at").alias("time"),
            self._slot("created_at").alias("slot"),
        )
        return start_stream(
            union_tables([purchases, orders]), self._write_batch, self._progress, config
        )

    def release(self, watermark: datetime) -> None:
        """Evict rows that can no longer match, assuming none older than `watermark` will arrive."""
        self.waiting.retain(
            col("time") >= timestamp_lit(watermark) - seconds(self.reach_seconds)
        )

    def _slot(self, time_col: str, shift: int = 0) -> Column:
        tolerance_micros = self.reach_seconds * MICROS_PER_SECOND
        return floor_div(
            epoch_micros(time_col) + shift * tolerance_micros, 2 * tolerance_micros
        )

    def _write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        batch_df = snapshot(
            batch_df.distinct().withColumn("revision", lit(batch_no).cast("bigint"))
        )
        history = self.waiting.recall(batch_df, batch_no)
        candidates = snapshot(history.rows)
        is_new = f"revision = {batch_no:d}"
        # Lane 0 joins new purchases to all orders; lane 1 joins earlier purchases to new orders only.
        purchases = candidates.filter("financial_id IS NULL").selectExpr(
            *_JOIN_KEY,
            f"if({is_new}, 0, 1) AS lane",
            "event_time",
            "time AS purchase_time",
        )
        orders = candidates.filter("financial_id IS NOT NULL").selectExpr(
            *_JOIN_KEY,
            f"explode(sequence(0, int({is_new}))) lane",
            "financial_id",
            *ORDER_KEY,
            "time",
        )
        self.pairs.append(
            tiled_join(purchases, orders, [*_JOIN_KEY, "lane"])
            .filter(
                F.abs(col("time") - col("purchase_time")) <= seconds(self.reach_seconds)
            )
            .select(
                *PAIR_KEY,
                *ORDER_KEY,
                greatest("purchase_time", "time").alias("matched_at"),
            )
        )
        self.waiting.add(batch_df, batch_no, history.size)
