"""Alerts for purchases whose session has no financial row within an hour of the purchase.

A purchase can arrive weeks late and must still be evaluated, which rules out an outer join with a
watermark. Instead, the time ranges of financial rows are stored in a table. A purchase is evaluated
as soon as both streams have passed its deadline, and is held in a pending table until then. A
late-arriving financial row that was created in time retracts the alert.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.streaming import StreamingQuery

from policylake.functions.times import (
    HOUR,
    as_utc,
    timestamp_lit,
    floor_time,
    seconds,
    shift_clamped,
)
from policylake.operators.joins import lookup, filter_to_batch_ids
from policylake.plans.events import is_purchase
from policylake.plans.orders import union_tables
from policylake.schemas import EVENT, PURCHASE_KEY, SESSION_KEY, TIME
from policylake.sources.tables import (
    MonthPartitioning,
    StoredTable,
    TableSpec,
    VersionedTable,
)
from policylake.storage import snapshot
from policylake.streaming.runtime import (
    CATCH_UP,
    StreamConfig,
    begin_run_if_no_checkpoint,
    start_stream,
)
from policylake.warehouse import Warehouse

DEADLINES = TableSpec(
    {**{name: EVENT[name] for name in PURCHASE_KEY}, "deadline": TIME},
    key=PURCHASE_KEY,
    folders=MonthPartitioning("deadline"),
    sort_by=("deadline",),
)
# The earliest and latest creation time of financial rows, per session and clock hour.
PAYMENT_HOURS = TableSpec(
    {
        "user_id": "bigint",
        "session_id": "string",
        "hour": TIME,
        "first": TIME,
        "last": TIME,
    },
    folders=MonthPartitioning("hour"),
    sort_by=("hour",),
)


class UnpaidPurchaseAlerts:
    """The alert stream and its tables. The current alerts are independent of row arrival order."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.alerts = VersionedTable(
            warehouse.root / "unpaid_purchases" / "alerts", DEADLINES
        )
        self._waiting = warehouse.table("unpaid_purchases/waiting", DEADLINES)
        self._payments = warehouse.table(
            "unpaid_purchases/payment_hours", PAYMENT_HOURS
        )
        self._state = warehouse.root / "unpaid_purchases" / "_horizon.json"
        self._progress = warehouse.progress("unpaid_purchases")

    def start(
        self,
        user_events: DataFrame,
        financial: DataFrame,
        config: StreamConfig = CATCH_UP,
    ) -> StreamingQuery:
        """Consume both streams and append an alert for each unpaid purchase."""
        purchases = user_events.filter(is_purchase()).select(*PURCHASE_KEY)
        stream_df = union_tables(
            [purchases, financial.select(*SESSION_KEY, "created_at")]
        )
        begin_run_if_no_checkpoint(self.alerts, self._progress)
        return start_stream(stream_df, self._write_batch, self._progress, config)

    def close(self) -> None:
        """Evaluate the remaining pending purchases once the streams have stopped permanently."""
        self._raise_alerts(self._waiting.read(start=self._clocks().get("horizon")))

    def _clocks(self) -> dict[str, datetime]:
        """Load each stream's maximum timestamp in its last batch, and the horizon.

        Purchases with a deadline before the horizon have been evaluated.
        """
        return {name: as_utc(ts) for name, ts in self._state.load_state().items()}

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = snapshot(
            batch_df.groupBy(
                *PURCHASE_KEY, floor_time("created_at", HOUR).alias("hour")
            ).agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
        )
        payments = batch_df.filter("event_time IS NULL").drop("event_time")
        purchases = batch_df.filter("event_time IS NOT NULL").select(
            *PURCHASE_KEY, (col("event_time") + seconds(HOUR)).alias("deadline")
        )
        self._payments.append(payments)
        if self.alerts.exists():
            existing_alerts = self.alerts.merged(
                _read_nearby_rows(self.alerts, payments, "hour")
            )
            paid = _with_paid_flag(
                existing_alerts.select(*DEADLINES.columns), payments
            ).filter("is_paid")
            self.alerts.upsert(paid.withColumnRenamed("is_paid", "deleted"), batch_id)

        # The slower stream sets the horizon, so a future-dated row cannot advance it.
        max_times = batch_df.selectExpr(
            "max(event_time) purchases", "max(last) payments"
        ).first()
        state = self._clocks() | {
            name: ts for name, ts in max_times.asDict().items() if ts
        }
        previous_horizon = state.get("horizon", datetime.min)
        min_stream_time = min(
            state.get(name, datetime.min) for name in ("purchases", "payments")
        )
        state["horizon"] = max(previous_horizon, min_stream_time)
        is_due = col("deadline") < timestamp_lit(state["horizon"])
        due_df = purchases.filter(is_due)
        if min_stream_time > previous_horizon:
            due_df = due_df.unionByName(
                self._waiting.read(previous_horizon, min_stream_time)
            )
        self._raise_alerts(due_df, batch_id)
        self._waiting.append(purchases.filter(~is_due))
        self._state.save_state({name: ts.isoformat() for name, ts in state.items()})

    def _raise_alerts(self, due_df: DataFrame, batch_id: int = -1) -> None:
        """Upsert alerts for due purchases with no matching payment, skipping existing alerts."""
        unpaid = _with_paid_flag(
            due_df, _read_nearby_rows(self._payments, due_df, "deadline")
        ).filter("NOT is_paid")
        existing_alerts = _read_nearby_rows(self.alerts, due_df, "deadline").select(
            *DEADLINES.columns
        )
        self.alerts.upsert(
            unpaid.select(*DEADLINES.columns).subtract(existing_alerts), batch_id
        )


def _read_nearby_rows(table: StoredTable, df: DataFrame, time_col: str) -> DataFrame:
    """Read rows for the users in `df` within two hours of `time_col`. May return a superset."""
    # Safe to collect: the size is bounded by the number of distinct hours, not by data volume.
    hourly_counts = dict(df.groupBy(floor_time(time_col, HOUR)).count().collect())
    nearby_df = table.read_periods(
        [shift_clamped(hour, -timedelta(hours=2)) for hour in hourly_counts], 5 * HOUR
    )
    return filter_to_batch_ids(nearby_df, df, "user_id", sum(hourly_counts.values()))


def _with_paid_flag(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Add is_paid: whether the session has a payment within an hour of the purchase."""
    # A payment in the same clock hour as the purchase always matches. Only the last payment of
    # the previous hour and the first payment of the next hour need to be checked.
    hour_offset = explode(array(*(seconds(HOUR * hours) for hours in (-1, 0, 1))))
    payment_bounds = (
        payments.withColumn("step", hour_offset)
        .groupBy(*SESSION_KEY, (col("hour") + col("step")).alias("purchase_hour"))
        .agg(
            F.max(when(col("step") >= seconds(0), col("last"))).alias("last_until"),
            F.min(when(col("step") < seconds(0), col("first"))).alias("first_after"),
        )
    )
    is_paid = (col("last_until") >= col("event_time") - seconds(HOUR)) | (
        col("first_after") <= col("deadline")
    )
    purchases_with_hour = purchases.withColumn(
        "purchase_hour", floor_time("event_time", HOUR)
    )
    return lookup(
        purchases_with_hour, payment_bounds, [*SESSION_KEY, "purchase_hour"]
    ).select(*purchases.columns, is_paid.eqNullSafe(True).alias("is_paid"))
