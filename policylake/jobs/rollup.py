"""Batch jobs for the revenue rollup: full rebuild and incremental repair.

Both use the window duration stored with the table. Both also record the deltas between the new
totals and the streaming job's totals, so the stream resumes from the corrected values.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from policylake.operators.joins import AffectedKeys
from policylake.operators.versions import diff_by_key
from policylake.plans.events import is_purchase
from policylake.plans.orders import union_tables
from policylake.plans.revenue import (
    ROLLUP_DIMENSIONS,
    ROLLUP_KEY,
    PARTIAL_AGG_COLUMNS,
    finalize_partial_aggs,
    aggregate_hourly_revenue,
    get_purchase_window,
    build_rollup_key,
    build_partial_aggs,
)
from policylake.sources.tables import StoredTable, VersionedTable
from policylake.storage import snapshot
from policylake.warehouse import RollupTable


class AffectedWindows:
    """The rollup windows that contain the given rows. Reads are pruned to these windows."""

    def __init__(self, changed_df: DataFrame, rollup: RollupTable) -> None:
        self.rollup = rollup
        self.seconds = rollup.window_seconds()
        window_starts_df = changed_df.select(
            get_purchase_window(self.seconds)
        ).distinct()
        self.keys = AffectedKeys(window_starts_df, ["window_start"])
        # Safe to collect: the window count is bounded by the time range, not the data volume.
        self.starts = [start for (start,) in self.keys.rows.collect()]

    def among(self, events_df: DataFrame) -> DataFrame:
        """Filter events to the affected windows."""
        return self.keys.find(events_df.select("*", get_purchase_window(self.seconds)))

    def purchase_versions(self, events_table: StoredTable) -> DataFrame:
        return self.among(
            events_table.read_periods(self.starts, self.seconds).filter(is_purchase())
        )

    def stored_groups(self) -> DataFrame:
        versions_df = self.rollup.read_periods(self.starts, self.seconds)
        return self.rollup.merged(self.keys.find(versions_df))


def rebuild_rollup(purchases_df: DataFrame, rollup: RollupTable) -> None:
    """Overwrite the rollup with aggregates of the given purchases, counting each once."""
    window_seconds = rollup.window_seconds()
    if rollup.is_streamed():
        groups_df = _aggregate_by_side(
            window_seconds, logged=purchases_df, counted=rollup.counted.read()
        )
        rollup.corrections.reload(
            _compute_deltas(groups_df.filter("logged != counted"))
        )
    rollup.reload(aggregate_hourly_revenue(purchases_df, window_seconds))


def refresh_affected_windows(
    changed_df: DataFrame,
    events_table: StoredTable,
    rollup: RollupTable,
    batch_no: int = -1,
) -> DataFrame:
    """Recompute the windows containing the changed rows from a city-enriched events table.

    Only changed groups are written; groups with no purchases are deleted. Returns the changes in
    the format of diff_by_key.
    """
    windows = AffectedWindows(changed_df, rollup)
    recomputed_df = aggregate_hourly_revenue(
        events_table.merged(windows.purchase_versions(events_table)), windows.seconds
    )
    diff_df = snapshot(
        diff_by_key(
            windows.stored_groups(), recomputed_df, ROLLUP_KEY, ROLLUP_DIMENSIONS
        )
    )
    rollup.apply(diff_df, batch_no)
    return diff_df


def repair_rollup(
    event_log: VersionedTable, run_no: int | None, rollup: RollupTable
) -> DataFrame:
    """Recompute from the event log the groups whose count or premium changed in a backfill run.

    All other groups are left unchanged. Returns the changes in the format of diff_by_key.
    """
    windows = AffectedWindows(
        event_log.read().filter((col("run_no") == run_no) & is_purchase()), rollup
    )
    versions_df = windows.purchase_versions(event_log)
    groups_df = _aggregate_by_side(
        windows.seconds,
        before=event_log.merged(versions_df.filter(col("run_no") < run_no)),
        logged=event_log.merged(versions_df),
        counted=windows.among(rollup.counted.read()),
    )
    groups_df = snapshot(
        groups_df.filter(
            "logged.purchases != before.purchases OR logged.premium != before.premium"
        )
    )
    stored_df = windows.stored_groups().select("*", build_rollup_key())
    stored_df = stored_df.join(
        groups_df.select(build_rollup_key()), "rollup_key", "left_semi"
    )
    recomputed_df = finalize_partial_aggs(
        groups_df.select(*ROLLUP_KEY, "logged.*").filter("purchases > 0")
    )
    diff_df = snapshot(
        diff_by_key(stored_df, recomputed_df, ROLLUP_KEY, ROLLUP_DIMENSIONS)
    )
    if rollup.is_streamed():
        rollup.corrections.load(_compute_deltas(groups_df))
    rollup.begin_run()
    rollup.apply(diff_df)
    return diff_df


def _aggregate_by_side(window_seconds: int, **sides: DataFrame) -> DataFrame:
    """Aggregate purchases by rollup key into one struct of partial aggregates per named side."""
    input_columns = (
        get_purchase_window(window_seconds),
        *ROLLUP_DIMENSIONS,
        "premium_amount",
    )
    purchases_df = union_tables(
        sides[name].select(*input_columns, lit(name).alias("side")) for name in sides
    )
    return purchases_df.groupBy(*ROLLUP_KEY).agg(
        *(
            struct(*build_partial_aggs(col("side") == name)).alias(name)
            for name in sides
        )
    )


def _compute_deltas(groups_df: DataFrame) -> DataFrame:
    delta_exprs = (
        f"logged.{name} - counted.{name} AS {name}" for name in PARTIAL_AGG_COLUMNS
    )
    return groups_df.selectExpr(*ROLLUP_KEY, *delta_exprs)
