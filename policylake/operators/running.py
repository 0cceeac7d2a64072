"""Row numbers, running totals and previous values over groups of any size.

A window function processes each group in one task, and a single topic, partition or agency account
can hold a third of all rows. Large groups are therefore split by sort key into slices of roughly
equal size. The window runs within each slice, and one partial aggregate per slice is merged into
the results of later slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    last,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from policylake.session import get_shuffle_partitions
from policylake.storage import snapshot

# Slicing is not worth the overhead for inputs up to this total row count.
MAX_UNSLICED_ROWS = 65_536
MIN_SLICE_ROWS = 2_048
SLICES_PER_TASK = 16
# These two limits bound the sample and all broadcasts, regardless of input size.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the ordered rows of a group."""

    value: Column
    # Aggregates ordered values.
    fold: Callable[[Column], Column]
    # Aggregates unordered values, given the sort key of each.
    summarise: Callable[[Column, Column], Column]
    # Combines the result of earlier slices with that of the current slice; either may be null.
    merge: Callable[[Column, Column], Column]
    includes_row: bool = True


def running_sum(value: Column) -> RunningAggregate:
    """Return a cumulative sum that includes the current row. Nulls count as zero."""
    return RunningAggregate(
        coalesce(value, lit(0)),
        fold=F.sum,
        summarise=lambda values, sort_key: F.sum(values),
        merge=lambda prefix, current: coalesce(prefix + current, current),
    )


def row_number() -> RunningAggregate:
    """Return the 1-based row number within each group."""
    return running_sum(lit(1))


def running_max(value: Column, includes_row: bool = True) -> RunningAggregate:
    """Return a cumulative maximum, optionally excluding the current row."""
    return RunningAggregate(
        value,
        fold=F.max,
        summarise=lambda values, sort_key: F.max(values),
        merge=greatest,
        includes_row=includes_row,
    )


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value before each row."""
    return RunningAggregate(
        value,
        fold=lambda values: last(values, ignorenulls=True),
        summarise=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        merge=lambda prefix, current: coalesce(current, prefix),
        includes_row=False,
    )


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    stored: bool = False,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, grouped by `group_by` in ascending `order_by` order.

    The `order_by` columns must uniquely identify each row in a group. The input is read more than
    once, so it is checkpointed first unless `stored` indicates it comes directly from storage.
    """
    if not group_by:
        return with_running_aggregates(
            df.withColumn("_all", lit(0)), ["_all"], order_by, **aggs
        ).drop("_all")
    df = df if stored else snapshot(df)
    num_rows = df.count()
    if num_rows <= MAX_UNSLICED_ROWS:
        return _apply_window_aggregates(
            df.withColumn("_slice", lit(0)), group_by, order_by, aggs
        ).drop("_slice")

    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_slices = min(
        num_rows // MIN_SLICE_ROWS, SLICES_PER_TASK * num_partitions, MAX_SLICES
    )
    boundaries = _compute_slice_boundaries(
        df.sample(SAMPLES_PER_SLICE * num_slices / num_rows, seed=0), group_by, order_by
    )
    sliced = _assign_slices(df, boundaries, group_by, order_by, num_slices)
    windowed = _apply_window_aggregates(
        sliced.select(*df.columns, "_slice"), group_by, order_by, aggs
    )
    prefixes = _compute_slice_prefixes(
        sliced.filter("_cuts IS NOT NULL"), group_by, aggs
    )
    return _null_safe_left_join(windowed, prefixes, [*group_by, "_slice"]).select(
        *df.columns,
        *(
            agg.merge(col(f"_earlier_{name}"), col(name)).alias(name)
            for name, agg in aggs.items()
        ),
    )


def _apply_window_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    return df.withColumns(
        {
            name: agg.fold(agg.value).over(
                window.rowsBetween(
                    Window.unboundedPreceding, 0 if agg.includes_row else -1
                )
            )
            for name, agg in aggs.items()
        }
    )


def _compute_slice_boundaries(
    sample: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ordered sort keys at which each large group starts a new slice.

    The sample only affects load balancing: any boundaries give the same result. They are
    checkpointed so that retried tasks see the same boundaries.
    """
    boundaries_expr = (
        f"filter(places, (place, n) -> n > 0 AND n % {SAMPLES_PER_SLICE} = 0) AS _cuts"
    )
    return snapshot(
        sample.groupBy(*group_by)
        .agg(sort_array(collect_list(struct(*order_by))).alias("places"))
        .filter(size("places") >= 2 * SAMPLES_PER_SLICE)
        .selectExpr(*group_by, boundaries_expr)
    )


def _assign_slices(
    df: DataFrame,
    boundaries: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    num_slices: int,
) -> DataFrame:
    """Assign slice indexes by binary search over each group's boundaries; 0 for unsliced groups."""
    sliced = _null_safe_left_join(df, boundaries, group_by).withColumns(
        {"_place": struct(*order_by), "_slice": lit(0)}
    )
    for bit in reversed(range(num_slices.bit_length())):
        step_expr = (
            f"_slice + if(get(_cuts, _slice + {2**bit - 1}) <= _place, {2**bit}, 0)"
        )
        sliced = sliced.withColumn("_slice", expr(step_expr))
    return sliced


def _compute_slice_prefixes(
    sliced: DataFrame, group_by: Sequence[str], aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each slice, compute the aggregates over all preceding slices in its group."""
    partial_aggs = sliced.groupBy(*group_by, "_slice").agg(
        *(
            agg.summarise(agg.value, col("_place")).alias(name)
            for name, agg in aggs.items()
        )
    )
    prefix_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partial_aggs.select(
        *group_by,
        "_slice",
        *(
            agg.fold(col(name)).over(prefix_window).alias(f"_earlier_{name}")
            for name, agg in aggs.items()
        ),
    )


def _null_safe_left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join on null-safe keys. `right` is broadcast, as it has at most one entry per slice."""
    key_aliases = {name: f"_their_{name}" for name in on}
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    return left.join(
        broadcast(right.withColumnsRenamed(key_aliases)), join_condition, "left"
    )
