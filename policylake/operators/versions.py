"""Deduplication by key and comparison of keyed tables."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, row_number, struct, when


def latest_by_key(
    df: DataFrame, key: Sequence[str], version: Iterable[str], **extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest version for each key. Nulls sort lowest.

    The remaining columns break ties, so the result never depends on row order. `extra_aggs` adds
    aggregates over all versions of a key. This uses an aggregation rather than a window so that
    map-side aggregation shuffles only one row per key per task, even for heavily duplicated keys.
    Spark cannot prune columns through it, so select the required columns first.
    """
    return _deduplicate_by_key(df, key, list(version), F.max, extra_aggs)


def earliest_by_key(
    df: DataFrame, key: Sequence[str], version: Iterable[str]
) -> DataFrame:
    """Return the row with the lowest version for each key. See latest_by_key."""
    return _deduplicate_by_key(df, key, list(version), F.min, {})


def first_by_key(
    df: DataFrame, key: Sequence[str], order_by: Iterable[Column]
) -> DataFrame:
    """Return the first row for each key by `order_by`, in which only exact duplicates may tie.

    Spark can prune columns through this form, so it suits tables whose columns are selected
    downstream. The rank filter also limits the shuffle to one row per key per task.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by, *key))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def compare_by_key(
    old: DataFrame, new: DataFrame, key: Sequence[str], nullable: Sequence[str] = ()
) -> DataFrame:
    """Full outer join two tables that have the same columns and at most one row per key.

    Returns the key, each side's other columns as the structs `old` and `new` (null for a missing
    side), and the `merge_action` that turns old into new: insert, delete, update or keep. Key
    columns listed in `nullable` are compared with null-safe equality.
    """
    value_cols = [name for name in new.columns if name not in key]
    before = old.select(
        *(col(name).alias(f"_old_{name}") for name in key),
        struct(*value_cols).alias("old"),
    )
    after = new.select(*key, struct(*value_cols).alias("new"))
    join_conditions = [
        expr(f"`_old_{name}` {'<=>' if name in nullable else '='} `{name}`")
        for name in key
    ]
    action = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(col("old") == col("new"), "keep")
        .otherwise("update")
    )
    return before.join(after, join_conditions, "full").select(
        *(coalesce(name, f"_old_{name}").alias(name) for name in key),
        "old",
        "new",
        action.alias("merge_action"),
    )


def diff_by_key(
    old: DataFrame, new: DataFrame, key: Sequence[str], nullable: Sequence[str] = ()
) -> DataFrame:
    """Return only the inserts, updates and deletes from compare_by_key."""
    return compare_by_key(old, new, key, nullable).filter(col("merge_action") != "keep")


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    version: list[str],
    agg_func: Callable[[Column], Column],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*key, *version)]
    deduplicated = df.groupBy(*key).agg(
        agg_func(struct(*version, *value_cols)).alias("_picked"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    return deduplicated.selectExpr(
        *(f"`{name}`" if name in key else f"_picked.`{name}`" for name in df.columns),
        *extra_aggs,
    )
