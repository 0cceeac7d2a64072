"""Tests for the generic operators: correctness and handling of skewed keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, last, lit

from policylake.operators import absorption, joins
from policylake.operators.absorption import compute_success_probabilities
from policylake.operators.components import connected_components
from policylake.operators.joins import AffectedKeys, lookup, salted_lookup, tiled_join
from policylake.operators.running import (
    MAX_UNSLICED_ROWS,
    previous_non_null,
    row_number,
    with_running_aggregates,
    running_max,
    running_sum,
)
from policylake.operators.sizes import repartition_by_range, repartition_if_small
from policylake.operators.versions import (
    compare_by_key,
    earliest_by_key,
    first_by_key,
    latest_by_key,
)
from policylake.session import session_settings
from tests.support import get_final_plan, get_max_task_share, to_sorted_tuples

# Simulate large inputs: disable broadcast joins and lower the partition size thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def test_latest_and_earliest_return_whole_rows_and_rank_nulls_lowest(spark):
    df = spark.createDataFrame(
        [
            ("a", 1, "old"),
            ("a", 2, None),
            ("a", None, "z"),
            (None, 1, "x"),
            (None, 1, "y"),
        ],
        "key string, version int, value string",
    )
    assert to_sorted_tuples(latest_by_key(df, ["key"], ["version"])) == [
        (None, 1, "y"),
        ("a", 2, None),
    ]
    assert to_sorted_tuples(earliest_by_key(df, ["key"], ["version"])) == [
        (None, 1, "x"),
        ("a", None, "z"),
    ]


def test_versions_are_partially_deduplicated_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 3 AS key", "id AS version")
    aggregated_df = latest_by_key(df, ["key"], ["version"])
    ranked_df = first_by_key(df, ["key"], [desc("version")])
    assert (
        to_sorted_tuples(aggregated_df)
        == to_sorted_tuples(ranked_df)
        == [(0, 999), (1, 997), (2, 998)]
    )
    assert "partial_max" in get_final_plan(aggregated_df).partition("Exchange")[2]
    assert "Partial" in get_final_plan(ranked_df).partition("Exchange")[2]


def test_compare_by_key_distinguishes_missing_rows_from_null_values(spark):
    schema = "key string, value int"
    old_df = spark.createDataFrame([(None, 1), ("same", None), ("gone", None)], schema)
    new_df = spark.createDataFrame([(None, 2), ("same", None), ("new", None)], schema)
    actions = to_sorted_tuples(
        compare_by_key(old_df, new_df, ["key"], nullable=["key"]), "key", "merge_action"
    )
    assert dict(actions) == {
        None: "update",
        "same": "keep",
        "gone": "delete",
        "new": "insert",
    }


@pytest.mark.parametrize("count", [0, 500, 2 * MAX_UNSLICED_ROWS])
@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_match_window_functions(spark, count, by):
    df = spark.range(count).selectExpr(
        "CASE id % 4 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 999) END AS key",
        "nullif(string(pmod(hash(id), 50)), '7') AS place",
        "id",
        # Keep values sparse enough that some slices contain only nulls.
        "if(id % 9973 < 2, id - 70000, NULL) AS value",
    )
    value_col = col("value")
    order_by = ["place", "id"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        coalesce(F.sum(value_col).over(window), lit(0)),
        F.max(value_col).over(preceding_window),
        last(value_col, ignorenulls=True).over(preceding_window),
    )
    actual_df = with_running_aggregates(
        df,
        by,
        order_by,
        number=row_number(),
        total=running_sum(value_col),
        greatest=running_max(value_col, includes_row=False),
        last=previous_non_null(value_col),
    )
    assert set(actual_df.collect()) == set(expected_df.collect())
    assert actual_df.count() == count


def test_running_aggregates_distribute_single_group_across_tasks(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        numbered_df = with_running_aggregates(
            spark.range(300_000), [], ["id"], number=row_number()
        )
        assert get_max_task_share(numbered_df) < 0.25


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_lookup_splits_skewed_key_when_joining_aggregated_table(spark, adaptive):
    fact_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id % 999) AS key", "id"
    )
    lookup_df = spark.range(5000).groupBy(expr("id % 900 AS key")).count()
    with session_settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": adaptive}
    ):
        assert get_max_task_share(lookup(fact_df, lookup_df, ["key"])) < 0.25


def test_salted_lookup_splits_skewed_key_with_identical_rows(spark):
    fact_df = spark.range(0, 200_000, 1, 64).selectExpr(
        "if(id % 2 = 0, 0, id % 999) AS id"
    )
    with session_settings(spark, LARGE_DATA_CONF):
        assert (
            get_max_task_share(salted_lookup(fact_df, spark.range(900), ["id"])) < 0.25
        )


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, adaptive, how):
    fact_df = spark.range(200).selectExpr("nullif(id % 7, 3) AS key", "id % 50 AS fact")
    lookup_df = spark.range(5).selectExpr("int(nullif(id, 1)) AS key", "id AS value")
    with session_settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": adaptive}
    ):
        assert to_sorted_tuples(
            lookup(fact_df, lookup_df, ["key"], how)
        ) == to_sorted_tuples(fact_df.join(lookup_df, "key", how))


def test_affected_keys_are_broadcast_only_below_threshold(spark):
    history_df = spark.range(100_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert "Broadcast" in get_final_plan(
            AffectedKeys(spark.range(10), ["id"]).find(history_df)
        )
        assert "Broadcast" not in get_final_plan(
            AffectedKeys(spark.range(9000), ["id"]).find(history_df)
        )


def test_tiled_join_distributes_many_to_many_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 20)
    left_df = spark.range(300).selectExpr("greatest(id - 200, 0) AS key", "id AS one")
    right_df = spark.range(100, 350).selectExpr(
        "greatest(id - 250, 0) * 2 AS key", "id AS other"
    )
    joined_df = tiled_join(left_df, right_df, ["key"])
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert get_max_task_share(joined_df) < 0.25


@pytest.mark.parametrize("count, tasks", [(1000, 1), (500_000, 7), (10**10, 1)])
def test_repartition_if_small_skips_tiny_and_large_inputs(
    spark, monkeypatch, count, tasks
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    df = spark.range(0, count, numPartitions=1)
    assert repartition_if_small(df, "id").rdd.getNumPartitions() == tasks


def test_repartition_by_range_distributes_identical_rows(spark):
    duplicates_df = spark.range(0, 80_000, 1, 16).selectExpr("'same' AS key")
    with session_settings(spark, LARGE_DATA_CONF):
        assert get_max_task_share(repartition_by_range(duplicates_df, ["key"])) <= 0.25


def test_connected_components_handles_chain_star_and_isolated_edges(spark):
    chain = random.Random(0).sample(range(-1000, 1000), 300)
    components = [chain, list(range(5000, 5400)), [2**63 - 1, -(2**63)]]
    edges = [
        *zip(chain, chain[1:]),
        *((5399, node) for node in components[1]),
        tuple(components[2]),
    ]
    edges_df = spark.createDataFrame(
        edges + edges[:9] + [(9000, 9000)], "one long, other long"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots = to_sorted_tuples(connected_components(edges_df))
    assert roots == sorted(
        (n, min(nodes)) for nodes in components for n in nodes if n != min(nodes)
    )


@pytest.mark.parametrize("pairs", [2, 2500])
def test_success_probabilities_for_mutually_reachable_states(spark, pairs):
    transitions = [(-1, None, False, 5)]
    for state in range(0, 2 * pairs, 2):
        transitions += [
            (state, state, False, 70),
            (state, state + 1, False, 1),
            (state, None, True, 99),
        ]
        transitions += [(state + 1, state, False, 1), (state + 1, None, False, 99)]
    df = spark.createDataFrame(
        transitions, "state int, target int, succeeds boolean, moves long"
    )
    probabilities = dict(to_sorted_tuples(compute_success_probabilities(df)))
    assert probabilities.pop(-1) == 0
    assert probabilities == pytest.approx(
        {n: 0.01 ** (n % 2) * 0.99 / 0.9999 for n in range(2 * pairs)}
    )


@pytest.mark.parametrize("states", [5, 5000])
def test_cycle_with_low_exit_probability_converges_in_few_iterations(
    spark, monkeypatch, states
):
    snapshot_calls = []
    original_snapshot = absorption.snapshot
    monkeypatch.setattr(
        absorption,
        "snapshot",
        lambda df: snapshot_calls.append(1) or original_snapshot(df),
    )
    transitions = [(n, (n - 1) % states, False, 99) for n in range(states)]
    transitions += [(n, None, n % 5 == 0, 1) for n in range(states)]
    df = spark.createDataFrame(
        transitions, "state int, target int, succeeds boolean, moves long"
    )
    expected = {n: 0.01 * 0.99 ** (n % 5) / (1 - 0.99**5) for n in range(states)}
    assert dict(to_sorted_tuples(compute_success_probabilities(df))) == pytest.approx(
        expected, rel=1e-11
    )
    assert len(snapshot_calls) <= 13
