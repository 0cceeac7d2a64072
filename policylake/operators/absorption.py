"""Compute success probabilities for an absorbing Markov chain from transition counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from policylake.operators.joins import lookup
from policylake.storage import snapshot

TOLERANCE = 1e-15


def compute_success_probabilities(transition_counts: DataFrame) -> DataFrame:
    """Return (state, chance) rows from transition counts given as (state, target, succeeds, moves).

    A transition with a null target ends the chain in success or failure; every state must be able
    to reach one. Each iteration self-joins the transition table, doubling the number of steps
    covered, until no non-terminal probability exceeds TOLERANCE. A chain of a million steps takes
    twenty iterations.
    """
    transitions = _normalize_transitions(
        transition_counts.withColumnRenamed("moves", "weight")
    )
    while not transitions.filter(
        col("target").isNotNull() & (col("share") > TOLERANCE)
    ).isEmpty():
        next_transitions = transitions.toDF(
            "target", "next_target", "next_succeeds", "next_share"
        )
        transitions = _normalize_transitions(
            transitions.join(next_transitions, "target", "left").selectExpr(
                "state",
                "next_target AS target",
                "coalesce(next_succeeds, succeeds) AS succeeds",
                "share * coalesce(next_share, 1) AS weight",
            )
        )
    return transitions.groupBy("state").agg(
        expr("least(sum(if(succeeds, share, 0)), 1) AS chance")
    )


def _normalize_transitions(transitions: DataFrame) -> DataFrame:
    """Return one transition probability per state and outcome.

    Self-loops are dropped because they only delay absorption.
    """
    outgoing_df = transitions.filter(~col("target").eqNullSafe(col("state")))
    weights = snapshot(
        outgoing_df.groupBy("state", "target", "succeeds").agg(
            F.sum("weight").alias("weight")
        )
    )
    totals = weights.groupBy("state").agg(F.sum("weight").alias("total"))
    return lookup(weights, totals, ["state"]).selectExpr(
        "state", "target", "succeeds", "weight / total AS share"
    )
