"""Order delivery and cancellation probabilities, modelling status transitions as an absorbing Markov chain.

The chain is solved exactly by state elimination: a transition into a state is replaced by that state's outgoing
transitions, until every transition ends in an absorbing state. Self-loops are removed by renormalising, so the
cost does not depend on how long orders stay in a cycle (Grassmann, Taksar and Heyman, 1985).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.vocabulary import CANCELLED, DELIVERED, FINAL_STATUSES
from chronomart.operators.joins import join_dimension
from chronomart.storage.scratch import materialise, workspace


def compute_outcome_probabilities(spells: DataFrame) -> DataFrame:
    """For each status in `spells`, return its observed transition count and the probability of each final status."""
    with workspace(spells.sparkSession, "status-chain") as checkpoint:
        counts = checkpoint(
            spells.groupBy("from_status", "to_status").agg(
                F.count("to_status").alias("weight")
            )
        )
        transitions = checkpoint(
            _normalise_transitions(
                counts.filter(~F.col("from_status").isin(*FINAL_STATUSES))
            )
        )
        while not (
            outgoing := checkpoint(_select_transitions_to_eliminate(transitions))
        ).isEmpty():
            transitions = checkpoint(
                _normalise_transitions(_eliminate_states(transitions, outgoing))
            )

        def probability_of(outcome: str) -> Column:
            return F.sum(
                F.when(F.col("to_status") == outcome, F.col("weight")).otherwise(0.0)
            )

        observed = counts.groupBy("from_status").agg(
            F.sum("weight").alias("moves_observed")
        )
        probs = transitions.groupBy("from_status").agg(
            *[probability_of(outcome).alias(outcome) for outcome in FINAL_STATUSES]
        )
        status = F.col("from_status")
        delivered, cancelled = (
            F.coalesce(name, (status == name).cast("double"))
            for name in (DELIVERED, CANCELLED)
        )
        outcomes = observed.join(probs, "from_status", "left").select(
            status.alias("status"),
            "moves_observed",
            delivered.alias("p_delivered"),
            F.least(cancelled, 1 - delivered).alias("p_cancelled"),
        )
        return materialise(outcomes, "outcomes")


def _normalise_transitions(transitions: DataFrame) -> DataFrame:
    """Drop self-loops, merge duplicate transitions and normalise `weight` to sum to 1 for each source status."""
    outgoing = transitions.filter(F.col("from_status") != F.col("to_status"))
    merged = outgoing.groupBy("from_status", "to_status").agg(
        F.sum("weight").alias("weight")
    )
    totals = merged.groupBy("from_status").agg(F.sum("weight").alias("total"))
    return (
        join_dimension(merged, totals, "from_status")
        .withColumn("weight", F.col("weight") / F.col("total"))
        .drop("total")
    )


def _select_transitions_to_eliminate(transitions: DataFrame) -> DataFrame:
    """Return the outgoing transitions of an independent set of states with both incoming and outgoing transitions.

    States with the lowest in-degree go first, so any number of rare states is eliminated in one pass with little fill-in.
    """
    in_degrees = transitions.groupBy(F.col("to_status").alias("from_status")).count()
    candidates = join_dimension(
        transitions,
        in_degrees.select("from_status", F.struct("count", "from_status").alias("own")),
        "from_status",
    )
    targets = candidates.select(
        F.col("from_status").alias("to_status"), F.col("own").alias("rival")
    ).distinct()
    deferred = join_dimension(candidates, targets, "to_status").selectExpr(
        "greatest(own, rival).from_status AS from_status"
    )
    return join_dimension(
        candidates.drop("own"), deferred.distinct(), "from_status", "left_anti"
    )


def _eliminate_states(transitions: DataFrame, outgoing: DataFrame) -> DataFrame:
    next_hops = outgoing.selectExpr(
        "from_status AS to_status", "to_status AS beyond", "weight AS share"
    )
    return join_dimension(transitions, next_hops, "to_status", "left").selectExpr(
        "from_status",
        "coalesce(beyond, to_status) AS to_status",
        "weight * coalesce(share, 1) AS weight",
    )
