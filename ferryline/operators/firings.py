"""Process invoice status transitions across multiple polls at once.

An invoice's *position* is its stored status and the poll time it applies from (``since``). From then
on, each observation that matches a transition rule is a *firing*, until one succeeds and advances the
position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ferryline.delivery.destination import Destination
from ferryline.operators.deals import NOOP, plan_updates, send_updates
from ferryline.operators.joins import skew_aware_join
from ferryline.operators.ordering import first_per_group
from ferryline.operators.transitions import filter_transitions
from ferryline.settings import TransitionRule, TransitionSettings
from ferryline.storage.folders import materialize


def get_initial_positions(first_observations: DataFrame) -> DataFrame:
    """Return initial positions from each invoice's first observation joined with the state table.

    An untracked invoice starts at its first observed status.
    """
    stored_status = "coalesce(previous_status, current_status) AS previous_status"
    return first_observations.selectExpr(
        "entity_id", stored_status, "target_id", "polled_at AS since"
    )


def get_advanced_positions(outcomes: DataFrame) -> DataFrame:
    """Return the new position of each invoice that had a successful firing."""
    return outcomes.filter("succeeded").selectExpr(
        "entity_id",
        "current_status AS previous_status",
        "target_id",
        "sent_at AS since",
    )


def find_firings(
    positions: DataFrame, polled_invoices: DataFrame, rules: Sequence[TransitionRule]
) -> DataFrame:
    """Return the observations that match a rule, assuming each invoice's position does not change."""
    observations = polled_invoices.selectExpr(
        "id AS entity_id", "status AS current_status", "polled_at AS sent_at"
    )
    candidates = skew_aware_join(
        observations, positions, ["entity_id"], "inner"
    ).filter("sent_at >= since")
    return filter_transitions(candidates.drop("since"), rules)


def fire_until_success(
    firings: DataFrame, destination: Destination, settings: TransitionSettings
) -> DataFrame:
    """Send materialized ``firings`` and return each invoice's outcomes through its first success.

    Each transition is planned once, regardless of how often it fires. A no-op always succeeds, so
    later firings for that invoice are not sent.
    """
    transition_keys = ["entity_id", "current_status"]
    plan = plan_updates(
        materialize(first_per_group(firings, transition_keys, ["sent_at"])),
        destination,
        settings,
    )
    noop_sent_at = when(col("action") == NOOP, col("sent_at"))
    # Each window partition has at most one row per rule.
    plan = plan.withColumn(
        "done_at", F.min(noop_sent_at).over(Window.partitionBy("entity_id"))
    )
    attempts = skew_aware_join(
        firings.select(*transition_keys, "sent_at"),
        plan.drop("sent_at"),
        transition_keys,
    )

    outcomes = materialize(
        send_updates(_drop_after_completion(attempts), destination, settings)
    )
    first_successes = (
        outcomes.filter("succeeded")
        .groupBy("entity_id")
        .agg(F.min("sent_at").alias("done_at"))
    )
    return _drop_after_completion(
        skew_aware_join(outcomes, first_successes, ["entity_id"])
    )


def _drop_after_completion(firings: DataFrame) -> DataFrame:
    return firings.filter("done_at IS NULL OR sent_at <= done_at").drop("done_at")
