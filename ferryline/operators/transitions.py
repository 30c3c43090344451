"""Detect status transitions by comparing polled observations with the stored state.

The state holds the last *synced* status, not the last observed one. A transition whose write failed is
therefore detected again, and a sequence such as quote, on hold, work order still counts as quote to work order.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from ferryline.operators.joins import skew_aware_join
from ferryline.settings import INVOICE_RULES, TransitionRule

TRANSITION_COLUMNS = (
    "entity_id",
    "previous_status",
    "current_status",
    "transition",
    "target_id",
)


def cast_ids_to_string(observations: DataFrame) -> DataFrame:
    """Cast ``id`` to string to match the state table's schema, regardless of the source type."""
    return observations.withColumn("id", col("id").cast("string"))


def resolve_status_per_id(
    observations: DataFrame, poll_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one ``status`` per id and poll, or null if it is missing or ambiguous (flagged in ``conflict``)."""
    return (
        observations.filter("id IS NOT NULL")
        .groupBy("id", *poll_columns)
        .agg(
            expr("IF(min(status) = max(status), min(status), NULL) AS status"),
            expr("min(status) != max(status) AS conflict"),
        )
    )


def select_valid_observations(
    observations: DataFrame, poll_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row for each id and poll that has exactly one distinct non-null status."""
    return (
        resolve_status_per_id(observations, poll_columns)
        .filter("NOT conflict")
        .drop("conflict")
    )


def select_invalid_observations(
    observations: DataFrame, poll_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that :func:`select_valid_observations` rejects, with the reason in ``problem``."""
    conflicts = (
        resolve_status_per_id(observations, poll_columns)
        .filter("conflict")
        .drop("status")
    )
    rejection_reason = expr("""CASE
            WHEN id IS NULL THEN 'NO_ID'
            WHEN status IS NULL THEN 'NO_STATUS'
            WHEN conflict THEN 'SEVERAL_STATUSES'
        END""")
    return (
        skew_aware_join(observations, conflicts, ["id", *poll_columns])
        .select(*observations.columns, rejection_reason.alias("problem"))
        .filter("problem IS NOT NULL")
    )


def join_with_state(valid_observations: DataFrame, state: DataFrame) -> DataFrame:
    """Left join valid observations with the stored ``previous_status`` and cached ``target_id``.

    The join key ``entity_id`` is the id cast to string. Untracked invoices have a null previous status.
    """
    stored_state = state.selectExpr(
        "id AS entity_id", "last_known_status AS previous_status", "target_id"
    )
    return (
        valid_observations.withColumn("entity_id", col("id").cast("string"))
        .withColumnRenamed("status", "current_status")
        .join(stored_state.distinct(), "entity_id", "left")
    )


def _matches_rule(rule: TransitionRule) -> Column:
    return (col("previous_status") == rule.previous) & (
        col("current_status") == rule.current
    )


def matches_any_rule(rules: Sequence[TransitionRule]) -> Column:
    """Return a predicate that is true when ``previous_status`` and ``current_status`` match any rule."""
    return reduce(operator.or_, map(_matches_rule, rules))


def transition_label(rules: Sequence[TransitionRule]) -> Column:
    """Return the label of the first rule that matches the status pair, or null if none does."""
    return coalesce(*(when(_matches_rule(rule), rule.label) for rule in rules))


def filter_transitions(
    status_pairs: DataFrame, rules: Sequence[TransitionRule]
) -> DataFrame:
    """Keep the status pairs that match a rule, and add the rule's label as ``transition``."""
    return status_pairs.filter(matches_any_rule(rules)).withColumn(
        "transition", transition_label(rules)
    )


def find_transitions(
    snapshot: DataFrame,
    state: DataFrame,
    rules: Sequence[TransitionRule] = INVOICE_RULES,
) -> DataFrame:
    """Return the invoices whose status change from ``state`` to ``snapshot`` matches a rule."""
    return filter_transitions(
        join_with_state(select_valid_observations(snapshot), state), rules
    )
