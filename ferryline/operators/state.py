"""Maintain the invoice state table: insert new invoices and record transition outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from ferryline.functions.replies import is_success, normalize_error_message
from ferryline.functions.times import timestamp_literal
from ferryline.operators.deals import audit_note
from ferryline.operators.joins import skew_aware_join
from ferryline.operators.ordering import last_per_group
from ferryline.settings import FAILED, SUCCESS, TransitionSettings


def deduplicate_invoices(state: DataFrame) -> DataFrame:
    """Deduplicate invoices by ``id``. Duplicates are identical, so an arbitrary one is kept."""
    return state.dropDuplicates(["id"])


def is_untracked() -> Column:
    """Return whether an invoice joined with the state table has no matching state row."""
    return col("previous_status").isNull()


def insert_untracked_invoices(
    state: DataFrame, untracked: DataFrame, seen_at: Column
) -> DataFrame:
    """Insert invoices at their current status, so that only subsequent transitions fire."""
    new_rows = untracked.select(
        col("entity_id").alias("id"),
        col("current_status").alias("last_known_status"),
        seen_at.alias("first_seen_at"),
        seen_at.alias("last_updated_at"),
    )
    return state.unionByName(new_rows, allowMissingColumns=True)


def merge_state(state: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update existing state rows from ``outcomes``, which must have at most one row per invoice.

    No rows are inserted. Only a success advances the status, so a failed transition is retried. The
    deal id is cached in either case.
    """
    updates = outcomes.selectExpr(
        "entity_id AS id",
        f"""named_struct(
            'last_known_status', IF(succeeded, current_status, previous_status),
            'last_updated_at', sent_at,
            'last_sync_status', IF(succeeded, '{SUCCESS}', '{FAILED}'),
            'last_sync_error', error,
            'audit_note', IF(succeeded, audit_note, NULL)
        ) AS _update""",
        "target_id AS _deal_id",
    )
    column_updates = {
        name: expr(f"IF(_update IS NULL, {name}, _update.{name})")
        for name in updates.schema["_update"].dataType.names
    }
    return (
        skew_aware_join(state, updates, ["id"])
        .withColumns({**column_updates, "target_id": coalesce("_deal_id", "target_id")})
        .drop("_update", "_deal_id")
    )


def cache_deal_ids(state: DataFrame, search_results: DataFrame) -> DataFrame:
    """Store the deal ids from ``search_results``, leaving all other columns unchanged."""
    return (
        skew_aware_join(
            state,
            search_results.selectExpr("entity_id AS id", "target_id AS _deal_id"),
            ["id"],
        )
        .withColumn("target_id", coalesce("_deal_id", "target_id"))
        .drop("_deal_id")
    )


def derive_outcomes_from_replies(
    state: DataFrame, replies: DataFrame, as_of: datetime, settings: TransitionSettings
) -> DataFrame:
    """Derive one outcome per invoice from a log of deal updates, as input for :func:`merge_state`.

    Only replies for a transition from the invoice's stored status are considered. The latest success
    takes precedence, because that write was applied; if there is none, the latest failure is used.
    """
    order = ["succeeded", "called_at", "call_id"]
    calls = replies.withColumn("succeeded", is_success(col("http_status")))
    stored_statuses = state.selectExpr(
        "id AS entity_id", "last_known_status AS previous_status"
    ).distinct()
    transition_label = col("transition")
    previous_status = col("previous_status")
    current_status = coalesce(
        *(
            when(
                (transition_label == rule.label) & (previous_status == rule.previous),
                rule.current,
            )
            for rule in settings.rules
        )
    )
    applicable_calls = (
        last_per_group(calls, ["entity_id", "transition"], order)
        .join(stored_statuses, "entity_id")
        .withColumn("current_status", current_status)
        .filter("current_status IS NOT NULL")
    )
    return (
        last_per_group(applicable_calls, ["entity_id"], order)
        .withColumn("sent_at", timestamp_literal(as_of))
        .withColumn("audit_note", audit_note(settings))
        .withColumn("error", when(~col("succeeded"), normalize_error_message("error")))
    )
