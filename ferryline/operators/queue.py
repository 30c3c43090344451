"""Queue lifecycle: select changes, claim them, record their outcomes and release stale claims.

A change moves from PENDING to IN_PROGRESS when a run claims it, then to SUCCESS or FAILED when the
destination replies. A FAILED change is retried until it reaches the retry limit.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, row_number, when

from ferryline.functions.times import timestamp_literal
from ferryline.operators.joins import skew_aware_join
from ferryline.operators.mapping import (
    NO_IDENTITY,
    NO_PROPERTIES,
    has_properties,
    apply_mappings,
)
from ferryline.operators.ordering import first_n_distinct, with_row_number
from ferryline.settings import (
    FAILED,
    IN_PROGRESS,
    PENDING,
    RUN_TIMEOUT,
    SCHEDULED_SETTINGS,
    SKIPPED,
    SUCCESS,
    UNACKNOWLEDGED,
    QueueSettings,
)
from ferryline.sources.configuration import PropertyMappings

OLDEST_FIRST_ORDER = ("last_changed_at", "row_id")
UNANSWERED = "UNANSWERED"

# Maps each queue run counter to the SQL predicate for the outcomes it counts.
RUN_COUNTERS = {
    "fetched": "true",
    "skipped": f"outcome = '{SKIPPED}'",
    "batches": "item_no = 0",
    "successes": f"outcome = '{SUCCESS}'",
    "failures": f"outcome = '{FAILED}'",
    "unacknowledged": f"outcome = '{UNACKNOWLEDGED}'",
}


def deduplicate_changes(queue: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate changes by ``row_id``. Duplicates are identical, so an arbitrary one is kept.

    Passing only the required ``columns`` lets Spark use a hash aggregate instead of a sort.
    """
    return (
        queue.select("row_id", *columns).distinct()
        if columns
        else queue.dropDuplicates(["row_id"])
    )


def is_eligible(max_failures: int = SCHEDULED_SETTINGS.max_failures) -> Column:
    """Return whether a change is PENDING or FAILED and below the retry limit."""
    return col("sync_status").isin(PENDING, FAILED) & (
        col("retry_count") < max_failures
    )


def is_retry_exhausted(max_failures: int = SCHEDULED_SETTINGS.max_failures) -> Column:
    """Return whether a change is FAILED and has reached the retry limit."""
    return (col("sync_status") == FAILED) & (col("retry_count") >= max_failures)


def is_due(as_of: datetime, settings: QueueSettings) -> Column:
    """Return whether a change is eligible and within the lookback window, which has no upper bound."""
    eligible = is_eligible(settings.max_failures)
    cutoff = settings.cutoff(as_of)
    return (
        eligible
        if cutoff is None
        else eligible & (col("last_changed_at") >= timestamp_literal(cutoff))
    )


def select_backlog(
    queue: DataFrame, max_failures: int = SCHEDULED_SETTINGS.max_failures
) -> DataFrame:
    """Return all eligible changes, regardless of age."""
    return deduplicate_changes(queue.filter(is_eligible(max_failures)))


def select_due_changes(
    queue: DataFrame, as_of: datetime, settings: QueueSettings = SCHEDULED_SETTINGS
) -> DataFrame:
    """Return the changes that are due at ``as_of``, limited to the oldest ``max_rows``."""
    due_changes = queue.filter(is_due(as_of, settings))
    if settings.max_rows is None:
        return deduplicate_changes(due_changes)
    return first_n_distinct(
        due_changes, "row_id", OLDEST_FIRST_ORDER, settings.max_rows
    )


def rank_due_changes(
    queue: DataFrame, as_of: datetime, settings: QueueSettings = SCHEDULED_SETTINGS
) -> DataFrame:
    """Return :func:`select_due_changes` with each change's one-based rank in the run as ``place``."""
    due_changes = select_due_changes(queue, as_of, settings)
    if settings.max_rows is None:
        return with_row_number(due_changes, [], OLDEST_FIRST_ORDER).selectExpr(
            "* EXCEPT (position)", "position + 1 AS place"
        )
    # After the limit, the rows are already sorted in a single partition.
    return due_changes.withColumn(
        "place", row_number().over(Window.orderBy(*OLDEST_FIRST_ORDER)).cast("long")
    )


def claim_changes(
    queue: DataFrame, selected_changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Mark ``selected_changes`` as IN_PROGRESS so that no other run sends them."""
    claims = selected_changes.select(
        "row_id", timestamp_literal(as_of).alias("_claimed_at")
    )
    is_claimed = col("_claimed_at").isNotNull()
    column_updates = {
        "sync_status": when(is_claimed, IN_PROGRESS).otherwise(col("sync_status")),
        "sync_attempted_at": coalesce("_claimed_at", "sync_attempted_at"),
    }
    return (
        skew_aware_join(queue, claims, ["row_id"])
        .withColumns(column_updates)
        .drop("_claimed_at")
    )


def filter_still_claimed(
    claimed_changes: DataFrame, queue: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the ``claimed_changes`` that are still IN_PROGRESS under the claim made at ``as_of``."""
    is_claimed = (col("sync_status") == IN_PROGRESS) & (
        col("sync_attempted_at") == timestamp_literal(as_of)
    )
    return claimed_changes.join(
        queue.filter(is_claimed).select("row_id").distinct(), "row_id", "left_semi"
    )


def merge_outcomes(queue: DataFrame, outcomes: DataFrame, as_of: datetime) -> DataFrame:
    """Update claimed changes from their ``outcome`` and ``sync_error``. Expects one outcome per ``row_id``.

    No rows are inserted and only IN_PROGRESS rows are updated, so the merge is idempotent and never
    double-counts a failure.
    """
    final_outcomes = outcomes.filter(col("outcome").isin(SUCCESS, FAILED)).selectExpr(
        "row_id", "outcome AS _outcome", "sync_error AS _error"
    )
    outcome = when(col("sync_status") == IN_PROGRESS, col("_outcome"))
    succeeded = outcome == SUCCESS
    failed = outcome == FAILED
    column_updates = {
        "sync_status": coalesce(outcome, "sync_status"),
        "sync_error": when(outcome.isNull(), col("sync_error")).when(
            failed, col("_error")
        ),
        "sync_succeeded_at": when(succeeded, timestamp_literal(as_of)).otherwise(
            col("sync_succeeded_at")
        ),
        "retry_count": col("retry_count") + when(failed, 1).otherwise(0),
    }
    return (
        skew_aware_join(queue, final_outcomes, ["row_id"])
        .withColumns(column_updates)
        .drop("_outcome", "_error")
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate a queue run's outcomes into a single row of counters."""
    return outcomes.selectExpr(
        *(
            f"count_if({predicate}) AS {name}"
            for name, predicate in RUN_COUNTERS.items()
        )
    )


def find_stuck_claims(
    queue: DataFrame,
    mappings: PropertyMappings,
    as_of: datetime,
    timeout: timedelta = RUN_TIMEOUT,
) -> DataFrame:
    """Return changes claimed for longer than ``timeout``, with their ``cause`` and ``next_status``.

    Only UNANSWERED changes return to PENDING, because the others would just be skipped again.
    """
    claimed_at = col("sync_attempted_at")
    is_expired = claimed_at.isNull() | (claimed_at < timestamp_literal(as_of - timeout))
    stuck_claims = deduplicate_changes(
        queue.filter((col("sync_status") == IN_PROGRESS) & is_expired)
    )
    cause = (
        when(~has_properties(), NO_PROPERTIES)
        .when(col("target_key").isNull(), NO_IDENTITY)
        .otherwise(UNANSWERED)
    )
    return apply_mappings(stuck_claims, mappings).select(
        "row_id",
        "object_type",
        cause.alias("cause"),
        when(cause == UNANSWERED, PENDING).otherwise(IN_PROGRESS).alias("next_status"),
        "retry_count",
        "last_changed_at",
    )


def release(queue: DataFrame, stuck_claims: DataFrame) -> DataFrame:
    """Move stuck changes to their ``next_status`` without counting a failure or using up a retry."""
    return (
        skew_aware_join(queue, stuck_claims.select("row_id", "next_status"), ["row_id"])
        .withColumn("sync_status", coalesce("next_status", "sync_status"))
        .drop("next_status")
    )
