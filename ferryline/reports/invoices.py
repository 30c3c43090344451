"""Invoice reports: status history and differences between the snapshot and the stored state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    nullifzero,
    when,
)

from ferryline.functions.times import floor_to_interval, timestamp_literal
from ferryline.operators.transitions import (
    matches_any_rule,
    resolve_status_per_id,
    select_valid_observations,
    cast_ids_to_string,
)
from ferryline.settings import INVOICE_RULES, TransitionRule

# The statuses that an invoice normally goes through, in order.
INVOICE_LIFECYCLE = ("QO", "WO", "IN")


def diff_snapshot_and_state(
    snapshot: DataFrame,
    state: DataFrame,
    rules: Sequence[TransitionRule] = INVOICE_RULES,
) -> DataFrame:
    """Return every invoice whose snapshot and state differ, including differences that match no rule."""
    observed = resolve_status_per_id(cast_ids_to_string(snapshot)).selectExpr(
        "id", "status AS current_status", "true AS listed"
    )
    stored = state.selectExpr(
        "id", "last_known_status AS previous_status"
    ).dropDuplicates(["id"])
    previous = col("previous_status")
    current = col("current_status")
    previous_position, current_position = (
        nullifzero(array_position(lit(list(INVOICE_LIFECYCLE)), status))
        for status in (previous, current)
    )
    difference = (
        when(col("listed").isNull(), "GONE")
        .when(current.isNull(), "UNUSABLE")
        .when(previous.isNull(), "NEW")
        .when(matches_any_rule(rules), "TRANSITION")
        .when(current_position > previous_position + 1, "JUMP")
        .when(current_position < previous_position, "REVERSAL")
        .otherwise("OTHER")
    )
    return (
        stored.join(observed, "id", "full")
        .filter(~previous.eqNullSafe(current) | current.isNull())
        .select(
            "id",
            previous.alias("stored_status"),
            current.alias("seen_status"),
            difference.alias("difference"),
        )
    )


def build_status_history(
    snapshot: DataFrame, snapshot_time: datetime, polls: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history with one row per invoice and contiguous interval of one status.

    Intervals are first merged within each hour. Only an hour's first and last intervals can extend
    into another hour, so only those share a window partition in the second pass, regardless of how
    often an invoice was observed.
    """
    initial_poll = cast_ids_to_string(snapshot).withColumn(
        "polled_at", timestamp_literal(snapshot_time)
    )
    observations = select_valid_observations(
        initial_poll.unionByName(polls), ["polled_at"]
    ).selectExpr(
        "id",
        "polled_at AS valid_from",
        "timestamp(NULL) AS valid_to",
        "status",
        "string(NULL) AS previous_status",
        "1L AS observations",
    )
    hourly_intervals = _merge_status_intervals(
        observations, part=floor_to_interval("valid_from", timedelta(hours=1))
    )
    is_complete = expr("previous_status IS NOT NULL AND valid_to IS NOT NULL")
    return _merge_status_intervals(
        hourly_intervals, part=when(is_complete, col("valid_from"))
    )


def _merge_status_intervals(intervals: DataFrame, part: Column) -> DataFrame:
    """Fill in open boundaries and merge consecutive same-status intervals per invoice and ``part``."""
    window = Window.partitionBy("id", "part").orderBy("valid_from")
    boundary_columns = {
        "previous_status": coalesce("previous_status", lag("status").over(window)),
        "valid_to": coalesce("valid_to", lead("valid_from").over(window)),
    }
    return (
        intervals.withColumn("part", part)
        .withColumns(boundary_columns)
        .withColumn("run", count_if(expr("previous_status != status")).over(window))
        .groupBy("id", "part", "run", "status")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            min_by("previous_status", "valid_from").alias("previous_status"),
            F.sum("observations").alias("observations"),
        )
        .select(intervals.columns)
    )
