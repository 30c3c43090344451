"""Triage and requeue dead letters, the changes that exhausted their retries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ferryline.functions.addresses import ADDRESS_COLUMNS
from ferryline.functions.times import timestamp_literal
from ferryline.operators.joins import find_existing_keys, skew_aware_join
from ferryline.operators.mapping import is_sendable, apply_mappings
from ferryline.operators.ordering import last_per_group
from ferryline.operators.records import aggregate_locks_by_address, is_writable
from ferryline.settings import PENDING
from ferryline.sources.configuration import PropertyMappings
from ferryline.sources.schemas import CHANGE_COLUMNS

REQUEUED = "REQUEUED"


def get_latest_dead_letters(dead_letters_df: DataFrame) -> DataFrame:
    """Return the latest dead-letter queue entry for each change."""
    return last_per_group(dead_letters_df, ["row_id"], ["dlq_inserted_at"])


def triage_dead_letters(
    dead_letters_df: DataFrame,
    queue_df: DataFrame,
    mappings: PropertyMappings,
    records_df: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Assign each dead letter a ``verdict``: REQUEUED if it is now deliverable, otherwise the reason it is not.

    Requeued changes have ``sync_status`` reset to PENDING and ``retry_count`` reset to 0.
    """
    latest_df = get_latest_dead_letters(
        dead_letters_df.select(*CHANGE_COLUMNS, "dlq_inserted_at")
    )
    queued_ids_df = find_existing_keys(dead_letters_df, queue_df, "row_id").withColumn(
        "queued", lit(True)
    )
    mapped_df = apply_mappings(
        latest_df.join(queued_ids_df, "row_id", "left"), mappings
    )
    validated_df = mapped_df.withColumn("sendable", is_sendable()).drop("mapped")
    verdict = (
        when(col("queued"), "IN_QUEUE")
        .when(~col("sendable"), "UNSENDABLE")
        .when(col("matches").isNull(), "NO_RECORD")
        .when(~is_writable(timestamp_literal(as_of)), "LOCKED")
        .otherwise(REQUEUED)
    )
    is_requeued = verdict == REQUEUED
    return skew_aware_join(
        validated_df, aggregate_locks_by_address(records_df), ADDRESS_COLUMNS
    ).select(
        *CHANGE_COLUMNS,
        verdict.alias("verdict"),
        when(is_requeued, PENDING).alias("sync_status"),
        when(is_requeued, 0).cast("long").alias("retry_count"),
    )
