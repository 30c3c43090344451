"""Entry points for running the queue sync, either end to end or one step at a time."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ferryline.operators.queue import count_outcomes, rank_due_changes
from ferryline.plans.queue_sync import (
    run_claim_step,
    deliver_payloads,
    drain_queue,
    recover_queue_from_replies,
    sync_queue,
)
from ferryline.queries import EXPORT_TIME
from ferryline.queries.rehearsal import ExportSandbox, no_wait, select_sync_states
from ferryline.settings import (
    BACKLOG_SETTINGS,
    COMPACTED_BACKLOG_SETTINGS,
    SCHEDULED_SETTINGS,
    QueueSettings,
)
from ferryline.sources.inputs import InputTables
from ferryline.sources.schemas import BATCH_REPLIES, QUEUE, SENT_BATCHES


def pending_changes(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXPORT_TIME,
    settings: QueueSettings = SCHEDULED_SETTINGS,
) -> DataFrame:
    """Return the changes that the next run would select, with their rank in the processing order."""
    return rank_due_changes(
        InputTables(spark, folder).read(QUEUE), as_of, settings
    ).select(
        "row_id",
        col("place").cast("int"),
        "object_type",
        "target_id",
        "business_key",
        "business_key_property",
        "properties",
        "retry_count",
        "last_changed_at",
    )


def claim_rows(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Claim all recent eligible changes. Returns the queue with a ``claimed`` flag."""
    export = ExportSandbox(spark, folder)
    queue = export.table(QUEUE)
    claimed_rows = run_claim_step(
        export.workspace.run("claim", as_of),
        queue,
        replace(SCHEDULED_SETTINGS, max_rows=None),
    ).rows
    claim_flags = claimed_rows.selectExpr("row_id", "true AS claimed")
    return (
        select_sync_states(queue)
        .join(claim_flags, "row_id", "left")
        .fillna({"claimed": False})
    )


def queue_sync(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXPORT_TIME,
    settings: QueueSettings = SCHEDULED_SETTINGS,
) -> DataFrame:
    """Run one scheduled sync over the oldest changes in the lookback window. Returns the updated queue."""
    export = ExportSandbox(spark, folder)
    queue = export.table(QUEUE)
    run = export.workspace.run("queue_sync", as_of)
    sync_queue(run, queue, export.mappings(), export.destination(), settings)
    return select_sync_states(queue)


def queue_sync_backlog(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXPORT_TIME,
    settings: QueueSettings = BACKLOG_SETTINGS,
) -> DataFrame:
    """Run a catch-up sync over all eligible changes. Returns the queue with each change's ``outcome``."""
    export = ExportSandbox(spark, folder)
    queue = export.table(QUEUE)
    run = export.workspace.run("catch_up", as_of)
    outcomes = sync_queue(
        run, queue, export.mappings(), export.destination(), settings
    ).rows
    return select_sync_states(queue).join(
        outcomes.select("row_id", "outcome"), "row_id", "left"
    )


def folded_queue_sync(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Run a catch-up sync compacted to one item per record, so that a hot record cannot delay it."""
    return queue_sync_backlog(spark, folder, as_of, COMPACTED_BACKLOG_SETTINGS)


def queue_run_stats(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Send the whole backlog, and return the run's counters and duration as one row."""
    export = ExportSandbox(spark, folder)
    run = export.workspace.run("catch_up", as_of)
    outcomes = deliver_payloads(
        run, export.backlog_payloads(run), export.destination(), BACKLOG_SETTINGS
    )
    return count_outcomes(outcomes).withColumn(
        "duration_ms", lit(run.duration_ms()).cast("long")
    )


def queue_sync_resume(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Recover the status of claimed changes from the recorded replies of interrupted runs. Returns the queue."""
    export = ExportSandbox(spark, folder)
    queue = export.table(QUEUE)
    run = export.workspace.run("settle", as_of)
    recover_queue_from_replies(
        run, queue, export.read(SENT_BATCHES), export.read(BATCH_REPLIES)
    )
    return select_sync_states(queue)


def retry_across_runs(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Run a catch-up at each poll until nothing is eligible. Returns the queue with a ``runs`` count per change."""
    export = ExportSandbox(spark, folder)
    queue = export.table(QUEUE)
    run = export.workspace.run("drain", as_of)
    outcomes = drain_queue(
        run, queue, export.mappings(), export.destination(), BACKLOG_SETTINGS, no_wait
    ).rows
    run_counts = outcomes.groupBy("row_id").agg(count("*").cast("int").alias("runs"))
    return (
        select_sync_states(queue).join(run_counts, "row_id", "left").fillna({"runs": 0})
    )
