"""Entry points that run each streaming job until the export is drained and return its final table.

``bytes_per_trigger`` only controls how the input is split into micro-batches. It does not affect the result.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ferryline.queries import EXPORT_TIME
from ferryline.queries.rehearsal import ExportSandbox, select_sync_states
from ferryline.sources.inputs import BYTES_PER_TRIGGER
from ferryline.sources.schemas import (
    BATCH_REPLIES,
    FEED,
    POLLS,
    QUEUE,
    SENT_BATCHES,
    STATE,
)
from ferryline.streaming.invoices import SnapshotStream, TransitionStream
from ferryline.streaming.late_changes import LateChangeStream
from ferryline.streaming.monitoring import DeliveryHealthStream, ReconcileStream
from ferryline.streaming.queue_sync import QueueStream
from ferryline.streaming.retries import RetryStream
from ferryline.streaming.triggers import UNTIL_DRAINED, TriggerSchedule

_MAX_POLL_TIME = datetime(9999, 1, 1, tzinfo=timezone.utc)


def stream_queue_sync(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXPORT_TIME,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Send queued changes as a stream and record their outcomes, with the clock fixed at ``as_of``."""
    export = ExportSandbox(spark, folder, bytes_per_trigger)
    job = QueueStream(export.workspace, export.mappings(), export.destination())
    job.start(
        export.stream(QUEUE), TriggerSchedule(every=None, clock=lambda: as_of)
    ).awaitTermination()
    return select_sync_states(job.queue)


def stream_late_changes(
    spark: SparkSession, folder: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Deduplicate the change feed and flag changes that arrived too late for the lookback window."""
    export = ExportSandbox(spark, folder, bytes_per_trigger)
    job = LateChangeStream(export.workspace)
    job.start(
        export.stream_all(FEED),
        TriggerSchedule(None, bytes_per_slice=bytes_per_trigger),
    ).awaitTermination()
    return job.changes().select(
        "row_id", "arrival_id", "object_type", "last_changed_at", "poll_at", "late"
    )


def stream_retry_to_dead_letters(
    spark: SparkSession, folder: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Deliver the feed's changes, polling until each one reaches a terminal state."""
    export = ExportSandbox(spark, folder, bytes_per_trigger)
    job = RetryStream(export.workspace, export.mappings(), export.destination())
    schedule = TriggerSchedule(
        every=None, clock=lambda: _MAX_POLL_TIME, bytes_per_slice=bytes_per_trigger
    )
    job.start(export.stream_all(FEED), schedule).awaitTermination()
    return job.settled()


def stream_transitions(
    spark: SparkSession, folder: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Run the invoice sync on the poll stream. Returns each invoice's status and triggered transitions."""
    export = ExportSandbox(spark, folder, bytes_per_trigger)
    job = TransitionStream(
        export.workspace,
        export.table(STATE),
        export.destination(),
        export.transition_settings(),
    )
    job.start(
        export.stream_all(POLLS),
        TriggerSchedule(None, bytes_per_slice=bytes_per_trigger),
    ).awaitTermination()
    return job.summary()


def stream_snapshot_upsert(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXPORT_TIME,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Upsert the poll stream into the snapshot taken at ``as_of``."""
    export = ExportSandbox(spark, folder, bytes_per_trigger)
    job = SnapshotStream(export.workspace, export.snapshot(), as_of)
    job.start(
        export.stream_all(POLLS),
        TriggerSchedule(None, bytes_per_slice=bytes_per_trigger),
    ).awaitTermination()
    return job.current.read()


def stream_delivery_health(
    spark: SparkSession, folder: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Count streamed replies by type in five-minute windows."""
    export = ExportSandbox(spark, folder, bytes_per_trigger)
    job = DeliveryHealthStream(export.workspace)
    job.start(export.stream(BATCH_REPLIES), UNTIL_DRAINED).awaitTermination()
    return job.windows.read()


def stream_reconcile_responses(
    spark: SparkSession, folder: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Join the sent-batch and reply streams. Returns the reconciliation result for each batch."""
    export = ExportSandbox(spark, folder, bytes_per_trigger)
    job = ReconcileStream(export.workspace)
    job.start(
        export.stream(SENT_BATCHES), export.stream(BATCH_REPLIES), UNTIL_DRAINED
    ).awaitTermination()
    return job.verdicts.read().drop("sent_at")
