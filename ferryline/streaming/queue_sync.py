"""Streaming queue sync: each change is mapped and sent on arrival, and its outcome is recorded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct, when
from pyspark.sql.streaming import StreamingQuery

from ferryline.delivery.destination import Destination
from ferryline.operators.joins import skew_aware_join
from ferryline.operators.queue import (
    claim_changes,
    deduplicate_changes,
    is_due,
    merge_outcomes,
)
from ferryline.operators.sending import prepare_payloads
from ferryline.plans.queue_sync import deliver_payloads
from ferryline.settings import CONTINUOUS_SETTINGS, QueueSettings
from ferryline.sources.configuration import PropertyMappings
from ferryline.sources.schemas import QUEUE
from ferryline.storage.runs import Run
from ferryline.storage.tables import StoredTable
from ferryline.storage.workspace import Workspace
from ferryline.streaming.triggers import EVERY_POLL, TriggerSchedule, start_stream


@dataclass(frozen=True)
class QueueStream:
    """Processes each change in a stream of queue rows once, however far apart its duplicates arrive.

    Each trigger appends its changes to the stored ``queue`` with their outcomes already merged. Changes
    that are already in the queue, and that no job has modified there, are updated in place.
    Limit the work per trigger at the source, not with ``max_rows``.
    """

    workspace: Workspace
    mappings: PropertyMappings
    destination: Destination
    settings: QueueSettings = CONTINUOUS_SETTINGS

    def __post_init__(self) -> None:
        if self.settings.max_rows is not None:
            raise ValueError(
                "a stream sees a change only once, so it cannot leave any for later"
            )

    @property
    def queue(self) -> StoredTable:
        return self.workspace.table(QUEUE)

    def start(
        self, changes_df: DataFrame, schedule: TriggerSchedule = EVERY_POLL
    ) -> StreamingQuery:
        return start_stream(
            changes_df, self.workspace, "queue_stream", self._handle, schedule
        )

    def _handle(self, run: Run, batch_df: DataFrame) -> None:
        queue = self.queue
        with queue.writer(run.name):
            queued_dates = collect_set(when(col("queued"), queue.partition()))
            unprocessed_df = run.stage(
                "arrived", lambda: self._unhandled(run, batch_df), dates=queued_dates
            )
            due_df = unprocessed_df.filter(is_due(run.as_of, self.settings))
            payloads_df = run.stage(
                "taken", lambda: prepare_payloads(due_df, self.mappings)
            )
            outcomes_df = deliver_payloads(
                run, payloads_df, self.destination, self.settings
            )

            def apply_outcomes(stored_df: DataFrame) -> DataFrame:
                combined_df = stored_df.unionByName(
                    unprocessed_df.filter("NOT queued").drop("queued")
                )
                return merge_outcomes(
                    claim_changes(combined_df, payloads_df, run.as_of),
                    outcomes_df,
                    run.as_of,
                )

            queue.update(apply_outcomes, run.name, run.measured("arrived")["dates"])
        run.report(run.measured("outcomes"))

    def _unhandled(self, run: Run, batch_df: DataFrame) -> DataFrame:
        """Return changes missing from the queue, plus due changes already ``queued`` with the same sync state."""
        sync_state = struct("sync_status", "retry_count", "sync_attempted_at")
        # Duplicates share a date partition, so only the batch's own partitions need to be read.
        queue_df = self.queue.read(self.queue.partitions_of(batch_df)).select(
            "row_id", sync_state.alias("stored")
        )
        existing_df = skew_aware_join(
            queue_df, batch_df.select("row_id").distinct(), ["row_id"], "left_semi"
        ).distinct()
        stored_state = col("stored")
        return (
            deduplicate_changes(batch_df)
            .join(existing_df, "row_id", "left")
            .filter(
                stored_state.isNull()
                | ((stored_state == sync_state) & is_due(run.as_of, self.settings))
            )
            .select(*batch_df.columns, stored_state.isNotNull().alias("queued"))
        )
