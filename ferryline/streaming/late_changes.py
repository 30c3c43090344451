"""Classification of incoming changes as on time or too late for a scheduled run."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ferryline.functions.times import next_poll_time, add_duration
from ferryline.operators.feed import get_incomplete_arrivals
from ferryline.settings import SCHEDULED_SETTINGS
from ferryline.sources.schemas import FEED, REJECTED_ARRIVALS, DatePartition, TableSpec
from ferryline.storage.runs import Run
from ferryline.storage.workspace import Workspace
from ferryline.streaming.memory import get_seen_changes_table, deduplicate_and_mark_seen
from ferryline.streaming.time_order import start_ordered_stream
from ferryline.streaming.triggers import EVERY_POLL, TriggerSchedule

LATE_CHANGE_STREAM = "late_change_stream"

ON_TIME_CHANGES = TableSpec(
    "timely_changes",
    StructType(list(FEED.schema))
    .add("poll_at", "timestamp", nullable=False)
    .add("late", "boolean", nullable=False),
    partition=DatePartition("poll_date", "poll_at"),
)
LATE_CHANGES = replace(ON_TIME_CHANGES, name="late_changes")


@dataclass(frozen=True)
class LateChangeStream:
    """Deduplicates a feed ordered by ``received_at``, keeping the first arrival of each change.

    A change is late if it is already outside the lookback ``window`` at the first poll after it arrives.
    A watermark would drop exactly those rows and evict old IDs, so deduplication state is kept in a table.
    """

    workspace: Workspace
    window: timedelta = SCHEDULED_SETTINGS.window

    def start(
        self, feed_df: DataFrame, schedule: TriggerSchedule = EVERY_POLL
    ) -> StreamingQuery:
        return start_ordered_stream(
            feed_df,
            self.workspace,
            LATE_CHANGE_STREAM,
            self._handle,
            schedule,
            "received_at",
        )

    def changes(self) -> DataFrame:
        """Return all changes emitted so far, both on time and ``late``."""
        get_table = self.workspace.table
        return (
            get_table(ON_TIME_CHANGES)
            .read()
            .unionByName(get_table(LATE_CHANGES).read())
        )

    def _handle(self, run: Run, batch_df: DataFrame) -> None:
        get_table = self.workspace.table
        new_changes_df = (
            deduplicate_and_mark_seen(
                run,
                get_seen_changes_table(self.workspace, LATE_CHANGE_STREAM),
                batch_df,
            )
            .withColumn("poll_at", next_poll_time("received_at"))
            .withColumn(
                "late", col("last_changed_at") < add_duration("poll_at", -self.window)
            )
        )
        get_table(REJECTED_ARRIVALS).append(get_incomplete_arrivals(batch_df), run.name)
        get_table(ON_TIME_CHANGES).append(new_changes_df.filter("NOT late"), run.name)
        get_table(LATE_CHANGES).append(new_changes_df.filter("late"), run.name)
