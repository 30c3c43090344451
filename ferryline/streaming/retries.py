"""Streaming delivery of changes, with retries at later polls and a dead-letter table for exhausted retries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ferryline.delivery.destination import Destination
from ferryline.functions.times import timestamp_literal, next_poll_time, add_duration
from ferryline.operators.mapping import with_payloads
from ferryline.operators.sending import derive_change_outcomes, without_stale_values
from ferryline.plans.queue_sync import send
from ferryline.settings import (
    CONTINUOUS_SETTINGS,
    DEAD,
    POLL_INTERVAL,
    SKIPPED,
    SUCCESS,
    QueueSettings,
)
from ferryline.sources.configuration import PropertyMappings
from ferryline.sources.schemas import (
    CHANGE_COLUMNS,
    DEAD_LETTERS,
    FEED,
    QUEUE,
    DatePartition,
    TableSpec,
)
from ferryline.storage.runs import Run
from ferryline.storage.workspace import Workspace
from ferryline.streaming.memory import get_seen_changes_table, deduplicate_and_mark_seen
from ferryline.streaming.time_order import start_ordered_stream
from ferryline.streaming.triggers import EVERY_POLL, TriggerSchedule

RETRY_STREAM = "retry_stream"

PENDING_RETRIES = TableSpec(
    "waiting_changes",
    StructType([QUEUE.schema[name] for name in CHANGE_COLUMNS])
    .add("payload", "string")
    .add("first_due_at", "timestamp", nullable=False)
    .add("tries", "integer", nullable=False)
    .add("due_at", "timestamp", nullable=False),
)

COMPLETED_CHANGES = TableSpec(
    "settled_changes",
    StructType()
    .add("row_id", "string", nullable=False)
    .add("outcome", "string", nullable=False)
    .add("tries", "integer", nullable=False)
    .add("settled_at", "timestamp", nullable=False),
    partition=DatePartition("settle_date", "settled_at"),
)


@dataclass(frozen=True)
class RetryStream:
    """Attempts to deliver each new change in a feed at its first poll, and retries at each later poll.

    A change completes as SUCCESS, as SKIPPED if it cannot be sent, or as DEAD once its attempts are
    exhausted. Until then it is stored with the poll time of its next attempt. Each trigger makes all
    attempts that are due as of its clock time, so a lagging stream catches up.

    A retry never overwrites a change that arrived later: if both set the same property, the retry sends
    the newer value. A record's final state is therefore the same after one large trigger as after many.
    """

    workspace: Workspace
    mappings: PropertyMappings
    destination: Destination
    settings: QueueSettings = CONTINUOUS_SETTINGS

    def start(
        self, feed_df: DataFrame, schedule: TriggerSchedule = EVERY_POLL
    ) -> StreamingQuery:
        if schedule.every is not None:
            # Spark skips triggers with no input, so add all-null heartbeat rows to keep retries running.
            heartbeat_reader = feed_df.sparkSession.readStream.format(
                "rate-micro-batch"
            ).option("rowsPerBatch", 1)
            feed_df = feed_df.unionByName(
                heartbeat_reader.load().select(), allowMissingColumns=True
            )
        return start_ordered_stream(
            feed_df, self.workspace, RETRY_STREAM, self._handle, schedule, "received_at"
        )

    def poll(self, as_of: datetime) -> None:
        """Make the attempts that are due by ``as_of``, after the stream has been drained.

        A crashed stream must be restarted first so that it finishes its last trigger.
        """
        empty_df = FEED.empty(self.workspace.folder.spark)
        self._handle(self.workspace.run("retry_poll", as_of), empty_df)

    def settled(self) -> DataFrame:
        return self.workspace.table(COMPLETED_CHANGES).read()

    def _handle(self, run: Run, batch_df: DataFrame) -> None:
        get_table = self.workspace.table
        with get_table(PENDING_RETRIES).writer(run.name):
            new_df = deduplicate_and_mark_seen(
                run, get_seen_changes_table(self.workspace, RETRY_STREAM), batch_df
            )
            completed_df, pending_df = self._try_until_none_is_due(
                run, run.stage("open", lambda: self._open(new_df))
            )
            dead_df = completed_df.filter(col("outcome") == DEAD).selectExpr(
                "*", "settled_at AS sync_attempted_at", "tries AS retry_count"
            )
            get_table(DEAD_LETTERS).append(
                dead_df.withColumnRenamed("settled_at", "dlq_inserted_at"), run.name
            )
            get_table(COMPLETED_CHANGES).append(completed_df, run.name)
            get_table(PENDING_RETRIES).replace(pending_df, run.name)

    def _open(self, new_df: DataFrame) -> DataFrame:
        """Return the union of pending and new changes, with payloads and null outcome columns."""
        pending_df = (
            self.workspace.table(PENDING_RETRIES)
            .read()
            .withColumnRenamed("payload", "kept_payload")
        )
        due = next_poll_time("received_at")
        added_df = new_df.select(
            *CHANGE_COLUMNS,
            due.alias("first_due_at"),
            lit(0).alias("tries"),
            due.alias("due_at"),
        )
        return with_payloads(
            pending_df.unionByName(added_df, allowMissingColumns=True), self.mappings
        ).selectExpr(
            "* EXCEPT (payload, kept_payload)",
            "IF(payload IS NULL, NULL, coalesce(kept_payload, payload)) AS payload",
            "string(NULL) AS outcome",
            "string(NULL) AS sync_error",
            "timestamp(NULL) AS settled_at",
        )

    def _try_until_none_is_due(
        self, run: Run, pending_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Make all due attempts and return the completed changes and those still pending.

        Iterating over polls would take one Spark job per poll. Instead, each round makes the next attempt
        for every due change, so the number of rounds never exceeds the maximum number of attempts.
        """
        is_due = col("due_at") <= timestamp_literal(run.as_of)
        completed_dfs = [pending_df.limit(0)]
        for round_index in range(self.settings.max_failures):
            due_df = pending_df.filter(is_due)
            round_run = run.child(f"wave-{round_index}")
            if due_df.isEmpty():
                break
            attempted_df = round_run.stage(
                "tried", partial(self._try_once, round_run, due_df)
            )
            completed_dfs.append(attempted_df.filter("outcome IS NOT NULL"))
            retry_df = pending_df.filter(~is_due).unionByName(
                attempted_df.filter("outcome IS NULL")
            )
            success_df = attempted_df.filter(col("outcome") == SUCCESS)
            pending_df = round_run.stage(
                "waiting",
                partial(without_stale_values, retry_df, success_df, _arrival_order()),
            )
        return reduce(DataFrame.unionByName, completed_dfs), pending_df

    def _try_once(self, round_run: Run, due_df: DataFrame) -> DataFrame:
        # Requests are filled in ``last_changed_at`` order. Override it so a retry precedes all later arrivals.
        payloads_df = due_df.withColumnRenamed("due_at", "sent_at").withColumn(
            "last_changed_at", _arrival_order()
        )
        replies_df = send(round_run, payloads_df, self.destination, self.settings)
        outcomes_df = derive_change_outcomes(
            payloads_df, replies_df, self.settings
        ).selectExpr("row_id", "outcome AS answer", "sync_error")
        attempt_outcome = col("answer")
        attempt_count = col("tries") + (attempt_outcome != SKIPPED).cast("int")
        is_exhausted = attempt_count >= self.settings.max_failures
        column_updates = {
            "tries": attempt_count,
            "outcome": when(
                attempt_outcome.isin(SUCCESS, SKIPPED), attempt_outcome
            ).when(is_exhausted, DEAD),
            "settled_at": col("due_at"),
            "due_at": add_duration("due_at", POLL_INTERVAL),
        }
        return (
            due_df.drop("sync_error")
            .join(outcomes_df, "row_id")
            .withColumns(column_updates)
            .drop("answer")
        )


def _arrival_order() -> Column:
    return struct("first_due_at", "last_changed_at", "row_id")
