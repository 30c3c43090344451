"""Streaming jobs over invoice polls: syncing status transitions and maintaining the current snapshot."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ferryline.delivery.destination import Destination
from ferryline.functions.times import timestamp_literal
from ferryline.operators.firings import (
    get_advanced_positions,
    fire_until_success,
    find_firings,
    get_initial_positions,
)
from ferryline.operators.ordering import first_per_group, last_per_group, upsert
from ferryline.operators.state import (
    is_untracked,
    merge_state,
    insert_untracked_invoices,
)
from ferryline.operators.transitions import (
    join_with_state,
    select_invalid_observations,
    select_valid_observations,
    cast_ids_to_string,
)
from ferryline.settings import TransitionSettings
from ferryline.sources.schemas import POLLS, DatePartition, HashPartition, TableSpec
from ferryline.storage.folders import materialize
from ferryline.storage.runs import Run
from ferryline.storage.tables import StoredTable
from ferryline.storage.workspace import Workspace
from ferryline.streaming.time_order import with_time_slicing, start_ordered_stream
from ferryline.streaming.triggers import EVERY_POLL, TriggerSchedule, start_stream

TRANSITION_STREAM = "transition_stream"

_POLL_KEYS = ["polled_at"]

INVALID_POLL_ROWS = TableSpec(
    "unusable_poll_rows",
    StructType(list(POLLS.schema)).add("problem", "string", nullable=False),
    partition=DatePartition("poll_date", "polled_at"),
)

TRANSITION_EVENTS = TableSpec(
    "transition_firings",
    StructType()
    .add("entity_id", "string", nullable=False)
    .add("transition", "string", nullable=False)
    .add("target_id", "string")
    .add("sent_at", "timestamp", nullable=False)
    .add("action", "string", nullable=False)
    .add("succeeded", "boolean", nullable=False)
    .add("error", "string"),
    partition=DatePartition("poll_date", "sent_at"),
)

CURRENT_SNAPSHOT = TableSpec(
    "current_snapshot",
    StructType()
    .add("id", "string", nullable=False)
    .add("status", "string", nullable=False)
    .add("seen_at", "timestamp", nullable=False),
    partition=HashPartition("bucket", "id"),
    cluster_by=("id",),
)


@dataclass(frozen=True)
class TransitionStream:
    """Runs the invoice sync on complete polls that arrive in order, and logs every transition event.

    An invoice's state advances only after its deal update succeeds. A stateful operator upstream of the
    write cannot see that outcome, so state is stored in the ``state`` table, where it never expires.
    """

    workspace: Workspace
    state: StoredTable
    destination: Destination
    settings: TransitionSettings

    def start(
        self, polls_df: DataFrame, schedule: TriggerSchedule = EVERY_POLL
    ) -> StreamingQuery:
        return start_ordered_stream(
            polls_df,
            self.workspace,
            TRANSITION_STREAM,
            self._handle,
            schedule,
            "polled_at",
            whole_instants=True,
        )

    def summary(self) -> DataFrame:
        """Return each invoice's synced status, success and failure counts, and latest transition event time."""
        events_df = self.workspace.table(TRANSITION_EVENTS).read()
        totals_df = events_df.groupBy(col("entity_id").alias("id")).agg(
            expr("count_if(succeeded) AS successes"),
            expr("count_if(NOT succeeded) AS failures"),
            F.max("sent_at").alias("last_fired_at"),
        )
        statuses_df = (
            self.state.read().select("id", "last_known_status").dropDuplicates(["id"])
        )
        return statuses_df.join(totals_df, "id", "left").fillna(
            0, ["successes", "failures"]
        )

    def _handle(self, run: Run, batch_df: DataFrame) -> None:
        with self.state.writer(run.name):
            versioned_run = run.based_on(self.state)
            observations_df = run.stage(
                "seen", lambda: select_valid_observations(batch_df, _POLL_KEYS)
            )
            first_observations_df = first_per_group(observations_df, ["id"], _POLL_KEYS)
            initial_state_df = versioned_run.stage(
                "starts",
                lambda: join_with_state(first_observations_df, self.state.read()),
            )
            events_df = self._fire_all(versioned_run, observations_df, initial_state_df)
            latest_events_df = last_per_group(events_df, ["entity_id"], ["sent_at"])

            def update_state(state_df: DataFrame) -> DataFrame:
                tracked_df = insert_untracked_invoices(
                    state_df, initial_state_df.filter(is_untracked()), col("polled_at")
                )
                return merge_state(tracked_df, latest_events_df)

            self.workspace.table(INVALID_POLL_ROWS).append(
                select_invalid_observations(batch_df, _POLL_KEYS), run.name
            )
            self.workspace.table(TRANSITION_EVENTS).append(events_df, run.name)
            self.state.update(
                update_state, run.name, self.state.partitions_of(events_df, "entity_id")
            )

    def _fire_all(
        self, run: Run, observations_df: DataFrame, initial_state_df: DataFrame
    ) -> DataFrame:
        """Execute and return all transition events in a micro-batch, which may contain any number of polls.

        Processing polls one at a time would need a Spark job per poll. Instead, each pass processes all
        invoices up to their next success, and the following pass continues with those that succeeded.
        """
        rules = self.settings.rules
        pending_df = materialize(
            find_firings(
                get_initial_positions(initial_state_df), observations_df, rules
            )
        )
        pass_dfs = []
        while not pass_dfs or not pending_df.isEmpty():
            execute_pass = partial(
                fire_until_success, pending_df, self.destination, self.settings
            )
            pass_dfs.append(run.stage(f"pass-{len(pass_dfs)}", execute_pass))
            pending_df = materialize(
                find_firings(
                    get_advanced_positions(pass_dfs[-1]), observations_df, rules
                )
            )
        return reduce(DataFrame.unionByName, pass_dfs)


@dataclass(frozen=True)
class SnapshotStream:
    """Upserts the latest status of each invoice from complete polls that may arrive out of order.

    The table is initialized from ``snapshot``, taken at ``taken_at``. An older poll never overwrites a
    newer one, and invoices missing from a poll are left unchanged.
    """

    workspace: Workspace
    snapshot: DataFrame
    taken_at: datetime

    @property
    def current(self) -> StoredTable:
        initial_df = cast_ids_to_string(
            select_valid_observations(self.snapshot)
        ).withColumn("seen_at", timestamp_literal(self.taken_at))
        return self.workspace.table(CURRENT_SNAPSHOT, initial=initial_df)

    def start(
        self, polls_df: DataFrame, schedule: TriggerSchedule = EVERY_POLL
    ) -> StreamingQuery:
        batch_handler = with_time_slicing(self._handle, "polled_at", schedule)
        return start_stream(
            polls_df, self.workspace, "snapshot_stream", batch_handler, schedule
        )

    def _handle(self, run: Run, batch_df: DataFrame) -> None:
        updates_df = select_valid_observations(batch_df, _POLL_KEYS).withColumnRenamed(
            "polled_at", "seen_at"
        )
        table = self.current
        table.update(
            lambda existing_df: upsert(existing_df, updates_df, "id", "seen_at"),
            run.name,
            table.partitions_of(batch_df),
        )
