"""A sandbox for running jobs against an export without modifying it."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from ferryline.delivery.mirror import MirrorDestination
from ferryline.operators.queue import select_backlog, deduplicate_changes
from ferryline.operators.sending import prepare_payloads
from ferryline.sources.inputs import InputTables
from ferryline.sources.schemas import QUEUE, RECORDS, TableSpec
from ferryline.storage.runs import Run
from ferryline.storage.tables import StoredTable
from ferryline.storage.workspace import Workspace


class ExportSandbox(InputTables):
    """An export with a scratch workspace for job output, using its mirror as the destination."""

    @cached_property
    def workspace(self) -> Workspace:
        return Workspace.scratch(self.spark)

    def table(self, spec: TableSpec) -> StoredTable:
        """Return a stored table initialized with the export's rows."""
        return self.workspace.table(spec, initial=self.read(spec))

    def backlog_payloads(self, run: Run) -> DataFrame:
        """Build the payloads for all eligible changes and store them as a stage of ``run``."""
        return run.stage(
            "taken",
            lambda: prepare_payloads(select_backlog(self.read(QUEUE)), self.mappings()),
        )

    def destination(self) -> MirrorDestination:
        return MirrorDestination(self.read(RECORDS))


def no_wait(poll_at: datetime) -> None:
    """Return immediately, so that sandbox runs do not sleep between polls."""


def select_sync_states(queue: StoredTable) -> DataFrame:
    """Return one row per queued change, with the status columns that the sync maintains."""
    return deduplicate_changes(queue.read()).select(
        "row_id",
        "sync_status",
        "sync_attempted_at",
        "sync_succeeded_at",
        "sync_error",
        "retry_count",
    )
