"""Run the scheduled jobs against tables referenced by name in the Spark catalog."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime

from ferryline.delivery.destination import Destination
from ferryline.plans.cycle import (
    CYCLE_JOBS,
    MOVE_DEAD_LETTERS,
    QUEUE_SYNC,
    TRANSITION_SYNC,
    run_jobs,
)
from ferryline.plans.maintenance import move_to_dead_letters
from ferryline.plans.queue_sync import sync_queue
from ferryline.plans.transition_sync import sync_transitions
from ferryline.settings import SCHEDULED_SETTINGS, QueueSettings, TransitionSettings
from ferryline.sources.inputs import InputTables
from ferryline.sources.schemas import (
    DEAD_LETTERS,
    MAPPINGS,
    QUEUE,
    SNAPSHOT,
    STATE,
    WON_STAGES,
)
from ferryline.storage.guard import LEASE_DURATION, sole_writer
from ferryline.storage.named_tables import CatalogTable
from ferryline.storage.runs import Run, RunReport
from ferryline.storage.workspace import Workspace

# Listed in publish order: a change must reach the dead-letter table before it is removed from the queue.
OUTPUT_TABLES = (DEAD_LETTERS, QUEUE, STATE)
INPUT_TABLES = (SNAPSHOT, MAPPINGS, WON_STAGES)


def run_catalog_cycle(
    workspace: Workspace,
    table_names: Mapping[str, str],
    as_of: datetime,
    destination: Destination,
    only: Collection[str] = CYCLE_JOBS,
    queue_settings: QueueSettings = SCHEDULED_SETTINGS,
    transition_settings: TransitionSettings = TransitionSettings(),
) -> dict[str, dict]:
    """Run a cycle's jobs, or the subset in ``only``, and publish the updated tables under the same names.

    ``table_names`` overrides declared table names with catalog names, qualified or unqualified.
    Input tables may be views and are re-read on every run. A missing table or column fails the job
    that needs it, and that job sends nothing. Returns each job's report.
    """
    run = workspace.run("catalog_cycle", as_of)
    catalog_names = {
        spec.name: table_names.get(spec.name, spec.name)
        for spec in OUTPUT_TABLES + INPUT_TABLES
    }
    inputs = InputTables(run.spark, folder="", named=catalog_names)
    tables = [
        CatalogTable(
            run, spec, catalog_names[spec.name], workspace.published / spec.name
        )
        for spec in OUTPUT_TABLES
    ]
    dead_letters, queue, state = tables

    def run_queue_job(job_run: Run) -> RunReport:
        return sync_queue(
            job_run, queue.open(), inputs.mappings(), destination, queue_settings
        )

    def run_dead_letter_job(job_run: Run) -> RunReport:
        return move_to_dead_letters(
            job_run, queue.open(), dead_letters.open(), queue_settings.max_failures
        )

    def run_transition_job(job_run: Run) -> RunReport:
        settings = inputs.transition_settings(transition_settings)
        return sync_transitions(
            job_run, state.open(), inputs.snapshot(), destination, settings
        )

    jobs = {
        QUEUE_SYNC: run_queue_job,
        MOVE_DEAD_LETTERS: run_dead_letter_job,
        TRANSITION_SYNC: run_transition_job,
    }
    with sole_writer(workspace.published / "leases", run.name, LEASE_DURATION) as lease:
        reports = run_jobs(
            run, {name: job for name, job in jobs.items() if name in only}
        )
        for table in tables:
            table.publish(lease)
    return reports
