"""Orchestrate one full sync cycle, which a scheduler triggers every five minutes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ferryline.delivery.destination import Destination
from ferryline.plans.maintenance import move_to_dead_letters
from ferryline.plans.queue_sync import sync_queue
from ferryline.plans.transition_sync import sync_transitions
from ferryline.settings import SCHEDULED_SETTINGS, QueueSettings, TransitionSettings
from ferryline.sources.configuration import PropertyMappings
from ferryline.storage.runs import Run, RunReport
from ferryline.storage.tables import StoredTable

logger = logging.getLogger(__name__)

QUEUE_SYNC = "queue_sync"
MOVE_DEAD_LETTERS = "move_dead_letters"
TRANSITION_SYNC = "transition_sync"
CYCLE_JOBS = (QUEUE_SYNC, MOVE_DEAD_LETTERS, TRANSITION_SYNC)


@dataclass(frozen=True)
class SyncTables:
    """The three tables that the sync owns."""

    queue: StoredTable
    dead_letters: StoredTable
    state: StoredTable


def run_cycle(
    run: Run,
    tables: SyncTables,
    snapshot: DataFrame,
    mappings: PropertyMappings,
    destination: Destination,
    transition_settings: TransitionSettings,
    queue_settings: QueueSettings = SCHEDULED_SETTINGS,
) -> dict[str, dict]:
    """Sync the queue, dead-letter changes that exhausted their retries, and sync the invoices; see :func:`run_jobs`."""
    queue, state = tables.queue, tables.state
    jobs = {
        QUEUE_SYNC: lambda job_run: sync_queue(
            job_run, queue, mappings, destination, queue_settings
        ),
        MOVE_DEAD_LETTERS: lambda job_run: move_to_dead_letters(
            job_run, queue, tables.dead_letters, queue_settings.max_failures
        ),
        TRANSITION_SYNC: lambda job_run: sync_transitions(
            job_run, state, snapshot, destination, transition_settings
        ),
    }
    return run_jobs(run, jobs)


def run_jobs(
    run: Run, jobs: Mapping[str, Callable[[Run], RunReport]]
) -> dict[str, dict]:
    """Run a cycle's jobs sequentially, each as a child run of ``run``.

    Returns each job's ``status``: ``ok`` with its counters, or ``error`` with the message. The
    invoices are synced even if the queue sync fails. A restart skips completed jobs.
    """

    def run_job(name: str) -> dict:
        try:
            return {
                "status": "ok",
                **run.remember(name, lambda: jobs[name](run.child(name)).counters),
            }
        except Exception as exc:
            logger.exception("%s failed in %s", name, run.name)
            return {"status": "error", "error": str(exc)}

    reports: dict[str, dict] = {}
    for name in jobs:
        upstream_failed = name == MOVE_DEAD_LETTERS and QUEUE_SYNC in get_job_errors(
            reports
        )
        reports[name] = (
            {"status": "error", "error": "the queue sync did not finish"}
            if upstream_failed
            else run_job(name)
        )
    return reports


def get_job_errors(reports: dict[str, dict]) -> dict[str, str]:
    """Return the error message of each failed job, keyed by job name."""
    return {
        name: report["error"]
        for name, report in reports.items()
        if report["status"] != "ok"
    }


def raise_on_failed_jobs(reports: dict[str, dict]) -> None:
    """Raise ``RuntimeError`` if any job in the cycle failed."""
    if failures := get_job_errors(reports):
        raise RuntimeError(f"the cycle did not finish: {failures}")
