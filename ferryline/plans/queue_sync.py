"""The queue sync: claim due changes, send them in batches, and merge the outcomes back."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from datetime import datetime
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, expr

from ferryline.delivery.destination import Destination
from ferryline.functions.times import timestamp_literal, wait_until
from ferryline.operators.ordering import with_row_number
from ferryline.operators.queue import (
    RUN_COUNTERS,
    claim_changes,
    deduplicate_changes,
    is_due,
    merge_outcomes,
    select_due_changes,
    filter_still_claimed,
)
from ferryline.operators.reconcile import get_latest_logged_outcomes
from ferryline.operators.sending import (
    derive_change_outcomes,
    prepare_payloads,
    build_pending_requests,
)
from ferryline.settings import (
    FAILED,
    IN_PROGRESS,
    POLL_INTERVAL,
    SCHEDULED_SETTINGS,
    SUCCESS,
    QueueSettings,
)
from ferryline.sources.configuration import PropertyMappings
from ferryline.sources.schemas import OUTCOMES
from ferryline.storage.folders import materialize
from ferryline.storage.runs import Run, RunReport
from ferryline.storage.tables import StoredTable


def sync_queue(
    run: Run,
    queue: StoredTable,
    mappings: PropertyMappings,
    destination: Destination,
    settings: QueueSettings = SCHEDULED_SETTINGS,
) -> RunReport:
    """Sync the stored queue once. The report's rows are the outcomes of the claimed changes.

    The claim is committed before anything is sent, and outcomes are checkpointed before they are merged.
    A restart resumes after the last completed step, so it neither resends completed batches nor
    double-counts failures. Only unfinished changes in the affected date partitions are rewritten, and
    nothing is written if no change is due.
    """
    claim_run = run.child("claim")
    cutoff = settings.cutoff(run.as_of)
    is_resumed = queue.has(claim_run.name)
    if (
        not is_resumed
        and queue.read_open(cutoff).filter(is_due(run.as_of, settings)).isEmpty()
    ):
        return run.report(dict.fromkeys(RUN_COUNTERS, 0), OUTCOMES.empty(run.spark))

    def prepare_due_payloads() -> DataFrame:
        return prepare_payloads(
            select_due_changes(queue.read_open(cutoff), run.as_of, settings), mappings
        )

    with queue.writer(run.name):
        versioned_run = claim_run.based_on(queue)
        claimed = versioned_run.stage(
            "taken", prepare_due_payloads, dates=collect_set(queue.partition())
        )
        affected_partitions = versioned_run.measured("taken")["dates"]
        queue.update(
            lambda df: claim_changes(df, claimed, run.as_of),
            claim_run.name,
            affected_partitions,
        )
        run.stage("skipped", lambda: claimed.filter("payload IS NULL").drop("payload"))
        still_claimed = (
            filter_still_claimed(claimed, queue.read_open(cutoff), run.as_of)
            if is_resumed
            else claimed
        )
        outcomes = deliver_payloads(run, still_claimed, destination, settings)
        queue.update(
            lambda df: merge_outcomes(df, outcomes, run.as_of),
            run.name,
            affected_partitions,
        )
    return run.report(run.measured("outcomes"), outcomes)


def send(
    run: Run, payloads: DataFrame, destination: Destination, settings: QueueSettings
) -> DataFrame:
    """Send each payload at its ``sent_at``, once per run. Returns the requests with their replies.

    Requests are sent in slices, and each slice's replies are checkpointed before the next one starts.
    A restart sends only the changes that are not in a checkpointed slice.
    """

    def get_stage_names(num_slices: int) -> list[str]:
        return [f"replies-{index}" for index in range(num_slices)]

    def send_remaining_slices() -> int:
        completed_slices = next(
            index for index in count() if not run.has(f"replies-{index}")
        )
        requests = build_pending_requests(
            payloads,
            settings,
            run.staged(get_stage_names(completed_slices)) if completed_slices else None,
        )
        for request_slice in _slice_requests(requests, destination.requests_per_slice):
            run.stage(
                f"replies-{completed_slices}",
                partial(destination.update_batches, request_slice),
            )
            completed_slices += 1
        return completed_slices

    return run.staged(get_stage_names(run.remember("slices", send_remaining_slices)))


def deliver_payloads(
    run: Run, payloads: DataFrame, destination: Destination, settings: QueueSettings
) -> DataFrame:
    """Send ``payloads`` now, once per run. Returns the ``outcomes`` stage, whose metrics are the run counters."""
    timestamped_payloads = payloads.withColumn("sent_at", timestamp_literal(run.as_of))
    replies = send(run, timestamped_payloads, destination, settings)
    counters = {
        name: count_if(expr(condition)) for name, condition in RUN_COUNTERS.items()
    }
    return run.stage(
        "outcomes",
        lambda: derive_change_outcomes(timestamped_payloads, replies, settings),
        **counters,
    )


def _slice_requests(requests: DataFrame, slice_size: int | None) -> Iterator[DataFrame]:
    """Yield at least one slice of requests, interleaving lanes and preserving the order within each lane."""
    if slice_size is None:
        yield requests
        return
    numbered = materialize(
        with_row_number(materialize(requests), [], ["sent_at", "batch_no", "batch_id"])
    )
    for offset in range(0, max(1, numbered.count()), slice_size):
        yield numbered.filter(
            col("position").between(offset, offset + slice_size - 1)
        ).drop("position")


def run_claim_step(
    run: Run, queue: StoredTable, settings: QueueSettings = SCHEDULED_SETTINGS
) -> RunReport:
    """Claim due changes without sending them. The report's rows are the claimed changes."""
    with queue.writer(run.name):
        due_changes = select_due_changes(
            queue.read_open(settings.cutoff(run.as_of)), run.as_of, settings
        )
        claimed = run.based_on(queue).stage(
            "taken", lambda: due_changes.select("row_id", "last_changed_at")
        )
        partition_counts = queue.partitions_of(claimed)
        if partition_counts:
            queue.update(
                lambda df: claim_changes(df, claimed, run.as_of),
                run.name,
                partition_counts,
            )
    return run.report({"claimed": sum(partition_counts.values())}, claimed)


def recover_queue_from_replies(
    run: Run,
    queue: StoredTable,
    sent_batches: DataFrame,
    replies: DataFrame,
    since_claim: bool = False,
) -> RunReport:
    """Reconcile claimed changes against a log of requests and replies, without sending anything.

    This recovers runs that were interrupted between sending and merging. Changes with no logged outcome
    stay claimed. With ``since_claim``, so do changes last sent before their claim; use it when the log
    also contains completed runs. The report's rows are the merged outcomes.
    """

    def recover_outcomes() -> DataFrame:
        claimed = queue.read_open().filter(f"sync_status = '{IN_PROGRESS}'")
        # A restart reuses the first attempt's sent_at, so that attempt's batches with no reply must not mask the outcome.
        batches = (
            sent_batches.join(replies, "batch_id", "left_semi")
            if since_claim
            else sent_batches
        )
        return (
            get_latest_logged_outcomes(batches, replies)
            .filter(f"outcome IN ('{SUCCESS}', '{FAILED}')")
            .join(
                deduplicate_changes(claimed, "last_changed_at", "sync_attempted_at"),
                "row_id",
            )
            .filter("sent_at >= sync_attempted_at" if since_claim else "true")
        )

    with queue.writer(run.name):
        outcomes = run.based_on(queue).stage("outcomes", recover_outcomes)
        partition_counts = queue.partitions_of(outcomes)
        if partition_counts:
            queue.update(
                lambda df: merge_outcomes(df, outcomes, run.as_of),
                run.name,
                partition_counts,
            )
    return run.report({"settled": sum(partition_counts.values())}, outcomes)


def drain_queue(
    run: Run,
    queue: StoredTable,
    mappings: PropertyMappings,
    destination: Destination,
    settings: QueueSettings,
    wait: Callable[[datetime], None] = wait_until,
) -> RunReport:
    """Run the sync at each poll interval until no change is due. The report aggregates all of those runs.

    Each failure counts toward the retry limit, so the loop terminates. A restart skips completed runs.
    """
    totals = Counter(dict.fromkeys(RUN_COUNTERS, 0))
    outcome_dfs = []
    for poll_index in count():
        poll_at = run.as_of + poll_index * POLL_INTERVAL
        wait(poll_at)
        report = sync_queue(
            run.child(f"poll-{poll_index}", poll_at),
            queue,
            mappings,
            destination,
            settings,
        )
        if not report.counters["fetched"]:
            break
        totals.update({name: report.counters[name] for name in RUN_COUNTERS})
        outcome_dfs.append(report.rows)
    all_outcomes = reduce(DataFrame.unionByName, outcome_dfs, OUTCOMES.empty(run.spark))
    return run.report({"runs": len(outcome_dfs), **totals}, all_outcomes)
