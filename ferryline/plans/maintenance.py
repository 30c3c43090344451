"""Jobs that create the stored tables, load the queue and maintain it."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ferryline.operators.dead_letters import REQUEUED, triage_dead_letters
from ferryline.operators.feed import INSERTED, REJECTED, classify_arrivals
from ferryline.operators.joins import (
    find_existing_keys,
    skew_aware_join,
    exclude_existing_keys,
)
from ferryline.operators.queue import (
    deduplicate_changes,
    find_stuck_claims,
    is_retry_exhausted,
    release,
)
from ferryline.settings import PENDING, RUN_TIMEOUT, SCHEDULED_SETTINGS
from ferryline.sources.configuration import PropertyMappings
from ferryline.storage.runs import Run, RunReport
from ferryline.storage.tables import StoredTable


def create_table(table: StoredTable, df: DataFrame, as_of: datetime) -> bool:
    """Create ``table`` from ``df`` if it does not exist. Returns whether it was created.

    Missing columns get their defaults. A null in a required column fails the load and nothing is written.
    """
    if table.exists():
        return False
    table.replace(table.spec.with_defaults(df, as_of))
    return True


def load_feed(
    run: Run, queue: StoredTable, rejected_table: StoredTable, feed: DataFrame
) -> RunReport:
    """Append the feed's new changes to the queue, and its invalid rows to ``rejected_table``.

    The report's rows are the feed rows with their ``verdict``. Reloading the same feed appends nothing.
    """
    with queue.writer(run.name), rejected_table.writer(run.name):
        classified = run.based_on(queue).stage(
            "arrivals", lambda: classify_arrivals(feed, queue.read())
        )
        verdict_counts = _count_verdicts(classified)
        if REJECTED in verdict_counts:
            invalid_rows = classified.filter(col("verdict") == REJECTED)
            rejected_table.append(
                exclude_existing_keys(invalid_rows, rejected_table.read(), "arrival_id")
            )
        if INSERTED in verdict_counts:
            new_changes = classified.filter(col("verdict") == INSERTED)
            queue.append(queue.spec.with_defaults(new_changes, run.as_of), run.name)
    return run.report(verdict_counts, classified)


def move_to_dead_letters(
    run: Run,
    queue: StoredTable,
    dead_letters: StoredTable,
    max_failures: int = SCHEDULED_SETTINGS.max_failures,
) -> RunReport:
    """Move changes that exhausted their retries from the queue to the dead-letter table.

    The dead-letter table is written first, skipping rows it already contains. An interruption between
    the two writes therefore loses no data, and a rerun creates no duplicates.
    """
    with queue.writer(run.name), dead_letters.writer(run.name):
        exhausted = run.based_on(queue).stage(
            "exhausted",
            lambda: deduplicate_changes(
                queue.read_open().filter(is_retry_exhausted(max_failures))
            ),
        )
        partition_counts = queue.partitions_of(exhausted)
        if partition_counts:
            new_dead_letters = exclude_existing_keys(
                exhausted, dead_letters.read(), "row_id"
            )
            dead_letters.append(
                dead_letters.spec.with_defaults(new_dead_letters, run.as_of)
            )
            queue.update(
                lambda df: df.filter(~is_retry_exhausted(max_failures)),
                partitions=partition_counts,
            )
    return run.report({"moved": sum(partition_counts.values())})


def redrive_deliverable_changes(
    run: Run,
    queue: StoredTable,
    dead_letters: StoredTable,
    mappings: PropertyMappings,
    records: DataFrame,
) -> RunReport:
    """Requeue dead letters that are now deliverable, resetting their retry count.

    The triage results, which are the report's rows, are checkpointed first. The queue is written next,
    and the dead-letter table last. A restart between the writes completes the move from the checkpoint.
    """

    def triage() -> DataFrame:
        return triage_dead_letters(
            dead_letters.read(), queue.read(), mappings, records, run.as_of
        )

    with queue.writer(run.name), dead_letters.writer(run.name):
        classified = run.based_on(queue).stage("verdicts", triage)
        requeued = classified.filter(col("verdict") == REQUEUED)
        affected_partitions = dead_letters.partitions_of(
            skew_aware_join(dead_letters.read(), requeued, ["row_id"], "left_semi")
        )
        if affected_partitions:
            queue.append(queue.spec.with_defaults(requeued, run.as_of), run.name)
            # Delete only dead letters that are in the queue: by a restart, a requeued change may have left it again.
            queued_keys = find_existing_keys(
                requeued, queue.read(queue.partitions_of(requeued)), "row_id"
            )
            dead_letters.update(
                lambda df: skew_aware_join(df, queued_keys, ["row_id"], "left_anti"),
                run.name,
                affected_partitions,
            )
    return run.report(_count_verdicts(classified), classified)


def release_claims(
    run: Run,
    queue: StoredTable,
    mappings: PropertyMappings,
    timeout: timedelta = RUN_TIMEOUT,
) -> RunReport:
    """Reset changes whose claim timed out to PENDING. The report's rows are all stuck claims, released or not."""
    with queue.writer(run.name):
        stuck_claims = run.based_on(queue).stage(
            "stuck",
            lambda: find_stuck_claims(queue.read_open(), mappings, run.as_of, timeout),
        )
        released = stuck_claims.filter(col("next_status") == PENDING)
        partition_counts = queue.partitions_of(released)
        if partition_counts:
            queue.update(lambda df: release(df, released), run.name, partition_counts)
    return run.report({"released": sum(partition_counts.values())}, stuck_claims)


def compact_small_files(run: Run, table: StoredTable, max_folders: int = 8) -> int:
    """Compact partitions that appends have spread over more than ``max_folders`` folders. Returns their count."""
    with table.writer(run.name):
        folder_counts = Counter(part.partition for part in table.parts())
        fragmented_partitions = {
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        }
        if fragmented_partitions:
            table.update(
                lambda df: df, partitions=fragmented_partitions, final_too=True
            )
    return len(fragmented_partitions)


def _count_verdicts(classified: DataFrame) -> dict[str, int]:
    return dict(classified.groupBy("verdict").count().collect())
