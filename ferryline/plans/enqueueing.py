"""Change data capture and backfill jobs. They enqueue changes without sending them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, expr, lit

from ferryline.functions.times import timestamp_literal
from ferryline.operators.backfill import build_backfill_changes, find_missed_values
from ferryline.operators.capture import (
    apply_differences,
    diff_snapshots,
    build_model_snapshot,
)
from ferryline.settings import SCHEDULED_SETTINGS
from ferryline.sources.configuration import PropertyMappings
from ferryline.storage.runs import Run, RunReport
from ferryline.storage.tables import StoredTable


def capture_changes(
    run: Run,
    queue: StoredTable,
    baseline: StoredTable,
    model: DataFrame,
    key_column: str,
    object_type: str,
) -> RunReport:
    """Enqueue the values that differ between ``model`` and ``baseline``, then update the baseline to match.

    ``key_column`` holds the record ids, and the other columns are source keys. The report's rows are the
    changes. Both writes use the same checkpointed diff. After an interruption, the next run applies that
    diff first, so no change is lost or duplicated even if the model has changed since.
    """

    def compute_diff() -> DataFrame:
        metadata_columns = {
            "row_id": expr("uuid()"),
            "object_type": lit(object_type),
            "last_changed_at": timestamp_literal(run.as_of),
        }
        return diff_snapshots(
            baseline.read(), build_model_snapshot(model, key_column)
        ).withColumns(metadata_columns)

    def apply_next_diff() -> tuple[DataFrame, dict]:
        diff_run = Run(
            run.root,
            f"{baseline.spec.name}/comparison-{baseline.version() + 1}",
            run.as_of,
        )
        metric_exprs = {
            "by": lit(run.name),
            "changes": count("properties"),
            "touched": collect_set(baseline.partition()),
        }
        differences = diff_run.stage("differences", compute_diff, **metric_exprs)
        changes = differences.filter("properties IS NOT NULL").drop("content")
        metrics = diff_run.measured("differences")
        if metrics["changes"]:
            queue.append(queue.spec.with_defaults(changes, run.as_of), diff_run.name)
        baseline.update(
            lambda df: apply_differences(df, differences),
            diff_run.name,
            metrics["touched"],
        )
        return changes, metrics

    with queue.writer(run.name), baseline.writer(run.name):
        change_dfs, enqueued_count, diff_owner = [], 0, None
        while diff_owner != run.name:
            changes, metrics = apply_next_diff()
            change_dfs.append(changes)
            enqueued_count, diff_owner = (
                enqueued_count + metrics["changes"],
                metrics["by"],
            )
    return run.report(
        {"enqueued": enqueued_count}, reduce(DataFrame.unionByName, change_dfs)
    )


def backfill_mappings(
    run: Run,
    queue: StoredTable,
    mappings: StoredTable,
    new_mappings: PropertyMappings,
    max_failures: int = SCHEDULED_SETTINGS.max_failures,
) -> RunReport:
    """Add ``new_mappings`` to ``mappings``, and enqueue their latest values previously dropped as unmapped.

    Conflicting mappings are rejected before any write. Mappings are written before the changes, so no
    sync sees those changes as unmapped. The report's rows are the backfilled values. The backfill is
    idempotent, keyed by the new mappings: a rerun at any time appends nothing and reports the same values.
    """
    backfill_run = Run(run.root, f"backfill/{new_mappings.fingerprint()}", run.as_of)
    with queue.writer(run.name), mappings.writer(run.name):
        merged_mappings = PropertyMappings(
            [
                *PropertyMappings.from_table(mappings.read()).entries,
                *new_mappings.entries,
            ]
        )
        mappings.replace(merged_mappings.as_table(run.spark), backfill_run.name)
        versioned_run = backfill_run.based_on(queue)
        missed_values = versioned_run.stage(
            "missed",
            lambda: find_missed_values(queue.read(), new_mappings, max_failures),
            values=count("*"),
        )
        changes = build_backfill_changes(missed_values).withColumn(
            "last_changed_at", timestamp_literal(run.as_of)
        )
        queue.append(queue.spec.with_defaults(changes, run.as_of), backfill_run.name)
    return run.report(versioned_run.measured("missed"), missed_values)
