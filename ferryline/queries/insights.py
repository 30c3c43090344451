"""Reports, audits and models. None of them sends requests or modifies the sync tables."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ferryline.functions.times import timestamp_literal
from ferryline.learning.error_templates import assign_templates, collect_errors
from ferryline.learning.failure_risk import (
    RiskModel,
    extract_change_features,
    evaluate_predictions,
)
from ferryline.operators.queue import deduplicate_changes
from ferryline.queries import EXPORT_TIME
from ferryline.queries.rehearsal import ExportSandbox
from ferryline.reports import (
    data_quality,
    deal_links,
    delivery,
    identities,
    invoices,
    lost_writes,
    queue_health,
    sketches,
)
from ferryline.sources.inputs import InputTables
from ferryline.sources.schemas import (
    BATCH_REPLIES,
    DEAD_LETTERS,
    DEAL_REPLIES,
    FEED,
    POLLS,
    QUEUE,
    RECORDS,
    STATE,
    STATUS_HISTORY,
)
from ferryline.storage.folders import Folder

logger = logging.getLogger(__name__)


def sync_dry_run(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Preview what the next run and a full catch-up would fetch, skip and send, per object type."""
    export = InputTables(spark, folder)
    return queue_health.preview_runs(export.read(QUEUE), export.mappings(), as_of)


def queue_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize change volume, outcomes, retries and sync latency per day and object type."""
    return queue_health.summarize_daily_health(InputTables(spark, folder).read(QUEUE))


def backlog_timeline(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the backlog size at each poll over the last four weeks."""
    return queue_health.compute_backlog_per_poll(
        InputTables(spark, folder).read(QUEUE), as_of
    )


def lookback_window_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Count the arrivals that each candidate lookback window would miss or cut short."""
    return queue_health.compare_lookback_windows(InputTables(spark, folder).read(FEED))


def approx_sync_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail sync latency per day and object type."""
    return sketches.estimate_latency_quantiles(InputTables(spark, folder).read(QUEUE))


def approx_distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct records changed per day and week, to show what compaction would save."""
    return sketches.estimate_distinct_records(InputTables(spark, folder).read(QUEUE))


def approx_hot_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find the hot records that dominate the queue, with their approximate change counts."""
    return sketches.find_hot_records(InputTables(spark, folder).read(QUEUE))


def aged_out_changes(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Find unsent changes older than the lookback window, and how much of each was never delivered."""
    export = InputTables(spark, folder)
    return lost_writes.find_aged_out_changes(
        export.read(QUEUE), export.mappings(), as_of
    )


def out_of_order_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes that overwrote a newer change to the same property."""
    export = InputTables(spark, folder)
    return lost_writes.find_stale_overwrites(export.read(QUEUE), export.mappings())


def destination_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find properties whose destination value differs from the last synced value."""
    export = InputTables(spark, folder)
    return lost_writes.detect_mirror_drift(
        export.read(QUEUE), export.mappings(), export.read(RECORDS)
    )


def mapping_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the JSON keys that producers send with the keys that the mappings expect."""
    export = InputTables(spark, folder)
    return data_quality.compute_key_coverage(export.read(QUEUE), export.mappings())


def table_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each key and status constraint on the sync tables."""
    export = InputTables(spark, folder)
    return data_quality.count_integrity_violations(
        export.read(QUEUE),
        export.read(DEAD_LETTERS),
        export.snapshot(),
        export.read(STATE),
    )


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the ids and business keys linked by changes, to find duplicate records and aliases."""
    return identities.cluster_identities(InputTables(spark, folder).read(QUEUE))


def rate_limit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare both syncs' recorded API calls per minute with the sliding one-minute rate limit."""
    export = InputTables(spark, folder)
    return delivery.compute_load_per_minute(
        export.read(BATCH_REPLIES), export.read(DEAL_REPLIES)
    )


def dead_letter_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize dead letters by error category."""
    return delivery.summarize_dead_letter_causes(
        InputTables(spark, folder).read(DEAD_LETTERS)
    )


def snapshot_state_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return all differences between the invoice snapshot and the stored state."""
    export = InputTables(spark, folder)
    return invoices.diff_snapshot_and_state(export.snapshot(), export.read(STATE))


def invoice_status_history(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Build and store each invoice's status history, with validity periods, from the snapshot and polls."""
    export = ExportSandbox(spark, folder)
    history = export.workspace.table(STATUS_HISTORY)
    history.replace(
        invoices.build_status_history(export.snapshot(), as_of, export.read(POLLS))
    )
    return history.read()


def deal_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale or shared cached deal ids, and invoices referenced by no deal or by multiple deals."""
    export = InputTables(spark, folder)
    return deal_links.audit_links(export.read(STATE), export.read(RECORDS))


def missed_deal_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Find deal updates that the invoice sync will never send. Uses the mirror, so reads never fail."""
    export = ExportSandbox(spark, folder)
    return deal_links.find_missed_updates(
        export.snapshot(),
        export.read(STATE),
        export.destination(),
        export.transition_settings(),
    ).drop("error")


def suggest_deal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest deals with a mistyped job key as matches for invoices that have no deal."""
    export = InputTables(spark, folder)
    return deal_links.suggest_links(export.snapshot(), export.read(RECORDS))


def predict_sync_failure(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXPORT_TIME,
    held_out: timedelta = timedelta(days=7),
    model_folder: str | None = None,
) -> DataFrame:
    """Score the changes in the most recent ``held_out`` period with a model trained on older changes.

    A model is trained and saved only if ``model_folder`` does not already contain one. The default is
    a new folder. Its path is logged, along with evaluation metrics for the scored changes that have a
    final outcome.
    """
    export = ExportSandbox(spark, folder)
    run = export.workspace.run("failure_risk", as_of)
    changes = deduplicate_changes(export.read(QUEUE))
    features = run.stage(
        "traits",
        lambda: extract_change_features(
            changes, export.mappings(), export.read(RECORDS)
        ),
    )
    is_recent = col("last_changed_at") >= timestamp_literal(as_of - held_out)
    model_dir = Folder(spark, model_folder) if model_folder else run.folder
    if not RiskModel.is_stored(model_dir):
        RiskModel.train(features.filter(~is_recent)).save(model_dir)
    scored = RiskModel.load(model_dir).score(features.filter(is_recent))
    logger.info(
        "held-out quality of %s: %s",
        model_dir.path,
        run.remember("quality", lambda: evaluate_predictions(scored)),
    )
    return scored.select("row_id", "failure_risk", "label")


def learn_error_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Return every recorded error with its learned message template."""
    export = InputTables(spark, folder)
    tables = (
        export.read(spec) for spec in (QUEUE, DEAD_LETTERS, BATCH_REPLIES, DEAL_REPLIES)
    )
    return assign_templates(collect_errors(*tables))
