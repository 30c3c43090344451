"""Previews of outgoing data: mapped properties, request items, batches and compacted updates."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ferryline.functions.addresses import ADDRESS_COLUMNS
from ferryline.functions.json_values import value_columns
from ferryline.operators.batching import assign_batches, build_requests
from ferryline.operators.folding import (
    apply_to_records,
    classify_updates,
    collapse_changes,
    explode_record_properties,
)
from ferryline.operators.mapping import (
    is_sendable,
    apply_mappings,
    explode_typed_properties,
    with_payloads,
)
from ferryline.operators.queue import select_backlog, deduplicate_changes, is_eligible
from ferryline.queries import EXPORT_TIME
from ferryline.queries.rehearsal import ExportSandbox
from ferryline.settings import BACKLOG_SETTINGS
from ferryline.sources.inputs import InputTables
from ferryline.sources.schemas import QUEUE, RECORDS
from ferryline.storage.folders import materialize


def map_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Map each change's source keys to destination properties, one per row, preserving JSON types."""
    export = InputTables(spark, folder)
    return explode_typed_properties(
        deduplicate_changes(export.read(QUEUE)), export.mappings()
    )


def build_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each change's request payload and target key, or the reason it cannot be sent."""
    export = InputTables(spark, folder)
    return with_payloads(
        deduplicate_changes(export.read(QUEUE)), export.mappings()
    ).select(
        "row_id",
        "object_type",
        "property_count",
        "skip_reason",
        "target_key",
        "id_property",
        "payload",
    )


def batch_requests(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Batch the backlog into ordered requests and store them. Returns each request with its JSON body."""
    export = ExportSandbox(spark, folder)
    run = export.workspace.run("plan_requests", as_of)
    payloads = export.backlog_payloads(run)
    return run.stage(
        "requests", lambda: build_requests(payloads, BACKLOG_SETTINGS)
    ).selectExpr(
        "object_type",
        "batch_no",
        "size(inputs) AS item_count",
        "inputs[0].row_id AS first_row_id",
        "element_at(inputs, -1).row_id AS last_row_id",
        "body",
    )


def sharded_batches(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shard the backlog across parallel senders, preserving the order of each record's changes."""
    export = InputTables(spark, folder)
    sendable = apply_mappings(
        select_backlog(export.read(QUEUE)), export.mappings()
    ).filter(is_sendable())
    items = materialize(
        sendable.select("row_id", "object_type", "target_key", "last_changed_at")
    )
    return assign_batches(items, replace(BACKLOG_SETTINGS, shards=shards)).select(
        "row_id", "object_type", "target_key", "shard", "batch_no", "item_no"
    )


def compact_pending_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the backlog to the latest value per record and property, to reduce the request count."""
    export = InputTables(spark, folder)
    return collapse_changes(
        select_backlog(export.read(QUEUE)), export.mappings()
    ).select(
        *ADDRESS_COLUMNS,
        "property",
        "rank.row_id",
        "change_count",
        *value_columns(col("value")),
    )


def suppress_noop_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report, for each record with eligible changes, whether they would be a no-op at the destination."""
    export = InputTables(spark, folder)
    return classify_updates(
        export.read(QUEUE).filter(is_eligible()),
        export.mappings(),
        export.read(RECORDS),
    )


def apply_changes_to_mirror(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Store the mirror as it would be after a catch-up. Returns its properties and their provenance."""
    export = ExportSandbox(spark, folder)
    mirror = export.table(RECORDS)
    run = export.workspace.run("advance_mirror", as_of)
    changes = export.read(QUEUE).filter(is_eligible())
    mappings = export.mappings()
    updated_records = run.stage(
        "applied", lambda: apply_to_records(mirror.read(), changes, mappings, as_of)
    )
    mirror.replace(updated_records, run.name)
    return explode_record_properties(updated_records)
