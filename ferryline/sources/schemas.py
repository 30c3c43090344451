"""Table definitions for the sync: schemas, required columns, defaults and storage layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, StructField, StructType

from ferryline.functions.times import timestamp_literal
from ferryline.settings import PENDING, SUCCESS


@dataclass(frozen=True)
class Partition:
    """A partition column ``name``, derived from ``column``, that lets jobs prune reads and writes.

    Rows matching the SQL predicate ``final_when`` are final and never change again. They are stored in
    a separate subpartition, so updating the other rows does not rewrite them.
    """

    name: str
    column: str
    final_when: str | None = None


class DatePartition(Partition):
    """Partitioning by UTC date."""


class HashPartition(Partition):
    """Hash partitioning into a fixed number of buckets."""


@dataclass(frozen=True)
class TableSpec:
    """The schema, defaults and storage layout of a table.

    Attributes:
        schema: The table schema. Non-nullable columns are required.
        defaults: Default values for columns missing from a load.
        stamps: Columns that default to the load timestamp.
        partition: The partitioning scheme, if any.
        cluster_by: The columns that rows are sorted by within each file.
    """

    name: str
    schema: StructType
    defaults: Mapping[str, object] = field(default_factory=dict)
    stamps: tuple[str, ...] = ()
    partition: Partition | None = None
    cluster_by: tuple[str, ...] = ()

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. ``limit(0)`` tells the optimizer that it is empty."""
        return spark.createDataFrame([], self.schema).limit(0)

    def with_defaults(self, df: DataFrame, as_of: datetime) -> DataFrame:
        """Select exactly the declared columns, filling missing ones with their default or null."""
        input_columns = set(df.columns)

        def build_default_column(column: StructField) -> Column:
            is_load_timestamp = column.name in self.stamps
            value = (
                timestamp_literal(as_of)
                if is_load_timestamp
                else lit(self.defaults.get(column.name))
            )
            return value.cast(column.dataType).alias(column.name)

        return df.select(
            *(
                c.name if c.name in input_columns else build_default_column(c)
                for c in self.schema
            )
        )

    def enforce(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns. A null in a required column fails the write."""

        def build_validated_expr(column: StructField) -> str:
            expr = f"CAST({column.name} AS {column.dataType.simpleString()})"
            if not column.nullable:
                expr = f"coalesce({expr}, raise_error('{self.name}.{column.name} is required'))"
            return f"{expr} AS {column.name}"

        return df.selectExpr(*map(build_validated_expr, self.schema))


def _with_change_columns(schema: StructType, *, validated: bool = True) -> StructType:
    nullable = not validated
    return (
        schema.add("row_id", "string", nullable)
        .add("object_type", "string", nullable)
        .add("target_id", "string")
        .add("business_key", "string")
        .add("business_key_property", "string")
        .add("properties", "string", nullable)
        .add("last_changed_at", "timestamp", nullable)
    )


# The change columns supplied by the producer, excluding the sync's own tracking columns.
CHANGE_COLUMNS = tuple(_with_change_columns(StructType()).names)

# One row per record change. The producer may emit duplicates, but only exact ones.
QUEUE = TableSpec(
    "change_queue",
    _with_change_columns(StructType())
    .add("sync_attempted_at", "timestamp")
    .add("sync_succeeded_at", "timestamp")
    .add("sync_status", "string", nullable=False)
    .add("sync_error", "string")
    .add("retry_count", "long", nullable=False),
    defaults={"sync_status": PENDING, "retry_count": 0},
    partition=DatePartition(
        "change_date", "last_changed_at", final_when=f"sync_status = '{SUCCESS}'"
    ),
    cluster_by=("object_type", "sync_status"),
)

# The outcome of each change processed by a run.
OUTCOMES = TableSpec(
    "outcomes",
    StructType()
    .add("row_id", "string", nullable=False)
    .add("sent_at", "timestamp", nullable=False)
    .add("batch_id", "string")
    .add("item_no", "integer")
    .add("outcome", "string", nullable=False)
    .add("sync_error", "string"),
)

# Raw changes from the producer: unvalidated, and possibly incomplete, duplicated or late.
FEED = TableSpec(
    "change_feed",
    _with_change_columns(
        StructType()
        .add("arrival_id", "long", nullable=False)
        .add("received_at", "timestamp", nullable=False),
        validated=False,
    )
    .add("sync_status", "string")
    .add("retry_count", "long"),
)

REJECTED_ARRIVALS = TableSpec(
    "rejected_arrivals",
    StructType(list(FEED.schema)).add("bad_column", "string", nullable=False),
    partition=DatePartition("receive_date", "received_at"),
)

# Changes that exhausted their retries.
DEAD_LETTERS = TableSpec(
    "dead_letters",
    _with_change_columns(StructType())
    .add("sync_attempted_at", "timestamp")
    .add("sync_error", "string")
    .add("retry_count", "long", nullable=False)
    .add("dlq_inserted_at", "timestamp", nullable=False),
    stamps=("dlq_inserted_at",),
    partition=DatePartition("insert_date", "dlq_inserted_at"),
)

# Each invoice's last synced (or first observed) status and its cached deal ID.
STATE = TableSpec(
    "invoice_state",
    StructType()
    .add("id", "string", nullable=False)
    .add("last_known_status", "string", nullable=False)
    .add("first_seen_at", "timestamp")
    .add("last_updated_at", "timestamp")
    .add("target_id", "string")
    .add("last_sync_status", "string")
    .add("last_sync_error", "string")
    .add("audit_note", "string"),
    stamps=("first_seen_at", "last_updated_at"),
    partition=HashPartition("bucket", "id"),
    cluster_by=("id",),
)

# Each invoice's current status (SNAPSHOT) and its status as observed at each poll (POLLS).
SNAPSHOT = TableSpec(
    "invoice_snapshot", StructType().add("id", "string").add("status", "string")
)

POLLS = TableSpec(
    "invoice_polls",
    StructType(list(SNAPSHOT.schema)).add("polled_at", "timestamp", nullable=False),
)

STATUS_HISTORY = TableSpec(
    "invoice_status_history",
    StructType()
    .add("id", "string", nullable=False)
    .add("valid_from", "timestamp", nullable=False)
    .add("valid_to", "timestamp")
    .add("status", "string", nullable=False)
    .add("previous_status", "string")
    .add("observations", "long", nullable=False),
    cluster_by=("id",),
)

# A mirror of the destination, with one row per object type and ID.
RECORDS = TableSpec(
    "crm_records",
    StructType()
    .add("target_id", "string", nullable=False)
    .add("object_type", "string", nullable=False)
    .add("business_key", "string")
    .add("business_key_property", "string")
    .add("job_key", "string")
    .add("pipeline", "string")
    .add("dealstage", "string")
    .add("status_code", "string")
    .add("properties", "string")
    .add("locked_until", "timestamp"),
    cluster_by=("object_type", "target_id"),
)

MAPPINGS = TableSpec(
    "property_mappings",
    StructType()
    .add("object_type", "string", nullable=False)
    .add("source_key", "string", nullable=False)
    .add("target_property", "string", nullable=False),
)

WON_STAGES = TableSpec(
    "won_stages",
    StructType()
    .add("pipeline", "string", nullable=False)
    .add("won_stage", "string", nullable=False),
)

# API logs: batch requests, the response to each attempt, and single-deal updates.
SENT_BATCHES = TableSpec(
    "sent_batches",
    StructType()
    .add("batch_id", "long", nullable=False)
    .add("object_type", "string", nullable=False)
    .add("sent_at", "timestamp", nullable=False)
    .add(
        "inputs",
        ArrayType(StructType().add("row_id", "string").add("target_key", "string")),
        nullable=False,
    ),
)

BATCH_REPLIES = TableSpec(
    "batch_replies",
    StructType()
    .add("batch_id", "long", nullable=False)
    .add("attempt", "integer", nullable=False)
    .add("called_at", "timestamp", nullable=False)
    .add("http_status", "integer")
    .add("retry_after", "integer")
    .add("body", "string")
    .add("error", "string"),
)

DEAL_REPLIES = TableSpec(
    "deal_replies",
    StructType()
    .add("call_id", "long", nullable=False)
    .add("entity_id", "string", nullable=False)
    .add("transition", "string", nullable=False)
    .add("target_id", "string", nullable=False)
    .add("called_at", "timestamp", nullable=False)
    .add("http_status", "integer")
    .add("error", "string"),
)

# Response errors that match no item in their batch, and so do not mark any change as failed.
ORPHAN_ERRORS = TableSpec(
    "orphan_errors",
    StructType([BATCH_REPLIES.schema[name] for name in ("batch_id", "attempt")])
    .add("entry_no", "integer", nullable=False)
    .add("target_key", "string")
    .add("reason", "string", nullable=False)
    .add("message", "string"),
)

# Logged deal updates that have already been merged into the state table.
APPLIED_REPLIES = TableSpec(
    "applied_replies",
    StructType([DEAL_REPLIES.schema[name] for name in ("call_id", "called_at")]),
    partition=DatePartition("call_date", "called_at"),
)

# Keys whose search failed or returned incomplete results.
FAILED_SEARCHES = TableSpec(
    "failed_searches",
    StructType()
    .add("key", "string", nullable=False)
    .add("error", "string", nullable=False)
    .add("searched_at", "timestamp", nullable=False),
    stamps=("searched_at",),
    partition=DatePartition("search_date", "searched_at"),
)


def build_model_baseline_spec(model: str) -> TableSpec:
    """Build the spec for a warehouse model's last change-capture baseline, stored as one JSON object per record."""
    return TableSpec(
        f"base_of_{model}",
        StructType()
        .add("target_id", "string", nullable=False)
        .add("content", "string", nullable=False),
        partition=HashPartition("bucket", "target_id"),
    )
