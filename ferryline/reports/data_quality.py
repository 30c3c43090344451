"""Data quality checks for the sync's assumptions about its tables and producers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    first,
    lit,
)

from ferryline.functions.json_values import json_type, parse_json_object
from ferryline.operators.queue import deduplicate_changes
from ferryline.settings import (
    FAILED,
    IN_PROGRESS,
    PENDING,
    QUEUE_STATUSES,
    SCHEDULED_SETTINGS,
    SUCCESS,
)
from ferryline.sources.configuration import PropertyMappings
from ferryline.sources.schemas import DatePartition
from ferryline.storage.tables import StoredTable

_VALUE_TYPES = ("null", "string", "number", "boolean", "nested")

# Maps each rule name to a SQL predicate that is true when a change violates the rule.
_QUEUE_RULES = {
    "queue_repeated": "copies > 1",
    "unknown_status": f"sync_status NOT IN {QUEUE_STATUSES}",
    "bad_properties": "unreadable",
    "missing_attempt": f"sync_status IN {(IN_PROGRESS, SUCCESS, FAILED)} AND sync_attempted_at IS NULL",
    "missing_success_time": f"sync_status = '{SUCCESS}' AND sync_succeeded_at IS NULL",
    "missing_error": f"sync_status = '{FAILED}' AND NOT has_error",
    "pending_over_cap": f"sync_status = '{PENDING}' AND retry_count >= {SCHEDULED_SETTINGS.max_failures}",
    "success_before_change": "sync_succeeded_at < last_changed_at",
    "also_dead": "dead",
}


def compute_key_coverage(queue: DataFrame, mappings: PropertyMappings) -> DataFrame:
    """Return every source key that is sent or mapped, with its property and value counts by JSON type.

    This reveals silently dropped keys, unused mappings and keys with mixed types.
    """
    key_columns = ["object_type", "source_key"]
    type_counts = [
        count_if(col("type") == name).alias(f"{name}_count") for name in _VALUE_TYPES
    ]
    observed_keys = (
        deduplicate_changes(queue)
        .select(
            "object_type",
            explode(parse_json_object("properties")).alias("source_key", "value"),
        )
        .select(*key_columns, json_type("value").alias("type"))
        .groupBy(*key_columns)
        .agg(count("*").alias("row_count"), *type_counts)
    )
    return (
        mappings.as_table(queue.sparkSession)
        .join(observed_keys, key_columns, "full")
        .fillna(0)
    )


def count_integrity_violations(
    queue: DataFrame, dead_letters: DataFrame, snapshot: DataFrame, state: DataFrame
) -> DataFrame:
    """Count the ``violations`` of each key and status ``rule`` that the tables do not enforce."""
    changes = (
        queue.select(
            "row_id",
            "sync_status",
            "retry_count",
            "last_changed_at",
            "sync_attempted_at",
            "sync_succeeded_at",
            col("sync_error").isNotNull().alias("has_error"),
            parse_json_object("properties").isNull().alias("unreadable"),
        )
        .transform(_with_copies)
        .join(
            dead_letters.selectExpr("row_id", "true AS dead").distinct(),
            "row_id",
            "left",
        )
    )
    invoices = snapshot.groupBy("id").agg(
        expr("count_if(id IS NULL OR status IS NULL) AS null_rows"),
        expr("min(status) != max(status) AS conflict"),
    )
    violation_counts = [
        changes.selectExpr(
            *(
                f"count_if({predicate}) AS {rule}"
                for rule, predicate in _QUEUE_RULES.items()
            )
        ),
        invoices.selectExpr(
            "coalesce(sum(null_rows), 0) AS snapshot_null",
            "count_if(id IS NOT NULL AND conflict) AS snapshot_conflict",
        ),
        state.groupBy("id").count().selectExpr("count_if(count > 1) AS state_repeated"),
    ]
    return reduce(
        DataFrame.union,
        (df.unpivot([], df.columns, "rule", "violations") for df in violation_counts),
    )


def _with_copies(changes: DataFrame) -> DataFrame:
    first_values = (
        first(name).alias(name) for name in changes.columns if name != "row_id"
    )
    return changes.groupBy("row_id").agg(count("*").alias("copies"), *first_values)


def summarize_table_layout(table: StoredTable, key_column: str) -> DataFrame:
    """Count rows and distinct keys per date partition, or under ``all`` if not partitioned by date."""
    partition_date = (
        table.partition()
        if isinstance(table.spec.partition, DatePartition)
        else lit("all")
    )
    return (
        table.read()
        .groupBy(
            lit(table.spec.name).alias("table_name"), partition_date.alias("date_name")
        )
        .agg(
            count("*").alias("row_count"), count_distinct(key_column).alias("id_count")
        )
    )
