"""Entry points for table setup, table maintenance and the full scheduled cycle."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from ferryline.functions.times import timestamp_literal, utc_date
from ferryline.operators.feed import INSERTED
from ferryline.plans.cycle import SyncTables, raise_on_failed_jobs, run_cycle
from ferryline.plans.maintenance import (
    create_table,
    load_feed,
    move_to_dead_letters,
    redrive_deliverable_changes,
    release_claims,
)
from ferryline.queries import EXPORT_TIME
from ferryline.queries.rehearsal import ExportSandbox
from ferryline.reports.data_quality import summarize_table_layout
from ferryline.settings import DEAD
from ferryline.sources.schemas import (
    DEAD_LETTERS,
    FEED,
    QUEUE,
    RECORDS,
    REJECTED_ARRIVALS,
    STATE,
)
from ferryline.storage.tables import StoredTable


def create_sync_tables(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Create the queue, dead-letter and state tables from the export. Returns their row counts by date."""
    export = ExportSandbox(spark, folder)
    layouts = []
    for spec, key_column in (
        (QUEUE, "row_id"),
        (DEAD_LETTERS, "row_id"),
        (STATE, "id"),
    ):
        table = export.workspace.table(spec)
        create_table(table, export.read_as_stored(spec), as_of)
        layouts.append(summarize_table_layout(table, key_column))
    return reduce(DataFrame.unionByName, layouts)


def load_change_feed(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Append the producer's valid new arrivals to the queue. Returns each arrival's classification."""
    export = ExportSandbox(spark, folder)
    run = export.workspace.run("load_feed", as_of)
    rejected = export.workspace.table(REJECTED_ARRIVALS)
    classified = load_feed(run, export.table(QUEUE), rejected, export.read(FEED)).rows
    queue_fields = struct(
        "sync_status", "retry_count", utc_date("last_changed_at").alias("change_date")
    )
    return classified.withColumn(
        "queued", when(col("verdict") == INSERTED, queue_fields)
    ).select("arrival_id", "row_id", "verdict", "bad_column", "queued.*")


def move_dead_letters(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Move changes that exhausted their retries to the dead-letter table. Returns each change's location."""
    export = ExportSandbox(spark, folder)
    queue = export.table(QUEUE)
    dead_letters = export.table(DEAD_LETTERS)
    move_to_dead_letters(
        export.workspace.run("move_dead_letters", as_of), queue, dead_letters
    )
    queued = queue.read().selectExpr("row_id", "timestamp(NULL) AS dlq_inserted_at")
    return (
        queued.unionByName(dead_letters.read().select(*queued.columns))
        .groupBy("row_id")
        .agg(
            bool_or(isnull("dlq_inserted_at")).alias("in_queue"),
            count("dlq_inserted_at").alias("dead_rows"),
            F.min("dlq_inserted_at").alias("first_inserted_at"),
        )
    )


def redrive_dead_letters(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Requeue the dead letters that are now deliverable. Returns each dead letter's classification."""
    export = ExportSandbox(spark, folder)
    run = export.workspace.run("redrive", as_of)
    queue = export.table(QUEUE)
    classified = redrive_deliverable_changes(
        run, queue, export.table(DEAD_LETTERS), export.mappings(), export.read(RECORDS)
    ).rows
    return classified.select(
        "row_id", "object_type", "verdict", "sync_status", "retry_count"
    )


def release_stuck_claims(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Release the claims that never received a reply. Returns every stuck change and its cause."""
    export = ExportSandbox(spark, folder)
    run = export.workspace.run("release_claims", as_of)
    return release_claims(run, export.table(QUEUE), export.mappings()).rows.drop(
        "last_changed_at"
    )


def scheduled_cycle(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Run one full cycle. Returns the number of distinct ids and of updated ids per table and status."""
    export = ExportSandbox(spark, folder)
    tables = SyncTables(
        export.table(QUEUE), export.table(DEAD_LETTERS), export.table(STATE)
    )
    reports = run_cycle(
        export.workspace.run("cycle", as_of),
        tables,
        export.snapshot(),
        export.mappings(),
        export.destination(),
        export.transition_settings(),
    )
    raise_on_failed_jobs(reports)

    def select_statuses(
        table: StoredTable, key_column: str, status: Column, timestamp_column: str
    ) -> DataFrame:
        return table.read().select(
            lit(table.spec.name).alias("table_name"),
            status.alias("status"),
            col(key_column).alias("key"),
            (col(timestamp_column) == timestamp_literal(as_of)).alias("touched"),
        )

    return (
        select_statuses(tables.queue, "row_id", col("sync_status"), "sync_attempted_at")
        .unionByName(
            select_statuses(tables.dead_letters, "row_id", lit(DEAD), "dlq_inserted_at")
        )
        .unionByName(
            select_statuses(
                tables.state, "id", col("last_known_status"), "last_updated_at"
            )
        )
        .groupBy("table_name", "status", "key")
        .agg(bool_or("touched").alias("touched"))
        .groupBy("table_name", "status")
        .agg(count("*").alias("id_count"), count_if("touched").alias("touched"))
    )
