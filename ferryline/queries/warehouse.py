"""Warehouse integration: capture changes from warehouse models and run the sync over catalog tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, max_by, struct

from ferryline.functions.addresses import ADDRESS_COLUMNS
from ferryline.functions.json_values import stringify_nested, value_columns
from ferryline.functions.times import timestamp_literal
from ferryline.operators.capture import build_model_snapshot
from ferryline.plans.catalog_sync import INPUT_TABLES, OUTPUT_TABLES, run_catalog_cycle
from ferryline.plans.cycle import TRANSITION_SYNC, raise_on_failed_jobs
from ferryline.plans.enqueueing import backfill_mappings, capture_changes
from ferryline.queries import EXPORT_TIME
from ferryline.queries.rehearsal import ExportSandbox
from ferryline.settings import DEAD
from ferryline.sources.configuration import PropertyMappings
from ferryline.sources.schemas import (
    DEAD_LETTERS,
    MAPPINGS,
    POLLS,
    QUEUE,
    SNAPSHOT,
    STATE,
    WON_STAGES,
    build_model_baseline_spec,
)
from ferryline.storage.folders import generate_unique_name
from ferryline.storage.named_tables import quote_sql_string

PROVENANCE_MAPPINGS = PropertyMappings.from_dict(
    dict.fromkeys(
        ("contacts", "companies", "deals"),
        {"src_origin": "origin", "src_rev": "revision"},
    )
)

# Each invoice's status at its latest non-conflicting observation. On a tie, a poll overrides the initial snapshot.
_CREATE_SNAPSHOT_VIEW = """
    CREATE VIEW {view} AS
    SELECT id, max_by(only_status, struct(polled_at, is_poll)) AS status
    FROM (
        SELECT id, polled_at, is_poll, min(status) AS only_status FROM {sightings}
        WHERE id IS NOT NULL GROUP BY id, polled_at, is_poll HAVING min(status) = max(status)
    )
    GROUP BY id
"""


def capture_source_changes(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXPORT_TIME,
    last_captured: date = date(2001, 1, 1),
) -> DataFrame:
    """Enqueue the changes to customer totals since ``last_captured``. Returns the enqueued changes."""
    workspace = ExportSandbox(spark, folder).workspace
    customers, orders = (
        spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ("customer", "orders")
    )
    previous_totals = _aggregate_customer_totals(
        customers, orders.filter(col("o_orderdate") < last_captured)
    )
    queue = workspace.table(QUEUE)
    baseline = workspace.table(
        build_model_baseline_spec("customer_totals"),
        initial=build_model_snapshot(previous_totals, "c_custkey"),
    )
    current_totals = _aggregate_customer_totals(customers, orders)
    run = workspace.run("capture_changes", as_of)
    captured = capture_changes(
        run, queue, baseline, current_totals, "c_custkey", "companies"
    ).rows
    parsed_properties = from_json(
        "properties", "src_title string, src_turnover double, src_tier string"
    )
    queued = queue.read().join(captured.select("row_id", "kind"), "row_id")
    return queued.withColumn("carried", parsed_properties).select(
        "target_id", "kind", "carried.*", "row_id"
    )


def backfill_new_mappings(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXPORT_TIME,
    added: PropertyMappings = PROVENANCE_MAPPINGS,
) -> DataFrame:
    """Add mappings and enqueue the values previously dropped as unmapped. Returns each value and its change."""
    export = ExportSandbox(spark, folder)
    run = export.workspace.run("backfill_mappings", as_of)
    backfilled = backfill_mappings(
        run, export.table(QUEUE), export.table(MAPPINGS), added
    ).rows
    return backfilled.select(
        *ADDRESS_COLUMNS,
        "property",
        "source_row_id",
        *value_columns(stringify_nested(col("value"))),
        "new_row_id",
    )


def catalog_cycle(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXPORT_TIME,
    later: timedelta = timedelta(days=2),
) -> DataFrame:
    """Run a cycle over catalog tables, then rerun the invoice sync once the snapshot view includes the polls.

    The tables are copies in a new scratch database. Returns every id in the final queue, dead-letter
    and state tables.
    """
    export = ExportSandbox(spark, folder)
    database = f"rehearsal_{generate_unique_name()}"
    workspace = export.workspace
    destination = export.destination()
    observations_table = f"{database}.invoice_sightings"
    table_names = {
        spec.name: f"{database}.{spec.name}" for spec in OUTPUT_TABLES + INPUT_TABLES
    }
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {quote_sql_string((workspace.folder / database).qualified_path())}"
    )
    for spec in (*OUTPUT_TABLES, MAPPINGS, WON_STAGES):
        export.read(spec).write.saveAsTable(table_names[spec.name], "parquet")
    initial_snapshot = export.snapshot().withColumns(
        {"polled_at": timestamp_literal(as_of), "is_poll": lit(False)}
    )
    initial_snapshot.write.saveAsTable(observations_table, "parquet")
    spark.sql(
        _CREATE_SNAPSHOT_VIEW.format(
            view=table_names[SNAPSHOT.name], sightings=observations_table
        )
    )

    raise_on_failed_jobs(run_catalog_cycle(workspace, table_names, as_of, destination))
    export.read(POLLS).withColumn("is_poll", lit(True)).write.insertInto(
        observations_table
    )
    raise_on_failed_jobs(
        run_catalog_cycle(
            workspace, table_names, as_of + later, destination, only=[TRANSITION_SYNC]
        )
    )
    return _union_stored_ids(
        *(spark.table(table_names[spec.name]) for spec in (QUEUE, DEAD_LETTERS, STATE))
    )


def _aggregate_customer_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate fulfilled orders per customer: name, exact total and the priority of the latest order."""
    totals = (
        orders.filter("o_orderstatus = 'F'")
        .groupBy(col("o_custkey").alias("c_custkey"))
        .agg(
            F.sum(col("o_totalprice").cast("decimal(28,2)")).alias("src_turnover"),
            max_by("o_orderpriority", struct("o_orderdate", "o_orderkey")).alias(
                "src_tier"
            ),
        )
    )
    return customers.selectExpr("c_custkey", "c_name AS src_title").join(
        totals, "c_custkey"
    )


def _union_stored_ids(
    queue: DataFrame, dead_letters: DataFrame, state: DataFrame
) -> DataFrame:
    queue_rows = queue.selectExpr(
        f"'{QUEUE.name}' AS table_name",
        "row_id AS id",
        "sync_status AS status",
        "sync_attempted_at AS stamped_at",
    )
    dead_letter_rows = (
        dead_letters.groupBy(col("row_id").alias("id"))
        .agg(F.max("dlq_inserted_at").alias("stamped_at"))
        .withColumns({"table_name": lit(DEAD_LETTERS.name), "status": lit(DEAD)})
    )
    state_rows = state.selectExpr(
        f"'{STATE.name}' AS table_name",
        "id",
        "last_known_status AS status",
        "last_updated_at AS stamped_at",
        "last_sync_status",
        "audit_note",
    )
    return (
        queue_rows.distinct()
        .unionByName(dead_letter_rows)
        .unionByName(state_rows.distinct(), allowMissingColumns=True)
    )
