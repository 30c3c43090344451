"""Tests for change data capture on models, mapping backfills and the catalog sync cycle. All data is synthetic."""

import json

import pytest

from ferryline import cli
from ferryline.delivery.mirror import MirrorDestination
from ferryline.plans.catalog_sync import run_catalog_cycle
from ferryline.plans.cycle import get_job_errors
from ferryline.plans.enqueueing import backfill_mappings, capture_changes
from ferryline.sources import schemas
from ferryline.sources.configuration import PropertyMappings
from ferryline.sources.schemas import (
    DEAD_LETTERS,
    QUEUE,
    RECORDS,
    STATE,
    WON_STAGES,
    build_model_baseline_spec,
)
from ferryline.storage.folders import generate_unique_name
from ferryline.storage.named_tables import CatalogTable
from tests.support import (
    MAPPINGS,
    NOW,
    SimulatedCrash,
    collect_by_key,
    change,
    make_deal,
    collect_dicts,
    make_df,
    minutes_from_now,
    record,
    stop,
    make_state_row,
)

ADDED_MAPPINGS = PropertyMappings.from_dict(
    {"contacts": {"src_rev": "revision", "src_origin": "origin"}}
)


def read_enqueued_changes(workspace, minute):
    rows = [
        row
        for row in collect_dicts(workspace.table(QUEUE).read())
        if row["last_changed_at"] == minutes_from_now(minute)
    ]
    assert all(
        (row["sync_status"], row["retry_count"]) == ("PENDING", 0) for row in rows
    )
    return sorted(
        (row["target_id"] or row["business_key"], json.loads(row["properties"]))
        for row in rows
    )


@pytest.fixture
def capture(spark, workspace):
    def run_capture(minute, *rows):
        model_df = spark.createDataFrame(
            rows, "id int, name string, total int"
        ).coalesce(1)
        tables = workspace.table(QUEUE), workspace.table(
            build_model_baseline_spec("totals")
        )
        report = capture_changes(
            workspace.run("capture", minutes_from_now(minute)),
            *tables,
            model_df,
            "id",
            "companies",
        )
        return report.counters["enqueued"]

    return run_capture


def test_capture_enqueues_only_changed_values_once_despite_crashes(
    capture, workspace, with_stops
):
    with_stops(
        lambda: capture(0, (1, "7", 7), (1, "7", 7), (2, "b", None), (3, None, None))
    )
    assert read_enqueued_changes(workspace, 0) == [
        ("1", {"name": "7", "total": 7}),
        ("2", {"name": "b"}),
    ]
    assert capture(5, (1, None, 7), (2, "b", 0), (3, "", None)) == 2
    assert read_enqueued_changes(workspace, 5) == [
        ("2", {"total": 0}),
        ("3", {"name": ""}),
    ]
    assert capture(10, (1, None, 7), (2, "b", 0), (3, "", None)) == 0
    assert workspace.table(QUEUE).version() == 2


def test_capture_recovers_previous_run_that_crashed_between_writes(
    capture, workspace, monkeypatch
):
    capture(0, (1, "a", 1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("ferryline.plans.enqueueing.apply_differences", stop)
        capture(5, (1, "a", 2))
    capture(10, (1, "a", 1))
    assert (
        read_enqueued_changes(workspace, 5),
        read_enqueued_changes(workspace, 10),
    ) == ([("1", {"total": 2})], [("1", {"total": 1})])


@pytest.mark.parametrize(
    "rows, problem",
    [([(1, "a", 1), (1, "b", 1)], "different rows"), ([(None, "a", 1)], "a key")],
)
def test_capture_rejects_model_with_conflicting_or_null_keys(
    capture, workspace, rows, problem
):
    with pytest.raises(Exception, match=problem):
        capture(0, *rows)
    assert not workspace.table(QUEUE).exists()


def test_backfill_enqueues_latest_previously_unmapped_values_once(
    spark, workspace, with_stops
):
    def make_synced_change(row_id, minute, properties, **columns):
        return change(
            row_id,
            last_changed_at=minutes_from_now(minute),
            properties=properties,
            sync_status="SUCCESS",
            **columns,
        )

    email_key = {
        "target_id": None,
        "business_key": "a@x.example",
        "business_key_property": "email",
    }
    rows = [
        make_synced_change("old", -9, '{"src_rev": 1, "src_origin": [1]}'),
        make_synced_change("new", -8, '{"src_rev": "2", "src_origin": null}'),
        make_synced_change("overtaken", -9, '{"src_rev": 1}', target_id="2"),
        change("waiting", target_id="2", properties='{"src_rev": 3}'),
        make_synced_change("future", 60, '{"src_rev": false}', **email_key),
    ]
    queue = workspace.table(QUEUE, make_df(spark, QUEUE, rows))
    mappings_table = workspace.table(schemas.MAPPINGS, MAPPINGS.as_table(spark))
    conflicting_mappings = PropertyMappings.from_dict(
        {"contacts": {"src_rev": "email"}}
    )
    with pytest.raises(ValueError, match="two source keys"):
        backfill_mappings(
            workspace.run("backfill", NOW), queue, mappings_table, conflicting_mappings
        )
    assert not mappings_table.exists()

    with_stops(
        lambda: backfill_mappings(
            workspace.run("backfill", NOW), queue, mappings_table, ADDED_MAPPINGS
        )
    )
    backfill_mappings(
        workspace.run("backfill", minutes_from_now(5)),
        queue,
        mappings_table,
        ADDED_MAPPINGS,
    )
    assert read_enqueued_changes(workspace, 0) == [
        ("1", {"src_origin": [1], "src_rev": "2"}),
        ("a@x.example", {"src_rev": False}),
    ]
    assert len(collect_by_key(queue.read(), "row_id", "sync_status")) == len(rows) + 2
    assert PropertyMappings.from_table(mappings_table.read()).entries == sorted(
        MAPPINGS.entries + ADDED_MAPPINGS.entries
    )


@pytest.fixture
def names(spark, tmp_path):
    database = f"shop_{generate_unique_name()}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path / database}'")
    tables = [
        (QUEUE, [change("due"), change("spent", sync_status="FAILED", retry_count=5)]),
        (DEAD_LETTERS, []),
        (STATE, [make_state_row("12", "QO", "7")]),
        (WON_STAGES, [{"pipeline": "sales", "won_stage": "won"}]),
        (RECORDS, [record("1"), make_deal("7")]),
    ]
    for spec, rows in tables:
        make_df(spark, spec, rows).write.saveAsTable(f"{database}.{spec.name}")
    MAPPINGS.as_table(spark).createOrReplaceTempView("shop_mappings")
    spark.sql("SELECT 12 AS id, 'WO' AS status").createOrReplaceTempView(
        "shop_invoices"
    )
    views = {"invoice_snapshot": "shop_invoices", "property_mappings": "shop_mappings"}
    return {spec.name: f"{database}.{spec.name}" for spec, _ in tables} | views


def test_restarted_catalog_cycle_preserves_rows_inserted_after_crash(
    spark, workspace, names, monkeypatch
):
    mirror = MirrorDestination(spark.table(names[RECORDS.name]))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CatalogTable, "publish", stop)
        run_catalog_cycle(workspace, names, NOW, mirror)
    make_df(spark, QUEUE, [change("meanwhile")]).write.insertInto(names[QUEUE.name])
    monkeypatch.setattr(MirrorDestination, "update_batches", stop)

    for _ in range(2):
        assert get_job_errors(run_catalog_cycle(workspace, names, NOW, mirror)) == {}
    queue_df, dead_letters_df, state_df = (
        spark.table(names[spec.name]) for spec in (QUEUE, DEAD_LETTERS, STATE)
    )
    assert collect_by_key(queue_df, "row_id", "sync_status") == {
        "due": "SUCCESS",
        "meanwhile": "PENDING",
    }
    assert collect_by_key(dead_letters_df, "row_id", "dlq_inserted_at") == {
        "spent": NOW
    }
    assert collect_by_key(state_df, "id", "last_known_status") == {"12": "WO"}


def test_missing_table_or_column_is_reported_as_job_error(spark, workspace, names):
    spark.table(names[QUEUE.name]).drop("business_key").write.saveAsTable(
        f"{names[QUEUE.name]}_narrow"
    )
    invalid_tables = {
        **names,
        QUEUE.name: f"{names[QUEUE.name]}_narrow",
        "invoice_snapshot": "no_such_view",
    }
    errors = get_job_errors(
        run_catalog_cycle(workspace, invalid_tables, NOW, destination=None)
    )
    assert (
        "business_key" in errors["queue_sync"]
        and "no_such_view" in errors["transition_sync"]
    )


def test_cli_runs_capture_backfill_and_catalog_cycle(spark, workspace, names, tmp_path):
    def run_cli(job, minute, *options, exit_code=0):
        table_args = [f"--table={name}={source}" for name, source in names.items()]
        location_args = [
            "--workspace",
            workspace.folder.path,
            "--inputs",
            str(tmp_path),
            *table_args,
        ]
        assert (
            cli.main(
                [
                    job,
                    *location_args,
                    "--as-of",
                    minutes_from_now(minute).isoformat(),
                    "--mirror",
                    *options,
                ],
                spark,
            )
            == exit_code
        )

    spark.sql("SELECT 7 AS id, 3 AS src_rev").createOrReplaceTempView("revisions")
    (tmp_path / "added.json").write_text('{"deals": {"src_rev": "revision"}}')
    run_cli("create-tables", 0)
    run_cli(
        "capture-changes",
        1,
        "--model",
        "revisions",
        "--model-key",
        "id",
        "--object-type",
        "deals",
    )
    assert read_enqueued_changes(workspace, 1) == [("7", {"src_rev": 3})]
    run_cli("backfill-mappings", 2, "--added-mappings", str(tmp_path / "added.json"))
    run_cli("sync-queue", 3)
    deals_df = workspace.table(QUEUE).read().filter("object_type = 'deals'")
    assert collect_by_key(deals_df, "target_id", "sync_status") == {"7": "SUCCESS"}
    run_cli("catalog-cycle", 0, "--mappings", str(tmp_path / "added.json"), exit_code=1)
    run_cli("catalog-cycle", 0)
    assert collect_by_key(spark.table(names[QUEUE.name]), "row_id", "sync_status") == {
        "due": "SUCCESS"
    }
