"""Tests for the CLI entry points and the scheduled sync cycle."""

import json

import pytest

from ferryline import cli
from ferryline.plans import cycle
from ferryline.queries.__main__ import main as run_query
from ferryline.queries.expected import load_expected_sql, with_shared_ctes
from ferryline.queries.rehearsal import select_sync_states
from ferryline.sources.schemas import QUEUE, STATE
from tests.awkward_export import INVOICE_IDS, write_edge_case_export
from tests.stub_crm import StubCrm
from tests.support import NOW, normalize_for_comparison, run_duckdb_sql, stop


@pytest.fixture
def export(tmp_path):
    return write_edge_case_export(tmp_path / "export")


@pytest.fixture
def command(spark, workspace, export, capsys):
    """Return a function that runs a job, checks its exit code against its status and returns its report."""

    def run_job(job, *options):
        common_args = [
            "--workspace",
            workspace.folder.path,
            "--inputs",
            export,
            "--as-of",
            NOW.isoformat(),
        ]
        exit_code = cli.main([job, *common_args, *options], spark)
        report = json.loads(capsys.readouterr().out)
        assert exit_code == {"ok": 0, "error": 1}[report["status"]]
        return report

    return run_job


def test_restarted_cycle_runs_only_unfinished_jobs(
    command, workspace, export, monkeypatch
):
    assert command("create-tables")["created"] == [
        "change_queue",
        "dead_letters",
        "invoice_state",
    ]
    assert command("create-tables")["created"] == []

    with workspace.table(QUEUE).writer("another job"):
        first_run_jobs = command("cycle", "--mirror")["jobs"]
    assert [job["status"] for job in first_run_jobs.values()] == [
        "error",
        "error",
        "ok",
    ]
    assert "another job" in first_run_jobs["queue_sync"]["error"]

    monkeypatch.setattr(cycle, "sync_transitions", stop)
    restart_report = command("cycle", "--mirror")
    assert restart_report["status"] == "ok"
    assert (
        restart_report["jobs"]["transition_sync"] == first_run_jobs["transition_sync"]
    )

    not_exhausted_sql = (
        "FROM synced_queue WHERE sync_status <> 'FAILED' OR retry_count < 5"
    )
    expected_queue = run_duckdb_sql(export, with_shared_ctes(not_exhausted_sql))
    assert normalize_for_comparison(
        select_sync_states(workspace.table(QUEUE)).toArrow()
    ) == normalize_for_comparison(expected_queue)
    state = workspace.table(STATE).read().distinct().toArrow()
    assert normalize_for_comparison(state) == normalize_for_comparison(
        run_duckdb_sql(export, load_expected_sql("transition_sync"))
    )


def test_sync_queue_applies_settings_and_mappings_file(command, tmp_path):
    mappings_path = tmp_path / "mappings.json"
    mappings_path.write_text("{}")
    command("create-tables")
    options = [
        "--window-minutes",
        "none",
        "--max-rows",
        "7",
        "--mappings",
        str(mappings_path),
    ]
    report = command("sync-queue", "--mirror", *options)
    assert (report["fetched"], report["skipped"]) == (7, 7)


def test_api_requests_use_configured_deal_properties(command, tmp_path, monkeypatch):
    crm = StubCrm(
        tmp_path,
        {
            f"deal {invoice_id}": {"invoice_no": invoice_id}
            for invoice_id in INVOICE_IDS
        },
    )
    monkeypatch.setattr(cli, "HttpTransport", lambda url, token: crm)
    property_args = [
        "--key-property",
        "invoice_no",
        "--install-property",
        "fitted",
        "--note-property",
        "log",
    ]
    command("create-tables")
    command(
        "sync-invoices",
        "--api-url",
        "https://crm.example",
        "--requests-per-minute",
        "60000",
        *property_args,
    )
    assert {body["properties"][0] for _, body in crm.requests("POST")} == {"invoice_no"}
    assert {tuple(body["properties"]) for _, body in crm.requests("PATCH")} == {
        ("fitted", "log")
    }


def test_sync_requires_tables_and_destination(command):
    assert "create-tables" in command("sync-queue", "--mirror")["error"]
    command("create-tables")
    assert "--api-url" in command("sync-queue")["error"]


def test_query_writes_results_to_output_directory(spark, export, tmp_path):
    run_query(
        ["table_integrity_audit", export, "--output", str(tmp_path / "audit")], spark
    )
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 12
