"""Tests for the table contents after each CLI command, using an export small enough to verify by hand."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ferryline import cli
from ferryline.delivery.transports import Response
from ferryline.queries.deliveries import orphan_errors
from ferryline.queries.insights import rate_limit_audit
from ferryline.sources.schemas import DEAD_LETTERS, FEED, POLLS, QUEUE, SNAPSHOT, STATE
from ferryline.storage.workspace import Workspace
from ferryline.streaming.retries import COMPLETED_CHANGES
from tests.support import (
    NOW,
    collect_by_key,
    change,
    make_deal,
    make_df,
    minutes_from_now,
    record,
    make_state_row,
    write_export,
    write_rows,
)

INITIAL_QUEUE_STATUSES = {
    "due": "PENDING",
    "refused": "PENDING",
    "stuck": "IN_PROGRESS",
    "spent": "FAILED",
}
SYNCED_QUEUE_STATUSES = {
    **INITIAL_QUEUE_STATUSES,
    "due": "SUCCESS",
    "refused": "FAILED",
}
INITIAL_INVOICE_STATES = {"a": ("QO", "7"), "b": ("QO", None)}
SYNCED_INVOICE_STATES = {**INITIAL_INVOICE_STATES, "a": ("WO", "7"), "c": ("IN", None)}

# Expected (queue statuses, dead-letter row IDs, invoice states) after each command.
EXPECTED_RESULTS = {
    "cycle": (
        dict(due="SUCCESS", stuck="IN_PROGRESS"),
        "dead refused spent",
        SYNCED_INVOICE_STATES,
    ),
    "load-feed": (
        {**INITIAL_QUEUE_STATUSES, "fed": "PENDING"},
        "dead",
        INITIAL_INVOICE_STATES,
    ),
    "sync-queue": (SYNCED_QUEUE_STATUSES, "dead", INITIAL_INVOICE_STATES),
    "drain-queue": (SYNCED_QUEUE_STATUSES, "dead", INITIAL_INVOICE_STATES),
    "stream-queue": (SYNCED_QUEUE_STATUSES, "dead", INITIAL_INVOICE_STATES),
    "settle-queue": (
        {**INITIAL_QUEUE_STATUSES, "stuck": "SUCCESS"},
        "dead",
        INITIAL_INVOICE_STATES,
    ),
    "release-claims": (
        {**INITIAL_QUEUE_STATUSES, "stuck": "PENDING"},
        "dead",
        INITIAL_INVOICE_STATES,
    ),
    "move-dead-letters": (
        dict(due="PENDING", refused="PENDING", stuck="IN_PROGRESS"),
        "dead spent",
        INITIAL_INVOICE_STATES,
    ),
    "redrive": (
        {**INITIAL_QUEUE_STATUSES, "dead": "PENDING"},
        "",
        INITIAL_INVOICE_STATES,
    ),
    "seed-state": (
        INITIAL_QUEUE_STATUSES,
        "dead",
        {**INITIAL_INVOICE_STATES, "c": ("IN", None)},
    ),
    "sync-invoices": (INITIAL_QUEUE_STATUSES, "dead", SYNCED_INVOICE_STATES),
    "settle-invoices": (
        INITIAL_QUEUE_STATUSES,
        "dead",
        {**INITIAL_INVOICE_STATES, "b": ("WO", "8")},
    ),
    "fill-deal-cache": (
        INITIAL_QUEUE_STATUSES,
        "dead",
        {**INITIAL_INVOICE_STATES, "b": ("QO", "8")},
    ),
}


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    success_fields = {"called_at": NOW, "http_status": 200}
    export_dir = write_export(
        tmp_path_factory.mktemp("export"),
        change_queue=[
            change("due"),
            change("refused", target_id="gone", retry_count=4),
            change("stuck", sync_status="IN_PROGRESS"),
            change("spent", sync_status="FAILED", retry_count=5),
        ],
        dead_letters=[change("dead", dlq_inserted_at=minutes_from_now(-60))],
        crm_records=[record("1"), make_deal("7"), make_deal("8", job_key="b")],
        invoice_state=[
            make_state_row(invoice_id, *values)
            for invoice_id, values in INITIAL_INVOICE_STATES.items()
        ],
        invoice_snapshot=[{"id": "a", "status": "WO"}, {"id": "c", "status": "IN"}],
        sent_batches=[
            {
                "batch_id": 1,
                "sent_at": NOW,
                "inputs": [{"row_id": "stuck", "target_key": "1"}],
            }
        ],
        batch_replies=[
            {
                "batch_id": 1,
                "attempt": 1,
                "body": '{"results": [{"id": "1"}]}',
                **success_fields,
            }
        ],
        deal_replies=[
            {
                "call_id": 1,
                "entity_id": "b",
                "transition": "QO_TO_WO",
                "target_id": "8",
                **success_fields,
            }
        ],
    )
    # Write the files in reverse event-time order.
    for minute, status, target_id in [(10, "IN", "gone"), (5, "WO", "1")]:
        feed_row = change(
            "fed",
            arrival_id=minute,
            received_at=minutes_from_now(minute),
            target_id=target_id,
        )
        for spec, row in [
            (FEED, feed_row),
            (
                POLLS,
                {"id": "a", "status": status, "polled_at": minutes_from_now(minute)},
            ),
        ]:
            write_rows(
                Path(export_dir, f"{spec.name}.parquet", f"{minute}.parquet"),
                spec,
                [row],
            )
    return export_dir


def start(workspace, export, job, *options):
    common_args = [
        "--workspace",
        workspace.folder.path,
        "--inputs",
        export,
        "--as-of",
        NOW.isoformat(),
    ]
    return cli.main(
        [job, *common_args, "--until-drained", *options], workspace.folder.spark
    )


@pytest.fixture(scope="module")
def workspace_after(spark, export, tmp_path_factory):
    """Map each job to its exit code and workspace. Jobs run concurrently, as each uses about one core."""

    def run_job(job, workspace_dir):
        workspace = Workspace.at(spark, str(workspace_dir))
        return (
            start(workspace, export, "create-tables")
            or start(workspace, export, job, "--mirror"),
            workspace,
        )

    with ThreadPoolExecutor(6) as pool:
        return dict(
            zip(
                EXPECTED_RESULTS,
                pool.map(
                    run_job,
                    EXPECTED_RESULTS,
                    list(map(tmp_path_factory.mktemp, EXPECTED_RESULTS)),
                ),
            )
        )


@pytest.fixture
def command(workspace, export, capsys):
    def run_job(job, *options):
        exit_code = start(workspace, export, job, *options)
        report = json.loads(capsys.readouterr().out)
        assert exit_code == 0, report
        return report

    run_job("create-tables", "--buckets", "2")
    return run_job


def read_invoice_states(workspace):
    return collect_by_key(
        workspace.table(STATE).read(), "id", "last_known_status", "target_id"
    )


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_command_produces_expected_tables(workspace_after, job):
    exit_code, workspace = workspace_after[job]
    assert exit_code == 0
    queue_statuses = collect_by_key(
        workspace.table(QUEUE).read(), "row_id", "sync_status"
    )
    dead_letter_ids = " ".join(
        sorted(
            collect_by_key(
                workspace.table(DEAD_LETTERS).read(), "row_id", "retry_count"
            )
        )
    )
    assert (
        queue_statuses,
        dead_letter_ids,
        read_invoice_states(workspace),
    ) == EXPECTED_RESULTS[job]


@pytest.mark.parametrize("size", ["400", "1000000"])
def test_streams_process_out_of_order_files_by_event_time_at_any_trigger_size(
    command, workspace, size
):
    for job in ("stream-invoices", "stream-feed"):
        assert (
            command(job, "--mirror", "--bytes-per-trigger", size)["out_of_order"] == 0
        )
    assert read_invoice_states(workspace) == {
        **INITIAL_INVOICE_STATES,
        "a": ("IN", "7"),
    }
    assert collect_by_key(
        workspace.table(COMPLETED_CHANGES).read(), "row_id", "outcome", "settled_at"
    ) == {"fed": ("SUCCESS", minutes_from_now(5))}
    assert bool(list(Path(workspace.folder.path).rglob("slice-1"))) == (size == "400")


def test_compaction_preserves_rows_and_leaves_old_directories_unused(
    spark, command, workspace
):
    dlq_table = workspace.table(DEAD_LETTERS)
    for i in range(9):
        dlq_table.append(
            make_df(spark, DEAD_LETTERS, [change(str(i), dlq_inserted_at=NOW)])
        )
    assert command("list-unused")["unused"] == []
    assert command("merge-files")["merged"] == {
        "change_queue": 0,
        "dead_letters": 1,
        "invoice_state": 0,
    }
    assert (len(command("list-unused")["unused"]), dlq_table.read().count()) == (9, 10)


def test_cycle_reads_from_view_and_writes_auditable_logs(
    spark, command, workspace, monkeypatch
):
    def rate_limit_then_return_orphan_error(request):
        if "batch" not in request.path:
            return Response(200, '{"properties": {"pipeline": "sales"}}')
        if request.attempt == 1:
            return Response(429, retry_after=0)
        return Response(
            207,
            '{"results": [{"id": "1"}], "errors": [{"id": "stranger", "message": "no"}]}',
        )

    monkeypatch.setattr(
        cli, "HttpTransport", lambda url, token: rate_limit_then_return_orphan_error
    )
    snapshot_rows = [
        {"id": "a", "status": "WO"},
        {"id": "only in the view", "status": "QO"},
    ]
    make_df(spark, SNAPSHOT, snapshot_rows).createOrReplaceTempView("open_invoices")
    api_args = ["--api-url", "https://crm.example", "--requests-per-minute", "60000"]

    assert (
        command("cycle", *api_args, "--table", "invoice_snapshot=open_invoices")[
            "orphan_errors"
        ]
        == 1
    )

    expected = {
        **INITIAL_INVOICE_STATES,
        "a": ("WO", "7"),
        "only in the view": ("QO", None),
    }
    assert read_invoice_states(workspace) == expected
    assert collect_by_key(
        orphan_errors(spark, workspace.logs.path), "target_key", "attempt", "reason"
    ) == {"stranger": (2, "NOT_SENT")}
    assert tuple(
        rate_limit_audit(spark, workspace.logs.path)
        .groupBy()
        .sum("calls", "rate_limited")
        .first()
    ) == (3, 1)
    assert (
        command("settle-invoices", "--own-logs")["updated"]
        == command("settle-queue", "--own-logs")["settled"]
        == 0
    )
