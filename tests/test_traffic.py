"""Tests for the request and reply logs and the reports built on them. All replies are synthetic."""

import pytest

from ferryline.delivery.api import ApiDestination
from ferryline.delivery.logs import LoggedDestination
from ferryline.delivery.mirror import MirrorDestination
from ferryline.delivery.policies import VirtualClock
from ferryline.delivery.sender import RequestSender
from ferryline.delivery.transports import Response
from ferryline.plans.queue_sync import recover_queue_from_replies, sync_queue
from ferryline.queries.deliveries import logged_sync
from ferryline.reports.traffic import trace_changes
from ferryline.sources.inputs import InputTables
from ferryline.sources.schemas import (
    BATCH_REPLIES,
    DEAD_LETTERS,
    ORPHAN_ERRORS,
    QUEUE,
    RECORDS,
    SENT_BATCHES,
)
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
    stop,
    make_state_row,
    write_export,
)


def batch(batch_id, *row_ids):
    return {
        "batch_id": batch_id,
        "sent_at": NOW,
        "inputs": [{"row_id": key, "target_key": key} for key in row_ids],
    }


def make_success_reply(batch_id, *target_keys):
    results = ", ".join(f'{{"id": "{key}"}}' for key in target_keys)
    return {
        "batch_id": batch_id,
        "attempt": 1,
        "http_status": 200,
        "body": f'{{"results": [{results}]}}',
    }


def test_logs_batches_before_sending_and_replies_for_every_attempt(
    spark, workspace, monkeypatch
):
    def return_503_then_orphan_error(request):
        return (
            Response(503, "busy")
            if request.attempt == 1
            else Response(207, '{"errors": [{"message": "no"}]}')
        )

    def run_sync(destination):
        sync_queue(
            workspace.run("sync", NOW),
            queue,
            MAPPINGS,
            LoggedDestination(destination, workspace.logs),
        )

    queue = workspace.table(QUEUE, make_df(spark, QUEUE, [change("a")]))
    logs = InputTables(spark, workspace.logs.path)
    monkeypatch.setattr(MirrorDestination, "update_batches", stop)
    with pytest.raises(SimulatedCrash):
        run_sync(MirrorDestination(RECORDS.empty(spark)))
    assert (logs.read(SENT_BATCHES).count(), logs.read(BATCH_REPLIES).count()) == (1, 0)

    run_sync(
        ApiDestination(RequestSender(return_503_then_orphan_error, clock=VirtualClock))
    )
    assert len(collect_by_key(logs.read(SENT_BATCHES), "batch_id", "sent_at")) == 2
    attempts = collect_by_key(
        logs.read(BATCH_REPLIES), "attempt", "http_status", "body"
    )
    assert attempts == {1: (503, "busy"), 2: (207, '{"errors": [{"message": "no"}]}')}
    assert collect_by_key(logs.read(ORPHAN_ERRORS), "attempt", "reason", "message") == {
        2: ("NO_KEY", "no")
    }


def test_unanswered_batch_does_not_mask_reply_to_duplicate_batch(spark, workspace):
    claimed_change = change("a", sync_status="IN_PROGRESS", sync_attempted_at=NOW)
    queue = workspace.table(QUEUE, make_df(spark, QUEUE, [claimed_change]))
    sent_df = make_df(spark, SENT_BATCHES, [batch(1, "a"), batch(2, "a")])
    replies_df = make_df(spark, BATCH_REPLIES, [make_success_reply(1, "a")])
    recover_queue_from_replies(
        workspace.run("settle", NOW), queue, sent_df, replies_df, since_claim=True
    )
    assert collect_by_key(queue.read(), "row_id", "sync_status") == {"a": "SUCCESS"}


def test_logged_queue_and_transition_syncs_share_rate_limit(spark, tmp_path):
    invoice_ids = [str(i) for i in range(150)]
    export_dir = write_export(
        tmp_path,
        change_queue=[change("a")],
        crm_records=[make_deal("7")],
        invoice_state=[
            make_state_row(invoice_id, "QO", "7") for invoice_id in invoice_ids
        ],
        invoice_snapshot=[
            {"id": invoice_id, "status": "WO"} for invoice_id in invoice_ids
        ],
    )
    call_times = sorted(
        row["called_at"] for row in collect_dicts(logged_sync(spark, export_dir))
    )
    assert (
        len(call_times) == 151
        and NOW <= call_times[0]
        and call_times[-1] < minutes_from_now(2)
    )
    assert all(
        (later - earlier).total_seconds() >= 60
        for earlier, later in zip(call_times, call_times[100:])
    )


def test_trace_changes_assigns_first_matching_finding(spark):
    statuses = {
        "unsent": "SUCCESS",
        "twice": "FAILED",
        "unconfirmed": "SUCCESS",
        "fine": "SUCCESS",
    }
    trace_df = trace_changes(
        make_df(
            spark,
            QUEUE,
            [change(row_id, sync_status=status) for row_id, status in statuses.items()]
            * 2,
        ),
        make_df(spark, DEAD_LETTERS, [change("dead"), change("fine")]),
        make_df(
            spark,
            SENT_BATCHES,
            [
                batch(1, "gone", "twice", "dead", "unconfirmed", "fine"),
                batch(2, "twice"),
            ],
        ),
        make_df(
            spark,
            BATCH_REPLIES,
            [
                make_success_reply(1, "gone", "twice", "dead", "fine"),
                make_success_reply(2, "twice"),
            ]
            * 2,
        ),
    )
    assert collect_by_key(
        trace_df, "row_id", "stored_status", "sends", "successes", "finding"
    ) == {
        "gone": (None, 1, 1, "VANISHED"),
        "unsent": ("SUCCESS", 0, 0, "NOT_LOGGED"),
        "twice": ("FAILED", 2, 2, "DELIVERED_TWICE"),
        "dead": ("DEAD", 1, 1, "UNRECORDED"),
        "unconfirmed": ("SUCCESS", 1, 0, "UNCONFIRMED"),
        "fine": ("SUCCESS", 1, 1, "CONSISTENT"),
    }
