"""Tests that streaming results do not depend on micro-batch boundaries or on where a stream crashes."""

import json
import time
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from ferryline.delivery.mirror import MirrorDestination
from ferryline.queries import streams
from ferryline.queries.expected import load_expected_sql
from ferryline.settings import (
    CONTINUOUS_SETTINGS,
    SCHEDULED_SETTINGS,
    TransitionSettings,
)
from ferryline.sources import schemas
from ferryline.sources.inputs import InputTables
from ferryline.storage.tables import StoredTable
from ferryline.streaming.invoices import (
    TRANSITION_STREAM,
    INVALID_POLL_ROWS,
    SnapshotStream,
    TransitionStream,
)
from ferryline.streaming.late_changes import (
    LATE_CHANGES,
    ON_TIME_CHANGES,
    LateChangeStream,
)
from ferryline.streaming.monitoring import DeliveryHealthStream, ReconcileStream
from ferryline.streaming.queue_sync import QueueStream
from ferryline.streaming.retries import PENDING_RETRIES, RetryStream
from ferryline.streaming.time_order import get_out_of_order_table
from ferryline.streaming.triggers import TriggerSchedule
from tests.stub_crm import StubCrm
from tests.support import (
    MAPPINGS,
    NOW,
    TICK,
    collect_by_key,
    change,
    make_deal,
    collect_dicts,
    make_df,
    minutes_from_now,
    record,
    make_state_row,
    write_rows,
)

# Maps each streaming query to the spec of its source table.
STREAM_INPUT_SPECS = {
    streams.stream_retry_to_dead_letters: schemas.FEED,
    streams.stream_transitions: schemas.POLLS,
    streams.stream_queue_sync: schemas.QUEUE,
    streams.stream_late_changes: schemas.FEED,
    streams.stream_snapshot_upsert: schemas.POLLS,
    streams.stream_delivery_health: schemas.BATCH_REPLIES,
    streams.stream_reconcile_responses: schemas.SENT_BATCHES,
}


class StreamInputs(InputTables):
    """Streaming input tables that tests can append Parquet files to."""

    def add(self, spec, *rows):
        table_dir = Path(self.path(spec))
        write_rows(table_dir / f"{time.time_ns()}.parquet", spec, rows)
        return self.stream(spec)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputs(spark, str(tmp_path / "inbox"))


def drain(job, *inputs, at=NOW):
    query = job.start(*inputs, TriggerSchedule(every=None, clock=lambda: at))
    query.awaitTermination()
    return query


def arrival(arrival_id, row_id, received_at=NOW, **columns):
    return change(row_id, arrival_id=arrival_id, received_at=received_at, **columns)


def sighting(invoice_id, status, minute):
    return {"id": invoice_id, "status": status, "polled_at": minutes_from_now(minute)}


def reply(batch_id, attempt, http_status, called_at=NOW):
    body = '{"results": [{"id": "1"}]}'
    return dict(
        batch_id=batch_id,
        attempt=attempt,
        http_status=http_status,
        called_at=called_at,
        body=body,
    )


def test_queue_stream_processes_each_change_once(spark, workspace, inbox, with_stops):
    job = QueueStream(
        workspace,
        MAPPINGS,
        MirrorDestination(make_df(spark, schemas.RECORDS, [record("1")])),
    )
    rejected_change = change("refused", target_id="gone")
    with_stops(
        partial(
            drain,
            job,
            inbox.add(schemas.QUEUE, rejected_change, change("a"), change("b")),
        )
    )
    drain(
        job,
        inbox.add(schemas.QUEUE, rejected_change, change("c")),
        at=minutes_from_now(5),
    )

    assert collect_by_key(
        job.queue.read(), "row_id", "sync_status", "retry_count", "sync_attempted_at"
    ) == {
        "refused": ("FAILED", 1, NOW),
        "a": ("SUCCESS", 0, NOW),
        "b": ("SUCCESS", 0, NOW),
        "c": ("SUCCESS", 0, minutes_from_now(5)),
    }
    trigger_runs = [
        workspace.named_run(f"queue_stream/trigger-{trigger_id}", NOW)
        for trigger_id in range(2)
    ]
    assert [
        run.remember("counters", pytest.fail)["fetched"] for run in trigger_runs
    ] == [3, 1]


def test_queue_stream_rejects_row_limit(workspace):
    with pytest.raises(ValueError, match="only once"):
        QueueStream(workspace, MAPPINGS, None, SCHEDULED_SETTINGS)


def test_routes_on_time_late_and_incomplete_arrivals_to_separate_tables(
    workspace, inbox, with_stops
):
    job = LateChangeStream(workspace)
    first_batch = [
        arrival(1, "timely", NOW - TICK, last_changed_at=minutes_from_now(-10)),
        arrival(2, "late", last_changed_at=minutes_from_now(-10) - TICK),
        arrival(3, "completed later", object_type=None),
    ]
    with_stops(partial(drain, job, inbox.add(schemas.FEED, *first_batch)))
    second_batch = [
        arrival(4, "late", minutes_from_now(9000)),
        arrival(5, "completed later", minutes_from_now(1)),
    ]
    drain(job, inbox.add(schemas.FEED, *second_batch))

    def read_arrival_ids(spec):
        return collect_by_key(workspace.table(spec).read(), "row_id", "arrival_id")

    assert read_arrival_ids(ON_TIME_CHANGES) == {"timely": 1, "completed later": 5}
    assert read_arrival_ids(LATE_CHANGES) == {"late": 2}
    assert read_arrival_ids(schemas.REJECTED_ARRIVALS) == {"completed later": 3}


@pytest.fixture
def retry_stream(spark, workspace):
    mirror = MirrorDestination(
        make_df(spark, schemas.RECORDS, [record("1", locked_until=minutes_from_now(5))])
    )
    return RetryStream(
        workspace, MAPPINGS, mirror, replace(CONTINUOUS_SETTINGS, max_failures=2)
    )


def test_rejected_changes_stay_in_retry_table_until_next_poll(
    workspace, inbox, retry_stream, with_stops
):
    arrivals = [
        arrival(1, "locked"),
        arrival(2, "gone", target_id="2"),
        arrival(3, "empty", properties="{}"),
    ]
    with_stops(partial(drain, retry_stream, inbox.add(schemas.FEED, *arrivals)))
    pending_retries = workspace.table(PENDING_RETRIES)
    assert collect_by_key(pending_retries.read(), "row_id", "tries", "due_at") == {
        "locked": (1, minutes_from_now(5)),
        "gone": (1, minutes_from_now(5)),
    }

    with_stops(partial(retry_stream.poll, minutes_from_now(5)))
    assert pending_retries.read().isEmpty()
    assert collect_by_key(
        retry_stream.settled(), "row_id", "outcome", "tries", "settled_at"
    ) == {
        "locked": ("SUCCESS", 2, minutes_from_now(5)),
        "gone": ("DEAD", 2, minutes_from_now(5)),
        "empty": ("SKIPPED", 0, NOW),
    }
    dead_letters_df = workspace.table(schemas.DEAD_LETTERS).read()
    assert collect_by_key(
        dead_letters_df, "row_id", "sync_error", "retry_count", "dlq_inserted_at"
    ) == {"gone": ("refused", 2, minutes_from_now(5))}


def test_running_stream_retries_without_new_input(workspace, inbox, retry_stream):
    clock = partial(next, iter([NOW]), minutes_from_now(5))
    feed_df = inbox.add(schemas.FEED, arrival(1, "a"))
    query = retry_stream.start(feed_df, TriggerSchedule(timedelta(seconds=1), clock))
    try:
        deadline = time.monotonic() + 120
        while retry_stream.settled().isEmpty() and time.monotonic() < deadline:
            query.awaitTermination(0.5)
    finally:
        query.stop()
    assert collect_by_key(retry_stream.settled(), "row_id", "outcome", "tries") == {
        "a": ("SUCCESS", 2)
    }


def test_invoice_transitions_are_detected_from_last_synced_status(
    spark, workspace, inbox, with_stops
):
    state_rows = [
        make_state_row(key, "QO", "1") for key in ("jump", "detour", "both")
    ] + [make_state_row("locked", "QO")]
    deals = [
        make_deal("1"),
        make_deal("2", job_key="locked", locked_until=minutes_from_now(15)),
    ]
    state = workspace.table(
        schemas.STATE, initial=make_df(spark, schemas.STATE, state_rows)
    )
    mirror = MirrorDestination(make_df(spark, schemas.RECORDS, deals))
    job = TransitionStream(
        workspace, state, mirror, TransitionSettings({"sales": "won"})
    )
    status_histories = {
        "jump": "IN IN",
        "detour": "HD WO",
        "both": "WO IN",
        "locked": "WO WO",
        "first seen": "WO QO",
    }
    polls = [
        sighting(invoice_id, status, minute)
        for invoice_id, statuses in status_histories.items()
        for status, minute in zip(statuses.split(), (5, 10))
    ]

    with_stops(
        partial(drain, job, inbox.add(schemas.POLLS, *polls, sighting(None, "WO", 5)))
    )
    assert collect_by_key(state.read(), "id", "target_id")["locked"] == "2"
    drain(
        job,
        inbox.add(
            schemas.POLLS,
            sighting("locked", "WO", 15),
            sighting("first seen", "WO", 15),
        ),
    )

    assert collect_by_key(
        job.summary(),
        "id",
        "last_known_status",
        "successes",
        "failures",
        "last_fired_at",
    ) == {
        "jump": ("QO", 0, 0, None),
        "detour": ("WO", 1, 0, minutes_from_now(10)),
        "both": ("IN", 2, 0, minutes_from_now(10)),
        "locked": ("WO", 1, 2, minutes_from_now(15)),
        "first seen": ("WO", 0, 0, None),
    }
    assert collect_by_key(
        workspace.table(INVALID_POLL_ROWS).read(), "id", "problem"
    ) == {None: "NO_ID"}


def test_micro_batch_with_multiple_polls_sends_accepted_update_once(
    spark, workspace, inbox, tmp_path
):
    crm = StubCrm(tmp_path, {"1": {}})
    state_df = make_df(
        spark,
        schemas.STATE,
        [make_state_row("a", "WO", "1"), make_state_row("b", "WO", "gone")],
    )
    state = workspace.table(schemas.STATE, initial=state_df)
    job = TransitionStream(workspace, state, crm.destination(), TransitionSettings())
    polls = [
        sighting(invoice_id, "IN", minute)
        for invoice_id in "ab"
        for minute in (5, 10, 15)
    ]
    drain(job, inbox.add(schemas.POLLS, *polls))
    assert sorted(path for path, _ in crm.requests("PATCH")) == [
        "deals/1",
        *["deals/gone"] * 3,
    ]


def test_snapshot_upsert_does_not_overwrite_newer_poll(
    spark, workspace, inbox, with_stops
):
    snapshot_df = make_df(
        spark,
        schemas.SNAPSHOT,
        [sighting(key, "QO", 0) for key in ("a", "tied", "absent")],
    )
    job = SnapshotStream(workspace, snapshot_df, NOW)
    with_stops(partial(drain, job, inbox.add(schemas.POLLS, sighting("a", "IN", 10))))
    older_polls = [
        sighting("a", "WO", 5),
        sighting("new", "WO", 5),
        sighting("tied", "WO", 0),
    ]
    drain(job, inbox.add(schemas.POLLS, *older_polls))
    statuses = collect_by_key(job.current.read(), "id", "status")
    assert statuses == {"a": "IN", "tied": "WO", "absent": "QO", "new": "WO"}


def test_replies_are_deduplicated_and_counted_by_event_time_window(
    workspace, inbox, with_stops
):
    job = DeliveryHealthStream(workspace)
    initial_replies = [reply(1, 1, 429), reply(2, 1, 200, minutes_from_now(600))]
    with_stops(partial(drain, job, inbox.add(schemas.BATCH_REPLIES, *initial_replies)))
    drain(
        job,
        inbox.add(
            schemas.BATCH_REPLIES,
            *initial_replies,
            reply(1, 2, None, minutes_from_now(5) - TICK),
        ),
    )
    assert collect_by_key(
        job.windows.read(), "window_start", "calls", "rate_limited", "timeouts"
    ) == {
        NOW: (2, 1, 1),
        minutes_from_now(600): (1, 0, 0),
    }


def test_batches_and_replies_are_joined_regardless_of_arrival_order(
    workspace, inbox, with_stops
):
    def make_batch(batch_id):
        return {
            "batch_id": batch_id,
            "sent_at": NOW,
            "inputs": [{"row_id": "a", "target_key": "1"}],
        }

    job = ReconcileStream(workspace)
    sent_df = inbox.add(
        schemas.SENT_BATCHES, make_batch(1), make_batch(3), make_batch(4)
    )
    replies_df = inbox.add(schemas.BATCH_REPLIES, reply(2, 1, 500), reply(3, 2, 200))
    with_stops(partial(drain, job, sent_df, replies_df))
    later_replies = [
        reply(1, 1, 200, minutes_from_now(9)),
        reply(3, 1, 500),
        reply(4, 1, 200, minutes_from_now(9) + TICK),
    ]
    drain(
        job,
        inbox.add(schemas.SENT_BATCHES, make_batch(2)),
        inbox.add(schemas.BATCH_REPLIES, *later_replies),
    )
    verdicts = collect_by_key(job.verdicts.read(), "batch_id", "verdict")
    assert verdicts == {1: "ANSWERED", 2: "BROKEN", 3: "ANSWERED", 4: "UNANSWERED"}


def test_queue_stream_processes_existing_unmodified_changes(spark, workspace, inbox):
    job = QueueStream(
        workspace,
        MAPPINGS,
        MirrorDestination(make_df(spark, schemas.RECORDS, [record("1")])),
    )
    eligible_changes = [
        change("a"),
        change("refused", target_id="gone", sync_status="FAILED", retry_count=1),
    ]
    job.queue.replace(
        make_df(
            spark,
            schemas.QUEUE,
            [*eligible_changes, change("taken", sync_status="IN_PROGRESS")],
        )
    )
    for _ in range(2):
        drain(
            job,
            inbox.add(schemas.QUEUE, *eligible_changes, change("taken"), change("new")),
        )
    assert collect_by_key(job.queue.read(), "row_id", "sync_status", "retry_count") == {
        "a": ("SUCCESS", 0),
        "refused": ("FAILED", 2),
        "taken": ("IN_PROGRESS", 0),
        "new": ("SUCCESS", 0),
    }


@pytest.mark.parametrize(
    "clocks",
    [[90], [0, 90], [90, 90]],
    ids=["one trigger", "retry overtaken", "in turn"],
)
def test_retry_does_not_overwrite_newer_change(spark, workspace, inbox, clocks):
    crm_properties = {}

    def fail_first_poll(requests_df):
        replies = []
        for request in collect_dicts(requests_df.orderBy("sent_at", "batch_no")):
            accepted = request["sent_at"] > NOW
            for item in json.loads(request["body"])["inputs"] if accepted else ():
                crm_properties.update(item["properties"])
            replies.append(
                (
                    request["batch_id"],
                    200 if accepted else 503,
                    '{"results": [{"id": "1"}]}',
                    None,
                )
            )
        replies_df = spark.createDataFrame(
            replies, "batch_id string, http_status int, body string, error string"
        )
        return requests_df.drop("body").join(replies_df, "batch_id")

    destination = SimpleNamespace(
        update_batches=fail_first_poll, requests_per_slice=None
    )
    job = RetryStream(workspace, MAPPINGS, destination)
    old = arrival(
        1, "old", properties='{"src_spend": 1, "src_mail": "only@old.example"}'
    )
    new = arrival(2, "new", minutes_from_now(60), properties='{"src_spend": 2}')
    for rows, trigger_minute in zip(
        [[old, new]] if len(clocks) == 1 else [[old], [new]], clocks
    ):
        drain(job, inbox.add(schemas.FEED, *rows), at=minutes_from_now(trigger_minute))
    assert collect_by_key(job.settled(), "row_id", "outcome", "tries") == {
        "old": ("SUCCESS", 2),
        "new": ("SUCCESS", 1),
    }
    assert crm_properties == {"spend": 2, "email": "only@old.example"}


def test_out_of_order_polls_are_quarantined_and_counted(spark, workspace, inbox):
    state = workspace.table(
        schemas.STATE,
        initial=make_df(spark, schemas.STATE, [make_state_row("a", "QO", "1")]),
    )
    mirror = MirrorDestination(make_df(spark, schemas.RECORDS, [make_deal("1")]))
    job = TransitionStream(
        workspace, state, mirror, TransitionSettings({"sales": "won"})
    )
    drain(job, inbox.add(schemas.POLLS, sighting("a", "CX", 10)))
    drain(
        job,
        inbox.add(
            schemas.POLLS,
            sighting("a", "WO", 5),
            sighting("a", "WO", 10),
            sighting("b", "QO", 15),
        ),
    )

    assert collect_by_key(state.read(), "id", "last_known_status") == {
        "a": "QO",
        "b": "QO",
    }
    quarantined = collect_by_key(
        get_out_of_order_table(workspace, TRANSITION_STREAM).read(),
        "row_time",
        "content",
    )
    assert {ts: json.loads(row)["status"] for ts, row in quarantined.items()} == {
        minutes_from_now(5): "WO",
        minutes_from_now(10): "WO",
    }
    trigger_run = workspace.named_run(f"{TRANSITION_STREAM}/trigger-1", NOW)
    assert trigger_run.remember("counters", pytest.fail)["out_of_order"] == 2


@pytest.mark.parametrize(
    "kind", [LateChangeStream, DeliveryHealthStream, ReconcileStream]
)
def test_small_micro_batch_reads_one_partition_and_has_no_state_operators(
    workspace, inbox, monkeypatch, kind
):
    def add_inputs(days):
        timestamps = {day: minutes_from_now(1440 * day + 600) for day in days}
        if kind is LateChangeStream:
            return [inbox.add(schemas.FEED, *(arrival(day, str(day)) for day in days))]
        replies_df = inbox.add(
            schemas.BATCH_REPLIES,
            *(reply(day, 1, 200, ts) for day, ts in timestamps.items()),
        )
        batches = (
            {"batch_id": day, "sent_at": ts, "inputs": []}
            for day, ts in timestamps.items()
        )
        return (
            [inbox.add(schemas.SENT_BATCHES, *batches), replies_df]
            if kind is ReconcileStream
            else [replies_df]
        )

    drain(kind(workspace), *add_inputs(range(12)))
    original_read = StoredTable._rows
    partitions_read = set()

    def track_partition_reads(table, version, parts):
        parts = list(parts)
        partitions_read.update(part.partition for part in parts)
        return original_read(table, version, parts)

    monkeypatch.setattr(StoredTable, "_rows", track_partition_reads)
    query = drain(kind(workspace), *add_inputs([3]))
    assert len(partitions_read) == 1
    assert query.lastProgress["stateOperators"] == []
