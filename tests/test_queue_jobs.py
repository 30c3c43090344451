"""End-to-end tests for the queue jobs, including crash recovery."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from ferryline.delivery.mirror import MirrorDestination
from ferryline.plans.maintenance import (
    load_feed,
    move_to_dead_letters,
    redrive_deliverable_changes,
    release_claims,
)
from ferryline.plans.queue_sync import (
    run_claim_step,
    drain_queue,
    recover_queue_from_replies,
    sync_queue,
)
from ferryline.settings import (
    BACKLOG_SETTINGS,
    COMPACTED_BACKLOG_SETTINGS,
    QueueSettings,
)
from ferryline.sources import schemas
from ferryline.sources.schemas import DEAD_LETTERS, QUEUE, RECORDS
from ferryline.storage.tables import StoredTable
from tests.stub_crm import StubCrm
from tests.support import (
    MAPPINGS,
    NOW,
    SimulatedCrash,
    collect_by_key,
    change,
    with_read_counter,
    collect_dicts,
    make_df,
    minutes_from_now,
    record,
    stop,
)

CRASHING_DESTINATION = SimpleNamespace(update_batches=stop, requests_per_slice=None)


@pytest.fixture
def table(spark, workspace):
    return lambda spec, rows: workspace.table(spec, initial=make_df(spark, spec, rows))


def read_queue_states(queue):
    return collect_by_key(queue.read(), "row_id", "sync_status", "retry_count")


def get_counters(report):
    return {
        name: value for name, value in report.counters.items() if name != "duration_ms"
    }


def test_failed_request_does_not_affect_other_batches(workspace, table, tmp_path):
    target_ids = {
        "a": "1",
        "b": "missing",
        "c": "2",
        "d": "unreachable",
        "e": "overloaded",
    }
    changes = [change(row_id, target_id=key) for row_id, key in target_ids.items()]
    company = change(
        "f", object_type="companies", properties='{"src_site": "x.example"}'
    )
    queue = table(QUEUE, [*changes, company, change("g", properties="{}")])
    crm = StubCrm(
        tmp_path, {"1": {}, "2": {}}, faults={"unreachable": None, "overloaded": 503}
    )

    for _ in range(2):
        run = workspace.run("sync", NOW)
        report = sync_queue(
            run, queue, MAPPINGS, crm.destination(), QueueSettings(batch_size=2)
        )

    assert collect_by_key(
        queue.read(), "row_id", "sync_status", "retry_count", "sync_error"
    ) == {
        "a": ("SUCCESS", 0, None),
        "b": ("FAILED", 1, "no such record"),
        "c": ("FAILED", 1, "connection reset"),
        "d": ("FAILED", 1, "connection reset"),
        "e": ("FAILED", 1, 'the destination answered 503: {"message": "no"}'),
        "f": ("SUCCESS", 0, None),
        "g": ("IN_PROGRESS", 0, None),
    }
    assert get_counters(report) == dict(
        fetched=7, skipped=1, batches=4, successes=2, failures=4, unacknowledged=0
    )
    assert collect_by_key(
        run.stage("skipped", pytest.fail), "row_id", "skip_reason"
    ) == {"g": "NO_PROPERTIES"}
    first_contact_ids = [
        body["inputs"][0]["id"]
        for path, body in crm.requests()
        if path == "contacts/batch/update"
    ]
    assert first_contact_ids == ["1", "2", *["overloaded"] * 4]


def test_sync_writes_nothing_when_no_changes_are_due(workspace, table):
    queue = table(QUEUE, [change("a", retry_count=5)])
    report = sync_queue(
        workspace.run("sync", NOW), queue, MAPPINGS, CRASHING_DESTINATION
    )
    assert not any(get_counters(report).values())
    assert not Path(workspace.folder.path).exists()


def test_claim_is_persisted_before_sending(workspace, table):
    queue = table(QUEUE, [change("a")])
    with pytest.raises(SimulatedCrash):
        sync_queue(workspace.run("sync", NOW), queue, MAPPINGS, CRASHING_DESTINATION)
    assert read_queue_states(queue) == {"a": ("IN_PROGRESS", 0)}
    assert get_counters(run_claim_step(workspace.run("claim", NOW), queue)) == {
        "claimed": 0
    }


def test_restart_after_crash_before_claim_skips_changes_claimed_by_other_runs(
    workspace, table, tmp_path, monkeypatch
):
    queue = table(QUEUE, [change("a", target_id="1"), change("b", target_id="2")])
    crm = StubCrm(tmp_path, {"1": {}, "2": {}})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "update", stop)
        sync_queue(workspace.run("sync", NOW), queue, MAPPINGS, crm.destination())
    run_claim_step(workspace.run("other", NOW), queue, QueueSettings(max_rows=1))

    sync_queue(workspace.run("sync", NOW), queue, MAPPINGS, crm.destination())
    assert [item["id"] for _, body in crm.requests() for item in body["inputs"]] == [
        "2"
    ]


def test_restart_after_claim_skips_released_changes(workspace, table, tmp_path):
    queue = table(QUEUE, [change("a")])
    crm = StubCrm(tmp_path, {"1": {}})
    with pytest.raises(SimulatedCrash):
        sync_queue(workspace.run("sync", NOW), queue, MAPPINGS, CRASHING_DESTINATION)
    release_claims(workspace.run("release", minutes_from_now(60)), queue, MAPPINGS)

    sync_queue(workspace.run("sync", NOW), queue, MAPPINGS, crm.destination())
    assert crm.requests() == []
    assert read_queue_states(queue) == {"a": ("PENDING", 0)}


@pytest.mark.parametrize("fold", [False, True])
def test_restart_resends_only_in_flight_slice(workspace, table, tmp_path, fold):
    queue = table(QUEUE, [change(key, target_id=key) for key in "abcdefghij"])
    crm = StubCrm(tmp_path, dict.fromkeys("abcdefghij", {}))
    destination = replace(crm.destination(), requests_per_slice=2)
    settings = QueueSettings(batch_size=2, fold=fold)

    def crash_after_second_slice(requests_df):
        replies_df = destination.update_batches(requests_df)
        return stop() if len(crm.requests()) == 4 else replies_df

    crashing_destination = SimpleNamespace(
        update_batches=crash_after_second_slice, requests_per_slice=2
    )
    with pytest.raises(SimulatedCrash):
        sync_queue(
            workspace.run("sync", NOW), queue, MAPPINGS, crashing_destination, settings
        )
    report = sync_queue(
        workspace.run("sync", NOW), queue, MAPPINGS, destination, settings
    )

    assert (
        "".join(item["id"] for _, body in crm.requests() for item in body["inputs"])
        == "abcdefghefghij"
    )
    assert set(read_queue_states(queue).values()) == {("SUCCESS", 0)}
    assert (report.counters["batches"], report.counters["successes"]) == (5, 10)


def test_compaction_sends_one_item_per_record_and_applies_outcome_to_all_changes(
    workspace, table, tmp_path
):
    hot_key_changes = [
        change(f"busy{i:03}", properties=f'{{"src_spend": {i}}}') for i in range(250)
    ]
    oldest = change(
        "oldest",
        properties='{"src_tags": [1], "src_spend": -1}',
        last_changed_at=minutes_from_now(-9),
    )
    queue = table(
        QUEUE, [*hot_key_changes, oldest, change("refused", target_id="gone")]
    )
    crm = StubCrm(tmp_path, {"1": {}})

    report = sync_queue(
        workspace.run("sync", NOW),
        queue,
        MAPPINGS,
        crm.destination(),
        COMPACTED_BACKLOG_SETTINGS,
    )

    ((_, body),) = crm.requests()
    assert body["inputs"] == [
        {"id": "1", "properties": {"spend": 249, "tags": "[1]"}},
        {"id": "gone", "properties": {"spend": 1}},
    ]
    assert get_counters(report) == dict(
        fetched=252, skipped=0, batches=1, successes=251, failures=1, unacknowledged=0
    )


@pytest.mark.parametrize(
    "answer_repeats, expected",
    [
        (False, ["IN_PROGRESS", "IN_PROGRESS", "FAILED"]),
        (True, ["SUCCESS", "FAILED", "SUCCESS"]),
    ],
)
def test_target_id_and_business_key_collision(
    spark, workspace, table, answer_repeats, expected
):
    phone_keyed_change = change(
        "b", target_id=None, business_key="1", business_key_property="phone"
    )
    queue = table(QUEUE, [change("a"), phone_keyed_change, change("c")])
    mirror = MirrorDestination(make_df(spark, RECORDS, [record("1")]))
    settings = QueueSettings(answer_repeats=answer_repeats)
    sync_queue(workspace.run("sync", NOW), queue, MAPPINGS, mirror, settings)
    assert collect_by_key(queue.read(), "row_id", "sync_status") == dict(
        zip("abc", expected)
    )


def test_drain_does_not_double_count_failures_across_restarts(
    spark, workspace, table, with_stops
):
    queue = table(
        QUEUE, [change(key, target_id=key) for key in ("free", "locked", "gone")]
    )
    records_df = make_df(
        spark,
        RECORDS,
        [record("free"), record("locked", locked_until=minutes_from_now(5))],
    )
    run = workspace.run("drain", NOW)
    mirror = MirrorDestination(records_df)
    settings = replace(BACKLOG_SETTINGS, max_failures=2)
    poll_times = set()

    report = with_stops(
        lambda: drain_queue(run, queue, MAPPINGS, mirror, settings, wait=poll_times.add)
    )

    assert read_queue_states(queue) == {
        "free": ("SUCCESS", 0),
        "locked": ("SUCCESS", 1),
        "gone": ("FAILED", 2),
    }
    assert get_counters(report) == dict(
        runs=2,
        fetched=5,
        skipped=0,
        batches=2,
        successes=2,
        failures=3,
        unacknowledged=0,
    )
    assert poll_times == {NOW, minutes_from_now(5), minutes_from_now(10)}


def test_recovery_from_replies_is_idempotent(spark, workspace, table, with_stops):
    queue = table(QUEUE, [change("a", sync_status="IN_PROGRESS")])
    batch = {
        "batch_id": 1,
        "sent_at": NOW,
        "inputs": [{"row_id": "a", "target_key": "1"}],
    }
    timeout_reply = {"batch_id": 1, "attempt": 1}
    log_dfs = make_df(spark, schemas.SENT_BATCHES, [batch]), make_df(
        spark, schemas.BATCH_REPLIES, [timeout_reply]
    )
    with_stops(
        lambda: recover_queue_from_replies(
            workspace.run("settle", NOW), queue, *log_dfs
        )
    )
    recover_queue_from_replies(
        workspace.run("settle", minutes_from_now(5)), queue, *log_dfs
    )
    assert read_queue_states(queue) == {"a": ("FAILED", 1)}


def test_since_claim_ignores_replies_from_before_claim(spark, workspace, table):
    queue = table(
        QUEUE,
        [change("a", sync_status="IN_PROGRESS", sync_attempted_at=NOW, retry_count=1)],
    )
    batch = {
        "batch_id": 1,
        "sent_at": minutes_from_now(-5),
        "inputs": [{"row_id": "a", "target_key": "1"}],
    }
    log_dfs = make_df(spark, schemas.SENT_BATCHES, [batch]), make_df(
        spark, schemas.BATCH_REPLIES, [{"batch_id": 1}]
    )
    recover_queue_from_replies(
        workspace.run("settle", NOW), queue, *log_dfs, since_claim=True
    )
    assert read_queue_states(queue) == {"a": ("IN_PROGRESS", 1)}


def test_load_feed_is_idempotent(spark, workspace, table, with_stops):
    arrivals = [
        change("known"),
        change("new", properties="{"),
        change("new", target_id="first", sync_status=None, retry_count=None),
        change("new", target_id="second"),
    ]
    feed_rows = [
        {"arrival_id": arrival_id, "received_at": NOW, **row}
        for arrival_id, row in enumerate(arrivals)
    ]
    feed_df = make_df(spark, schemas.FEED, feed_rows)
    queue = table(QUEUE, [change("known")])
    rejected = workspace.table(schemas.REJECTED_ARRIVALS)

    first_report = with_stops(
        lambda: load_feed(workspace.run("load", NOW), queue, rejected, feed_df)
    )
    second_report = load_feed(
        workspace.run("load", minutes_from_now(5)), queue, rejected, feed_df
    )

    assert get_counters(first_report) == {
        "KNOWN": 1,
        "REJECTED": 1,
        "INSERTED": 1,
        "REPEAT": 1,
    }
    assert get_counters(second_report) == {"KNOWN": 3, "REJECTED": 1}
    assert collect_by_key(queue.read(), "row_id", "target_id") == {
        "known": "1",
        "new": "first",
    }
    assert read_queue_states(queue)["new"] == ("PENDING", 0)
    assert collect_by_key(
        rejected.read(), "arrival_id", "bad_column", "retry_count"
    ) == {1: ("properties", 0)}


def test_move_to_dead_letters_does_not_lose_or_duplicate_rows(
    workspace, table, with_stops
):
    exhausted = [
        change(row_id, sync_status="FAILED", retry_count=5)
        for row_id in ("new", "new", "again")
    ]
    queue = table(QUEUE, [*exhausted, change("waiting", retry_count=5)])
    dead_letters = table(
        DEAD_LETTERS, [change("again", dlq_inserted_at=minutes_from_now(-60))]
    )

    with_stops(
        lambda: move_to_dead_letters(workspace.run("move", NOW), queue, dead_letters)
    )
    move_to_dead_letters(
        workspace.run("move", minutes_from_now(5)), queue, dead_letters
    )

    assert set(read_queue_states(queue)) == {"waiting"}
    assert collect_by_key(dead_letters.read(), "row_id", "dlq_inserted_at") == {
        "new": NOW,
        "again": minutes_from_now(-60),
    }


def test_move_to_dead_letters_scans_queue_once_to_select_and_once_to_delete(
    spark, workspace, table
):
    queue_df, read_counter = with_read_counter(
        make_df(
            spark,
            QUEUE,
            [change("spent", sync_status="FAILED", retry_count=5), change("waiting")],
        )
    )
    queue = workspace.table(QUEUE, initial=queue_df)
    dead_letters = table(
        DEAD_LETTERS, [change("old", dlq_inserted_at=minutes_from_now(-60))]
    )

    report = move_to_dead_letters(workspace.run("move", NOW), queue, dead_letters)

    assert (report.counters["moved"], read_counter.value) == (1, 4)
    assert collect_by_key(dead_letters.read(), "row_id", "dlq_inserted_at") == {
        "spent": NOW,
        "old": minutes_from_now(-60),
    }


def test_redrive_does_not_lose_or_duplicate_rows(spark, workspace, table, with_stops):
    failure_fields = {
        "retry_count": 5,
        "sync_error": "refused",
        "sync_attempted_at": minutes_from_now(-90),
    }
    dead_letter_rows = [
        change(
            "fixed",
            target_id="gone",
            dlq_inserted_at=minutes_from_now(-9000),
            **failure_fields,
        ),
        change("fixed", dlq_inserted_at=minutes_from_now(-60), **failure_fields),
        change(
            "hopeless",
            target_id="gone",
            dlq_inserted_at=minutes_from_now(-60),
            **failure_fields,
        ),
    ]
    queue = table(QUEUE, [])
    dead_letters = workspace.table(DEAD_LETTERS)
    dead_letters.append(make_df(spark, DEAD_LETTERS, dead_letter_rows))
    records_df = make_df(spark, RECORDS, [record("1")])

    with_stops(
        lambda: redrive_deliverable_changes(
            workspace.run("redrive", NOW), queue, dead_letters, MAPPINGS, records_df
        )
    )
    redrive_deliverable_changes(
        workspace.run("redrive", minutes_from_now(5)),
        queue,
        dead_letters,
        MAPPINGS,
        records_df,
    )

    assert collect_dicts(queue.read()) == collect_dicts(
        make_df(spark, QUEUE, [change("fixed")])
    )
    assert collect_by_key(dead_letters.read(), "row_id", "retry_count") == {
        "hopeless": 5
    }


def test_delayed_redrive_restart_preserves_change_dead_lettered_again(
    spark, workspace, table, monkeypatch
):
    queue = table(QUEUE, [])
    dead_letters = table(
        DEAD_LETTERS, [change("a", dlq_inserted_at=minutes_from_now(-60))]
    )
    redrive_args = (
        workspace.run("redrive", NOW),
        queue,
        dead_letters,
        MAPPINGS,
        make_df(spark, RECORDS, [record("1")]),
    )
    original_update = StoredTable.update

    def crash_on_dead_letter_update(stored_table, *args, **kwargs):
        return (
            stop()
            if stored_table.spec is DEAD_LETTERS
            else original_update(stored_table, *args, **kwargs)
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "update", crash_on_dead_letter_update)
        redrive_deliverable_changes(*redrive_args)
    queue.replace(
        make_df(spark, QUEUE, [change("a", sync_status="FAILED", retry_count=5)])
    )
    move_to_dead_letters(
        workspace.run("move", minutes_from_now(30)), queue, dead_letters
    )

    redrive_deliverable_changes(*redrive_args)
    assert (queue.read().count(), dead_letters.read().count()) == (0, 1)


def test_release_resets_only_status_of_stale_unacknowledged_claims(
    spark, workspace, table
):
    claim_fields = {
        "sync_status": "IN_PROGRESS",
        "retry_count": 2,
        "sync_error": "earlier",
    }
    retained_claims = [
        change("running", sync_attempted_at=minutes_from_now(-9), **claim_fields),
        change("useless", properties="{}", **claim_fields),
    ]
    stale_claim = change(
        "a stuck one", sync_attempted_at=minutes_from_now(-10), **claim_fields
    )
    queue = table(QUEUE, [stale_claim, *retained_claims])
    release_claims(workspace.run("release", NOW), queue, MAPPINGS)
    expected_df = make_df(
        spark, QUEUE, [{**stale_claim, "sync_status": "PENDING"}, *retained_claims]
    )
    assert collect_dicts(queue.read().orderBy("row_id")) == collect_dicts(expected_df)
