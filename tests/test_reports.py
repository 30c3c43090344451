"""Boundary tests for each exact report, using small inputs and hand-computed expected results."""

from collections import Counter
from datetime import date

import pytest

from ferryline.queries import insights
from tests.support import (
    NOW,
    TICK,
    change,
    make_deal,
    collect_dicts,
    minutes_from_now,
    record,
    make_state_row,
    write_export,
)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on the given tables and collects its rows as a multiset of tuples."""
    return lambda query, **tables: Counter(
        tuple(row.values())
        for row in collect_dicts(query(spark, write_export(tmp_path, **tables)))
    )


def rows(*tuples):
    return Counter(tuples)


def make_synced_change(row_id, changed_at, succeeded_at, **columns):
    return change(
        row_id,
        sync_status="SUCCESS",
        last_changed_at=changed_at,
        sync_succeeded_at=succeeded_at,
        **columns,
    )


def make_snapshot_rows(*pairs):
    return [{"id": invoice_id, "status": status} for invoice_id, status in pairs]


def test_dry_run(report):
    queue = [change(str(i), last_changed_at=minutes_from_now(-10)) for i in range(100)]
    queue += [
        queue[0],
        change("old", last_changed_at=minutes_from_now(-10) - TICK),
        change("spent", retry_count=5),
    ]
    assert report(
        insights.sync_dry_run, change_queue=[*queue, change("empty", properties="{}")]
    ) == rows(("next_run", "contacts", 101, 1, 1), ("backlog", "contacts", 102, 1, 2))


def test_daily_health(report):
    queue = [
        *[
            make_synced_change("at once", NOW, NOW),
            make_synced_change("slow", NOW, minutes_from_now(1)),
            make_synced_change("backwards", NOW, NOW - TICK),
        ],
        *(
            change(
                str(n), sync_status="FAILED", retry_count=n, last_changed_at=NOW - TICK
            )
            for n in (4, 5, 5)
        ),
        change("misspelt", sync_status="pending"),
    ]
    assert report(insights.queue_health_daily, change_queue=queue) == rows(
        (date(2025, 3, 31), "contacts", 3, 0, 0, 0, 2, 1, 1, 9, None),
        (date(2025, 4, 1), "contacts", 3, 0, 0, 3, 0, 0, 0, 0, 30.0),
    )


def test_backlog_timeline(report):
    queue = [
        change("ancient", last_changed_at=minutes_from_now(-99_999)),
        make_synced_change("unstamped", minutes_from_now(-7), None),
    ]
    queue += [
        make_synced_change(
            "brief", minutes_from_now(-10), minutes_from_now(-10) + TICK
        ),
        make_synced_change("backwards", NOW, minutes_from_now(-60)),
    ]
    timeline = sorted(report(insights.backlog_timeline, change_queue=queue))
    assert len(timeline) == 8065
    assert [row[2:] for row in [timeline[0], *timeline[-3:]]] == [
        (0, 0, 1),
        (1, 0, 2),
        (0, 1, 1),
        (1, 1, 1),
    ]


def test_window_sizing(report):
    changes = [
        ("a", minutes_from_now(-10)),
        ("b", minutes_from_now(-10) - TICK),
        ("a", minutes_from_now(-9999)),
    ]
    feed = [
        change(row_id, last_changed_at=changed_at, arrival_id=n, received_at=NOW)
        for n, (row_id, changed_at) in enumerate(changes)
    ]
    counts_by_window = {
        5: (2, 0),
        10: (1, 0),
        15: (0, 0),
        30: (0, 1),
        60: (0, 2),
        360: (0, 2),
        1440: (0, 2),
    }
    assert report(insights.lookback_window_sizing, change_feed=feed) == rows(
        *(
            ("contacts", window, 2, *counts)
            for window, counts in counts_by_window.items()
        )
    )


def test_aged_out_changes(report):
    before_cutoff = minutes_from_now(-10) - TICK
    queue = [
        change(
            "old",
            last_changed_at=before_cutoff,
            properties='{"src_spend": 1, "src_tags": []}',
        ),
        change("just in time", last_changed_at=minutes_from_now(-10)),
        make_synced_change("later", minutes_from_now(-10), NOW),
        make_synced_change("tied", before_cutoff, NOW, properties='{"src_tags": [1]}'),
    ]
    assert report(insights.aged_out_changes, change_queue=queue * 2) == rows(
        ("old", "contacts", "PENDING", 10, 2, 1)
    )


def test_out_of_order_writes(report):
    queue = [
        make_synced_change("newest", minutes_from_now(-1), NOW),
        make_synced_change("with it", minutes_from_now(-2), NOW),
    ]
    queue += [
        make_synced_change("overtaken", minutes_from_now(-3), NOW + TICK),
        make_synced_change("as new", minutes_from_now(-1), NOW + TICK),
    ]
    assert report(insights.out_of_order_writes, change_queue=queue) == rows(
        ("overtaken", "spend", "contacts", "1", minutes_from_now(-1))
    )


def test_destination_drift(report):
    crm_properties = {
        "same": '{"spend": 1.0}',
        "quoted": '{"spend": "1"}',
        "null": '{"spend": null}',
        "broken": "{",
    }
    queue = [
        make_synced_change(key, NOW, NOW, target_id=key)
        for key in [*crm_properties, "no record"]
    ] * 2
    queue.append(
        make_synced_change(
            "unstamped",
            minutes_from_now(5),
            None,
            target_id="same",
            properties='{"src_spend": 2}',
        )
    )
    records = [
        record(key, properties=properties) for key, properties in crm_properties.items()
    ]
    expected_drift = {"quoted": "DIFFERENT", "null": "MISSING", "broken": "MISSING"}
    assert report(
        insights.destination_drift, change_queue=queue, crm_records=records
    ) == rows(
        *(
            ("contacts", key, "spend", key, drift)
            for key, drift in expected_drift.items()
        )
    )


def test_mapping_coverage(report):
    json_strings = [
        f'{{"src_spend": {value}}}'
        for value in ("null", '"1"', "1", "true", "[]", "{}")
    ] + ['{"a.b": 0}', "[]"]
    queue = [change(text, properties=text) for text in json_strings * 2]
    assert report(insights.mapping_coverage, change_queue=queue) == rows(
        ("contacts", "src_spend", "spend", 6, 1, 1, 1, 1, 2),
        ("contacts", "a.b", None, 1, 0, 0, 1, 0, 0),
        ("contacts", "src_mail", "email", 0, 0, 0, 0, 0, 0),
        ("contacts", "src_tags", "tags", 0, 0, 0, 0, 0, 0),
        ("companies", "src_site", "website", 0, 0, 0, 0, 0, 0),
    )


def test_table_integrity(report):
    queue = [change("twice", retry_count=5)] * 2 + [
        change("odd", sync_status="done", properties="[]")
    ]
    queue += [
        make_synced_change("early", NOW, NOW - TICK),
        make_synced_change("prompt", NOW, NOW, sync_attempted_at=NOW),
    ]
    queue += [
        make_synced_change("unstamped", NOW, None),
        change("failed", sync_status="FAILED"),
        change("last try", retry_count=4),
    ]
    actual = report(
        insights.table_integrity_audit,
        change_queue=queue,
        dead_letters=[
            change(row_id, dlq_inserted_at=NOW)
            for row_id in ("failed", "failed", "only dead")
        ],
        invoice_snapshot=make_snapshot_rows(
            (None, "QO"),
            (None, "QO"),
            ("a", None),
            ("a", "QO"),
            ("b", "QO"),
            ("b", "qo"),
        ),
        invoice_state=[make_state_row("a", "QO")],
    )
    rules_violated_once = "queue_repeated unknown_status bad_properties missing_success_time missing_error pending_over_cap"
    rules_violated_once += " success_before_change also_dead snapshot_conflict"
    assert actual == rows(
        *((rule, 1) for rule in rules_violated_once.split()),
        ("missing_attempt", 3),
        ("snapshot_null", 3),
        ("state_repeated", 0),
    )


def test_identity_clusters(report):
    links = [("9", "x"), ("10", "x"), ("10", "y"), ("", "alone"), ("3", "")]
    queue = [
        change(
            target_id + business_key,
            target_id=target_id,
            business_key=business_key,
            business_key_property="tag",
        )
        for target_id, business_key in links
    ]
    queue.append(change("other", object_type="deals", target_id="9"))
    assert report(insights.identity_clusters, change_queue=queue) == rows(
        *(
            ("contacts", *identity, "10", 2, 2)
            for identity in [("", "9"), ("", "10"), ("tag", "x"), ("tag", "y")]
        ),
        ("contacts", "tag", "alone", None, 0, 1),
        ("contacts", "", "3", "3", 1, 0),
        ("deals", "", "9", "9", 1, 0),
    )


def test_rate_limit_audit(report):
    burst_replies = [
        {"batch_id": i % 100, "attempt": 1, "called_at": NOW} for i in range(150)
    ]
    throttled_replies = [
        {"call_id": n, "called_at": minutes_from_now(1) - n * TICK, "http_status": 429}
        for n in range(2)
    ]
    assert report(
        insights.rate_limit_audit,
        batch_replies=burst_replies,
        deal_replies=throttled_replies,
    ) == rows((NOW, 101, 101, 1, 1), (minutes_from_now(1), 1, 2, 0, 1))


def test_dead_letter_triage(report):
    dead_letters = [
        change("a", dlq_inserted_at=minutes_from_now(-9), sync_error="superseded"),
        change(
            "a", dlq_inserted_at=minutes_from_now(-5), sync_error='bad "x1" at 12 "'
        ),
        change("b", dlq_inserted_at=NOW, sync_error='bad "" at 3 "'),
        change("c", dlq_inserted_at=NOW, target_id=""),
    ]
    assert report(insights.dead_letter_triage, dead_letters=dead_letters) == rows(
        ("contacts", 'bad ? at # "', 2, 1, minutes_from_now(-5), NOW, "a"),
        ("contacts", "", 1, 0, NOW, NOW, "c"),
    )


def test_snapshot_state_diff(report):
    cases = dict(
        TRANSITION=("WO", "IN"),
        JUMP=("QO", "IN"),
        REVERSAL=("IN", "WO"),
        OTHER=("QO", "qo"),
    )
    cases["UNUSABLE"] = ("QO", None)
    state = [
        make_state_row("GONE", "QO"),
        make_state_row("same", "QO"),
        *(make_state_row(name, old_status) for name, (old_status, _) in cases.items()),
    ]
    snapshot = make_snapshot_rows(("NEW", "QO"), ("same", "QO"), (None, "QO"))
    snapshot += make_snapshot_rows(
        *((name, new_status) for name, (_, new_status) in cases.items())
    )
    cases |= {"GONE": ("QO", None), "NEW": (None, "QO")}
    assert report(
        insights.snapshot_state_diff, invoice_snapshot=snapshot, invoice_state=state
    ) == rows(*((name, *statuses, name) for name, statuses in cases.items()))


def test_status_history(report):
    observations = [
        (20, "QO"),
        (5, "QO"),
        (5, "QO"),
        (10, "WO"),
        (15, "IN"),
        (15, "CX"),
    ]
    polls = [
        {"id": "a", "status": status, "polled_at": minutes_from_now(minute)}
        for minute, status in observations
    ]
    history = report(
        insights.invoice_status_history,
        invoice_snapshot=make_snapshot_rows(("a", "QO")),
        invoice_polls=polls,
    )
    assert history == rows(
        ("a", NOW, minutes_from_now(10), "QO", None, 2),
        ("a", minutes_from_now(10), minutes_from_now(20), "WO", "QO", 1),
        ("a", minutes_from_now(20), None, "QO", "WO", 1),
    )


def test_deal_link_audit(report):
    state = [
        make_state_row(invoice_id, "QO", deal_id)
        for invoice_id, deal_id in dict(a="1", b="1", c="3", d="", e="").items()
    ] * 2
    records = [
        make_deal("1", job_key="a"),
        make_deal("2", job_key="a"),
        record("3", job_key="c"),
    ]
    assert report(
        insights.deal_link_audit, invoice_state=state, crm_records=records
    ) == rows(
        ("a", 2, "OK", 1),
        ("b", 0, "OTHER_KEY", 1),
        ("c", 0, "DELETED", 0),
        ("d", 0, "EMPTY", 0),
        ("e", 0, "EMPTY", 0),
    )


def test_missed_deal_updates(report):
    actual = report(
        insights.missed_deal_updates,
        invoice_snapshot=make_snapshot_rows(
            ("due", "WO"), ("jumped", "IN"), ("new", "WO"), ("no deal", "IN")
        ),
        invoice_state=[
            make_state_row("due", "QO", "1"),
            make_state_row("jumped", "QO", "2"),
        ],
        crm_records=[make_deal("1", job_key="new"), make_deal("2", dealstage="won")],
    )
    assert actual == rows(
        ("jumped", "status_code", "2", "Install Completed", None),
        ("new", "dealstage", "1", "won", "open"),
    )


def test_suggested_links(report):
    snapshot = make_snapshot_rows(
        *(
            (invoice_id, "QO")
            for invoice_id in ("JOB-1", "JOB-2", "JOB-3", "JOB-4", "JOB")
        )
    )
    job_keys = ["job 1", "2", "J2", "JOB-3", "job3", "JOB-04", "TBD"]
    records = [make_deal(str(i), job_key=key) for i, key in enumerate(job_keys)]
    assert report(
        insights.suggest_deal_links, invoice_snapshot=snapshot, crm_records=records
    ) == rows(
        ("JOB-1", "0", "job 1", True),
        ("JOB-2", "1", "2", False),
        ("JOB-2", "2", "J2", False),
    )
