"""End-to-end tests for the invoice sync, against a stub API and the mirror destination."""

from collections import Counter
from contextlib import suppress

import pytest

from ferryline.delivery.mirror import MirrorDestination
from ferryline.operators.deals import plan_updates, resolve_deal_ids, search_deals
from ferryline.plans.transition_sync import (
    recover_state_from_replies,
    fill_deal_cache,
    seed_state,
    sync_transitions,
)
from ferryline.queries.invoice_runs import detect_transitions
from ferryline.settings import DealUpdate, TransitionRule, TransitionSettings
from ferryline.sources.schemas import DEAL_REPLIES, RECORDS, SNAPSHOT, STATE
from ferryline.storage.tables import StoredTable
from tests.stub_crm import StubCrm
from tests.support import (
    NOW,
    SimulatedCrash,
    collect_by_key,
    with_read_counter,
    make_deal,
    make_df,
    minutes_from_now,
    stop,
    make_state_row,
    write_rows,
)

SETTINGS = TransitionSettings({"sales": "won", "service": "closed"})
WON_NOTE = "WON (QO→WO) - 2025-04-01T00:00:00Z"
INSTALL_NOTE = "Install Completed - 2025-04-01T00:00:00Z"


@pytest.fixture
def state_of(spark, workspace):
    return lambda *rows: workspace.table(STATE, initial=make_df(spark, STATE, rows))


def make_snapshot_df(spark, *id_status_pairs):
    return make_df(
        spark,
        SNAPSHOT,
        [
            {"id": invoice_id, "status": status}
            for invoice_id, status in id_status_pairs
        ],
    )


def test_sync_sends_only_required_searches_reads_and_updates(
    spark, workspace, state_of, tmp_path
):
    deals = {
        "1": {"pipeline": "sales", "job_key": "searched"},
        "2/b c": {"pipeline": "service"},
        "3": {"pipeline": "sales", "dealstage": "won"},
        "4": {"pipeline": "unlisted"},
        "5": {},
        "6": {"pipeline": "sales"},
    }
    crm = StubCrm(tmp_path, deals, faults={"GET deals/5": 500, "PATCH deals/6": 400})
    cached_deal_ids = dict(
        searched="",
        cached="2/b c",
        done="3",
        unmapped="4",
        unread="5",
        refused="6",
        lost=None,
    )
    state_table = state_of(
        *(
            make_state_row(invoice_id, "QO", cached_deal_ids[invoice_id])
            for invoice_id in cached_deal_ids
        ),
        make_state_row("blind", "WO", "5"),
    )
    snapshot_df = make_snapshot_df(
        spark,
        *((invoice_id, "WO") for invoice_id in cached_deal_ids),
        ("blind", "IN"),
        ("new", "WO"),
    )

    for _ in range(2):
        report = sync_transitions(
            workspace.run("sync", NOW),
            state_table,
            snapshot_df,
            crm.destination(),
            SETTINGS,
        )

    assert collect_by_key(
        state_table.read(),
        "id",
        "last_known_status",
        "target_id",
        "audit_note",
        "last_sync_error",
    ) == {
        "searched": ("WO", "1", WON_NOTE, None),
        "cached": ("WO", "2/b c", WON_NOTE, None),
        "done": ("WO", "3", WON_NOTE, None),
        "unmapped": (
            "QO",
            "4",
            None,
            "Unknown pipeline 'unlisted' for deal 4 — no won stage mapping",
        ),
        "unread": (
            "QO",
            "5",
            None,
            'read failed: the destination answered 500: {"message": "no"}',
        ),
        "refused": ("QO", "6", None, 'the destination answered 400: {"message": "no"}'),
        "lost": ("QO", None, None, "No deal found for job_key=lost"),
        "blind": ("IN", "5", INSTALL_NOTE, None),
        "new": ("WO", None, None, None),
    }
    expected_counters = dict(
        seeded=1,
        state_rows=9,
        transitions_detected=8,
        qo_to_wo=3,
        wo_to_in=1,
        successes=4,
        failures=4,
    )
    assert expected_counters.items() < report.counters.items()

    ((_, search_body),) = crm.requests("POST")
    assert search_body == {
        "filterGroups": [
            {
                "filters": [
                    {
                        "propertyName": "job_key",
                        "operator": "IN",
                        "values": ["lost", "searched"],
                    }
                ]
            }
        ],
        "properties": ["job_key"],
        "limit": 100,
    }
    assert len(crm.requests("GET")) == len(deals)
    assert (
        "deals/1?properties=dealstage%2Cpipeline%2Cstatus_code",
        None,
    ) in crm.requests("GET")
    assert sorted(crm.requests("PATCH")) == [
        ("deals/1", {"properties": {"dealstage": "won", "audit_note": WON_NOTE}}),
        (
            "deals/2%2Fb%20c",
            {"properties": {"dealstage": "closed", "audit_note": WON_NOTE}},
        ),
        (
            "deals/5",
            {
                "properties": {
                    "status_code": "Install Completed",
                    "audit_note": INSTALL_NOTE,
                }
            },
        ),
        ("deals/6", {"properties": {"dealstage": "won", "audit_note": WON_NOTE}}),
    ]


def test_search_paginates_and_flags_only_keys_in_failed_request(spark, tmp_path):
    crm = StubCrm(
        tmp_path, {str(i): {"job_key": "a"} for i in range(250)}, faults={'"d"': 429}
    )
    keys_df = spark.createDataFrame([(key,) for key in "abcda"], "key string")
    results_df = search_deals(
        keys_df, crm.destination(), TransitionSettings(keys_per_search=2)
    )
    flagged_df = results_df.selectExpr("*", "error IS NOT NULL AS failed")
    assert collect_by_key(flagged_df, "key", "target_id", "hit_count", "failed") == {
        "a": ("99", 250, False),
        "c": (None, None, True),
        "d": (None, None, True),
    }
    assert len(crm.requests()) == 4


def test_discards_partial_results_of_interrupted_search(spark, tmp_path):
    crm = StubCrm(
        tmp_path, {str(i): {"job_key": "a"} for i in range(150)}, faults={"after": None}
    )
    invoices_df = spark.createDataFrame(
        [("a", None)], "entity_id string, target_id string"
    )
    resolved_df = resolve_deal_ids(invoices_df, crm.destination(), SETTINGS)
    assert collect_by_key(resolved_df, "entity_id", "target_id", "search_error") == {
        "a": (None, "connection reset")
    }


def test_updates_to_same_deal_are_ordered_by_invoice_id(
    spark, workspace, state_of, tmp_path
):
    crm = StubCrm(tmp_path, {"1": {"pipeline": "sales"}})
    state_table = state_of(
        make_state_row("c", "QO", "1"),
        make_state_row("b", "WO", "1"),
        make_state_row("a", "WO", "1"),
    )
    snapshot_df = make_snapshot_df(spark, ("c", "WO"), ("a", "IN"), ("b", "IN"))
    sync_transitions(
        workspace.run("sync", NOW),
        state_table,
        snapshot_df,
        crm.destination(),
        SETTINGS,
    )
    audit_notes = [
        body["properties"]["audit_note"] for _, body in crm.requests("PATCH")
    ]
    assert audit_notes == [INSTALL_NOTE, INSTALL_NOTE, WON_NOTE]


def test_retries_failed_transitions_on_later_polls_across_restarts(
    spark, workspace, state_of, with_stops
):
    lock_expiries = {
        "free": None,
        "brief": minutes_from_now(5),
        "long": minutes_from_now(60),
    }
    deals = [
        make_deal(f"deal {invoice_id}", job_key=invoice_id, locked_until=expiry)
        for invoice_id, expiry in lock_expiries.items()
    ]
    run = workspace.run("sync", NOW)
    mirror = MirrorDestination(make_df(spark, RECORDS, deals))
    state_table = state_of(
        *(make_state_row(invoice_id, "QO") for invoice_id in lock_expiries)
    )
    snapshot_df = make_snapshot_df(
        spark, *((invoice_id, "WO") for invoice_id in lock_expiries), ("new", "QO")
    )

    report = with_stops(
        lambda: sync_transitions(
            run, state_table, snapshot_df, mirror, SETTINGS, polls=3
        )
    )

    assert collect_by_key(report.rows, "entity_id", "tries") == {
        "free": 1,
        "brief": 2,
        "long": 3,
    }
    assert collect_by_key(
        state_table.read(), "id", "last_known_status", "last_updated_at", "target_id"
    ) == {
        "free": ("WO", NOW, "deal free"),
        "brief": ("WO", minutes_from_now(5), "deal brief"),
        "long": ("QO", minutes_from_now(10), "deal long"),
        "new": ("QO", NOW, None),
    }


def test_sync_evaluates_aggregated_view_once_and_scans_outcomes_once(
    spark, workspace, state_of, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "true"})
    source_df, rows_read = with_read_counter(
        make_snapshot_df(spark, ("a", "QO"), ("a", "WO"), ("new", "QO"))
    )
    aggregated_df = spark.sql(
        "SELECT id, max(status) AS status FROM {seen} WHERE id IS NOT NULL GROUP BY id",
        seen=source_df,
    )
    state_table = state_of(make_state_row("a", "QO", "7"))
    mirror = MirrorDestination(make_df(spark, RECORDS, [make_deal("7")]))

    report = sync_transitions(
        workspace.run("sync", NOW), state_table, aggregated_df, mirror, SETTINGS
    )

    assert collect_by_key(state_table.read(), "id", "last_known_status") == {
        "a": "WO",
        "new": "QO",
    }
    report.rows.explain()
    assert (rows_read.value, capsys.readouterr().out.count("FileScan")) == (3, 1)


def test_sync_quarantines_invalid_rows_and_excludes_them_from_state(
    spark, workspace, state_of, with_stops
):
    invalid_rows = [
        (None, "QO", "NO_ID"),
        (None, None, "NO_ID"),
        ("new", None, "NO_STATUS"),
        ("blank", None, "NO_STATUS"),
    ]
    invalid_rows = 2 * [
        *invalid_rows,
        ("torn", "WO", "SEVERAL_STATUSES"),
        ("torn", "IN", "SEVERAL_STATUSES"),
    ]
    snapshot_df = make_snapshot_df(
        spark, ("new", ""), ("new", ""), *(row[:2] for row in invalid_rows)
    )
    run = workspace.run("sync", NOW)
    state_table = state_of(make_state_row("torn", "QO"))
    mirror = MirrorDestination(make_df(spark, RECORDS, []))

    counters = with_stops(
        lambda: sync_transitions(run, state_table, snapshot_df, mirror, SETTINGS)
    ).counters

    quarantine_df = run.stage("quarantine", pytest.fail)
    assert quarantine_df.columns == ["id", "status", "problem"]
    assert Counter(map(tuple, quarantine_df.collect())) == Counter(invalid_rows)
    assert collect_by_key(state_table.read(), "id", "last_known_status") == {
        "torn": "QO",
        "new": "",
    }
    assert (
        counters["seeded"],
        counters["state_rows"],
        counters["transitions_detected"],
    ) == (1, 2, 0)


def test_restart_between_polls_does_not_resend_successful_update(
    spark, workspace, state_of, tmp_path
):
    crm = StubCrm(tmp_path, {"1": {}})
    state_table = state_of(
        make_state_row("a", "WO", "1"), make_state_row("b", "WO", "gone")
    )
    snapshot_df = make_snapshot_df(spark, ("a", "IN"), ("b", "IN"))
    sync_args = (
        workspace.run("sync", NOW),
        state_table,
        snapshot_df,
        crm.destination(),
        SETTINGS,
    )

    def crash_before_second_poll(poll_at):
        if poll_at > NOW:
            stop()

    with pytest.raises(SimulatedCrash):
        sync_transitions(*sync_args, polls=2, wait=crash_before_second_poll)
    sync_transitions(*sync_args, polls=2)
    assert sorted(path for path, _ in crm.requests("PATCH")) == [
        "deals/1",
        "deals/gone",
        "deals/gone",
    ]


def test_sync_uses_custom_rules_and_updates(spark, workspace, state_of):
    settings = TransitionSettings(
        rules=[TransitionRule("CANCELLED", "QO", "CX")],
        updates={"CANCELLED": DealUpdate("reason", "cancelled", "Lost - ")},
    )
    deals = [
        make_deal(
            "1", properties='{"reason": "cancelled"}', locked_until=minutes_from_now(1)
        ),
        make_deal("2"),
    ]
    state_table = state_of(
        make_state_row("a", "QO", "1"),
        make_state_row("b", "QO", "2"),
        make_state_row("c", "QO", "2"),
    )
    snapshot_df = make_snapshot_df(spark, ("a", "CX"), ("b", "CX"), ("c", "WO"))
    mirror = MirrorDestination(make_df(spark, RECORDS, deals))
    report = sync_transitions(
        workspace.run("sync", NOW), state_table, snapshot_df, mirror, settings
    )
    assert collect_by_key(report.rows, "entity_id", "action") == {
        "a": "NOOP",
        "b": "SEND",
    }
    assert report.counters["cancelled"] == 2


def test_rejects_rules_without_update_or_status_change():
    with pytest.raises(ValueError, match="XX_TO_YY"):
        TransitionSettings(rules=[TransitionRule("XX_TO_YY", "XX", "YY")])
    with pytest.raises(ValueError, match="two different statuses"):
        TransitionSettings(rules=[TransitionRule("QO_TO_WO", "QO", "QO")])


def test_rejects_transition_with_unknown_label(spark):
    transitions_df = spark.createDataFrame(
        [("a", "XX_TO_YY", "1")], ["entity_id", "transition", "target_id"]
    )
    plan_df = plan_updates(
        transitions_df,
        MirrorDestination(make_df(spark, RECORDS, [make_deal("1")])),
        SETTINGS,
    )
    with pytest.raises(
        Exception, match="no deal update is defined for transition XX_TO_YY"
    ):
        plan_df.select("action").collect()


def test_numeric_ids_are_compared_as_strings_but_sorted_numerically(spark, tmp_path):
    state_rows = [
        make_state_row(invoice_id, "QO") for invoice_id in ("9", "10", "JOB-1")
    ]
    write_rows(tmp_path / "invoice_state.parquet", STATE, state_rows)
    snapshot_df = spark.createDataFrame(
        [(10, "WO"), (9, "WO"), (1, "WO")], "id long, status string"
    )
    snapshot_df.write.parquet(str(tmp_path / "invoice_snapshot.parquet"))
    assert [
        row.entity_id for row in detect_transitions(spark, str(tmp_path)).collect()
    ] == ["9", "10"]


def test_seed_state_quarantines_invalid_rows_and_inserts_each_invoice_once(
    spark, workspace, state_of, with_stops
):
    state_table = state_of(make_state_row("old", "QO"))
    valid_rows = [("old", "WO"), ("new", ""), ("new", "")]
    snapshot_df = make_snapshot_df(
        spark, *valid_rows, ("new", None), (None, "QO"), ("torn", "WO"), ("torn", "IN")
    )
    run = workspace.run("seed", NOW)

    first_report = with_stops(lambda: seed_state(run, state_table, snapshot_df))
    second_report = seed_state(
        workspace.run("seed", minutes_from_now(5)), state_table, snapshot_df
    )

    assert (
        first_report.counters["seeded"],
        second_report.counters["seeded"],
        second_report.counters["state_rows"],
    ) == (1, 0, 2)
    assert collect_by_key(
        state_table.read(), "id", "last_known_status", "first_seen_at"
    ) == {
        "old": ("QO", None),
        "new": ("", NOW),
    }
    assert collect_by_key(
        run.stage("quarantine", pytest.fail), "status", "problem"
    ) == {
        None: "NO_STATUS",
        "QO": "NO_ID",
        "WO": "SEVERAL_STATUSES",
        "IN": "SEVERAL_STATUSES",
    }


def test_fill_deal_cache_searches_only_for_invoices_without_deal_id(
    workspace, state_of, tmp_path
):
    crm = StubCrm(
        tmp_path,
        {"9": {"job_key": "a"}, "10": {"job_key": "a"}, "11": {"job_key": "c"}},
    )
    state_table = state_of(
        make_state_row("a", "QO"),
        make_state_row("b", "QO", ""),
        make_state_row("c", "QO", "stale"),
    )
    fill_deal_cache(
        workspace.run("fill", NOW), state_table, crm.destination(), SETTINGS
    )
    assert collect_by_key(state_table.read(), "id", "target_id") == {
        "a": "9",
        "b": "",
        "c": "stale",
    }
    assert [
        body["filterGroups"][0]["filters"][0]["values"] for _, body in crm.requests()
    ] == [["a", "b"]]


def test_recovery_advances_invoice_by_only_one_transition(
    spark, workspace, state_of, with_stops
):
    success_fields = {
        "entity_id": "a",
        "target_id": "1",
        "called_at": NOW,
        "http_status": 200,
    }
    reply_rows = [
        {"call_id": i, "transition": rule.label, **success_fields}
        for i, rule in enumerate(SETTINGS.rules)
    ]
    state_table = state_of(make_state_row("a", "QO"))
    replies_df = make_df(spark, DEAL_REPLIES, reply_rows)
    with_stops(
        lambda: recover_state_from_replies(
            workspace.run("settle", NOW), state_table, replies_df, SETTINGS
        )
    )
    recover_state_from_replies(
        workspace.run("settle", minutes_from_now(5)), state_table, replies_df, SETTINGS
    )
    assert collect_by_key(
        state_table.read(), "id", "last_known_status", "audit_note"
    ) == {"a": ("WO", WON_NOTE)}


@pytest.mark.parametrize("stopped_between_the_writes", [False, True])
def test_recovery_applies_only_newly_appended_replies(
    spark, workspace, state_of, monkeypatch, stopped_between_the_writes
):
    def make_replies_df(*calls):
        success_fields = {"target_id": "1", "called_at": NOW, "http_status": 200}
        rows = [
            dict(call_id=i, entity_id=invoice_id, transition=label, **success_fields)
            for i, (invoice_id, label) in enumerate(calls)
        ]
        return make_df(spark, DEAL_REPLIES, rows)

    state_table = state_of(make_state_row("a", "QO"), make_state_row("b", "QO"))
    initial_calls = [("a", "QO_TO_WO"), ("a", "WO_TO_IN")]
    with monkeypatch.context() as patch, suppress(SimulatedCrash):
        if stopped_between_the_writes:
            patch.setattr(StoredTable, "append", stop)
        recover_state_from_replies(
            workspace.run("settle", NOW),
            state_table,
            make_replies_df(*initial_calls),
            SETTINGS,
        )
    recover_state_from_replies(
        workspace.run("settle", minutes_from_now(5)),
        state_table,
        make_replies_df(*initial_calls, ("b", "QO_TO_WO")),
        SETTINGS,
    )
    assert collect_by_key(
        state_table.read(), "id", "last_known_status", "last_updated_at"
    ) == {
        "a": ("WO", NOW),
        "b": ("WO", minutes_from_now(5)),
    }


def test_rewrites_only_partitions_with_changed_invoices(spark, workspace):
    state_table = workspace.table(STATE)
    invoice_ids = [f"JOB-{i}" for i in range(40)]
    state_table.replace(
        make_df(
            spark,
            STATE,
            [make_state_row(invoice_id, "QO", "1") for invoice_id in invoice_ids],
        )
    )
    mirror = MirrorDestination(make_df(spark, RECORDS, [make_deal("1")]))
    quote_rows = [(invoice_id, "QO") for invoice_id in invoice_ids]
    initial_parts = set(state_table.parts())

    seed_state(
        workspace.run("seed", NOW), state_table, make_snapshot_df(spark, *quote_rows)
    )
    sync_transitions(
        workspace.run("sync", NOW),
        state_table,
        make_snapshot_df(spark, *quote_rows),
        mirror,
        SETTINGS,
    )
    fill_deal_cache(workspace.run("fill", NOW), state_table, mirror, SETTINGS)
    assert state_table.version() == 1

    seed_state(
        workspace.run("seed", minutes_from_now(5)),
        state_table,
        make_snapshot_df(spark, ("new", "QO")),
    )
    assert initial_parts < set(state_table.parts())

    updated_snapshot_df = make_snapshot_df(spark, ("JOB-0", "WO"), *quote_rows[1:])
    report = sync_transitions(
        workspace.run("sync", minutes_from_now(5)),
        state_table,
        updated_snapshot_df,
        mirror,
        SETTINGS,
    )
    assert (
        len(initial_parts) > 10 and len(initial_parts - set(state_table.parts())) == 1
    )
    assert (
        report.counters["successes"],
        report.counters["state_rows"],
        state_table.read().count(),
    ) == (1, 41, 41)
