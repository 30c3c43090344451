"""Tests for query results and recorded errors when the destination fails."""

import pytest

from ferryline.plans.transition_sync import fill_deal_cache
from ferryline.queries.deliveries import batch_sink
from ferryline.queries.invoice_runs import (
    record_sink,
    remote_key_lookup,
    remote_record_fetch,
)
from ferryline.reports.deal_links import find_missed_updates
from ferryline.settings import TransitionSettings
from ferryline.sources.inputs import InputTables
from ferryline.sources.schemas import FAILED_SEARCHES, STATE
from tests.stub_crm import StubCrm
from tests.support import NOW, collect_by_key, change, make_state_row, write_export

SERVER_ERROR_MESSAGE = 'the destination answered 500: {"message": "no"}'


@pytest.fixture
def export(tmp_path):
    return write_export(
        tmp_path / "export",
        change_queue=[
            change("a"),
            change(
                "b", object_type="companies", properties='{"src_site": "x.example"}'
            ),
        ],
        invoice_state=[
            make_state_row(invoice_id, "WO", deal_id)
            for invoice_id, deal_id in dict(a="1", b="2", c="gone", d=None).items()
        ],
        invoice_snapshot=[{"id": invoice_id, "status": "IN"} for invoice_id in "abcd"],
    )


@pytest.fixture
def crm(tmp_path):
    """Return a stub destination that fails on search pages after the first, on companies and on deal 2."""
    deals = {
        "1": {"pipeline": "sales"},
        "2": {},
        **{str(1000 + i): {"job_key": "d"} for i in range(150)},
    }
    return StubCrm(
        tmp_path, deals, faults={"after": 500, "deals/2": 500, "companies/": None}
    ).destination()


def test_interrupted_search_returns_no_hits_and_records_error(
    spark, export, crm, workspace
):
    lookup_df = remote_key_lookup(spark, export, crm, workspace)
    assert collect_by_key(
        lookup_df, "job_key", "target_id", "hit_count"
    ) == dict.fromkeys("abcd", (None, None))
    assert collect_by_key(
        workspace.table(FAILED_SEARCHES).read(), "key", "error"
    ) == dict.fromkeys("abcd", SERVER_ERROR_MESSAGE)


def test_fill_deal_cache_reports_failed_searches(spark, export, crm, workspace):
    state_table = workspace.table(STATE, initial=InputTables(spark, export).read(STATE))
    report = fill_deal_cache(
        workspace.run("fill", NOW), state_table, crm, TransitionSettings()
    )
    assert (report.counters["found"], report.counters["failed_searches"]) == (0, 1)
    assert collect_by_key(report.rows, "entity_id", "search_error") == {
        "d": SERVER_ERROR_MESSAGE
    }


def test_fetch_distinguishes_failed_read_from_missing_deal(spark, export, crm):
    assert collect_by_key(
        remote_record_fetch(spark, export, crm), "target_id", "found", "error"
    ) == {
        "1": (True, None),
        "2": (False, SERVER_ERROR_MESSAGE),
        "gone": (False, "no such record"),
    }


def test_missed_updates_include_invoices_with_failed_lookups(spark, export, crm):
    inputs = InputTables(spark, export)
    missed_df = find_missed_updates(
        inputs.snapshot(), inputs.read(STATE), crm, inputs.transition_settings()
    )
    assert collect_by_key(missed_df, "entity_id", "wanted", "error") == {
        "a": ("won", None),
        "b": (None, SERVER_ERROR_MESSAGE),
        "d": (None, SERVER_ERROR_MESSAGE),
    }


def test_batch_without_response_does_not_block_other_batches(spark, export, crm):
    responses_df = batch_sink(spark, export, destination=crm)
    assert collect_by_key(responses_df, "object_type", "http_status", "accepted") == {
        "contacts": (200, 1),
        "companies": (None, 0),
    }


def test_rejected_deal_update_does_not_block_other_updates(spark, export, crm):
    sent_df = record_sink(spark, export, destination=crm)
    assert collect_by_key(sent_df, "entity_id", "accepted") == dict(
        a=True, b=False, c=False
    )
