"""Tests for reconciling replies with batch items. Replies are synthetic, and some are intentionally malformed."""

import json

import pytest

from ferryline.operators.reconcile import reconcile_log
from ferryline.sources.schemas import BATCH_REPLIES, SENT_BATCHES
from tests.support import NOW, collect_dicts, make_df

OK = ("SUCCESS", None)
SILENT = ("UNACKNOWLEDGED", None)


def failed(message):
    return ("FAILED", message)


def make_reply(results=(), errors=(), **columns):
    body = json.dumps({"results": [{"id": key} for key in results], "errors": errors})
    return {"http_status": 207, "body": body, **columns}


# Each case is (keys sent, reply per attempt, expected outcome per item).
CASES = {
    "all accepted": ("12", [make_reply("12")], [OK, OK]),
    "one refused": (
        "12",
        [make_reply("1", [{"id": "2", "message": "bad"}])],
        [OK, failed("bad")],
    ),
    "unknown and unmentioned keys": ("12", [make_reply("19")], [OK, SILENT]),
    "integer ids": ("1", [make_reply([1])], [OK]),
    "repeated key": ("121", [make_reply("12")], [SILENT, OK, OK]),
    "first error beats a result": (
        "1",
        [
            make_reply(
                "1", [{"id": "1", "message": "first"}, {"id": "1", "message": "second"}]
            )
        ],
        [failed("first")],
    ),
    "key in the context": (
        "12",
        [
            make_reply(
                errors=[
                    {"context": {"id": []}},
                    {"id": "", "context": {"id": ["1", "2"]}},
                ]
            )
        ],
        [failed("unknown error"), SILENT],
    ),
    "long message": (
        "1",
        [make_reply(errors=[{"id": "1", "message": "🧩" * 1025}])],
        [failed("🧩" * 1024)],
    ),
    "client error without keys": (
        "1",
        [{"http_status": 400, "body": '{"message": "no"}'}],
        [SILENT],
    ),
    "server error": (
        "11",
        [make_reply("1", http_status=503, error="down")],
        [failed("down")] * 2,
    ),
    "timeout": ("1", [{"error": "no answer"}], [failed("no answer")]),
    "cut-off body": (
        "1",
        [{"http_status": 200, "body": '{"results": ['}],
        [failed("request failed")],
    ),
    "only the last attempt counts": (
        "1",
        [make_reply(http_status=429), make_reply("1")],
        [OK],
    ),
    "no reply": ("12", [], [SILENT, SILENT]),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    batches, replies = [], []
    for batch_id, (case_name, (keys, attempts, _)) in enumerate(CASES.items()):
        inputs = [{"row_id": case_name, "target_key": key} for key in keys]
        batches.append({"batch_id": batch_id, "sent_at": NOW, "inputs": inputs})
        replies += [
            {"batch_id": batch_id, "attempt": n, **reply}
            for n, reply in enumerate(attempts, 1)
        ]
    reconciled_df = reconcile_log(
        make_df(spark, SENT_BATCHES, batches),
        make_df(spark, BATCH_REPLIES, replies * 2),
    )
    return collect_dicts(reconciled_df.orderBy("item_no"))


@pytest.mark.parametrize("case", CASES)
def test_reconciles_item_outcomes(outcomes, case):
    actual = [
        (row["outcome"], row["sync_error"]) for row in outcomes if row["row_id"] == case
    ]
    assert actual == CASES[case][2]
