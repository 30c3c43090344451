"""Tests for merging pending changes into the mirror's records."""

import json

from ferryline.operators.folding import apply_to_records
from ferryline.sources.schemas import QUEUE, RECORDS
from tests.support import (
    MAPPINGS,
    NOW,
    TICK,
    collect_by_key,
    change,
    normalize_for_comparison,
    make_df,
    minutes_from_now,
    record,
)


def test_latest_change_wins_by_id_or_business_key_and_merge_is_idempotent(spark):
    key_fields = {"business_key": "a@x.example", "business_key_property": "email"}
    records_df = make_df(
        spark,
        RECORDS,
        [
            record(
                "1",
                properties='{"owner": {"team": 7}, "spend": 0, "email": "kept"}',
                **key_fields
            ),
            record("twin", properties="not JSON", **key_fields),
            record(
                "locked",
                properties='{ "spend": 0 }',
                locked_until=NOW + TICK,
                **key_fields
            ),
            record("untouched"),
        ],
    )
    changes_df = make_df(
        spark,
        QUEUE,
        [
            change(
                "by id",
                properties='{"src_spend": 1, "src_tags": []}',
                last_changed_at=minutes_from_now(-2),
            ),
            change(
                "by key",
                properties='{"src_spend": "2", "src_mail": null}',
                target_id=None,
                **key_fields
            ),
            change("no record", target_id="gone"),
        ],
    )
    merged_df = apply_to_records(records_df, changes_df, MAPPINGS, NOW).drop("set_by")
    remerged_df = apply_to_records(merged_df, changes_df, MAPPINGS, NOW).drop("set_by")

    properties_by_id = collect_by_key(merged_df, "target_id", "properties")
    assert json.loads(properties_by_id.pop("1")) == {
        "owner": {"team": 7},
        "spend": "2",
        "email": "kept",
        "tags": "[]",
    }
    assert properties_by_id == {
        "twin": '{"spend":"2"}',
        "locked": '{ "spend": 0 }',
        "untouched": None,
    }
    assert normalize_for_comparison(
        merged_df.drop("properties").toArrow()
    ) == normalize_for_comparison(records_df.drop("properties").toArrow())
    assert normalize_for_comparison(remerged_df.toArrow()) == normalize_for_comparison(
        merged_df.toArrow()
    )
