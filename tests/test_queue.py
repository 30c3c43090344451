"""Tests for selecting, claiming and batching queued changes, and merging their outcomes."""

import json
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from ferryline.operators.batching import assign_batches, build_requests, batch_keys
from ferryline.operators.mapping import with_payloads
from ferryline.operators.queue import (
    claim_changes,
    merge_outcomes,
    rank_due_changes,
    select_due_changes,
)
from ferryline.queries.expected import with_shared_ctes
from ferryline.queries.payloads import sharded_batches
from ferryline.settings import BACKLOG_SETTINGS, QueueSettings
from ferryline.sources.schemas import QUEUE
from tests.support import (
    MAPPINGS,
    NOW,
    TICK,
    collect_by_key,
    change,
    collect_dicts,
    make_df,
    minutes_from_now,
    run_duckdb_sql,
)


def test_selects_recent_pending_or_failed_changes_below_retry_limit(spark):
    eligible = [
        change("on the cutoff", last_changed_at=minutes_from_now(-10)),
        change("future", last_changed_at=minutes_from_now(600)),
        change("last try", sync_status="FAILED", retry_count=4),
    ]
    ineligible = [
        change("too old", last_changed_at=minutes_from_now(-10) - TICK),
        change("exhausted", sync_status="FAILED", retry_count=5),
        change("claimed", sync_status="IN_PROGRESS"),
        change("misspelt", sync_status="pending"),
    ]
    due_df = select_due_changes(
        make_df(spark, QUEUE, eligible + ineligible + eligible), NOW
    )
    assert set(collect_by_key(due_df, "row_id", "retry_count")) == {
        row["row_id"] for row in eligible
    }


@pytest.mark.parametrize("max_rows, expected", [(2, "za"), (None, "zabé")])
def test_ranks_deduplicated_changes_oldest_first(spark, max_rows, expected):
    oldest = change("z", last_changed_at=minutes_from_now(-2))
    queue_df = make_df(
        spark, QUEUE, [change("é"), oldest, change("b"), oldest, change("a")]
    )
    ranked_df = rank_due_changes(queue_df, NOW, QueueSettings(max_rows=max_rows))
    assert collect_by_key(ranked_df, "place", "row_id") == dict(
        enumerate(expected, start=1)
    )


def test_merge_outcomes_is_idempotent_and_updates_only_claimed_changes(spark):
    prior_failure = {"sync_status": "FAILED", "sync_error": "earlier", "retry_count": 2}
    queue_df = make_df(
        spark,
        QUEUE,
        [
            change(row_id, **prior_failure)
            for row_id in ("ok", "bad", "silent", "other")
        ],
    )
    claimed_df = claim_changes(queue_df, queue_df.filter("row_id != 'other'"), NOW)
    outcomes_df = spark.createDataFrame(
        [
            ("ok", "SUCCESS", None),
            ("bad", "FAILED", "refused"),
            ("silent", "UNACKNOWLEDGED", None),
            ("other", "FAILED", "refused"),
            ("unknown", "SUCCESS", None),
        ],
        "row_id string, outcome string, sync_error string",
    )
    merged_twice_df = merge_outcomes(
        merge_outcomes(claimed_df, outcomes_df, NOW), outcomes_df, minutes_from_now(5)
    )
    columns = (
        "sync_status",
        "sync_attempted_at",
        "sync_succeeded_at",
        "sync_error",
        "retry_count",
    )
    assert collect_by_key(merged_twice_df, "row_id", *columns) == {
        "ok": ("SUCCESS", NOW, NOW, None, 2),
        "bad": ("FAILED", NOW, None, "refused", 3),
        "silent": ("IN_PROGRESS", NOW, None, "earlier", 2),
        "other": ("FAILED", None, None, "earlier", 2),
    }


@pytest.mark.parametrize(
    "count, size, expected",
    [(4, 2, [2, 2]), (3, 2, [2, 1]), (0, 10, []), (2, 100, [2])],
)
def test_batching_fills_all_but_last_batch_and_excludes_skipped_changes(
    spark, count, size, expected
):
    changes = [change(f"r{i}") for i in range(count)] + [
        change("r0 skipped", properties="{}")
    ]
    payloads_df = with_payloads(make_df(spark, QUEUE, changes), MAPPINGS)
    requests = collect_by_key(
        build_requests(payloads_df, QueueSettings(batch_size=size)),
        "batch_no",
        "inputs",
    )
    assert [len(requests[batch_no]) for batch_no in range(len(requests))] == expected


def test_requests_are_grouped_by_object_type_with_items_oldest_first(
    spark, many_partitions
):
    contacts = [
        change(f"c{age}", target_id=str(age), last_changed_at=minutes_from_now(-age))
        for age in range(12)
    ]
    company = change(
        "company", object_type="companies", properties='{"src_site": "x.example"}'
    )
    payloads_df = with_payloads(make_df(spark, QUEUE, [*contacts, company]), MAPPINGS)
    requests = collect_by_key(
        build_requests(payloads_df, BACKLOG_SETTINGS), "object_type", "inputs", "body"
    )

    inputs, body = requests["contacts"]
    oldest_first = [str(age) for age in reversed(range(12))]
    assert [item["target_key"] for item in inputs] == oldest_first
    assert [item["id"] for item in json.loads(body)["inputs"]] == oldest_first
    _, body = requests["companies"]
    assert json.loads(body) == {
        "inputs": [{"id": "1", "properties": {"website": "x.example"}}]
    }


def test_shards_are_balanced_and_independent_of_input_order(spark, many_partitions):
    items_df = spark.range(3000).selectExpr(
        "string(id) AS row_id",
        "'contacts' AS object_type",
        "string(IF(id % 3 = 0, 0, id)) AS target_key",
        "timestamp_seconds(id % 7) AS last_changed_at",
    )
    settings = replace(BACKLOG_SETTINGS, shards=16)
    assignments = [
        collect_by_key(
            assign_batches(df, settings),
            "row_id",
            "target_key",
            "shard",
            "batch_no",
            "item_no",
        )
        for df in (items_df, items_df.orderBy("target_key", ascending=False))
    ]
    assert assignments[0] == assignments[1]
    keys_per_shard = Counter(
        shard for _, shard in {assignment[:2] for assignment in assignments[0].values()}
    )
    assert sum(keys_per_shard.values()) == 2001
    assert (
        set(keys_per_shard) == set(range(16))
        and max(keys_per_shard.values()) <= 2001 / 8
    )


def test_sharded_backlog_is_numbered_oldest_first_within_each_shard(
    spark, sample_export
):
    assignments = collect_by_key(
        sharded_batches(spark, sample_export), "row_id", "shard", "batch_no", "item_no"
    )
    backlog = run_duckdb_sql(
        sample_export, with_shared_ctes("FROM backlog_items ORDER BY place")
    ).to_pylist()
    assert len(assignments) == len(backlog)
    shard_by_key, item_counts = {}, defaultdict(int)
    for row in backlog:
        shard, batch_no, item_no = assignments[row["row_id"]]
        assert (
            shard_by_key.setdefault((row["object_type"], row["target_key"]), shard)
            == shard
        )
        assert (batch_no, item_no) == divmod(
            item_counts[row["object_type"], shard], 100
        )
        item_counts[row["object_type"], shard] += 1


def test_batch_keys_includes_each_search_key_once(spark, many_partitions):
    key_expr = (
        "CASE id WHEN 0 THEN '' WHEN 1 THEN NULL ELSE string(id % 950) END AS key"
    )
    keys_df = spark.range(2000).selectExpr(key_expr)
    batches = [row["keys"] for row in collect_dicts(batch_keys(keys_df, 100))]
    assert sorted(int(key) for batch in batches for key in batch) == list(range(950))
    assert max(map(len, batches)) == 100


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="batch_size"):
        QueueSettings(batch_size=0)
