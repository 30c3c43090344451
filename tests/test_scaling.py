"""Tests that skew-aware operators return exact results and that query plans have the expected shape."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ferryline.operators import ordering
from ferryline.operators.components import connected_components
from ferryline.operators.joins import skew_aware_join
from ferryline.operators.ordering import (
    first_n_distinct,
    with_row_number,
    running_max,
    running_sum,
)
from ferryline.operators.queue import select_due_changes
from ferryline.queries.catalog import QUERIES
from ferryline.queries.payloads import build_payloads
from ferryline.reports.queue_health import summarize_daily_health
from ferryline.sources.inputs import InputTables
from ferryline.sources.schemas import QUEUE
from tests.support import NOW, collect_by_key, collect_dicts


@pytest.fixture
def skewed(spark):
    """Return an unsorted DataFrame with half its rows on one hot key and many ties in `time`."""
    return spark.range(4000, numPartitions=4).selectExpr(
        "id",
        "string(IF(id % 2 = 0, 5, id % 37)) AS key",
        "id * 7919 % 13 AS time",
        "id * 31 % 101 - 50 AS value",
    )


def group_ordered_by_key(df):
    groups = {}
    for row in sorted(collect_dicts(df), key=lambda row: (row["time"], row["id"])):
        groups.setdefault(row["key"], []).append(row)
    return groups.values()


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("max_broadcast_rows", [1000, 1])
def test_row_numbers_match_window_semantics(
    skewed, many_partitions, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    numbered_df = with_row_number(skewed, ["key"], ["time", "id"])
    expected = {
        row["id"]: position
        for rows in group_ordered_by_key(skewed)
        for position, row in enumerate(rows)
    }
    assert collect_by_key(numbered_df, "id", "position") == expected


@pytest.mark.parametrize("count", [1, 100, 3500, 5000])
def test_first_n_distinct_is_exact_with_ties_and_duplicates(
    skewed, many_partitions, count
):
    first_row_duplicates_df = skewed.selectExpr(
        "0L AS id", "'5' AS key", "0L AS time", "-50L AS value"
    )
    result_df = first_n_distinct(
        skewed.union(first_row_duplicates_df).union(skewed), "id", ["time", "id"], count
    )
    assert (
        collect_dicts(result_df) == collect_dicts(skewed.orderBy("time", "id"))[:count]
    )


def test_row_numbering_splits_hot_key_across_partitions(skewed, many_partitions):
    numbered_df = with_row_number(skewed, ["key"], ["time", "id"])
    partition_sizes_df = numbered_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1500


@pytest.mark.parametrize(
    "running, step", [(running_sum, int.__add__), (running_max, max)]
)
def test_running_aggregates_carry_across_partitions(
    skewed, many_partitions, running, step
):
    expected = {
        row["id"]: total
        for rows in group_ordered_by_key(skewed)
        for row, total in zip(rows, accumulate((row["value"] for row in rows), step))
    }
    assert (
        collect_by_key(
            running(skewed, ["key"], ["time", "id"], "value", "total"), "id", "total"
        )
        == expected
    )


def test_aqe_splits_hot_key_in_skew_aware_join_but_not_plain_join(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, id, 1) AS key"
    )
    key_counts_df = df.groupBy("key").count()
    plain_join_df = df.join(key_counts_df, "key", "left")
    skew_join_df = skew_aware_join(df, key_counts_df, ["key"])
    assert sorted(plain_join_df.collect()) == sorted(skew_join_df.collect())
    assert "skew=true" not in get_query_plan(plain_join_df, capsys)
    assert "skew=true" in get_query_plan(skew_join_df, capsys)


def test_connected_components_match_min_label_propagation(spark):
    rng = random.Random(7)
    chain = rng.sample(range(200), 200)
    edges = [("chain", *pair) for pair in zip(chain, chain[1:])]
    edges += [("star", 500, leaf) for leaf in range(1000)]
    edges += [
        ("sparse", rng.randrange(300), rng.randrange(300)) for _ in range(170)
    ] * 2

    labels = {(graph, node): node for graph, *endpoints in edges for node in endpoints}
    for _ in chain:
        for graph, src, dst in edges:
            labels[graph, src] = labels[graph, dst] = min(
                labels[graph, src], labels[graph, dst]
            )

    components_df = connected_components(
        spark.createDataFrame(edges, "graph string, one int, other int"), ["graph"]
    )
    expected = [
        (graph, node, root) for (graph, node), root in labels.items() if node != root
    ]
    assert sorted(map(tuple, components_df.collect())) == sorted(expected)


def test_select_due_changes_pushes_down_filters_and_avoids_full_sort(
    spark, sample_export, capsys
):
    plan = get_query_plan(
        select_due_changes(InputTables(spark, sample_export).read(QUEUE), NOW), capsys
    )
    pushed_filters = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    for predicate in (
        "In(sync_status",
        "LessThan(retry_count",
        "GreaterThanOrEqual(last_changed_at",
    ):
        assert pushed_filters and all(predicate in line for line in pushed_filters)
    assert "TakeOrderedAndProject" in plan


def test_daily_health_prunes_unused_properties_column(spark, sample_export, capsys):
    assert "properties" not in get_query_plan(
        summarize_daily_health(InputTables(spark, sample_export).read(QUEUE)), capsys
    )


def test_properties_are_parsed_once_without_python_udfs(spark, sample_export, capsys):
    plan = get_query_plan(
        build_payloads(spark, sample_export).filter("skip_reason IS NULL"), capsys
    )
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query, shuffles",
    [("destination_drift", 0), ("suppress_noop_changes", 0), ("aged_out_changes", 1)],
)
def test_deduplicates_only_when_duplicates_affect_results(
    spark, sample_export, capsys, query, shuffles
):
    plan = get_query_plan(QUERIES[query](spark, sample_export), capsys)
    assert len(re.findall(r"hashpartitioning\(row_id", plan)) == shuffles


@pytest.mark.parametrize("query", ["classify_transitions", "missed_deal_updates"])
def test_deal_lookup_does_not_rejoin_snapshot_with_state(
    spark, sample_export, capsys, query
):
    assert "last_known_status" not in get_query_plan(
        QUERIES[query](spark, sample_export), capsys
    )
