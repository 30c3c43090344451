"""Tests that shards are balanced, contiguous, stratified by source and independent of input partitioning."""

import zlib
from collections import Counter

import pytest

from ferryline.llm import queries
from ferryline.llm.sharding import interleave_shards, write_shards
from tests.llm.corpus import (
    make_documents_df,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_dicts


def assert_balanced_and_stratified(rows, num_shards):
    shard_sizes = Counter(row["shard"] for row in rows)
    source_sizes = Counter(row["source"] for row in rows)
    assert (
        set(shard_sizes) == set(range(num_shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert {(row["shard"], row["slot"]) for row in rows} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }
    counts = Counter((row["shard"], row["source"]) for row in rows)
    assert all(
        abs(counts[shard, source] - source_sizes[source] / num_shards) < 2.5
        for shard in shard_sizes
        for source in source_sizes
    )


def test_sample_corpus_shards_are_balanced_and_complete(
    spark, sample_export, sample_documents
):
    rows = collect_dicts(queries.interleaved_shards(spark, sample_export))
    assert_balanced_and_stratified(rows, queries.NUM_SHARDS)
    assert {(row["doc_id"], row["size"], row["text_crc32"]) for row in rows} == {
        (row["doc_id"], len(row["text"].encode()) + 8, zlib.crc32(row["text"].encode()))
        for row in sample_documents
    }


def test_assignment_depends_on_seed_but_not_partitioning(spark, configure):
    df = make_documents_df(
        spark,
        [(key, "a copy", "hot" if key % 2 else str(key % 14)) for key in range(400)],
    )
    baseline, reseeded = (
        collect_by_key(interleave_shards(df, 7, seed), "doc_id", "shard", "slot")
        for seed in (0, 1)
    )
    configure({"spark.sql.shuffle.partitions": "5"})
    assert (
        collect_by_key(
            interleave_shards(df.repartition(4), 7), "doc_id", "shard", "slot"
        )
        == baseline
        != reseeded
    )


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    rows = [(None, None, None)] * 9 + [(1, "", "a")] * 12 + [(2, "long " * 200_000, "")]
    sharded_df = interleave_shards(
        with_conflicting_columns(
            make_documents_df(spark, rows), "shard", "total", "first"
        ),
        3,
    )
    assert_balanced_and_stratified(collect_dicts(sharded_df), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = collect_dicts(spark.read.parquet(str(tmp_path / "shards")))
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in written_rows
    ) == Counter(rows)
    assert (
        conflicting_columns_preserved(written_rows)
        and len(list(tmp_path.glob("shards/shard=*"))) == 3
    )


def test_handles_small_or_empty_input_and_rejects_zero_shards(spark):
    assert collect_by_key(
        interleave_shards(make_documents_df(spark, [(1,), (2,)]), 24), "shard", "slot"
    ) == {0: 0, 12: 0}
    assert collect_dicts(interleave_shards(make_documents_df(spark, []), 24)) == []
    with pytest.raises(ValueError, match="at least one"):
        interleave_shards(make_documents_df(spark, []), 0)
