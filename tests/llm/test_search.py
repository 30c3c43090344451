"""Tests for MaxScore top-k search, checked against brute-force scoring."""

import math

import numpy as np
import pytest

from ferryline.llm import queries
from ferryline.llm.search import IndexShard, top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import normalize_for_comparison, run_duckdb_sql


def brute_force_top_k(vectors, query_ids, k):
    quantized = {
        key: np.floor(256 * np.array(vector, float)).astype(int)
        for key, vector in vectors.items()
    }
    results = []
    for key in sorted(query_ids):
        ranked = sorted(
            (-int(quantized[key] @ quantized[other]), other)
            for other in quantized
            if other != key
        )
        results += [
            (key, rank, other, -score)
            for rank, (score, other) in enumerate(ranked[:k], 1)
        ]
    return results


def table(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def collect_results(results_df):
    return sorted(map(tuple, results_df.collect()))


def test_sample_embedding_neighbours_match_reference_sql(spark, sample_export):
    expected = run_duckdb_sql(sample_export, queries.expected_sql("nearest_vectors"))
    assert normalize_for_comparison(
        queries.nearest_vectors(spark, sample_export).toArrow()
    ) == normalize_for_comparison(expected)


def test_breaks_ties_by_smallest_id_across_shards_and_blocks(spark):
    vectors = dict(
        zip(
            range(-700, 700),
            (np.random.default_rng(0).integers(-1, 2, (1400, 4)) / 256).tolist(),
        )
    )
    vectors_df = table(spark, vectors.items())
    results_df = top_k(
        vectors_df.filter("vec_id % 40 = 0"),
        vectors_df,
        7,
        shard_rows=500,
        block_rows=10,
    )
    assert collect_results(results_df) == brute_force_top_k(
        vectors, [key for key in vectors if key % 40 == 0], 7
    )


@pytest.mark.parametrize("density, most_read", [(1.0, 0.85), (0.2, 0.7)])
def test_shard_skips_postings_and_returns_exact_top_k(density, most_read):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(0, 32, (20_000, 64)) * (rng.random((20_000, 64)) < density)
    ).astype(np.int64)
    shard = IndexShard(np.arange(20_000), vectors)
    for key in range(20):
        expected = [
            other
            for other in np.argsort(-(vectors @ vectors[key]), kind="stable")
            if other != key
        ][:5]
        assert shard.search(vectors[key], 5, key)[0].tolist() == expected
    assert shard.postings_read < most_read * np.count_nonzero(vectors[:20]) * len(
        vectors
    )


def test_handles_edge_cases(spark):
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    valid_rows = [
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (2, [0.5]),
        (2, [0.25]),
        (3, []),
        (4, [0.0, 1.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(table(spark, valid_rows + invalid_rows))
    assert collect_results(
        top_k(vectors_df.filter("vec_id NOT IN (2, 4)"), vectors_df, 5)
    ) == [
        *[(1, 1, 2, 32768), (1, 2, 3, 0), (1, 3, 4, -256)],
        *[(3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 4, 0)],
    ]
    empty_df = table(spark, [])
    assert (
        collect_results(top_k(vectors_df, empty_df, 5))
        == collect_results(top_k(empty_df, vectors_df, 5))
        == []
    )


def test_raises_when_scores_might_overflow(spark):
    large_values_df = table(spark, [(1, [1e30]), (2, [1e30])])
    with pytest.raises(Exception, match="might not fit 64 bits"):
        top_k(large_values_df, large_values_df, 1).collect()
