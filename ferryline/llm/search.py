"""Exact top-k search by inner product, with MaxScore pruning.

The method is from Turtle and Flood, "Query Evaluation: Strategies and Optimizations" (1995). Vectors are
quantised to integers, so that scores are exact, and each dimension is a term. Candidates are hash-partitioned
into shards and queries into blocks, both of bounded size. Each task searches one shard for one block,
and the per-shard results are merged. Nothing is broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

# The first window of candidates is fully scored to establish a pruning threshold. Later windows grow by
# the growth factor, and the terms are split into essential and non-essential again for each one.
INITIAL_WINDOW_SIZE = 256
WINDOW_GROWTH_FACTOR = 8

# The number of non-essential terms to probe between pruning passes.
TERMS_PER_PROBE = 8


def top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    scale: int = 256,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 16_384,
    block_rows: int = 2_048,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the inner product after quantising each component x to ``floor(scale * x)``. Ties go to
    the smaller id, and a query never matches the candidate with its own id.

    Rows are dropped if the id or vector is null, or any component is null or non-finite. Rows are
    deduplicated by id, keeping the lexicographically greatest vector. Shorter vectors are zero-padded.
    If there are fewer than ``k`` candidates, all are returned. Other columns are ignored. An error is
    raised if the components are large enough that a score could overflow 64 bits.
    """
    query_vectors_df, candidate_vectors_df = (
        _quantise_vectors(df, scale, key_col, vector_col)
        for df in (queries_df, candidates_df)
    )
    num_blocks = max(1, math.ceil(queries_df.count() / block_rows))
    num_shards = max(1, math.ceil(candidates_df.count() / shard_rows))

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        hashed_df = df.withColumn(
            partition_col, pmod(xxhash64("id"), num_partitions).cast("int")
        )
        return hashed_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        ).groupBy("block", "shard")

    shard_results_df = (
        partition_and_replicate(
            query_vectors_df, "block", num_blocks, "shard", num_shards
        )
        .cogroup(
            partition_and_replicate(
                candidate_vectors_df, "shard", num_shards, "block", num_blocks
            )
        )
        .applyInArrow(
            lambda block, shard: _search(block, shard, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


class IndexShard:
    """Posting lists sorted by id. Embeddings contain nearly every term, so each list is a dense row of weights."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids = ids[order]
        self.postings = np.ascontiguousarray(vectors[order].T)
        self.least, self.greatest = self.postings.min(
            axis=1, initial=0
        ), self.postings.max(axis=1, initial=0)
        self.postings_read = 0

    def search(
        self, query: np.ndarray, k: int, excluded_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates, skipping ``excluded_id``."""
        upper_bounds = np.maximum(query * self.least, query * self.greatest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms])]
        # Entry n is an upper bound on what the first n terms can contribute to any score.
        cumulative_bounds = np.concatenate([[0], np.cumsum(upper_bounds[terms])])

        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        start, stop = 0, INITIAL_WINDOW_SIZE
        while start < len(self.ids):
            # Later candidates have larger ids and lose ties, so they must strictly exceed the k-th score.
            threshold = scores[-1] if len(scores) == k else np.iinfo(np.int64).min
            positions, window_scores = self._competitive(
                query, terms, cumulative_bounds, slice(start, stop), threshold
            )
            is_eligible = self.ids[positions] != excluded_id
            ids = np.append(ids, self.ids[positions[is_eligible]])
            scores = np.append(scores, window_scores[is_eligible])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            start = stop
            stop = stop * WINDOW_GROWTH_FACTOR
        return ids, scores

    def _competitive(
        self,
        query: np.ndarray,
        terms: np.ndarray,
        cumulative_bounds: np.ndarray,
        window: slice,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and scores of the candidates in ``window`` that score above ``threshold``."""
        # Terms whose combined upper bound does not exceed the threshold are non-essential. The rest are read in full.
        num_unread = max(
            0, np.searchsorted(cumulative_bounds, threshold, side="right") - 1
        )
        essential_postings = self.postings[terms[num_unread:], window]
        scores = np.einsum("t,tc->c", query[terms[num_unread:]], essential_postings)
        positions = np.arange(window.start, window.start + len(scores))
        self.postings_read += essential_postings.size
        while True:
            is_competitive = scores + cumulative_bounds[num_unread] > threshold
            positions = positions[is_competitive]
            scores = scores[is_competitive]
            if not num_unread or not len(positions):
                return positions, scores
            probed_terms = terms[max(0, num_unread - TERMS_PER_PROBE) : num_unread]
            for term in probed_terms:
                scores += query[term] * self.postings[term].take(positions)
            self.postings_read += len(probed_terms) * len(positions)
            num_unread -= len(probed_terms)


def _quantise_vectors(
    df: DataFrame, scale: int, key_col: str, vector_col: str
) -> DataFrame:
    typed_df = df.select(
        col(key_col).cast("long").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    weights = transform("vector", lambda x: floor(x * scale))
    return (
        typed_df.filter(col("id").isNotNull() & is_finite)
        .groupBy("id")
        .agg(F.max(weights).alias("weights"))
    )


def _search(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    query_matrix, candidate_matrix = _to_padded_matrix(block), _to_padded_matrix(shard)
    num_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
    query_matrix, candidate_matrix = (
        query_matrix[:, :num_dims],
        candidate_matrix[:, :num_dims],
    )
    max_abs = [
        np.abs(matrix.astype(float)).max(axis=0, initial=0)
        for matrix in (query_matrix, candidate_matrix)
    ]
    if max_abs[0] @ max_abs[1] >= 2.0**62:
        raise OverflowError("the scores might not fit 64 bits; use a smaller scale")

    index = IndexShard(shard["id"].to_numpy(), candidate_matrix)
    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(block["id"].to_numpy(), query_matrix):
        ids, scores = index.search(query, k, query_id)
        results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))


def _to_padded_matrix(table: pa.Table) -> np.ndarray:
    """Convert the ``weights`` column to a zero-padded matrix with one row per vector."""
    vectors = table["weights"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
