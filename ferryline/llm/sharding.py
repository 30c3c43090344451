"""Shuffle a corpus into shards that are stratified by source.

The rows of each source are ranked in a seeded random order, and the row of rank ``r`` out of ``n`` is
placed at relative position ``(r + phase) / n`` in the global order. This spreads every source evenly,
so any contiguous slice has the overall source distribution and can be used as a shard.

Neither ranking needs a single-partition sort. Both sort keys are uniform on [0, 1), so equal-width
ranges hold similar row counts: each range is sorted independently and offset by the row count of the
preceding ranges. Only counts are aggregated and nothing is sampled, so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ferryline.llm.expressions import unpack_row
from ferryline.storage.folders import materialize

# Ranges are hash-partitioned across tasks; this many per task keeps the load roughly balanced.
RANGES_PER_TASK = 16


def interleave_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    source_col: str = "source",
    identity_cols: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's zero-based, gapless index within its shard.

    Shard sizes differ by at most one row. The result depends on ``seed``, ``source_col`` and
    ``identity_cols``, but not on the input partitioning. Null sources, ids and texts are treated like
    any other value. Duplicate texts with different ids are shuffled independently; rows that match on
    all of those columns get consecutive ranks and distinct slots. Empty input gives empty output.
    Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_ranges = RANGES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def assign_ranges(input_df: DataFrame, sort_key: Column) -> DataFrame:
        return input_df.withColumn("key", sort_key).withColumn(
            "range", floor(col("key") * num_ranges)
        )

    def assign_ranks(
        input_df: DataFrame,
        offsets_df: DataFrame,
        group_cols: list[str],
        tiebreaker: Column,
    ) -> DataFrame:
        local_rank = (
            row_number().over(
                Window.partitionBy(*group_cols, "range").orderBy("key", tiebreaker)
            )
            - 1
        )
        joined_df = input_df.join(offsets_df, [*group_cols, "range"])
        return joined_df.select(
            "row", "source", "total", (col("first") + local_rank).alias("rank")
        )

    # Wrap the source in a struct to make joins on it null-safe.
    packed_df = df.select(struct("*").alias("row"), struct(source_col).alias("source"))
    identity_fields = [col("row")[name] for name in identity_cols]
    hashed_df = assign_ranges(packed_df, _uniform_hash(seed, *identity_fields))
    source_offsets_df = _compute_range_offsets(hashed_df, ["source"])
    source_ranked_df = assign_ranks(
        hashed_df, source_offsets_df, ["source"], xxhash64(*identity_fields)
    )

    # A per-source phase stops many tiny sources from all clustering at position 0.5.
    relative_position = (col("rank") + _uniform_hash(seed, col("source"))) / col(
        "total"
    )
    ranks_df = source_offsets_df.selectExpr(
        "source", "total", "explode(sequence(first, first + count - 1)) AS rank"
    )
    global_offsets_df = _compute_range_offsets(
        assign_ranges(ranks_df, relative_position), []
    )
    global_ranked_df = assign_ranks(
        assign_ranges(source_ranked_df, relative_position).drop("total", "rank"),
        global_offsets_df,
        [],
        col("source"),
    )

    sharded_df = global_ranked_df.withColumn(
        "shard", expr(f"int(rank * {num_shards} div total)")
    )
    slotted_df = sharded_df.withColumn(
        "slot", expr(f"rank - (shard * total + {num_shards - 1}) div {num_shards}")
    )
    return unpack_row(slotted_df, ["shard", "slot"])


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`interleave_shards` partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _uniform_hash(seed: int, *cols: Column) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / float(2**53)


def _compute_range_offsets(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each range's row ``count``, the rank of its ``first`` row, and its group's ``total``.

    The windows run over one row per range, so their size is bounded by the session's parallelism.
    """
    group_window = Window.partitionBy(*group_cols)
    first_rank = F.sum("count").over(group_window.orderBy("range")) - col("count")
    counts_df = df.groupBy(*group_cols, "range").count()
    return materialize(
        counts_df.withColumns(
            {"first": first_rank, "total": F.sum("count").over(group_window)}
        )
    )
