"""Skew-tolerant helpers for first and last rows, row numbers and running aggregates.

A standard window function processes each group in a single task, and a group here can be an entire
object type or all changes to one hot record. These helpers avoid that bottleneck.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from ferryline.storage.folders import materialize

MAX_BROADCAST_ROWS = 200_000


def last_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each group's last row by ``order`` (nulls first), pre-aggregating before the shuffle."""
    return _pick_one_per_group(rows, keys, order, max_by)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each group's first row by ``order`` (nulls first), pre-aggregating before the shuffle."""
    return _pick_one_per_group(rows, keys, order, min_by)


def upsert(stored: DataFrame, incoming: DataFrame, key: str, version: str) -> DataFrame:
    """Return the row with the highest ``version`` for each ``key``, preferring ``incoming`` on a tie."""
    combined = stored.withColumn("_new", lit(False)).unionByName(
        incoming.withColumn("_new", lit(True))
    )
    return last_per_group(combined, [key], [version, "_new"]).drop("_new")


def _pick_one_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    non_key_columns = [name for name in rows.columns if name not in keys]
    selected_row = agg_func(struct(*non_key_columns), struct(*order)).alias("_picked")
    return rows.groupBy(*keys).agg(selected_row).select(*keys, "_picked.*")


def first_n_distinct(
    rows: DataFrame, key: str, order: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` distinct rows by ``order``. Rows with the same ``key`` must be identical.

    Deduplicating first would shuffle every row, and the limit would then send ``count`` rows from each
    partition to a single task. Instead, the input is pre-filtered by an upper bound. Keys are hashed
    into buckets, so each bucket's minimum is a distinct row and the ``count``-th smallest minimum
    cannot sort before the last row of the result. Only about 1.5 * ``count`` rows pass the filter.
    """
    sort_key = struct(*order)
    bucket_minimums = rows.groupBy(pmod(xxhash64(key), lit(2 * count))).agg(
        F.min(sort_key).alias("first")
    )
    upper_bound = (
        bucket_minimums.select("first").orderBy("first").offset(count - 1).limit(1)
    )
    candidates = rows.filter(coalesce(sort_key <= upper_bound.scalar(), lit(True)))
    return candidates.dropDuplicates([key]).orderBy(*order).limit(count)


def with_row_number(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group. ``order`` must have no ties.

    Rows are sorted into range partitions of roughly equal size, and each partition's numbering is
    offset by the group's row count in the preceding partitions.
    """
    sorted_rows = _with_range_partition_id(rows, [*group, *order]).sortWithinPartitions(
        *group, *order
    )
    partitioned = materialize(
        sorted_rows.withColumn("_serial", monotonically_increasing_id())
    )
    partition_stats = partitioned.groupBy(*group, "_slice").agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    preceding_count = coalesce(
        F.sum("_rows").over(_preceding_slices_window(group)), lit(0)
    )
    offsets = partition_stats.select(
        *group, "_slice", (preceding_count - col("_first")).alias("_offset")
    )
    return (
        partitioned.join(_broadcast_if_small(offsets), [*group, "_slice"])
        .withColumn("position", expr("_serial + _offset"))
        .drop("_slice", "_serial", "_offset")
    )


def running_sum(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with each group's cumulative sum of ``value``, including the current row."""
    return _with_running_aggregate(
        rows, group, order, value, name, F.sum, lambda a, b: a + zeroifnull(b)
    )


def running_max(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with each group's cumulative maximum of ``value``, including the current row."""
    return _with_running_aggregate(rows, group, order, value, name, F.max, greatest)


def _with_running_aggregate(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    agg_func: Callable[[str], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned = materialize(_with_range_partition_id(rows, [*group, *order]))
    partition_keys = [*group, "_slice"]
    # Only a partition's first group can start in an earlier partition, so this has at most one row
    # per partition and is safe to broadcast.
    preceding_totals = (
        partitioned.groupBy(*partition_keys)
        .agg(agg_func(value).alias("_total"))
        .select(
            *partition_keys,
            agg_func("_total").over(_preceding_slices_window(group)).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    local_aggregate = agg_func(value).over(
        Window.partitionBy(*partition_keys).orderBy(*order)
    )
    return (
        partitioned.join(broadcast(preceding_totals), partition_keys, "left")
        .withColumn(name, combine_func(local_aggregate, col("_carried")))
        .drop("_slice", "_carried")
    )


def _with_range_partition_id(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys`` and add the partition id as ``_slice``.

    Range boundaries are sampled, so materialize the result before using it more than once.
    """
    return rows.repartitionByRange(*keys).withColumn("_slice", spark_partition_id())


def _preceding_slices_window(group: Sequence[str]) -> WindowSpec:
    """Return a window over a group's preceding partitions. Expects one row per group and partition."""
    return (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast ``table`` if it has at most ``MAX_BROADCAST_ROWS`` rows.

    Spark estimates an aggregate's size from its input, so the actual row count is checked instead.
    """
    head = table.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return table
    return broadcast(table.sparkSession.createDataFrame(head, table.schema))
