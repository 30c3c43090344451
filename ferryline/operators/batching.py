"""Group changes and lookup keys into batch requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from ferryline.operators.ordering import with_row_number
from ferryline.operators.queue import OLDEST_FIRST_ORDER
from ferryline.settings import QueueSettings

_ITEM_COLUMNS = ("object_type", "target_key", "payload", *OLDEST_FIRST_ORDER)

# Within each partition, ``monotonically_increasing_id`` starts at the partition id times this stride.
_PARTITION_STRIDE = 2**33


def assign_batches(
    items_df: DataFrame, settings: QueueSettings, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard``, ``batch_no`` and ``item_no`` to sendable changes.

    Changes are batched oldest first, grouped by object type, shard and ``extra_group_cols``.
    ``items_df`` is read more than once, so it should be materialized.
    """
    shard = pmod(xxhash64("object_type", "target_key"), lit(settings.shards)).cast(
        "int"
    )
    group_cols = ["object_type", "shard", *extra_group_cols]
    numbered_df = with_row_number(
        items_df.withColumn("shard", shard), group_cols, OLDEST_FIRST_ORDER
    )
    position_exprs = {
        "batch_no": expr(f"position DIV {settings.batch_size}"),
        "item_no": expr(f"CAST(position % {settings.batch_size} AS INT)"),
    }
    return numbered_df.withColumns(position_exprs).drop("position")


def build_requests(
    payloads_df: DataFrame,
    settings: QueueSettings,
    extra_group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build one update request per batch of changes with a non-null ``payload``.

    Each request has a JSON ``body`` and lists its ``inputs`` in the same order. Its ``batch_id`` is
    the ``row_id`` of the first input. Requests in the same ``lane`` must be sent in ``batch_no``
    order. ``payloads_df`` should be materialized.
    """
    items_df = payloads_df.filter("payload IS NOT NULL").select(
        *_ITEM_COLUMNS, *extra_group_cols
    )
    sorted_items = sort_array(
        collect_list(struct("item_no", "row_id", "target_key", "payload"))
    )
    batch_cols = ["object_type", "shard", *extra_group_cols, "batch_no"]
    batches_df = (
        assign_batches(items_df, settings, extra_group_cols)
        .groupBy(*batch_cols)
        .agg(sorted_items.alias("items"))
    )
    lane_key_sql = "object_type, shard" if settings.keep_order else "items[0].row_id"
    return batches_df.selectExpr(
        "items[0].row_id AS batch_id",
        *batch_cols,
        f"xxhash64({lane_key_sql}) AS lane",
        "transform(items, item -> struct(item.row_id, item.target_key)) AS inputs",
        """concat('{"inputs":[', array_join(items.payload, ','), ']}') AS body""",
    )


def batch_keys(keys_df: DataFrame, batch_size: int) -> DataFrame:
    """Group the distinct non-empty ``key`` values into ``keys`` arrays of at most ``batch_size``.

    It does not matter which keys share a batch, so each partition is batched independently.
    """
    batch_index = expr(
        f"(monotonically_increasing_id() % {_PARTITION_STRIDE}) DIV {batch_size}"
    )
    return (
        keys_df.select("key")
        .filter("key != ''")
        .distinct()
        .sortWithinPartitions("key")
        .select(
            "key", spark_partition_id().alias("partition"), batch_index.alias("pack")
        )
        .groupBy("partition", "pack")
        .agg(sort_array(collect_list("key")).alias("keys"))
        .select("keys")
    )
