"""Approximate, sketch-based reports whose memory usage does not grow with the queue."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    unix_date,
    xxhash64,
)

from ferryline.functions.addresses import ADDRESS_COLUMNS, address_columns
from ferryline.operators.queue import deduplicate_changes
from ferryline.reports.queue_health import TIMING_COLUMNS, change_date, latency_seconds
from ferryline.settings import SUCCESS

# The number of intermediate tasks that merge per-partition sketches before the final merge.
_MERGE_PARTITIONS = 64


def estimate_latency_quantiles(queue: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the p50, p95 and p99 sync latency in seconds, per day and object type.

    The relative rank error of each estimate is at most ``1 / accuracy``.
    """
    synced = deduplicate_changes(
        queue.filter(col("sync_status") == SUCCESS), *TIMING_COLUMNS
    )
    return (
        synced.select(change_date(), "object_type", latency_seconds().alias("latency"))
        .filter("latency IS NOT NULL")
        .groupBy("change_date", "object_type")
        .agg(
            count("*").alias("synced"),
            percentile_approx("latency", [0.5, 0.95, 0.99], accuracy).alias("at"),
        )
        .selectExpr("* EXCEPT (at)", "at[0] AS p50", "at[1] AS p95", "at[2] AS p99")
    )


def estimate_distinct_records(queue: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate the distinct addresses changed per object type, daily and over a trailing 7-day window.

    The weekly estimate unions the daily HyperLogLog sketches to avoid reading each change seven times.
    The standard error is about ``1.04 / sqrt(2 ** precision)``, or 0.6 percent by default.
    """
    sketch = hll_sketch_agg(xxhash64("id_property", "target_key"), precision)
    week_window = (
        Window.partitionBy("object_type")
        .orderBy(unix_date("change_date"))
        .rangeBetween(-6, 0)
    )
    return (
        _select_addressed_changes(queue)
        .groupBy(change_date(), "object_type")
        .agg(count("*").alias("changes"), sketch.alias("sketch"))
        .withColumn("day_records", hll_sketch_estimate("sketch"))
        .withColumn(
            "week_records",
            hll_sketch_estimate(hll_union_agg("sketch").over(week_window)),
        )
        .drop("sketch")
    )


def find_hot_records(queue: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the addresses that account for at least ``min_share`` of all changes.

    Addresses below half that threshold are never returned. Counts come from a frequent-items sketch
    whose error is less than a quarter of ``min_share`` times the number of changes. Sketches are
    merged in two stages, so the final task receives only a few.
    """
    max_items_tracked = math.ceil(20 / min_share)
    k = math.ceil(2 / min_share)
    address = to_json(struct(*ADDRESS_COLUMNS)).alias("address")
    top_addresses = (
        _select_addressed_changes(queue)
        .select(address, (spark_partition_id() % _MERGE_PARTITIONS).alias("merger"))
        .groupBy("merger")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(address, {max_items_tracked}) AS part"),
        )
        # Group by a constant so that an empty queue, which has no sketches to combine, yields no rows.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("total"),
            expr(f"approx_top_k_combine(part, {max_items_tracked}) AS sketch"),
        )
        .selectExpr("total", f"inline(approx_top_k_estimate(sketch, {k}))")
    )
    address_fields = from_json("item", "map<string,string>")
    return top_addresses.filter(col("count") >= col("total") * min_share * 0.75).select(
        *(address_fields[name].alias(name) for name in ADDRESS_COLUMNS),
        col("count").alias("changes"),
    )


def _select_addressed_changes(queue: DataFrame) -> DataFrame:
    addressed = queue.withColumns(address_columns()).filter("target_key IS NOT NULL")
    return deduplicate_changes(addressed, *ADDRESS_COLUMNS, "last_changed_at")
