"""Reports on past deliveries: rate limit usage and dead-letter causes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    lit,
    regexp_replace,
    when,
)

from ferryline.delivery.policies import RateLimit
from ferryline.functions.addresses import address_columns
from ferryline.functions.times import floor_to_interval, add_duration
from ferryline.operators.dead_letters import get_latest_dead_letters
from ferryline.operators.ordering import running_sum
from ferryline.operators.reconcile import deduplicate_replies

_MINUTE = timedelta(minutes=1)


def compute_load_per_minute(
    batch_replies: DataFrame,
    deal_replies: DataFrame,
    limit_per_minute: int = RateLimit.per_minute,
) -> DataFrame:
    """Count the API calls of both syncs per minute, and how many exceeded ``limit_per_minute``.

    The load at a call is the number of calls in the trailing 60 seconds. Each call adds 1 when it is
    made and subtracts 1 a minute later, so the load is a running sum and needs no self-join.
    """
    columns = ["called_at", "http_status"]
    calls = (
        deduplicate_replies(batch_replies)
        .select(*columns)
        .union(deal_replies.select(*columns))
    )
    load_deltas = create_map(
        lit(1), "called_at", lit(-1), add_duration("called_at", _MINUTE)
    )
    deltas_by_time = (
        calls.select("http_status", explode(load_deltas).alias("change", "time"))
        .groupBy("time")
        .agg(
            F.sum("change").alias("net_change"),
            expr("count_if(change = 1) AS calls"),
            expr("count_if(change = 1 AND http_status = 429) AS rate_limited"),
        )
    )
    return (
        running_sum(deltas_by_time, [], ["time"], "net_change", "load")
        .filter("calls > 0")
        .groupBy(floor_to_interval("time", _MINUTE).alias("minute_start"))
        .agg(
            F.sum("calls").alias("calls"),
            F.max("load").alias("peak_load"),
            F.sum(
                when(col("load") > limit_per_minute, col("calls")).otherwise(0)
            ).alias("over_budget"),
            F.sum("rate_limited").alias("rate_limited"),
        )
    )


def error_signature(error: Column | str) -> Column:
    """Normalize an error message by replacing quoted text with ``?`` and numbers with ``#``."""
    masked = regexp_replace(coalesce(error, lit("")), '"[^"]*"', "?")
    return regexp_replace(masked, "[0-9]+", "#")


def summarize_dead_letter_causes(dead_letters: DataFrame) -> DataFrame:
    """Aggregate dead letters by object type and error signature to identify the most common causes."""
    with_signatures = dead_letters.withColumns(address_columns()).select(
        "row_id",
        "object_type",
        "id_property",
        "target_key",
        "dlq_inserted_at",
        error_signature("sync_error").alias("signature"),
    )
    return (
        get_latest_dead_letters(with_signatures)
        .groupBy("object_type", "signature")
        .agg(
            count("*").alias("letter_count"),
            count_distinct("id_property", "target_key").alias("record_count"),
            F.min("dlq_inserted_at").alias("first_inserted_at"),
            F.max("dlq_inserted_at").alias("last_inserted_at"),
            F.min("row_id").alias("example_row_id"),
        )
    )
