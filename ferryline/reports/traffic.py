"""Per-request and per-change reports built from the request and reply logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from ferryline.functions.replies import is_success
from ferryline.operators.reconcile import find_orphan_errors, reconcile_log
from ferryline.settings import DEAD, FAILED, SUCCESS, UNACKNOWLEDGED

_REQUEST_COUNTS = ("items", "successes", "failures", "unacknowledged", "orphans")


def trace_changes(
    queue: DataFrame, dead_letters: DataFrame, sent: DataFrame, replies: DataFrame
) -> DataFrame:
    """Reconcile the queue and dead-letter tables with the log, returning one row per change in any of them.

    ``finding`` is the first that applies: VANISHED (in neither table), NOT_LOGGED (no logged send),
    DELIVERED_TWICE, UNRECORDED (delivered but not stored as a success), UNCONFIRMED (stored as a
    success with no logged delivery) or CONSISTENT. The sources are unioned and grouped in one shuffle,
    and map-side partial aggregation reduces the rows of changes that were sent many times.
    """
    send_order = struct("sent_at", "batch_id", "item_no")
    sends = reconcile_log(sent, replies).select(
        "row_id", "outcome", send_order.alias("place")
    )
    status = col("stored_status")
    successes = col("successes")
    finding = (
        when(status.isNull(), "VANISHED")
        .when(col("sends") == 0, "NOT_LOGGED")
        .when(successes > 1, "DELIVERED_TWICE")
        .when((successes == 1) & (status != SUCCESS), "UNRECORDED")
        .when((successes == 0) & (status == SUCCESS), "UNCONFIRMED")
        .otherwise("CONSISTENT")
    )
    return (
        sends.unionByName(
            queue.select("row_id", "sync_status"), allowMissingColumns=True
        )
        .unionByName(
            dead_letters.select("row_id", lit(True).alias("dead")),
            allowMissingColumns=True,
        )
        .groupBy("row_id")
        .agg(
            coalesce(F.max("sync_status"), when(F.max("dead"), DEAD)).alias(
                "stored_status"
            ),
            count("outcome").alias("sends"),
            _count_if_outcome(SUCCESS).alias("successes"),
            _count_if_outcome(FAILED).alias("failures"),
            max_by("outcome", "place").alias("last_outcome"),
        )
        .withColumn("finding", finding)
    )


def summarize_requests(
    sent: DataFrame, batch_replies: DataFrame, deal_replies: DataFrame
) -> DataFrame:
    """Count item outcomes for each logged batch and for each invoice with a deal update.

    ``request_key`` is the ID of the batch's first change, or the invoice ID. Outcomes and ``called_at``
    come from the last attempt, and ``orphans`` counts the errors from any attempt that match no item.
    """
    outcome_counts = (
        reconcile_log(sent, batch_replies)
        .groupBy("batch_id")
        .agg(
            min_by("row_id", "item_no").alias("request_key"),
            count("*").alias("items"),
            _count_if_outcome(SUCCESS).alias("successes"),
            _count_if_outcome(FAILED).alias("failures"),
            _count_if_outcome(UNACKNOWLEDGED).alias("unacknowledged"),
        )
    )
    orphan_counts = (
        find_orphan_errors(sent, batch_replies)
        .groupBy("batch_id")
        .agg(count("*").alias("orphans"))
    )
    last_call_times = batch_replies.groupBy("batch_id").agg(
        F.max("called_at").alias("called_at")
    )
    batches = outcome_counts.join(orphan_counts, "batch_id", "left").join(
        last_call_times, "batch_id", "left"
    )

    last_status = max_by("http_status", struct("called_at", "call_id"))
    success_flag = when(is_success(last_status), 1).otherwise(0)
    deal_updates = deal_replies.groupBy(col("entity_id").alias("request_key")).agg(
        lit(1).alias("items"),
        success_flag.alias("successes"),
        (1 - success_flag).alias("failures"),
        F.max("called_at").alias("called_at"),
    )
    count_columns = (
        zeroifnull(name).cast("int").alias(name) for name in _REQUEST_COUNTS
    )
    return (
        batches.withColumn("flow", lit("queue"))
        .unionByName(
            deal_updates.withColumn("flow", lit("invoice")), allowMissingColumns=True
        )
        .select("flow", "request_key", *count_columns, "called_at")
    )


def _count_if_outcome(outcome: str) -> Column:
    return count_if(col("outcome") == outcome)
