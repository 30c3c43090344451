"""Reconcile the destination's replies with the changes sent in each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    when,
)

from ferryline.functions.replies import (
    error_entries,
    is_unusable_response,
    parse_batch_body,
    result_keys,
    normalize_error_message,
)
from ferryline.operators.columns import with_computed_column
from ferryline.operators.joins import skew_aware_join
from ferryline.operators.ordering import last_per_group
from ferryline.settings import FAILED, SUCCESS, UNACKNOWLEDGED


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Return one reply per batch and attempt."""
    return replies.dropDuplicates(["batch_id", "attempt"])


def parse_reply_bodies(replies: DataFrame) -> DataFrame:
    """Add each reply's result keys (``accepted``), errors (``refused``) and unusable flag (``broken``)."""
    parsed = col("_parsed")
    reply_columns = {
        "accepted": result_keys(parsed),
        "refused": error_entries(parsed),
        "broken": is_unusable_response(col("http_status"), parsed),
    }
    with_body = with_computed_column(replies, "_parsed", parse_batch_body("body"))
    return with_body.withColumns(reply_columns).drop("_parsed")


def explode_reply_entries(replies: DataFrame) -> DataFrame:
    """Return one row per result or error in each reply whose body is a JSON object."""
    entries_by_kind = expr("""map(
            'result', transform(accepted, key -> struct(key AS target_key, string(NULL) AS message)),
            'error', refused
        )""")
    return (
        parse_reply_bodies(deduplicate_replies(replies))
        .select(
            "batch_id", "attempt", explode(entries_by_kind).alias("kind", "entries")
        )
        .select(
            "batch_id",
            "attempt",
            "kind",
            posexplode("entries").alias("entry_no", "entry"),
        )
        .select(
            "batch_id",
            "attempt",
            "kind",
            "entry_no",
            "entry.target_key",
            "entry.message",
        )
    )


def reconcile_batches(
    batches_with_replies: DataFrame, answer_repeats: bool = False
) -> DataFrame:
    """Explode batches with parsed replies into one row per item, adding ``outcome`` and ``sync_error``.

    An unusable reply fails the whole batch. Otherwise, an item fails if its key appears in an error,
    or else succeeds if it appears in a result. Replies identify keys rather than items, so when items
    share a key only the last is matched, unless ``answer_repeats`` is set. Unmatched items are
    UNACKNOWLEDGED.

    Batches are small, so items are matched within the batch's row, which avoids a shuffle.
    """
    items = batches_with_replies.selectExpr(
        "*",
        "reverse(inputs.target_key) AS keys_backwards",
        "refused.target_key AS refused_keys",
    ).select("*", posexplode("inputs").alias("item_no", "item"))
    key = col("item.target_key")
    is_unusable = col("broken")
    is_last_for_key = expr(
        "item_no = size(keys_backwards) - array_position(keys_backwards, item.target_key)"
    )
    is_matchable = is_last_for_key | lit(answer_repeats)
    first_error = get("refused", (array_position("refused_keys", key) - 1).cast("int"))
    is_rejected = is_matchable & first_error.isNotNull()
    is_accepted = is_matchable & array_contains("accepted", key)
    outcome = (
        when(is_unusable | is_rejected, FAILED)
        .when(is_accepted, SUCCESS)
        .otherwise(UNACKNOWLEDGED)
    )
    error = when(is_unusable, normalize_error_message("error")).when(
        is_rejected, normalize_error_message(first_error["message"])
    )
    return items.select(
        "*", "item.*", outcome.alias("outcome"), error.alias("sync_error")
    )


def reconcile_log(sent_batches: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the outcome of each logged item, based on the reply to its batch's last attempt."""
    attempts = replies.select("batch_id", "attempt", "http_status", "body", "error")
    latest_replies = parse_reply_bodies(
        last_per_group(attempts, ["batch_id"], ["attempt"])
    )
    items = reconcile_batches(sent_batches.join(latest_replies, "batch_id", "left"))
    return items.select(
        "batch_id", "item_no", "row_id", "outcome", "sync_error", "sent_at"
    )


def get_latest_logged_outcomes(
    sent_batches: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return the outcome of each change's most recent send in the request and reply logs."""
    return last_per_group(
        reconcile_log(sent_batches, replies),
        ["row_id"],
        ["sent_at", "batch_id", "item_no"],
    )


def find_orphan_errors(sent_batches: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the errors that match no item in their batch, each with a ``reason``."""
    errors = explode_reply_entries(replies).filter("kind = 'error'")
    batch_keys = sent_batches.selectExpr("batch_id", "inputs.target_key AS sent_keys")
    reason = expr("""CASE
            WHEN target_key IS NULL THEN 'NO_KEY'
            WHEN sent_keys IS NULL THEN 'NO_BATCH'
            WHEN NOT array_contains(sent_keys, target_key) THEN 'NOT_SENT'
        END""")
    return (
        skew_aware_join(errors, batch_keys, ["batch_id"])
        .select(
            "batch_id",
            "attempt",
            "entry_no",
            "target_key",
            reason.alias("reason"),
            "message",
        )
        .filter("reason IS NOT NULL")
    )


def classify_batches(batches_with_replies: DataFrame) -> DataFrame:
    """Return a ``verdict`` and item counts for each pairing of a batch's ``sent_keys`` with a reply.

    Requires the reply columns ``attempt``, ``accepted``, ``refused_keys`` and ``broken``, which are
    null if the batch has no reply.
    """
    batch_counts = batches_with_replies.selectExpr(
        "batch_id",
        "sent_at",
        "attempt",
        "IF(attempt IS NULL, 'UNANSWERED', IF(broken, 'BROKEN', 'ANSWERED')) AS verdict",
        """IF(NOT broken, size(array_except(array_intersect(sent_keys, accepted), refused_keys)), 0)
           AS successes""",
        """CASE
            WHEN broken THEN size(sent_keys)
            WHEN NOT broken THEN size(array_intersect(sent_keys, refused_keys))
            ELSE 0
        END AS failures""",
        "size(sent_keys) AS items",
    )
    return batch_counts.withColumn(
        "unacknowledged", expr("items - successes - failures")
    ).drop("items")
