"""Build batch requests for a destination and derive each change's outcome from the replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    inline,
    lit,
    map_from_entries,
    struct,
    transform_values,
    when,
)

from ferryline.functions.addresses import ADDRESS_COLUMNS
from ferryline.operators.batching import build_requests
from ferryline.operators.joins import skew_aware_join
from ferryline.operators.mapping import build_request_item, with_payloads
from ferryline.operators.ordering import last_per_group
from ferryline.operators.queue import OLDEST_FIRST_ORDER
from ferryline.operators.reconcile import reconcile_batches, parse_reply_bodies
from ferryline.settings import SKIPPED, QueueSettings
from ferryline.sources.configuration import PropertyMappings
from ferryline.sources.schemas import OUTCOMES
from ferryline.storage.folders import materialize

_COMPACTION_KEYS = (*ADDRESS_COLUMNS, "sent_at")


def prepare_payloads(changes: DataFrame, mappings: PropertyMappings) -> DataFrame:
    """Return the columns needed to send each change. Jobs materialize this to parse the JSON only once."""
    return with_payloads(changes, mappings).select(
        *OLDEST_FIRST_ORDER, *ADDRESS_COLUMNS, "payload", "skip_reason"
    )


def build_pending_requests(
    payloads: DataFrame,
    settings: QueueSettings,
    completed_requests: DataFrame | None = None,
) -> DataFrame:
    """Build the requests that send each of the materialized ``payloads`` at its ``sent_at``.

    Items already sent in ``completed_requests`` are excluded.
    """
    items = materialize(_compact_payloads(payloads)) if settings.fold else payloads
    if completed_requests is not None:
        items = materialize(
            items.join(
                completed_requests.select(inline("inputs")).select("row_id"),
                "row_id",
                "left_anti",
            )
        )
    # An id and a business key can have the same value but refer to different records. A reply cannot
    # distinguish them, so they are batched separately whenever each item needs its own outcome.
    grouping_columns = (
        ["sent_at", "id_property"]
        if settings.answer_repeats or settings.fold
        else ["sent_at"]
    )
    return build_requests(items, settings, grouping_columns)


def derive_change_outcomes(
    payloads: DataFrame, replies: DataFrame, settings: QueueSettings
) -> DataFrame:
    """Derive one outcome per change from the ``replies`` to the requests for ``payloads``.

    Changes without a payload were not sent and are marked SKIPPED.
    """
    outcomes = reconcile_batches(parse_reply_bodies(replies), settings.answer_repeats)
    if settings.fold:
        outcomes = _expand_compacted_outcomes(outcomes, payloads)
    skipped = payloads.filter("payload IS NULL").select(
        "row_id", "sent_at", lit(SKIPPED).alias("outcome")
    )
    return outcomes.select(OUTCOMES.schema.names).unionByName(
        skipped, allowMissingColumns=True
    )


def without_stale_values(
    payloads: DataFrame, delivered: DataFrame, order: Column
) -> DataFrame:
    """Replace stale payload values with newer ones (by ``order``) already ``delivered`` to the address.

    This prevents a payload from overwriting newer data. Properties with no newer delivered value
    are unchanged.
    """
    delivered_values = delivered.select(
        *ADDRESS_COLUMNS, order.alias("rank"), explode(_parse_payload_properties())
    )
    latest_values = (
        last_per_group(delivered_values, [*ADDRESS_COLUMNS, "key"], ["rank"])
        .groupBy(*ADDRESS_COLUMNS)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(key, struct(rank, value)))) AS _latest"
            )
        )
    )

    def pick_latest_value(key: Column, payload_value: Column) -> Column:
        delivered_entry = col("_latest")[key]
        return when(
            delivered_entry["rank"] > order, delivered_entry["value"]
        ).otherwise(payload_value)

    refreshed_payload = when(
        col("_latest").isNotNull(),
        build_request_item(
            transform_values(_parse_payload_properties(), pick_latest_value)
        ),
    )
    return (
        skew_aware_join(payloads, latest_values, ADDRESS_COLUMNS)
        .withColumn("payload", coalesce(refreshed_payload, "payload"))
        .drop("_latest")
    )


def _parse_payload_properties() -> Column:
    return from_json("payload", "properties map<string,variant>")["properties"]


def _compact_payloads(payloads: DataFrame) -> DataFrame:
    """Merge payloads into one per address and ``sent_at``, keeping each property's latest value.

    The merged payload takes the ``row_id`` and ``last_changed_at`` of its latest change.
    """
    property_values = payloads.select(
        *_COMPACTION_KEYS, *OLDEST_FIRST_ORDER, explode(_parse_payload_properties())
    )
    return (
        last_per_group(property_values, [*_COMPACTION_KEYS, "key"], OLDEST_FIRST_ORDER)
        .groupBy(*_COMPACTION_KEYS)
        .agg(
            F.max(struct(*OLDEST_FIRST_ORDER)).alias("newest"),
            map_from_entries(collect_list(struct("key", "value"))).alias("latest"),
        )
        .select(
            *_COMPACTION_KEYS,
            "newest.*",
            build_request_item(col("latest")).alias("payload"),
        )
    )


def _expand_compacted_outcomes(
    compacted_outcomes: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Propagate each compacted item's outcome to its source changes. Only the latest keeps ``item_no``."""
    item_outcomes = compacted_outcomes.selectExpr(
        *_COMPACTION_KEYS,
        "row_id AS newest",
        "batch_id",
        "item_no",
        "outcome",
        "sync_error",
    )
    changes = payloads.filter("payload IS NOT NULL").select("row_id", *_COMPACTION_KEYS)
    item_no_if_latest = expr("IF(row_id = newest, item_no, NULL)")
    return skew_aware_join(changes, item_outcomes, _COMPACTION_KEYS).withColumn(
        "item_no", item_no_if_latest
    )
