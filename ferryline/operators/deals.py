"""Turn invoice transitions into deal updates: look up the deal, read it, plan the update and send it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    expr,
    format_string,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from ferryline.delivery.destination import Destination
from ferryline.functions.addresses import null_if_empty
from ferryline.functions.json_values import map_literal
from ferryline.functions.replies import is_success, normalize_error_message
from ferryline.functions.times import format_iso_seconds
from ferryline.operators.batching import batch_keys
from ferryline.settings import DEALS, TransitionSettings

# Possible actions for a transition. The first three are failures.
NO_TARGET = "NO_TARGET"
READ_FAILED = "READ_FAILED"
UNMAPPED = "UNMAPPED"
NOOP = "NOOP"
SEND = "SEND"

# Error messages stored for those failures.
_NO_TARGET_MESSAGE = "No deal found for %s=%s"
_READ_FAILED_MESSAGE = "read failed"
_UNMAPPED_MESSAGE = "Unknown pipeline %s for deal %s — no won stage mapping"


def search_deals(
    keys_df: DataFrame, destination: Destination, settings: TransitionSettings
) -> DataFrame:
    """Search for deals by each distinct ``key``, using batched requests.

    Returns one row per key that had a hit or whose search failed, with the maximum ``target_id``,
    the ``hit_count`` and the ``error``. Partial results may be missing the correct deal, so
    ``target_id`` and ``hit_count`` are null when there is an error.
    """
    requests_df = batch_keys(keys_df, settings.keys_per_search)
    return (
        destination.search(DEALS, settings.key_property, requests_df)
        .groupBy("key")
        .agg(
            expr("IF(count(error) = 0, max(target_id), NULL) AS target_id"),
            expr("IF(count(error) = 0, count(target_id), NULL) AS hit_count"),
            F.max("error").alias("error"),
        )
    )


def resolve_deal_ids(
    invoices_df: DataFrame, destination: Destination, settings: TransitionSettings
) -> DataFrame:
    """Set ``target_id`` to each invoice's deal id or null, searching only on a cache miss.

    Also adds the id's ``origin`` (CACHE, LOOKUP or NONE) and any ``search_error``. ``invoices_df``
    is read twice, so it should be materialized.
    """
    cached_id = null_if_empty("target_id")
    uncached_keys_df = invoices_df.filter(cached_id.isNull()).selectExpr(
        "entity_id AS key"
    )
    search_results_df = search_deals(
        uncached_keys_df, destination, settings
    ).selectExpr("key AS entity_id", "target_id AS found_id", "error AS search_error")
    origin = expr(
        "CASE WHEN target_id != '' THEN 'CACHE' WHEN found_id IS NULL THEN 'NONE' ELSE 'LOOKUP' END"
    )
    return (
        invoices_df.join(search_results_df, "entity_id", "left")
        .withColumns({"origin": origin, "target_id": coalesce(cached_id, "found_id")})
        .drop("found_id")
    )


def with_deals(
    invoices_df: DataFrame, destination: Destination, settings: TransitionSettings
) -> DataFrame:
    """Look up each invoice's deal and add ``deal``, a map of the properties that the update rules need."""
    properties = sorted(
        {"pipeline", *(update.property for update in settings.updates.values())}
    )
    resolved_df = resolve_deal_ids(invoices_df, destination, settings).drop("origin")
    return destination.read(DEALS, properties, resolved_df).withColumnRenamed(
        "record", "deal"
    )


def _transition_update_field(settings: TransitionSettings, field_name: str) -> Column:
    values_by_transition = {
        transition: getattr(update, field_name)
        for transition, update in settings.updates.items()
    }
    return map_literal(values_by_transition)[col("transition")]


def desired_value_columns(settings: TransitionSettings) -> dict[str, Column]:
    """Return columns for the deal ``property`` that a ``transition`` sets and its desired value, ``wanted``."""
    won_stage = map_literal(settings.won_stages)[expr("deal['pipeline']")]
    property_name = _transition_update_field(settings, "property")
    undefined_update_error = raise_error(
        format_string("no deal update is defined for transition %s", "transition")
    )
    desired_value = coalesce(_transition_update_field(settings, "value"), won_stage)
    return {
        "property": property_name,
        "wanted": when(property_name.isNull(), undefined_update_error).otherwise(
            desired_value
        ),
    }


def audit_note(settings: TransitionSettings) -> Column:
    """Build the audit note that records on the deal which ``transition`` was sent, and when."""
    return concat(
        _transition_update_field(settings, "note"), format_iso_seconds("sent_at")
    )


def plan_updates(
    transitions_df: DataFrame, destination: Destination, settings: TransitionSettings
) -> DataFrame:
    """Determine the ``action`` for each transition, with a ``message`` for failures. Performs no writes.

    A fixed value is sent even if the deal could not be read. A won stage requires a successful read,
    because it depends on the deal's pipeline.
    """
    action = expr(f"""CASE
            WHEN target_id IS NULL THEN '{NO_TARGET}'
            WHEN wanted IS NULL AND deal IS NULL THEN '{READ_FAILED}'
            WHEN wanted IS NULL THEN '{UNMAPPED}'
            WHEN deal[property] = wanted THEN '{NOOP}'
            ELSE '{SEND}'
        END""")
    return (
        with_deals(transitions_df, destination, settings)
        .withColumns(desired_value_columns(settings))
        .withColumns({"action": action, "message": _failure_message(action, settings)})
        .drop("deal")
    )


def _failure_message(action: Column, settings: TransitionSettings) -> Column:
    pipeline = expr("""coalesce(concat("'", deal['pipeline'], "'"), 'None')""")
    key_property = lit(settings.key_property)
    return (
        when(
            action == NO_TARGET,
            format_string(_NO_TARGET_MESSAGE, key_property, "entity_id"),
        )
        .when(action == READ_FAILED, _READ_FAILED_MESSAGE)
        .when(
            action == UNMAPPED, format_string(_UNMAPPED_MESSAGE, pipeline, "target_id")
        )
    )


def send_updates(
    plan_df: DataFrame, destination: Destination, settings: TransitionSettings
) -> DataFrame:
    """Send the planned updates, each at its ``sent_at``, and flag the transitions that ``succeeded``.

    A no-op counts as a success. Every row gets an ``audit_note``, and failed rows also get an ``error``.
    """
    note = audit_note(settings)
    properties = create_map("property", "wanted", lit(settings.note_property), note)
    body = when(col("action") == SEND, to_json(struct(properties.alias("properties"))))
    succeeded = (col("action") == NOOP) | is_success(col("http_status"))
    error = expr(
        "IF(message IS NULL, error, concat_ws(': ', message, search_error, read_error))"
    )
    return destination.update_records(
        DEALS, plan_df.withColumn("body", body)
    ).withColumns(
        {
            "succeeded": succeeded,
            "audit_note": note,
            "error": when(~succeeded, normalize_error_message(error)),
        }
    )
