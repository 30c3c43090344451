"""Audit reports for the links between invoices and deals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    regexp_replace,
)

from ferryline.delivery.destination import NO_SUCH_RECORD, Destination
from ferryline.functions.json_values import map_literal
from ferryline.operators.deals import desired_value_columns, with_deals
from ferryline.operators.joins import skew_aware_join
from ferryline.operators.transitions import (
    join_with_state,
    transition_label,
    select_valid_observations,
    cast_ids_to_string,
)
from ferryline.settings import DEALS, TransitionRule, TransitionSettings
from ferryline.storage.folders import materialize


def _select_deal_job_keys(records: DataFrame) -> DataFrame:
    return records.filter(col("object_type") == DEALS).select("target_id", "job_key")


def audit_links(state: DataFrame, records: DataFrame) -> DataFrame:
    """Audit the deal link of each tracked invoice.

    Reports the number of deals matching the invoice's key, whether its cached deal ID is valid, and
    the number of other invoices that share that deal ID.
    """
    invoices = state.select("id", "target_id").distinct()
    deals = _select_deal_job_keys(records)
    key_match_counts = (
        deals.filter("job_key != ''")
        .groupBy(col("job_key").alias("id"))
        .agg(count("*").alias("key_matches"))
    )
    cached_deals = (
        invoices.filter("target_id != ''")
        .groupBy("target_id")
        .agg((count("*") - 1).alias("shared_with"))
        .join(deals.withColumn("deal_exists", lit(True)), "target_id", "left")
    )
    cache_state = """CASE
        WHEN target_id IS NULL OR target_id = '' THEN 'EMPTY'
        WHEN deal_exists IS NULL THEN 'DELETED'
        WHEN job_key != '' AND job_key = id THEN 'OK'
        ELSE 'OTHER_KEY'
    END"""
    return (
        skew_aware_join(
            invoices.join(key_match_counts, "id", "left"), cached_deals, ["target_id"]
        )
        .selectExpr("id", "key_matches", f"{cache_state} AS cache_state", "shared_with")
        .fillna(0)
    )


def find_missed_updates(
    snapshot: DataFrame,
    state: DataFrame,
    destination: Destination,
    settings: TransitionSettings,
) -> DataFrame:
    """Find deal values that the invoice's status implies but that no transition will set.

    This happens when an invoice was first observed late in its lifecycle, or skipped a status between
    polls. If a search or read failed, the value may also be missing; those rows have ``error`` set.
    """
    transitions_by_status = map_literal(
        _get_transition_paths(settings.rules), "array<string>"
    )
    past_transitions = array_except(
        transitions_by_status[col("current_status")],
        array(transition_label(settings.rules)),
    )
    expected_transitions = join_with_state(
        select_valid_observations(snapshot), state
    ).select("entity_id", "target_id", explode(past_transitions).alias("transition"))
    is_mismatch = "deal IS NOT NULL AND wanted IS NOT NULL AND deal[property] IS DISTINCT FROM wanted"
    return (
        with_deals(materialize(expected_transitions), destination, settings)
        .withColumns(desired_value_columns(settings))
        .withColumn(
            "error", coalesce("search_error", nullif("read_error", lit(NO_SUCH_RECORD)))
        )
        .filter(f"error IS NOT NULL OR ({is_mismatch})")
        .selectExpr(
            "entity_id",
            "property",
            "target_id",
            "wanted",
            "deal[property] AS actual",
            "error",
        )
    )


def _get_transition_paths(rules: Sequence[TransitionRule]) -> dict[str, list[str]]:
    """Map each status to the labels of all transitions that lead to it, directly or transitively."""
    labels_by_status: dict[str, set[str]] = {rule.current: set() for rule in rules}
    for _ in rules:
        for rule in rules:
            labels_by_status[rule.current] |= {
                rule.label,
                *labels_by_status.get(rule.previous, ()),
            }
    return {status: sorted(labels) for status, labels in labels_by_status.items()}


def suggest_links(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Suggest links between unmatched invoices and unmatched deals by joining on the digits in their keys.

    A pair is ``unambiguous`` if it is the only one with those digits. Placeholders such as ``TBD``
    have no digits and never match.
    """
    invoices = (
        cast_ids_to_string(snapshot)
        .selectExpr("id AS text", "true AS is_invoice")
        .distinct()
    )
    deals = _select_deal_job_keys(records).withColumnRenamed("job_key", "text")

    def select_unmatched(left: DataFrame, right: DataFrame) -> DataFrame:
        with_digits = left.withColumn("digits", regexp_replace("text", "[^0-9]+", ""))
        return skew_aware_join(
            with_digits.filter("digits != ''"),
            right.select("text").distinct(),
            ["text"],
            "left_anti",
        )

    unmatched = materialize(
        select_unmatched(invoices, deals).unionByName(
            select_unmatched(deals, invoices), allowMissingColumns=True
        )
    )
    digit_groups = unmatched.groupBy("digits").agg(
        (count("*") == 2).alias("unambiguous")
    )
    unmatched_invoices = unmatched.filter("is_invoice").selectExpr(
        "digits", "text AS entity_id"
    )
    unmatched_deals = unmatched.filter("is_invoice IS NULL").selectExpr(
        "digits", "target_id", "text AS job_key"
    )
    pairs = skew_aware_join(
        skew_aware_join(unmatched_invoices, digit_groups, ["digits"], "inner"),
        unmatched_deals,
        ["digits"],
        "inner",
    )
    return pairs.select("entity_id", "target_id", "job_key", "unambiguous")
