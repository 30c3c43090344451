"""Collapse a record's changes into a net update and compare it with the destination mirror."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    is_variant_null,
    map_filter,
    map_from_entries,
    map_zip_with,
    max_by,
    size,
    struct,
    to_json,
    to_variant_object,
    transform_values,
    when,
)

from ferryline.functions.addresses import ADDRESS_COLUMNS, BY_ID
from ferryline.functions.json_values import (
    parse_json_object,
    json_values_equal,
    value_columns,
)
from ferryline.functions.times import timestamp_literal
from ferryline.operators.columns import with_computed_column
from ferryline.operators.joins import skew_aware_join
from ferryline.operators.mapping import explode_properties
from ferryline.operators.queue import OLDEST_FIRST_ORDER
from ferryline.operators.records import is_unlocked, select_record_per_address
from ferryline.sources.configuration import PropertyMappings


def collapse_changes(
    changes: DataFrame,
    mappings: PropertyMappings,
    order: Sequence[str] = OLDEST_FIRST_ORDER,
) -> DataFrame:
    """Return one row per address and property, with the ``value`` from the latest change to set it.

    ``rank`` holds that change's ``order`` columns, and ``change_count`` is the number of changes
    collapsed into the row.
    """
    rank = struct(*order)
    return (
        explode_properties(changes, mappings)
        .filter("target_key IS NOT NULL")
        .groupBy(*ADDRESS_COLUMNS, "property")
        .agg(
            max_by(struct(rank.alias("rank"), "value"), rank).alias("last"),
            count("*").alias("change_count"),
        )
        .select(*ADDRESS_COLUMNS, "property", "last.rank", "last.value", "change_count")
    )


def compute_net_updates(changes: DataFrame, mappings: PropertyMappings) -> DataFrame:
    """Return one row per address, with a ``wanted`` map of each property's latest ``rank`` and ``value``.

    The map size is bounded by the object type's mappings, regardless of the number of changes.
    Duplicate changes do not affect the result, so the input does not need to be deduplicated.
    """
    entries = collect_list(struct("property", struct("rank", "value")))
    collapsed = collapse_changes(changes, mappings)
    return collapsed.groupBy(*ADDRESS_COLUMNS).agg(
        map_from_entries(entries).alias("wanted")
    )


def classify_updates(
    changes: DataFrame, mappings: PropertyMappings, records: DataFrame
) -> DataFrame:
    """Compare each address's net update with its record and classify it as SEND, NOOP or NO_RECORD."""
    existing_records = select_record_per_address(records, "properties")
    joined = compute_net_updates(changes, mappings).join(
        existing_records, list(ADDRESS_COLUMNS), "left"
    )
    changed_properties = map_filter(
        "wanted",
        lambda name, update: ~json_values_equal(update["value"], col("held")[name]),
    )
    verdict = expr("""CASE
            WHEN record_id IS NULL THEN 'NO_RECORD'
            WHEN differing_count = 0 THEN 'NOOP'
            ELSE 'SEND'
        END""")
    return (
        with_computed_column(joined, "held", parse_json_object("properties"))
        .select(
            *ADDRESS_COLUMNS,
            "record_id",
            size("wanted").alias("wanted_count"),
            size(changed_properties).alias("differing_count"),
        )
        .withColumn("verdict", verdict)
    )


def apply_to_records(
    records: DataFrame, changes: DataFrame, mappings: PropertyMappings, as_of: datetime
) -> DataFrame:
    """Merge ``changes`` into the ``properties`` of unlocked records and return all records.

    ``set_by`` maps each written property to the ``row_id`` of the change that wrote it. A record can
    be addressed by both id and business key; conflicts are resolved per property by last write wins.
    """
    updates = compute_net_updates(changes, mappings)
    uses_id = col("id_property") == BY_ID
    updates_by_id = updates.filter(uses_id).selectExpr(
        "object_type", "target_key AS target_id", "wanted AS by_id"
    )
    updates_by_key = updates.filter(~uses_id).selectExpr(
        "object_type",
        "id_property AS business_key_property",
        "target_key AS business_key",
        "wanted AS by_key",
    )
    joined = skew_aware_join(
        records.join(updates_by_id, ["object_type", "target_id"], "left"),
        updates_by_key,
        ["object_type", "business_key_property", "business_key"],
    )

    def pick_latest(_: Column, left: Column, right: Column) -> Column:
        return when(right.isNull() | (left["rank"] > right["rank"]), left).otherwise(
            right
        )

    latest_updates = coalesce(
        map_zip_with("by_id", "by_key", pick_latest), "by_id", "by_key"
    )
    with_updates = with_computed_column(
        joined, "winners", when(is_unlocked(timestamp_literal(as_of)), latest_updates)
    )
    new_values = transform_values("winners", lambda _, update: update["value"])
    merged = map_zip_with(
        parse_json_object("properties"),
        new_values,
        lambda _, old, new: coalesce(new, old),
    )
    # Converting to a variant sorts the keys, which makes the serialized JSON deterministic.
    merged_json = to_json(to_variant_object(coalesce(merged, new_values)))
    is_unchanged = col("winners").isNull()
    return with_updates.withColumns(
        {
            "properties": when(is_unchanged, col("properties")).otherwise(merged_json),
            "set_by": transform_values(
                "winners", lambda _, update: update["rank"]["row_id"]
            ),
        }
    ).select(*records.columns, "set_by")


def explode_record_properties(updated_records: DataFrame) -> DataFrame:
    """Explode the output of :func:`apply_to_records` into one row per non-null property."""
    value = col("value")
    return (
        updated_records.select(
            "*", explode(parse_json_object("properties")).alias("property", "value")
        )
        .filter(~is_variant_null(value))
        .select(
            "object_type",
            "target_id",
            "property",
            *value_columns(value),
            expr("set_by[property] AS set_by"),
        )
    )
