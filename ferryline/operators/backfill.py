"""Backfill values that earlier runs dropped because their source keys were not mapped yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sha2,
    struct,
    to_json,
    to_variant_object,
    when,
)

from ferryline.functions.addresses import ADDRESS_COLUMNS, BY_ID, null_if_empty
from ferryline.operators.mapping import apply_mappings
from ferryline.operators.ordering import last_per_group
from ferryline.operators.queue import OLDEST_FIRST_ORDER, is_eligible
from ferryline.settings import SCHEDULED_SETTINGS
from ferryline.sources.configuration import PropertyMappings


def find_missed_values(
    queue_df: DataFrame,
    new_mappings: PropertyMappings,
    max_failures: int = SCHEDULED_SETTINGS.max_failures,
) -> DataFrame:
    """Return the latest ``value`` per address and newly mapped ``source_key``, unless a pending change will send it.

    ``source_row_id`` identifies the change the value came from. ``new_row_id`` is the id of the backfill
    change, derived only from the address and ``new_mappings``. JSON nulls do not overwrite earlier values,
    and duplicate rows do not affect the result.
    """
    identity_mappings = PropertyMappings(
        (object_type, key, key) for object_type, key, _ in new_mappings.entries
    )
    mapped_df = apply_mappings(queue_df, identity_mappings).filter(
        "target_key IS NOT NULL"
    )
    values_df = mapped_df.select(
        *ADDRESS_COLUMNS,
        *OLDEST_FIRST_ORDER,
        is_eligible(max_failures).alias("waiting"),
        explode("mapped").alias("source_key", "value"),
    )
    latest_df = last_per_group(
        values_df, [*ADDRESS_COLUMNS, "source_key"], OLDEST_FIRST_ORDER
    )
    return latest_df.filter("NOT waiting").select(
        *ADDRESS_COLUMNS,
        "source_key",
        "value",
        new_mappings.as_column()[col("object_type")][col("source_key")].alias(
            "property"
        ),
        col("row_id").alias("source_row_id"),
        sha2(
            to_json(array(lit(new_mappings.fingerprint()), *ADDRESS_COLUMNS)), 256
        ).alias("new_row_id"),
    )


def build_backfill_changes(missed_values_df: DataFrame) -> DataFrame:
    """Build one change per address, containing its missed values keyed by source key."""
    is_by_id = col("id_property") == BY_ID
    value_map = map_from_entries(collect_list(struct("source_key", "value")))
    aggregated_df = missed_values_df.groupBy("new_row_id", *ADDRESS_COLUMNS).agg(
        to_json(to_variant_object(value_map)).alias("properties")
    )
    return aggregated_df.select(
        col("new_row_id").alias("row_id"),
        "object_type",
        when(is_by_id, col("target_key")).alias("target_id"),
        when(~is_by_id, col("target_key")).alias("business_key"),
        null_if_empty("id_property").alias("business_key_property"),
        "properties",
    )
