"""Map a change's JSON source keys to destination properties and build its request payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    is_variant_null,
    map_filter,
    size,
    struct,
    to_json,
    transform_keys,
    transform_values,
    when,
)

from ferryline.functions.addresses import address_columns, null_if_empty
from ferryline.functions.json_values import (
    stringify_nested,
    json_type,
    parse_json_object,
    value_columns,
)
from ferryline.operators.columns import with_computed_column
from ferryline.sources.configuration import PropertyMappings

# Skip reasons for changes that cannot be sent.
BAD_JSON = "BAD_JSON"
NO_PROPERTIES = "NO_PROPERTIES"
NO_IDENTITY = "NO_IDENTITY"


def apply_mappings(changes: DataFrame, mappings: PropertyMappings) -> DataFrame:
    """Add each change's address (``id_property``, ``target_key``) and its ``mapped`` properties.

    ``mapped`` is a map of destination property to value, or null if ``properties`` is not a JSON
    object. Unmapped keys and JSON nulls are dropped; ``0``, ``false`` and ``""`` are kept.
    """
    target_names = mappings.as_column()[col("object_type")]
    source_properties = map_filter(
        parse_json_object("properties"),
        lambda key, value: target_names[key].isNotNull() & ~is_variant_null(value),
    )
    mapped = transform_keys(source_properties, lambda key, _: target_names[key])
    return with_computed_column(
        changes.withColumns(address_columns()), "mapped", mapped
    )


def has_properties() -> Column:
    """Return whether a mapped change sets at least one property."""
    return expr("mapped IS NOT NULL AND size(mapped) > 0")


def is_sendable() -> Column:
    """Return whether a mapped change has an address and at least one property."""
    return col("target_key").isNotNull() & has_properties()


def property_count() -> Column:
    """Return the number of properties that a mapped change sets."""
    return when(has_properties(), size("mapped")).otherwise(0)


def explode_properties(changes: DataFrame, mappings: PropertyMappings) -> DataFrame:
    """Return one row per change and mapped ``property``, with the address and the ``value`` to send."""
    return (
        apply_mappings(changes, mappings)
        .select("*", explode("mapped").alias("property", "value"))
        .withColumn("value", stringify_nested(col("value")))
        .drop("mapped")
    )


def explode_typed_properties(
    changes: DataFrame, mappings: PropertyMappings
) -> DataFrame:
    """Return one row per change and mapped property, with its JSON type and typed value columns."""
    value = col("value")
    return explode_properties(changes, mappings).select(
        "row_id",
        "property",
        "object_type",
        json_type(value).alias("kind"),
        *value_columns(value),
    )


def build_request_item(properties: Column) -> Column:
    """Build the JSON request item that sets ``properties`` at a row's address.

    ``idProperty`` is included only when the address is a business key.
    """
    id_fields = col("target_key").alias("id"), null_if_empty("id_property").alias(
        "idProperty"
    )
    return to_json(
        struct(*id_fields, properties.alias("properties")), {"ignoreNullFields": "true"}
    )


def with_payloads(changes: DataFrame, mappings: PropertyMappings) -> DataFrame:
    """Add each change's JSON request item as ``payload``, or a ``skip_reason`` if it cannot be sent."""
    skip_reason = (
        when(col("mapped").isNull(), BAD_JSON)
        .when(~has_properties(), NO_PROPERTIES)
        .when(col("target_key").isNull(), NO_IDENTITY)
    )
    request_item = build_request_item(
        transform_values("mapped", lambda _, value: stringify_nested(value))
    )
    sendable = is_sendable()
    payload_columns = {
        "property_count": property_count(),
        "skip_reason": skip_reason,
        "target_key": when(sendable, col("target_key")),
        "id_property": when(sendable, col("id_property")),
        "payload": when(sendable, request_item),
    }
    return apply_mappings(changes, mappings).withColumns(payload_columns).drop("mapped")
