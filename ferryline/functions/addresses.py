"""Column expressions that identify the target record of a change.

An *address* is a composite key: an object type plus either the record's id (``id_property`` is then
empty) or a business key and the name of the property that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    nullif,
    struct,
    when,
)

ADDRESS_COLUMNS = ("object_type", "id_property", "target_key")
BY_ID = ""


def null_if_empty(text: Column | str) -> Column:
    """Convert the empty string to null. Whitespace and ``0`` are preserved."""
    return nullif(text, lit(""))


def _identity_struct(id_property: Column, target_key: Column) -> Column:
    return struct(id_property.alias("id_property"), target_key.alias("target_key"))


def _identity_from_id() -> Column:
    """Build ``(id_property, target_key)`` from a row's ``target_id``, or null if it is missing."""
    target_id = col("target_id")
    return when(target_id != "", _identity_struct(lit(BY_ID), target_id))


def _identity_from_business_key() -> Column:
    """Build ``(id_property, target_key)`` from a row's business key, or null if it is missing."""
    key_property = col("business_key_property")
    business_key = col("business_key")
    return when(
        (key_property != "") & (business_key != ""),
        _identity_struct(key_property, business_key),
    )


def address_columns() -> dict[str, Column]:
    """Return a change's ``id_property`` and ``target_key`` from its id, falling back to its business key."""
    identity = coalesce(_identity_from_id(), _identity_from_business_key())
    return {
        "id_property": identity["id_property"],
        "target_key": identity["target_key"],
    }


def explode_identities() -> Column:
    """Explode a record into one ``id_property`` and ``target_key`` row per identifier it has."""
    return inline(
        array_compact(array(_identity_from_id(), _identity_from_business_key()))
    )
