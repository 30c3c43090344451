"""Change data capture by diffing two snapshots of a warehouse model.

Snapshots store one JSON object per record, so columns can be added or dropped between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    isnull,
    map_filter,
    raise_error,
    size,
    struct,
    to_json,
    when,
)

from ferryline.functions.addresses import null_if_empty
from ferryline.functions.json_values import parse_json_object, json_values_equal
from ferryline.operators.columns import with_computed_column

NEW = "NEW"
CHANGED = "CHANGED"

# Pin the serialization options so that session settings cannot cause spurious changes.
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def build_model_snapshot(model_df: DataFrame, key_col: str) -> DataFrame:
    """Return one row per record, with the key as a string ``target_id`` and other non-null values as JSON ``content``.

    Exact duplicates are removed. A null or empty key, or a key with conflicting rows, fails the job.
    """
    non_key_fields = struct("*").dropFields("`" + key_col.replace("`", "``") + "`")
    records_df = model_df.select(
        model_df[key_col].cast("string").alias("target_id"),
        to_json(non_key_fields, _JSON_OPTIONS).alias("content"),
    )
    conflict_message = format_string(
        "the model has different rows for the key %s", "target_id"
    )
    content = (
        when(
            null_if_empty("target_id").isNull(),
            raise_error("the model has a row without a key"),
        )
        .when(F.min("content") != F.max("content"), raise_error(conflict_message))
        .otherwise(F.min("content"))
    )
    return records_df.groupBy("target_id").agg(content.alias("content"))


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the records that differ between two snapshots, with their ``kind`` and new ``content``.

    ``properties`` contains only new or changed values. It is null if the record was deleted or only
    had values removed, because the sync does not propagate deletes.
    """
    joined_df = new_df.join(
        old_df.withColumnRenamed("content", "old_content"), "target_id", "full"
    )
    changed_df = with_computed_column(
        joined_df.filter("content IS DISTINCT FROM old_content"),
        "held",
        parse_json_object("old_content"),
    )
    changed_values = map_filter(
        parse_json_object("content"),
        lambda name, value: ~json_values_equal(value, col("held")[name]),
    )
    return with_computed_column(changed_df, "carried", changed_values).select(
        "target_id",
        "content",
        when(isnull("old_content"), NEW).otherwise(CHANGED).alias("kind"),
        when(size("carried") > 0, to_json("carried")).alias("properties"),
    )


def apply_differences(old_df: DataFrame, diff_df: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``diff_df`` to ``old_df`` and return the new snapshot."""
    upserts_df = diff_df.filter("content IS NOT NULL").select("target_id", "content")
    return old_df.join(diff_df, "target_id", "left_anti").unionByName(upserts_df)
