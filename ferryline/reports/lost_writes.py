"""Reports on changes not reflected at the destination: aged out, overwritten or edited after syncing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    inline,
    is_variant_null,
    map_keys,
    size,
    struct,
    when,
)

from ferryline.functions.addresses import ADDRESS_COLUMNS
from ferryline.functions.json_values import parse_json_object, json_values_equal
from ferryline.functions.times import timestamp_literal, seconds_between
from ferryline.operators.columns import with_computed_column
from ferryline.operators.folding import collapse_changes
from ferryline.operators.joins import skew_aware_join
from ferryline.operators.mapping import explode_properties, apply_mappings
from ferryline.operators.ordering import last_per_group, running_max
from ferryline.operators.queue import (
    OLDEST_FIRST_ORDER,
    select_backlog,
    deduplicate_changes,
)
from ferryline.operators.records import select_record_per_address
from ferryline.settings import SCHEDULED_SETTINGS, SUCCESS, QueueSettings
from ferryline.sources.configuration import PropertyMappings
from ferryline.storage.folders import materialize


def _filter_synced(queue: DataFrame) -> DataFrame:
    return queue.filter(col("sync_status") == SUCCESS)


def find_aged_out_changes(
    queue: DataFrame,
    mappings: PropertyMappings,
    as_of: datetime,
    settings: QueueSettings = SCHEDULED_SETTINGS,
) -> DataFrame:
    """Find eligible changes older than the lookback window, which no scheduled run will pick up.

    ``lost_count`` is the number of a change's properties not superseded by a later delivered change.
    """
    aged_out = queue.filter(
        col("last_changed_at") < timestamp_literal(settings.cutoff(as_of))
    )
    unsent = apply_mappings(
        select_backlog(aged_out, settings.max_failures), mappings
    ).withColumn("names", coalesce(map_keys("mapped"), array()))
    delivered = (
        explode_properties(_filter_synced(queue), mappings)
        .groupBy(*ADDRESS_COLUMNS, "property")
        .agg(F.max("last_changed_at").alias("changed_at"))
        .groupBy(*ADDRESS_COLUMNS)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(property, changed_at))) AS delivered"
            )
        )
    )
    lost_properties = (
        "filter(names, name -> (delivered[name] > last_changed_at) IS NOT TRUE)"
    )
    return skew_aware_join(unsent, delivered, ADDRESS_COLUMNS).select(
        "row_id",
        "object_type",
        "sync_status",
        floor(seconds_between("last_changed_at", timestamp_literal(as_of)) / 60).alias(
            "age_minutes"
        ),
        size("names").alias("property_count"),
        size(expr(lost_properties)).alias("lost_count"),
    )


def find_stale_overwrites(queue: DataFrame, mappings: PropertyMappings) -> DataFrame:
    """Find properties where a change was delivered out of order and overwrote a newer value.

    In delivery order, a write is stale if the running maximum of the change time exceeds its own.
    Changes delivered at the same time are sorted oldest first, so ties cause no false positives.
    """
    delivered = deduplicate_changes(
        _filter_synced(queue).filter("sync_succeeded_at IS NOT NULL")
    )
    group_keys = [*ADDRESS_COLUMNS, "property"]
    order_by = ["sync_succeeded_at", *OLDEST_FIRST_ORDER]
    writes = explode_properties(delivered, mappings).filter("target_key IS NOT NULL")
    return (
        running_max(
            materialize(writes.select(*group_keys, *order_by)),
            group_keys,
            order_by,
            "last_changed_at",
            "newest",
        )
        .filter("newest > last_changed_at")
        .selectExpr(
            "row_id",
            "property",
            "object_type",
            "target_key",
            "newest AS newest_overwritten_at",
        )
    )


def detect_mirror_drift(
    queue: DataFrame, mappings: PropertyMappings, records: DataFrame
) -> DataFrame:
    """Find properties whose value in the mirror is MISSING or DIFFERENT from the last synced value."""
    order_by = ["sync_succeeded_at", *OLDEST_FIRST_ORDER]
    record_keys = ["object_type", "target_id"]
    latest_per_address = (
        collapse_changes(_filter_synced(queue), mappings, order_by)
        .join(select_record_per_address(records), list(ADDRESS_COLUMNS))
        .selectExpr(
            "object_type", "record_id AS target_id", "property", "rank", "value"
        )
    )
    expected = (
        last_per_group(
            latest_per_address.repartition(*record_keys),
            [*record_keys, "property"],
            ["rank"],
        )
        .groupBy(*record_keys)
        .agg(collect_list(struct("property", "rank.row_id", "value")).alias("expected"))
    )
    joined = expected.join(records.select(*record_keys, "properties"), record_keys)
    actual = expr("held[property]")
    drift_type = when(actual.isNull() | is_variant_null(actual), "MISSING").otherwise(
        "DIFFERENT"
    )
    return (
        with_computed_column(joined, "held", parse_json_object("properties"))
        .select(*record_keys, "held", inline("expected"))
        .filter(~json_values_equal(col("value"), actual))
        .select(*record_keys, "property", "row_id", drift_type.alias("drift"))
    )
