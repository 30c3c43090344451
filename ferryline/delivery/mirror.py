"""Simulated destination backed by a mirror table, for dry runs and tests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    first,
    isnull,
    lit,
    map_from_arrays,
    timestamp_micros,
    unix_micros,
    when,
)

from ferryline.delivery.destination import NO_SUCH_RECORD, single_attempt_calls
from ferryline.delivery.policies import Clock, RateLimit, VirtualClock
from ferryline.functions.addresses import ADDRESS_COLUMNS, BY_ID
from ferryline.functions.json_values import parse_json_object
from ferryline.functions.times import timestamp_literal, to_micros
from ferryline.operators.joins import skew_aware_join
from ferryline.operators.ordering import with_row_number
from ferryline.operators.records import (
    aggregate_locks_by_address,
    is_unlocked,
    is_writable,
)
from ferryline.storage.folders import materialize

REFUSED = "refused"
_BATCH_ADDRESSES_SCHEMA = "inputs array<struct<id: string, idProperty: string>>"


@dataclass(frozen=True)
class MirrorDestination:
    """Simulates responses by joining requests with ``records``, which is never modified.

    A write succeeds if its address matches a record that is unlocked at send time.
    If ``names_business_keys`` is false, errors for items addressed by business key omit the item's id.
    """

    records: DataFrame
    requests_per_slice: int | None = None
    names_business_keys: bool = True

    def search(
        self, object_type: str, key_property: str, requests_df: DataFrame
    ) -> DataFrame:
        keys_df = requests_df.select(explode("keys").alias("key"))
        keyed_records_df = self._of_type(object_type).withColumn(
            "key", self._property(key_property)
        )
        matches_df = skew_aware_join(keyed_records_df, keys_df, ["key"], "left_semi")
        return matches_df.selectExpr("key", "target_id", "string(NULL) AS error")

    def read(
        self, object_type: str, properties: Sequence[str], df: DataFrame
    ) -> DataFrame:
        property_map = map_from_arrays(
            lit(list(properties)), array(*map(self._property, properties))
        )
        records_df = self._of_type(object_type).select(
            "target_id", property_map.alias("record")
        )
        error = when(expr("target_id IS NOT NULL AND record IS NULL"), NO_SUCH_RECORD)
        return skew_aware_join(df, records_df, ["target_id"]).withColumn(
            "read_error", error
        )

    def update_batches(self, requests_df: DataFrame) -> DataFrame:
        # Attach the request's other columns to its first item to avoid joining them back later.
        items_df = requests_df.selectExpr(
            "*",
            f"posexplode(from_json(body, '{_BATCH_ADDRESSES_SCHEMA}').inputs) AS (place, item)",
        ).selectExpr(
            "batch_id",
            "sent_at",
            "object_type",
            f"coalesce(item.idProperty, '{BY_ID}') AS id_property",
            "item.id AS target_key",
            "IF(place = 0, struct(* EXCEPT (body, place, item)), NULL) AS request",
        )
        include_error_key = lit(self.names_business_keys) | (
            col("id_property") == BY_ID
        )
        return (
            skew_aware_join(
                items_df, aggregate_locks_by_address(self.records), ADDRESS_COLUMNS
            )
            .withColumn("accepted", is_writable(col("sent_at")))
            .withColumn("error_key", when(include_error_key, col("target_key")))
            .groupBy("batch_id")
            .agg(
                first("request", ignorenulls=True).alias("request"),
                expr(
                    "collect_list(IF(accepted, struct(target_key AS id), NULL)) AS results"
                ),
                expr(f"""collect_list(
                        IF(accepted, NULL, struct(error_key AS id, '{REFUSED}' AS message))
                    ) AS errors"""),
            )
            .selectExpr(
                "request.*",
                "IF(size(errors) = 0, 200, 207) AS http_status",
                "to_json(struct(sort_array(results) AS results, sort_array(errors) AS errors)) AS body",
                "string(NULL) AS error",
            )
        )

    def update_records(self, object_type: str, updates_df: DataFrame) -> DataFrame:
        locks_df = self._of_type(object_type).selectExpr(
            "target_id", "locked_until", "true AS _exists"
        )
        status = (
            when(isnull("body"), None)
            .when(isnull("_exists"), 404)
            .when(is_unlocked(col("sent_at")), 200)
            .otherwise(423)
        )
        return (
            skew_aware_join(updates_df, locks_df, ["target_id"])
            .withColumns({"http_status": status, "error": when(status != 200, REFUSED)})
            .drop("body", "locked_until", "_exists")
        )

    def _of_type(self, object_type: str) -> DataFrame:
        return self.records.filter(col("object_type") == object_type)

    def _property(self, name: str) -> Column:
        """Return a property as a string, from its own column if present, otherwise from the ``properties`` JSON."""
        value = (
            col(name)
            if name in self.records.columns
            else parse_json_object("properties")[name]
        )
        return value.cast("string")


@dataclass(frozen=True, kw_only=True)
class RateLimitedMirror(MirrorDestination):
    """A mirror that schedules writes sequentially on ``clock`` from ``start``, throttled to ``per_minute``."""

    start: datetime
    clock: Clock = field(default_factory=VirtualClock)
    per_minute: int = RateLimit.per_minute

    def update_batches(self, requests_df: DataFrame) -> DataFrame:
        return self._paced(
            materialize(super().update_batches(requests_df)),
            ["sent_at", "batch_no", "batch_id"],
        )

    def update_records(self, object_type: str, updates_df: DataFrame) -> DataFrame:
        responses_df = materialize(super().update_records(object_type, updates_df))
        sent_df = self._paced(
            responses_df.filter("http_status IS NOT NULL"), ["entity_id", "sent_at"]
        )
        return sent_df.unionByName(
            responses_df.filter("http_status IS NULL"), allowMissingColumns=True
        )

    def _paced(self, responses_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        (interval_seconds,) = (
            RateLimit(self.per_minute, workers=1).intervals({0: 1}).values()
        )
        start_micros = unix_micros(
            timestamp_literal(self.start + timedelta(seconds=self.clock.now()))
        )
        self.clock.sleep(interval_seconds * responses_df.count())
        called_at = timestamp_micros(
            start_micros
            + (col("position") + 1) * to_micros(timedelta(seconds=interval_seconds))
        )
        return (
            with_row_number(responses_df, [], order_by)
            .withColumn("calls", single_attempt_calls(called_at))
            .drop("position")
        )
