"""Destination backed by a CRM's JSON API."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    expr,
    format_string,
    inline,
    lit,
    struct,
    to_json,
    url_encode,
)

from ferryline.delivery.destination import NO_SUCH_RECORD
from ferryline.delivery.policies import SINGLE_ATTEMPT
from ferryline.delivery.sender import RequestSender
from ferryline.functions.json_values import parse_json_strict
from ferryline.operators.columns import with_computed_column
from ferryline.operators.joins import skew_aware_join
from ferryline.storage.folders import materialize

SEARCH_PAGE_SIZE = 100

_RECORD_SCHEMA = "struct<id: string, properties: map<string, string>>"
_SEARCH_PAGE_SCHEMA = f"struct<results: array<{_RECORD_SCHEMA}>, paging: struct<next: struct<after: string>>>"


@dataclass(frozen=True)
class ApiDestination:
    """Translates job requests into API calls that share one ``sender`` and its rate limit.

    The endpoints are ``POST {type}/search``, ``GET {type}/{id}``, ``POST {type}/batch/update`` and
    ``PATCH {type}/{id}``. Writes follow the sender's retry policy; searches and reads are not retried.
    An interrupted run resends at most ``requests_per_slice`` batch updates, by default one poll interval's worth.
    """

    sender: RequestSender
    requests_per_slice: int | None = 500

    def search(
        self, object_type: str, key_property: str, requests_df: DataFrame
    ) -> DataFrame:
        request_cols = _request_columns(
            "POST", "%s/search", lit(object_type), body=_build_search_body(key_property)
        )
        pending_df = requests_df.selectExpr(
            "keys", "keys[0] AS lane", "string(NULL) AS after"
        )
        pages = []
        while not pages or not pending_df.isEmpty():
            pages.append(
                self._ask(
                    pending_df.withColumns(request_cols), "lane", _SEARCH_PAGE_SCHEMA
                )
            )
            pending_df = (
                pages[-1]
                .filter(
                    "error IS NULL AND answer.paging.next.after != coalesce(after, '')"
                )
                .select("keys", "lane", "answer.paging.next.after")
            )
        responses_df = reduce(DataFrame.unionByName, pages)

        key = col("properties")[key_property]
        matches_df = (
            responses_df.filter("error IS NULL")
            .select("keys", inline("answer.results"))
            .filter(array_contains("keys", key))
            .select(key.alias("key"), col("id").alias("target_id"))
        )
        failed_df = responses_df.filter("error IS NOT NULL").select(
            explode("keys").alias("key"), "error"
        )
        return matches_df.unionByName(failed_df, allowMissingColumns=True)

    def read(
        self, object_type: str, properties: Sequence[str], df: DataFrame
    ) -> DataFrame:
        properties_param = lit(",".join(properties))
        request_cols = _request_columns(
            "GET",
            "%s/%s?properties=%s",
            lit(object_type),
            col("target_id"),
            properties_param,
        )
        ids_df = df.select("target_id").dropna().distinct()
        records_df = self._ask(
            ids_df.withColumns(request_cols), "target_id", _RECORD_SCHEMA
        ).selectExpr(
            "target_id",
            "IF(error IS NULL, coalesce(answer.properties, map()), NULL) AS record",
            f"IF(http_status = 404, '{NO_SUCH_RECORD}', error) AS read_error",
        )
        return skew_aware_join(df, records_df, ["target_id"])

    def update_batches(self, requests_df: DataFrame) -> DataFrame:
        http_requests_df = requests_df.withColumns(batch_update_columns(col("body")))
        responses_df = self.sender.send(
            http_requests_df, "lane", ["sent_at", "batch_no"]
        )
        return responses_df.select(
            *requests_df.columns, "http_status", "error", "calls"
        )

    def update_records(self, object_type: str, updates_df: DataFrame) -> DataFrame:
        request_cols = _request_columns(
            "PATCH", "%s/%s", lit(object_type), col("target_id"), body=col("body")
        )
        updates_df = materialize(updates_df)
        http_requests_df = updates_df.filter("body IS NOT NULL").withColumns(
            request_cols
        )
        unsent_df = updates_df.filter("body IS NULL").drop("body")
        responses_df = self.sender.send(
            http_requests_df,
            "target_id",
            ["entity_id", "sent_at"],
            once_per="entity_id",
        )
        sent_df = responses_df.select(
            *unsent_df.columns, "http_status", "error", "calls"
        )
        return sent_df.unionByName(unsent_df, allowMissingColumns=True)

    def _ask(
        self, requests_df: DataFrame, partition_key: str, response_schema: str
    ) -> DataFrame:
        """Send read requests without retries and parse each response into ``answer``. A parse failure sets ``error``."""
        responses_df = replace(self.sender, retry=SINGLE_ATTEMPT).send(
            requests_df, partition_key
        )
        error = expr(
            "coalesce(error, IF(answer IS NULL, 'the reply is no JSON object', NULL))"
        )
        return with_computed_column(
            responses_df, "answer", parse_json_strict("body", response_schema)
        ).withColumn("error", error)


def batch_update_columns(body: Column | None) -> dict[str, Column]:
    """Return the ``method``, ``path`` and ``body`` columns for a batch update of the row's ``object_type``."""
    return _request_columns("POST", "%s/batch/update", col("object_type"), body=body)


def _request_columns(
    method: str, path_template: str, *path_args: Column, body: Column | None = None
) -> dict[str, Column]:
    """Build the columns of an HTTP request. ``path_args`` come from data, so they are URL-encoded."""
    encoded_args = (
        F.replace(url_encode(arg), lit("+"), lit("%20")) for arg in path_args
    )
    return {
        "method": lit(method),
        "path": format_string(path_template, *encoded_args),
        "body": lit(None).cast("string") if body is None else body,
    }


def _build_search_body(key_property: str) -> Column:
    """Build the JSON search payload for one page of records whose key is in the row's ``keys``."""
    property_name = lit(key_property)
    condition = struct(
        property_name.alias("propertyName"),
        lit("IN").alias("operator"),
        col("keys").alias("values"),
    )
    return to_json(
        struct(
            array(struct(array(condition).alias("filters"))).alias("filterGroups"),
            array(property_name).alias("properties"),
            lit(SEARCH_PAGE_SIZE).alias("limit"),
            "after",
        )
    )
