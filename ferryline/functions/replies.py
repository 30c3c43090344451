"""Column expressions for parsing the destination's API responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    struct,
    substring,
    transform,
)

from ferryline.functions.addresses import null_if_empty
from ferryline.functions.json_values import parse_json_strict
from ferryline.settings import MAX_ERROR_LENGTH

_BATCH_BODY_SCHEMA = """struct<
    results: array<struct<id: string>>,
    errors: array<struct<id: string, message: string, context: struct<id: array<string>>>>
>"""


def is_success(http_status: Column) -> Column:
    """Return whether the status is 2xx. A timeout has a null status and counts as a failure."""
    return coalesce(http_status.between(200, 299), lit(False))


def is_unusable_response(http_status: Column, parsed_body: Column) -> Column:
    """Return whether a batch response has no per-item results: a timeout, 429, 5xx or unparseable body."""
    return (
        http_status.isNull()
        | (http_status == 429)
        | (http_status >= 500)
        | parsed_body.isNull()
    )


def parse_batch_body(body: Column | str) -> Column:
    """Parse the ``results`` and ``errors`` of a response, or return null if the body is not a JSON object."""
    return parse_json_strict(body, _BATCH_BODY_SCHEMA)


def result_keys(parsed_body: Column) -> Column:
    """Return the key of each accepted item, with null where the response omits it."""
    keys = transform(parsed_body["results"], lambda result: null_if_empty(result["id"]))
    return coalesce(keys, array())


def error_entries(parsed_body: Column) -> Column:
    """Return ``(target_key, message)`` for each rejected item. Some errors have the key only in their context."""

    def build_entry(error: Column) -> Column:
        key = coalesce(
            null_if_empty(error["id"]), null_if_empty(get(error["context"]["id"], 0))
        )
        message = coalesce(null_if_empty(error["message"]), lit("unknown error"))
        return struct(key.alias("target_key"), message.alias("message"))

    return coalesce(transform(parsed_body["errors"], build_entry), array())


def normalize_error_message(error: Column | str) -> Column:
    """Replace a null error message with a default and truncate it to the column's length limit."""
    return substring(coalesce(error, lit("request failed")), 1, MAX_ERROR_LENGTH)
