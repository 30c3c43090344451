"""The destination interface used by the sync jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, struct

# The ``read_error`` of a record that does not exist, as opposed to one that could not be read.
NO_SUCH_RECORD = "no such record"


def single_attempt_calls(called_at: Column) -> Column:
    """Build the ``calls`` array for a request that took a single attempt."""
    null_fields = map(
        expr,
        ("int(NULL) AS retry_after", "string(NULL) AS body", "string(NULL) AS error"),
    )
    return array(struct(called_at.alias("called_at"), "http_status", *null_fields))


class Destination(Protocol):
    """A record store that takes DataFrames of requests and returns DataFrames of responses.

    A failed request produces a row with an ``error``; it never fails the job. Re-evaluating a returned
    DataFrame must not resend requests. A write response may list its attempts in ``calls``. Each attempt
    has ``called_at``, ``http_status`` and ``retry_after``, and all but the last also have their own
    ``body`` and ``error``.
    """

    @property
    def requests_per_slice(self) -> int | None:
        """Number of batch updates to send before persisting their responses, or ``None`` if resending has no cost."""

    def search(
        self, object_type: str, key_property: str, requests_df: DataFrame
    ) -> DataFrame:
        """Find the records whose ``key_property`` is in a request's list of ``keys``.

        Returns ``key``, ``target_id`` and ``error``, with one row per match and one per key of a failed request.
        """

    def read(
        self, object_type: str, properties: Sequence[str], df: DataFrame
    ) -> DataFrame:
        """Fetch the given properties once for each distinct ``target_id``.

        Returns the input rows with either a property map in ``record`` or a ``read_error``. Both are
        null for rows without a ``target_id``.
        """

    def update_batches(self, requests_df: DataFrame) -> DataFrame:
        """Send batch updates, ordered by ``sent_at`` and ``batch_no`` within each ``lane``.

        Each request also has a ``batch_id``, an ``object_type`` and a ``body``. Returns the requests
        with the response's ``http_status`` and ``error`` added and ``body`` replaced by the response body.
        """

    def update_records(self, object_type: str, updates_df: DataFrame) -> DataFrame:
        """Send each ``body`` to its ``target_id``, ordered by ``entity_id`` and ``sent_at`` within each record.

        Returns the updates with ``http_status`` and ``error`` in place of ``body``; both are null for
        rows without a body. Rows that share an ``entity_id`` are successive attempts at the same write,
        and attempts after a successful one may be omitted.
        """
