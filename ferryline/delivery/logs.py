"""Log destination writes in the format read by the audit and reconciliation jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, size, when, xxhash64

from ferryline.delivery.destination import Destination, single_attempt_calls
from ferryline.operators.reconcile import find_orphan_errors
from ferryline.sources.schemas import (
    BATCH_REPLIES,
    DEAL_REPLIES,
    ORPHAN_ERRORS,
    SENT_BATCHES,
    TableSpec,
)
from ferryline.storage.folders import Folder, materialize, generate_unique_name

logger = logging.getLogger(__name__)


@dataclass
class LoggedDestination:
    """Delegates to ``inner`` and appends each write and its responses to the log tables in ``folder``.

    The folder can be read like an export. Batches are logged before they are sent, so an interrupted run leaves
    none untracked. Errors that match no item in their request cannot mark a change as failed, so they go to a
    separate table; ``orphan_errors`` is their running count.
    """

    inner: Destination
    folder: Folder
    orphan_errors: int = 0

    @property
    def requests_per_slice(self) -> int | None:
        return self.inner.requests_per_slice

    def search(
        self, object_type: str, key_property: str, requests_df: DataFrame
    ) -> DataFrame:
        return self.inner.search(object_type, key_property, requests_df)

    def read(
        self, object_type: str, properties: Sequence[str], df: DataFrame
    ) -> DataFrame:
        return self.inner.read(object_type, properties, df)

    def update_batches(self, requests_df: DataFrame) -> DataFrame:
        # Salt the id so that a resent batch is logged as a new batch.
        logged_batch_id = xxhash64("batch_id", lit(generate_unique_name()))
        requests_df = materialize(requests_df)
        sent_df = requests_df.withColumn("batch_id", logged_batch_id)
        self._add(SENT_BATCHES, sent_df)
        responses_df = materialize(self.inner.update_batches(requests_df))
        attempts_df = _explode_attempts(
            responses_df.withColumn("batch_id", logged_batch_id), "body", "error"
        )
        self._add(BATCH_REPLIES, attempts_df)
        orphan_errors_df = materialize(find_orphan_errors(sent_df, attempts_df))
        if orphan_count := orphan_errors_df.count():
            self._add(ORPHAN_ERRORS, orphan_errors_df)
            logger.warning(
                "%d errors name no change that was sent; see the logs in %s",
                orphan_count,
                self.folder.path,
            )
            self.orphan_errors += orphan_count
        return responses_df

    def update_records(self, object_type: str, updates_df: DataFrame) -> DataFrame:
        responses_df = materialize(self.inner.update_records(object_type, updates_df))
        attempts_df = _explode_attempts(
            responses_df.filter("http_status IS NOT NULL OR error IS NOT NULL"), "error"
        )
        call_id = xxhash64(
            "entity_id", "sent_at", "attempt", lit(generate_unique_name())
        )
        self._add(DEAL_REPLIES, attempts_df.withColumn("call_id", call_id))
        return responses_df

    def _add(self, spec: TableSpec, df: DataFrame) -> None:
        (self.folder / f"{spec.name}.parquet").add_rows(spec.enforce(df))
        # Create any missing log tables: the audits read all of them, even if only one sync has sent anything.
        for log_spec in (SENT_BATCHES, BATCH_REPLIES, DEAL_REPLIES, ORPHAN_ERRORS):
            if not self.folder.has(f"{log_spec.name}.parquet"):
                self._add(log_spec, log_spec.empty(self.folder.spark))


def _explode_attempts(responses_df: DataFrame, *text_cols: str) -> DataFrame:
    """Return one row per ``attempt`` with its own ``text_cols``. Without ``calls``, assume one attempt at ``sent_at``."""
    with_calls_df = (
        responses_df
        if "calls" in responses_df.columns
        else responses_df.withColumn("calls", single_attempt_calls(col("sent_at")))
    )
    call, attempt = col("call"), col("place") + 1
    return with_calls_df.select(
        "*", posexplode("calls").alias("place", "call")
    ).withColumns(
        {
            "attempt": attempt,
            **{
                name: call[name] for name in ("called_at", "http_status", "retry_after")
            },
            **{
                name: when(attempt == size("calls"), col(name)).otherwise(call[name])
                for name in text_cols
            },
        }
    )
