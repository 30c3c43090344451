"""Send a DataFrame of requests from the executors, with rate limiting and retries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from ferryline.delivery.policies import Clock, RateLimit, RetryPolicy, SystemClock
from ferryline.delivery.transports import Request, Transport
from ferryline.functions.times import utc_now
from ferryline.storage.folders import materialize

_REQUEST_COLUMNS = ["method", "path", "body"]

# Only retryable attempts record their own body and error. The last attempt's are on the response row.
_CALL_SCHEMA = (
    StructType()
    .add("called_at", "timestamp")
    .add("http_status", "integer")
    .add("retry_after", "integer")
    .add("body", "string")
    .add("error", "string")
)

_RESPONSE_SCHEMA = (
    StructType()
    .add("start_second", "double")
    .add("attempts", "integer")
    .add("waited_seconds", "long")
    .add("outcome", "string")
    .add("http_status", "integer")
    .add("body", "string")
    .add("error", "string")
    .add("calls", ArrayType(_CALL_SCHEMA))
)


@dataclass(frozen=True)
class RequestSender:
    """Sends requests through ``transport``. Each task creates its own ``clock``.

    If ``budget`` is None, every core sends without rate limiting. Delivery is at-least-once: a
    retried task resends its requests. Updates set absolute values and are therefore idempotent, but
    speculative execution should be disabled.
    """

    transport: Transport
    budget: RateLimit | None = RateLimit()
    retry: RetryPolicy = RetryPolicy()
    clock: Callable[[], Clock] = SystemClock

    def send(
        self,
        requests_df: DataFrame,
        lane: str,
        order_by: Sequence[str] = (),
        once_per: str | None = None,
    ) -> DataFrame:
        """Eagerly send each row's ``method``, ``path`` and ``body`` and return the materialized responses.

        ``lane`` is the partition key: rows that share it are sent by one worker, sorted by ``order_by``.
        Once a row succeeds, the consecutive rows with the same ``once_per`` value are skipped.

        Each response has the request's other columns, plus ``start_second``, ``attempts``,
        ``waited_seconds``, ``outcome`` (ANSWERED, EXHAUSTED or TIMEOUT), ``http_status``, ``body``,
        ``error`` and the list of its ``calls``.
        """
        passthrough_fields = [
            column
            for column in requests_df.schema
            if column.name not in _REQUEST_COLUMNS
        ]
        arrow_schema = to_arrow_schema(_RESPONSE_SCHEMA)
        partitioned_df, intervals = self._deal_out(requests_df, lane)

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            worker = _Worker(
                self, intervals.get(TaskContext.get().partitionId(), 0.0), once_per
            )
            for batch in batches:
                responses = [worker.handle(row) for row in batch.to_pylist()]
                output_batch = batch.drop_columns(_REQUEST_COLUMNS)
                columns = pa.RecordBatch.from_pylist(responses, arrow_schema).columns
                for field, column in zip(arrow_schema, columns):
                    output_batch = output_batch.append_column(field, column)
                yield output_batch

        responses_df = partitioned_df.sortWithinPartitions(*order_by, lane).mapInArrow(
            send_partition, StructType([*passthrough_fields, *_RESPONSE_SCHEMA])
        )
        return materialize(responses_df.where("attempts > 0"))

    def _deal_out(
        self, requests_df: DataFrame, lane: str
    ) -> tuple[DataFrame, dict[int, float]]:
        """Return the requests with one partition per worker, and each worker's minimum request interval."""
        if self.budget is None:
            return (
                requests_df.repartition(
                    requests_df.sparkSession.sparkContext.defaultParallelism, lane
                ),
                {},
            )
        # Unlike hashing, range partitioning gives each of a few lanes its own worker. Its bounds are sampled, so materialize.
        num_workers = self.budget.workers
        assigned_df = materialize(
            requests_df.repartitionByRange(num_workers, lane).withColumn(
                "_worker", spark_partition_id()
            )
        )
        intervals = self.budget.intervals(
            dict(assigned_df.groupBy("_worker").count().collect())
        )
        return (
            assigned_df.repartitionById(num_workers, "_worker").drop("_worker"),
            intervals,
        )


class _Worker:
    """Per-task state: the clock, the request interval and the deduplication key of the last successful write."""

    def __init__(self, sender: RequestSender, interval: float, once_per: str | None):
        self._sender = sender
        self._interval = interval
        self._once_per = once_per
        self._clock = sender.clock()
        self._began_at = utc_now()
        self._last_start = self._clock.now()
        self._last_accepted = None

    def handle(self, row: dict) -> dict:
        dedup_key = row.get(self._once_per)
        if dedup_key is not None and dedup_key == self._last_accepted:
            return {"attempts": 0}
        result = self._send(row)
        if result["error"] is None:
            self._last_accepted = dedup_key
        return result

    def _send(self, row: dict) -> dict:
        retry_policy = self._sender.retry
        method, path, body = (row.pop(name) for name in _REQUEST_COLUMNS)
        result = {"waited_seconds": 0, "calls": []}
        for attempt in range(1, retry_policy.max_attempts + 1):
            start_second = self._wait_for_turn()
            result.setdefault("start_second", start_second)
            result["attempts"] = attempt
            result["calls"].append(
                {"called_at": self._began_at + timedelta(seconds=start_second)}
            )
            try:
                response = self._sender.transport(
                    Request(method, path, body, attempt, row)
                )
            except Exception as exc:
                return {**result, "outcome": "TIMEOUT", "error": str(exc) or repr(exc)}
            result["calls"][-1].update(
                http_status=response.status, retry_after=response.retry_after
            )
            response_fields = {
                "http_status": response.status,
                "body": response.body,
                "error": _format_http_error(response.status, response.body),
            }
            if not retry_policy.deserves_retry(response.status):
                return {**result, **response_fields, "outcome": "ANSWERED"}
            result["calls"][-1].update(response_fields)
            backoff_seconds = retry_policy.wait_after(
                attempt, response.status, response.retry_after
            )
            self._clock.sleep(backoff_seconds)
            result["waited_seconds"] += backoff_seconds
        return {**result, **response_fields, "outcome": "EXHAUSTED"}

    def _wait_for_turn(self) -> float:
        self._clock.sleep(self._last_start + self._interval - self._clock.now())
        self._last_start = self._clock.now()
        return self._last_start


def _format_http_error(status: int, body: str | None) -> str | None:
    if 200 <= status < 300:
        return None
    return f"the destination answered {status}" + (f": {body}" if body else "")
