"""Streams that monitor traffic to the destination.

Rows may arrive arbitrarily late, so state can never expire. It is kept in date-partitioned tables rather than
Spark's state store, and each trigger reads only the partitions relevant to its own rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ferryline.functions.times import floor_to_interval, add_duration
from ferryline.operators.joins import skew_aware_join
from ferryline.operators.ordering import upsert
from ferryline.operators.reconcile import classify_batches, parse_reply_bodies
from ferryline.settings import POLL_INTERVAL, RUN_TIMEOUT
from ferryline.sources.schemas import BATCH_REPLIES, DatePartition, TableSpec
from ferryline.storage.runs import Run
from ferryline.storage.tables import StoredTable
from ferryline.storage.workspace import Workspace
from ferryline.streaming.triggers import EVERY_POLL, TriggerSchedule, start_stream

# Maps each per-window counter to the SQL predicate for the replies it counts.
_HEALTH_COUNTERS = {
    "calls": "true",
    "ok": "http_status = 200",
    "partly_ok": "http_status = 207",
    "rate_limited": "http_status = 429",
    "server_errors": "http_status >= 500",
    "timeouts": "http_status IS NULL",
    "other_replies": "http_status < 500 AND http_status NOT IN (200, 207, 429)",
    "retries": "attempt > 1",
}

DELIVERY_HEALTH = TableSpec(
    "delivery_health",
    StructType(
        [
            StructField("window_start", TimestampType(), nullable=False),
            *(
                StructField(name, LongType(), nullable=False)
                for name in _HEALTH_COUNTERS
            ),
        ]
    ),
    partition=DatePartition("date", "window_start"),
)

COUNTED_CALLS = TableSpec(
    "counted_calls",
    StructType(
        [BATCH_REPLIES.schema[name] for name in ("batch_id", "attempt", "called_at")]
    ),
    partition=DatePartition("date", "called_at"),
)

# Sent batches (``sent_keys``) and replies (the other nullable columns), pruned to what reconciliation needs.
TRAFFIC = TableSpec(
    "batch_traffic",
    StructType()
    .add("batch_id", "long", nullable=False)
    .add("seen_at", "timestamp", nullable=False)
    .add("sent_keys", ArrayType(StringType()))
    .add("attempt", "integer")
    .add("broken", "boolean")
    .add("accepted", ArrayType(StringType()))
    .add("refused_keys", ArrayType(StringType())),
    partition=DatePartition("date", "seen_at"),
)

BATCH_VERDICTS = TableSpec(
    "batch_verdicts",
    StructType()
    .add("batch_id", "long", nullable=False)
    .add("sent_at", "timestamp", nullable=False)
    .add("attempt", "integer")
    .add("verdict", "string", nullable=False)
    .add("successes", "integer", nullable=False)
    .add("failures", "integer", nullable=False)
    .add("unacknowledged", "integer", nullable=False),
    partition=DatePartition("sent_date", "sent_at"),
)


@dataclass(frozen=True)
class DeliveryHealthStream:
    """Counts replies by category in five-minute tumbling windows, storing one row per window."""

    workspace: Workspace

    @property
    def windows(self) -> StoredTable:
        return self.workspace.table(DELIVERY_HEALTH)

    def start(
        self, replies_df: DataFrame, schedule: TriggerSchedule = EVERY_POLL
    ) -> StreamingQuery:
        calls_df = replies_df.select("batch_id", "attempt", "called_at", "http_status")
        return start_stream(
            calls_df, self.workspace, "health_stream", self._handle, schedule
        )

    def _handle(self, run: Run, calls_df: DataFrame) -> None:
        counted_table = self.workspace.table(COUNTED_CALLS)
        join_keys = ["batch_id", "attempt"]
        dates = counted_table.partitions_of(calls_df)
        new_df = run.stage(
            "new",
            lambda: calls_df.distinct().join(
                counted_table.read(dates), join_keys, "left_anti"
            ),
        )
        increments_df = new_df.select(
            floor_to_interval("called_at", POLL_INTERVAL).alias("window_start"),
            *(
                expr(f"IF({predicate}, 1, 0) AS {name}")
                for name, predicate in _HEALTH_COUNTERS.items()
            ),
        )

        def merge_counts(stored_df: DataFrame) -> DataFrame:
            totals = (F.sum(name).alias(name) for name in _HEALTH_COUNTERS)
            return (
                stored_df.unionByName(increments_df)
                .groupBy("window_start")
                .agg(*totals)
            )

        self.windows.update(merge_counts, run.name, dates)
        counted_table.append(new_df, run.name)


@dataclass(frozen=True)
class ReconcileStream:
    """Joins a stream of sent batches with a stream of replies, storing one verdict per batch.

    A batch is UNANSWERED until it has a reply whose ``called_at`` is within ``timeout`` of its ``sent_at``.
    The highest such attempt then determines the verdict. Either stream may lag the other by any amount.
    """

    workspace: Workspace
    timeout: timedelta = RUN_TIMEOUT

    def __post_init__(self) -> None:
        if self.timeout > timedelta(days=1):
            raise ValueError("a reply must be due within a day")

    @property
    def verdicts(self) -> StoredTable:
        return self.workspace.table(BATCH_VERDICTS)

    def start(
        self,
        sent_df: DataFrame,
        replies_df: DataFrame,
        schedule: TriggerSchedule = EVERY_POLL,
    ) -> StreamingQuery:
        batches_df = sent_df.selectExpr(
            "batch_id", "sent_at AS seen_at", "inputs.target_key AS sent_keys"
        )
        calls_df = parse_reply_bodies(replies_df).selectExpr(
            "batch_id",
            "called_at AS seen_at",
            "attempt",
            "broken",
            "accepted",
            "refused.target_key AS refused_keys",
        )
        traffic_df = batches_df.unionByName(calls_df, allowMissingColumns=True)
        return start_stream(
            traffic_df, self.workspace, "reconcile_stream", self._handle, schedule
        )

    def _handle(self, run: Run, traffic_df: DataFrame) -> None:
        traffic_table = self.workspace.table(TRAFFIC)
        new_df = run.stage("new", traffic_df.distinct)
        traffic_table.append(new_df, run.name)
        updates_df = run.stage(
            "verdicts",
            lambda: self._judge(new_df),
            dates=collect_set(self.verdicts.partition()),
        )
        dates = run.measured("verdicts")["dates"]
        self.verdicts.update(
            lambda stored_df: upsert(stored_df, updates_df, "batch_id", "attempt"),
            run.name,
            dates,
        )

    def _judge(self, new_df: DataFrame) -> DataFrame:
        """Return candidate verdicts for the batches in ``new_df``, reading only dates within ``timeout`` of it."""
        table = self.workspace.table(TRAFFIC)
        time_range = array(
            add_duration("seen_at", -self.timeout),
            "seen_at",
            add_duration("seen_at", self.timeout),
        )
        nearby_df = table.read(
            table.partitions_of(new_df.select(explode(time_range).alias("seen_at")))
        )
        related_df = skew_aware_join(
            nearby_df, new_df.select("batch_id").distinct(), ["batch_id"], "left_semi"
        )
        sent_df = related_df.filter("attempt IS NULL").selectExpr(
            "batch_id", "seen_at AS sent_at", "sent_keys"
        )
        matched_df = (
            skew_aware_join(
                related_df.filter("attempt IS NOT NULL").drop("sent_keys"),
                sent_df,
                ["batch_id"],
                "inner",
            )
            .filter(
                col("seen_at").between(
                    col("sent_at"), add_duration("sent_at", self.timeout)
                )
            )
            .drop("seen_at")
        )
        return classify_batches(
            matched_df.unionByName(sent_df, allowMissingColumns=True)
        )
