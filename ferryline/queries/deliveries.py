"""Queries that send requests and reconcile the recorded replies."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, size, struct

from ferryline.delivery.api import batch_update_columns
from ferryline.delivery.destination import Destination
from ferryline.delivery.logs import LoggedDestination
from ferryline.delivery.mirror import RateLimitedMirror
from ferryline.delivery.policies import Clock, RateLimit, RetryPolicy, VirtualClock
from ferryline.delivery.sender import RequestSender
from ferryline.delivery.transports import Transport, accept_all, play_back
from ferryline.functions.times import timestamp_literal
from ferryline.operators.reconcile import (
    find_orphan_errors,
    reconcile_log,
    explode_reply_entries,
    parse_reply_bodies,
)
from ferryline.plans.queue_sync import send, sync_queue
from ferryline.plans.transition_sync import sync_transitions
from ferryline.queries import EXPORT_TIME
from ferryline.queries.rehearsal import ExportSandbox
from ferryline.reports.traffic import summarize_requests, trace_changes
from ferryline.settings import BACKLOG_SETTINGS
from ferryline.sources.inputs import InputTables
from ferryline.sources.schemas import (
    BATCH_REPLIES,
    DEAD_LETTERS,
    DEAL_REPLIES,
    QUEUE,
    RECORDS,
    SENT_BATCHES,
    STATE,
)


def batch_sink(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXPORT_TIME,
    destination: Destination | None = None,
) -> DataFrame:
    """Deliver the backlog, one request per batch, and store the replies. Returns one row per request."""
    sandbox = ExportSandbox(spark, folder)
    run = sandbox.workspace.run("send_backlog", as_of)
    payloads = sandbox.backlog_payloads(run).withColumn(
        "sent_at", timestamp_literal(as_of)
    )
    replies = send(
        run, payloads, destination or sandbox.destination(), BACKLOG_SETTINGS
    )
    return parse_reply_bodies(replies).selectExpr(
        "object_type",
        "batch_no",
        "size(accepted) AS accepted",
        "size(refused) AS refused",
        "http_status",
        "body",
    )


def throttled_sink(
    spark: SparkSession,
    folder: str,
    budget: RateLimit = RateLimit(),
    transport: Transport = accept_all,
    clock: Callable[[], Clock] = VirtualClock,
) -> DataFrame:
    """Simulate when each recorded batch would be sent if all were ready at once and shared one rate limit."""
    batches = (
        InputTables(spark, folder)
        .read(SENT_BATCHES)
        .withColumn("item_count", size("inputs"))
    )
    replies = RequestSender(transport, budget, clock=clock).send(
        _batches_to_requests(batches), lane="batch_id"
    )
    return replies.select("batch_id", "item_count", "start_second")


def retrying_sink(
    spark: SparkSession,
    folder: str,
    retry: RetryPolicy = RetryPolicy(),
    transport: Transport = play_back,
    clock: Callable[[], Clock] = VirtualClock,
) -> DataFrame:
    """Replay the recorded replies under a retry policy, and return each batch's attempt count and wait time."""
    inputs = InputTables(spark, folder)
    recorded_replies = (
        inputs.read(BATCH_REPLIES)
        .filter(col("attempt").between(1, retry.max_attempts))
        .groupBy("batch_id")
        .agg(
            collect_set(struct("attempt", "http_status", "retry_after")).alias(
                "recorded"
            )
        )
    )
    batches = inputs.read(SENT_BATCHES).join(recorded_replies, "batch_id", "left")
    sender = RequestSender(transport, budget=None, retry=retry, clock=clock)
    replies = sender.send(_batches_to_requests(batches), lane="batch_id")
    return replies.select(
        "batch_id", "attempts", "http_status", "waited_seconds", "outcome"
    )


def explode_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the recorded replies to one row per accepted or rejected item."""
    return explode_reply_entries(InputTables(spark, folder).read(BATCH_REPLIES))


def reconcile_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each item in the recorded batches, based on its batch's latest reply."""
    inputs = InputTables(spark, folder)
    return reconcile_log(inputs.read(SENT_BATCHES), inputs.read(BATCH_REPLIES)).drop(
        "sent_at"
    )


def orphan_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the destination errors that cannot be matched to any sent change."""
    inputs = InputTables(spark, folder)
    return find_orphan_errors(inputs.read(SENT_BATCHES), inputs.read(BATCH_REPLIES))


def logged_sync(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXPORT_TIME,
    destination: Destination | None = None,
) -> DataFrame:
    """Sync the backlog and the invoices, logging every call. Returns a summary of each logged request."""
    sandbox = ExportSandbox(spark, folder)
    run = sandbox.workspace.run("logged_sync", as_of)
    logs_folder = sandbox.workspace.logs
    destination = destination or RateLimitedMirror(
        sandbox.read(RECORDS), names_business_keys=False, start=as_of
    )
    logged_destination = LoggedDestination(destination, logs_folder)
    settings = sandbox.transition_settings()
    reports = {
        "queue": sync_queue(
            run.child("queue"),
            sandbox.table(QUEUE),
            sandbox.mappings(),
            logged_destination,
            BACKLOG_SETTINGS,
        ),
        "invoice": sync_transitions(
            run.child("invoice"),
            sandbox.table(STATE),
            sandbox.snapshot(),
            logged_destination,
            settings,
        ),
    }
    counters = {
        f"{job_name}_{name}": value
        for job_name, report in reports.items()
        for name, value in report.counters.items()
    }
    run.report({**counters, "orphan_errors": logged_destination.orphan_errors})
    return summarize_requests(
        *map(
            InputTables(spark, logs_folder.path).read,
            (SENT_BATCHES, BATCH_REPLIES, DEAL_REPLIES),
        )
    )


def delivery_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each change through the tables and the log to find lost, duplicated or incorrectly recorded changes."""
    return trace_changes(
        *map(
            InputTables(spark, folder).read,
            (QUEUE, DEAD_LETTERS, SENT_BATCHES, BATCH_REPLIES),
        )
    )


def _batches_to_requests(batches: DataFrame) -> DataFrame:
    """Convert recorded batches to requests. They have no body, because the log does not store request bodies."""
    return batches.drop("sent_at", "inputs").withColumns(
        batch_update_columns(body=None)
    )
