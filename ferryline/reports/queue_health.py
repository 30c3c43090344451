"""Queue health reports: volume, backlog, latency and a preview of the next run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from ferryline.functions.times import (
    timestamp_literal,
    to_micros,
    next_poll_time,
    seconds_between,
    utc_date,
)
from ferryline.operators.feed import ARRIVAL_ORDER, REQUIRED_COLUMNS
from ferryline.operators.mapping import is_sendable, apply_mappings
from ferryline.operators.ordering import first_per_group
from ferryline.operators.queue import (
    select_backlog,
    deduplicate_changes,
    is_retry_exhausted,
    select_due_changes,
)
from ferryline.settings import (
    FAILED,
    IN_PROGRESS,
    PENDING,
    POLL_INTERVAL,
    QUEUE_STATUSES,
    SCHEDULED_SETTINGS,
    SUCCESS,
    QueueSettings,
)
from ferryline.sources.configuration import PropertyMappings

CANDIDATE_WINDOW_MINUTES = (5, 10, 15, 30, 60, 360, 1440)
TIMING_COLUMNS = ("object_type", "sync_status", "last_changed_at", "sync_succeeded_at")


def change_date() -> Column:
    return utc_date("last_changed_at").alias("change_date")


def latency_seconds() -> Column:
    """Return the seconds from a change to its successful sync, or null if unsynced or negative."""
    seconds = seconds_between("last_changed_at", "sync_succeeded_at")
    return when((col("sync_status") == SUCCESS) & (seconds >= 0), seconds)


def preview_runs(
    queue: DataFrame,
    mappings: PropertyMappings,
    as_of: datetime,
    settings: QueueSettings = SCHEDULED_SETTINGS,
) -> DataFrame:
    """Summarize what the ``next_run`` and a full ``backlog`` run would send, per object type."""
    next_run = select_due_changes(queue, as_of, settings).withColumn(
        "scope", lit("next_run")
    )
    backlog = select_backlog(queue, settings.max_failures).withColumn(
        "scope", lit("backlog")
    )
    return (
        apply_mappings(next_run.unionByName(backlog), mappings)
        .groupBy("scope", "object_type")
        .agg(count("*").alias("fetched"), count_if(~is_sendable()).alias("skipped"))
        .withColumn(
            "batches", expr(f"ceil((fetched - skipped) / {settings.batch_size})")
        )
    )


def summarize_daily_health(queue: DataFrame) -> DataFrame:
    """Aggregate change counts, statuses, retries and mean sync latency per day and object type."""
    status = col("sync_status")
    return (
        deduplicate_changes(queue, *TIMING_COLUMNS, "retry_count")
        .groupBy(change_date(), "object_type")
        .agg(
            count("*").alias("changes"),
            count_if(status == PENDING).alias("pending"),
            count_if(status == IN_PROGRESS).alias("in_progress"),
            count_if(status == SUCCESS).alias("succeeded"),
            count_if(status == FAILED).alias("failed"),
            count_if(~status.isin(*QUEUE_STATUSES)).alias("other_status"),
            count_if(is_retry_exhausted()).alias("exhausted"),
            F.sum("retry_count").alias("retries"),
            avg(latency_seconds()).alias("mean_latency_seconds"),
        )
    )


def compute_backlog_per_poll(
    queue: DataFrame, as_of: datetime, span: timedelta = timedelta(days=28)
) -> DataFrame:
    """Count the opened, closed and outstanding changes at each poll in the ``span`` ending at ``as_of``.

    A change opens when it is made and closes when it syncs successfully. Changes are pre-aggregated
    per poll, so the running sum processes one row per poll regardless of the number of changes.
    """
    interval_micros = to_micros(POLL_INTERVAL)
    first_poll = unix_micros(next_poll_time(timestamp_literal(as_of - span)))
    end = unix_micros(timestamp_literal(as_of))
    is_succeeded = col("sync_status") == SUCCESS

    def build_event(event_time: Column, opened: int, closed: int) -> Column:
        # Clamp events before the span to one extra poll, which only seeds the running sum.
        poll = greatest(
            unix_micros(next_poll_time(event_time)), first_poll - interval_micros
        )
        return struct(
            poll.alias("poll"), lit(opened).alias("opened"), lit(closed).alias("closed")
        )

    open_event = build_event(col("last_changed_at"), 1, 0)
    close_event = when(
        is_succeeded,
        build_event(greatest("sync_succeeded_at", "last_changed_at"), 0, 1),
    )
    valid_changes = queue.filter(~is_succeeded | col("sync_succeeded_at").isNotNull())
    events = deduplicate_changes(valid_changes, *TIMING_COLUMNS).select(
        "object_type", inline(array_compact(array(open_event, close_event)))
    )
    poll_spine = (
        valid_changes.select("object_type")
        .distinct()
        .withColumn("poll", explode(sequence(first_poll, end, lit(interval_micros))))
        .selectExpr("*", "0 AS opened", "0 AS closed")
    )
    cumulative_window = Window.partitionBy("object_type").orderBy("poll")
    return (
        events.filter(col("poll") <= end)
        .unionByName(poll_spine)
        .groupBy("object_type", "poll")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn("backlog", F.sum(expr("opened - closed")).over(cumulative_window))
        .filter(col("poll") >= first_poll)
        .selectExpr(
            "object_type",
            "timestamp_micros(poll) AS poll_at",
            "opened",
            "closed",
            "backlog",
        )
    )


def compare_lookback_windows(
    feed: DataFrame, window_minutes: Sequence[int] = CANDIDATE_WINDOW_MINUTES
) -> DataFrame:
    """For each lookback window, count the changes that would be ``missed`` or would get ``five_tries``.

    A run only reads changes inside its window, including retries. Late-arriving changes are missed
    entirely, and others age out before their fifth attempt.
    """
    valid_changes = feed.dropna(subset=REQUIRED_COLUMNS)
    arrivals = valid_changes.select(
        "row_id", "object_type", "last_changed_at", *ARRIVAL_ORDER
    )
    age_at_first_poll = unix_micros(next_poll_time("received_at")) - unix_micros(
        "last_changed_at"
    )
    age_at_fifth_poll = age_at_first_poll + to_micros(4 * POLL_INTERVAL)
    window_micros = col("window_minutes").cast("long") * to_micros(timedelta(minutes=1))
    return (
        first_per_group(arrivals, ["row_id"], ARRIVAL_ORDER)
        .withColumn("window_minutes", explode(lit(list(window_minutes))))
        .groupBy("object_type", "window_minutes")
        .agg(
            count("*").alias("changes"),
            count_if(age_at_first_poll > window_micros).alias("missed"),
            count_if(age_at_fifth_poll <= window_micros).alias("five_tries"),
        )
    )
