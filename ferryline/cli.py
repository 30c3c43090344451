"""Run one sync job against a workspace's tables and print its report as a single JSON line.

A run is identified by its job name and timestamp. To resume an interrupted run, repeat the command
with the same ``--as-of``. Streaming jobs resume from their checkpoints.
"""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ferryline.delivery.api import ApiDestination
from ferryline.delivery.destination import Destination
from ferryline.delivery.logs import LoggedDestination
from ferryline.delivery.mirror import MirrorDestination
from ferryline.delivery.policies import RateLimit
from ferryline.delivery.sender import RequestSender
from ferryline.delivery.transports import HttpTransport
from ferryline.functions.times import to_utc, utc_now
from ferryline.plans import enqueueing, maintenance, queue_sync, transition_sync
from ferryline.plans.catalog_sync import run_catalog_cycle
from ferryline.plans.cycle import SyncTables, get_job_errors, run_cycle
from ferryline.session import create_session_builder
from ferryline.settings import (
    CONTINUOUS_SETTINGS,
    INVOICE_UPDATES,
    POLL_INTERVAL,
    SCHEDULED_SETTINGS,
    QueueSettings,
    TransitionSettings,
)
from ferryline.sources import schemas
from ferryline.sources.configuration import PropertyMappings
from ferryline.sources.inputs import BYTES_PER_TRIGGER, InputTables
from ferryline.storage.runs import Run
from ferryline.storage.tables import DEFAULT_BUCKETS, StoredTable
from ferryline.storage.workspace import Workspace
from ferryline.streaming.invoices import (
    TRANSITION_EVENTS,
    TRANSITION_STREAM,
    INVALID_POLL_ROWS,
    TransitionStream,
)
from ferryline.streaming.memory import get_seen_changes_table
from ferryline.streaming.queue_sync import QueueStream
from ferryline.streaming.retries import (
    RETRY_STREAM,
    COMPLETED_CHANGES,
    PENDING_RETRIES,
    RetryStream,
)
from ferryline.streaming.time_order import get_out_of_order_table
from ferryline.streaming.triggers import EVERY_POLL, UNTIL_DRAINED, TriggerSchedule

logger = logging.getLogger(__name__)

TOKEN_ENV_VAR = "FERRYLINE_API_TOKEN"

_CORE_TABLES = (schemas.QUEUE, schemas.DEAD_LETTERS, schemas.STATE)
_AUXILIARY_TABLES = (
    schemas.REJECTED_ARRIVALS,
    TRANSITION_EVENTS,
    INVALID_POLL_ROWS,
    COMPLETED_CHANGES,
    PENDING_RETRIES,
)


@dataclass(frozen=True)
class Deployment:
    """Storage locations, settings and destination resolved from the command-line options."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def workspace(self) -> Workspace:
        return Workspace.at(self.spark, self.options.workspace, self.options.buckets)

    @property
    def inputs(self) -> InputTables:
        return InputTables(
            self.spark,
            self.options.inputs,
            self.options.bytes_per_trigger,
            dict(self.options.table),
        )

    @property
    def logs(self) -> InputTables:
        return (
            InputTables(self.spark, self.workspace.logs.path)
            if self.options.own_logs
            else self.inputs
        )

    @property
    def tables(self) -> SyncTables:
        tables = [self.workspace.table(spec) for spec in _CORE_TABLES]
        if not all(table.exists() for table in tables):
            raise FileNotFoundError(
                f"{self.options.workspace} lacks the tables: run create-tables first"
            )
        return SyncTables(*tables)

    def written_tables(self) -> list[StoredTable]:
        """Return all tables that the jobs have written so far."""
        tables = [
            *map(self.workspace.table, _CORE_TABLES + _AUXILIARY_TABLES),
            get_seen_changes_table(self.workspace, RETRY_STREAM),
        ]
        return [table for table in tables if table.exists()]

    def mappings(self) -> PropertyMappings:
        """Load mappings from the ``--mappings`` file, falling back to the backfilled table, then the inputs."""
        if self.options.mappings:
            return PropertyMappings.from_json_file(self.spark, self.options.mappings)
        mappings_table = self.workspace.table(schemas.MAPPINGS)
        return (
            PropertyMappings.from_table(mappings_table.read())
            if mappings_table.exists()
            else self.inputs.mappings()
        )

    def required(self, option: str) -> str:
        """Return the value of a job-specific option, raising ``ValueError`` if it is missing."""
        if value := getattr(self.options, option.replace("-", "_")):
            return value
        raise ValueError(f"this job needs --{option}")

    def queue_settings(self) -> QueueSettings:
        minutes = self.options.window_minutes
        return QueueSettings(
            window=None if minutes is None else timedelta(minutes=minutes),
            max_rows=self.options.max_rows,
            batch_size=self.options.batch_size,
            max_failures=self.options.max_failures,
            shards=self.options.shards or SCHEDULED_SETTINGS.shards,
            keep_order=not self.options.any_order,
            answer_repeats=self.options.answer_repeats,
            fold=self.options.fold,
        )

    def stream_settings(self) -> QueueSettings:
        """Disable the window and row limit and reconcile duplicate keys too, since a stream reads each change once."""
        shards = self.options.shards or CONTINUOUS_SETTINGS.shards
        return replace(
            self.queue_settings(),
            window=None,
            max_rows=None,
            shards=shards,
            answer_repeats=True,
        )

    def schedule(self) -> TriggerSchedule:
        schedule = UNTIL_DRAINED if self.options.until_drained else EVERY_POLL
        return replace(schedule, bytes_per_slice=self.options.bytes_per_trigger)

    def transition_settings(self) -> TransitionSettings:
        return self.inputs.transition_settings(self.transition_rules())

    def transition_rules(self) -> TransitionSettings:
        """Return the invoice sync settings without the won deal stages, which are loaded from a table."""
        install_update = replace(
            INVOICE_UPDATES["WO_TO_IN"], property=self.options.install_property
        )
        return TransitionSettings(
            updates={**INVOICE_UPDATES, "WO_TO_IN": install_update},
            key_property=self.options.key_property,
            note_property=self.options.note_property,
        )

    @cached_property
    def destination(self) -> LoggedDestination:
        return LoggedDestination(self._connect(), self.workspace.logs)

    def orphan_errors(self) -> dict[str, int]:
        return {"orphan_errors": self.destination.orphan_errors}

    def _connect(self) -> Destination:
        if self.options.mirror:
            return MirrorDestination(self.inputs.read(schemas.RECORDS))
        if not self.options.api_url:
            raise ValueError("this job needs a destination: give --api-url or --mirror")
        transport = HttpTransport(self.options.api_url, os.environ.get(TOKEN_ENV_VAR))
        rate_limit = RateLimit(self.options.requests_per_minute, self.options.workers)
        return ApiDestination(
            RequestSender(transport, rate_limit),
            rate_limit.per_minute * (POLL_INTERVAL // timedelta(minutes=1)),
        )


def _create_tables(run: Run, site: Deployment) -> dict:
    """Create the queue, dead-letter and state tables, seeded from the inputs where available."""
    created_tables = []
    for spec in _CORE_TABLES:
        initial_df = (
            site.inputs.read_as_stored(spec)
            if site.inputs.has(spec)
            else spec.empty(site.spark)
        )
        if maintenance.create_table(site.workspace.table(spec), initial_df, run.as_of):
            created_tables.append(spec.name)
    return {"created": created_tables}


def _run_cycle(run: Run, site: Deployment) -> dict:
    """Sync the queue, move dead letters and sync the invoices."""
    reports = run_cycle(
        run,
        site.tables,
        site.inputs.snapshot(),
        site.mappings(),
        site.destination,
        site.transition_settings(),
        site.queue_settings(),
    )
    return _build_cycle_report(reports, site)


def _run_catalog_cycle(run: Run, site: Deployment) -> dict:
    """Run a cycle with the queue, dead-letter and state tables also in the catalog."""
    if site.options.mappings:
        raise ValueError(
            "this job reads its mappings from the catalog: give --table property_mappings=NAME"
        )
    settings = {
        "queue_settings": site.queue_settings(),
        "transition_settings": site.transition_rules(),
    }
    reports = run_catalog_cycle(
        site.workspace, site.inputs.named, run.as_of, site.destination, **settings
    )
    return _build_cycle_report(reports, site)


def _build_cycle_report(reports: dict[str, dict], site: Deployment) -> dict:
    return {
        "status": "error" if get_job_errors(reports) else "ok",
        "jobs": reports,
        **site.orphan_errors(),
    }


def _capture_changes(run: Run, site: Deployment) -> dict:
    """Enqueue the model values that changed since the last capture."""
    model_name, key_column, object_type = map(
        site.required, ("model", "model-key", "object-type")
    )
    baseline_table = site.workspace.table(
        schemas.build_model_baseline_spec(f"{model_name}_as_{object_type}")
    )
    return enqueueing.capture_changes(
        run,
        site.tables.queue,
        baseline_table,
        site.spark.table(model_name),
        key_column,
        object_type,
    ).counters


def _backfill_mappings(run: Run, site: Deployment) -> dict:
    """Add mappings and enqueue the values previously dropped as unmapped."""
    new_mappings = PropertyMappings.from_json_file(
        site.spark, site.required("added-mappings")
    )
    mappings_table = site.workspace.table(
        schemas.MAPPINGS, initial=site.mappings().as_table(site.spark)
    )
    return enqueueing.backfill_mappings(
        run, site.tables.queue, mappings_table, new_mappings, site.options.max_failures
    ).counters


def _load_feed(run: Run, site: Deployment) -> dict:
    """Append new rows from the producer's feed to the queue."""
    rejected_table = site.workspace.table(schemas.REJECTED_ARRIVALS)
    feed_df = site.inputs.read(schemas.FEED)
    return maintenance.load_feed(
        run, site.tables.queue, rejected_table, feed_df
    ).counters


def _sync_queue(run: Run, site: Deployment) -> dict:
    """Send the changes that are due and merge the results into the queue."""
    job_args = (
        site.tables.queue,
        site.mappings(),
        site.destination,
        site.queue_settings(),
    )
    return queue_sync.sync_queue(run, *job_args).counters | site.orphan_errors()


def _drain_queue(run: Run, site: Deployment) -> dict:
    """Sync the queue at each poll interval until no changes are due."""
    job_args = (
        site.tables.queue,
        site.mappings(),
        site.destination,
        site.queue_settings(),
    )
    return queue_sync.drain_queue(run, *job_args).counters | site.orphan_errors()


def _reconcile_queue(run: Run, site: Deployment) -> dict:
    """Reconcile claimed changes against logged responses."""
    sent_df = site.logs.read(schemas.SENT_BATCHES)
    responses_df = site.logs.read(schemas.BATCH_REPLIES)
    return queue_sync.recover_queue_from_replies(
        run, site.tables.queue, sent_df, responses_df, site.options.own_logs
    ).counters


def _release_claims(run: Run, site: Deployment) -> dict:
    """Reset claimed changes that received no response to pending."""
    return maintenance.release_claims(run, site.tables.queue, site.mappings()).counters


def _move_dead_letters(run: Run, site: Deployment) -> dict:
    """Move changes that exhausted their retries to the dead-letter table."""
    tables = site.tables
    max_failures = site.options.max_failures
    return maintenance.move_to_dead_letters(
        run, tables.queue, tables.dead_letters, max_failures
    ).counters


def _redrive_dead_letters(run: Run, site: Deployment) -> dict:
    """Requeue the dead letters that are now deliverable."""
    tables = site.tables
    records_df = site.inputs.read(schemas.RECORDS)
    report = maintenance.redrive_deliverable_changes(
        run, tables.queue, tables.dead_letters, site.mappings(), records_df
    )
    return report.counters


def _seed_state(run: Run, site: Deployment) -> dict:
    """Add untracked invoices to the state table."""
    return transition_sync.seed_state(
        run, site.tables.state, site.inputs.snapshot()
    ).counters


def _sync_invoices(run: Run, site: Deployment) -> dict:
    """Update the deals of invoices whose status has changed."""
    job_args = (site.inputs.snapshot(), site.destination, site.transition_settings())
    return transition_sync.sync_transitions(run, site.tables.state, *job_args).counters


def _reconcile_invoices(run: Run, site: Deployment) -> dict:
    """Update the state table from logged responses."""
    responses_df = site.logs.read(schemas.DEAL_REPLIES)
    settings = site.transition_settings()
    return transition_sync.recover_state_from_replies(
        run, site.tables.state, responses_df, settings
    ).counters


def _populate_deal_cache(run: Run, site: Deployment) -> dict:
    """Look up deals for invoices that have no cached deal."""
    destination = site.destination
    settings = site.transition_settings()
    return transition_sync.fill_deal_cache(
        run, site.tables.state, destination, settings
    ).counters


def _stream_queue(run: Run, site: Deployment) -> dict:
    """Send and reconcile queue rows as their files arrive."""
    job = QueueStream(
        site.workspace, site.mappings(), site.destination, site.stream_settings()
    )
    return _await_termination(
        job.start(site.inputs.stream(schemas.QUEUE), site.schedule())
    )


def _stream_feed(run: Run, site: Deployment) -> dict:
    """Deliver feed rows as they arrive, with retries and dead-lettering."""
    job = RetryStream(
        site.workspace, site.mappings(), site.destination, site.stream_settings()
    )
    return _await_termination(
        job.start(site.inputs.stream_all(schemas.FEED), site.schedule())
    ) | _report_out_of_order_rows(site, RETRY_STREAM)


def _stream_invoices(run: Run, site: Deployment) -> dict:
    """Update deals as invoice polls arrive."""
    job = TransitionStream(
        site.workspace, site.tables.state, site.destination, site.transition_settings()
    )
    query = job.start(site.inputs.stream_all(schemas.POLLS), site.schedule())
    return _await_termination(query) | _report_out_of_order_rows(
        site, TRANSITION_STREAM
    )


def _await_termination(query: StreamingQuery) -> dict:
    query.awaitTermination()
    return {"last_trigger": query.lastProgress and query.lastProgress["batchId"]}


def _report_out_of_order_rows(site: Deployment, stream_name: str) -> dict:
    return {
        "out_of_order": get_out_of_order_table(site.workspace, stream_name)
        .read()
        .count()
    }


def _compact_files(run: Run, site: Deployment) -> dict:
    """Compact partitions that have accumulated small files from repeated appends."""
    return {
        "merged": {
            table.spec.name: maintenance.compact_small_files(run, table)
            for table in site.written_tables()
        }
    }


def _list_unused_folders(run: Run, site: Deployment) -> dict:
    """List the data folders that the tables no longer reference."""
    unused_folders = []
    for table in site.written_tables():
        with table.writer(run.name):
            unused_folders += table.unused_folders()
    return {"unused": unused_folders}


JOBS: dict[str, Callable[[Run, Deployment], dict]] = {
    "create-tables": _create_tables,
    "cycle": _run_cycle,
    "catalog-cycle": _run_catalog_cycle,
    "load-feed": _load_feed,
    "capture-changes": _capture_changes,
    "backfill-mappings": _backfill_mappings,
    "sync-queue": _sync_queue,
    "drain-queue": _drain_queue,
    "settle-queue": _reconcile_queue,
    "release-claims": _release_claims,
    "move-dead-letters": _move_dead_letters,
    "redrive": _redrive_dead_letters,
    "seed-state": _seed_state,
    "sync-invoices": _sync_invoices,
    "settle-invoices": _reconcile_invoices,
    "fill-deal-cache": _populate_deal_cache,
    "stream-queue": _stream_queue,
    "stream-feed": _stream_feed,
    "stream-invoices": _stream_invoices,
    "merge-files": _compact_files,
    "list-unused": _list_unused_folders,
}


def _time(text: str) -> datetime:
    try:
        return to_utc(datetime.fromisoformat(text))
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from None


def _parse_limit(text: str) -> int | None:
    return None if text == "none" else int(text)


def _parse_named_input(text: str) -> tuple[str, str]:
    input_name, _, table_name = text.partition("=")
    if not table_name:
        raise argparse.ArgumentTypeError(
            "expected INPUT=TABLE, such as invoice_snapshot=sales.open_invoices"
        )
    return input_name, table_name


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ferryline",
        description=__doc__,
        epilog="jobs:\n"
        + "\n".join(f"  {name:19}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--workspace", required=True, help="folder for the sync's tables and runs"
    )
    parser.add_argument(
        "--inputs", required=True, help="folder of <table>.parquet; only read"
    )
    parser.add_argument(
        "--table",
        type=_parse_named_input,
        action="append",
        default=[],
        help="INPUT=TABLE: read it from the catalog",
    )
    parser.add_argument(
        "--as-of", type=_time, default=utc_now(), help="run time with a zone"
    )
    parser.add_argument(
        "--mappings", help="JSON file to use instead of the mappings table"
    )
    parser.add_argument(
        "--until-drained", action="store_true", help="stop a stream when its input ends"
    )
    parser.add_argument(
        "--bytes-per-trigger",
        type=int,
        default=BYTES_PER_TRIGGER,
        help="input handled at once",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="partitions of a new state table",
    )
    parser.add_argument(
        "--own-logs", action="store_true", help="settle from the workspace's own logs"
    )

    queue_group = parser.add_argument_group("queue sync")
    window_minutes = SCHEDULED_SETTINGS.window // timedelta(minutes=1)
    queue_group.add_argument(
        "--window-minutes", type=_parse_limit, default=window_minutes, help="or 'none'"
    )
    queue_group.add_argument(
        "--max-rows",
        type=_parse_limit,
        default=SCHEDULED_SETTINGS.max_rows,
        help="or 'none'",
    )
    queue_group.add_argument(
        "--batch-size", type=int, default=SCHEDULED_SETTINGS.batch_size
    )
    queue_group.add_argument(
        "--max-failures", type=int, default=SCHEDULED_SETTINGS.max_failures
    )
    queue_group.add_argument(
        "--shards",
        type=int,
        help=f"senders per type; by default 1, in streams {CONTINUOUS_SETTINGS.shards}",
    )
    queue_group.add_argument(
        "--any-order", action="store_true", help="let any worker send any request"
    )
    queue_group.add_argument(
        "--answer-repeats", action="store_true", help="settle repeated keys too"
    )
    queue_group.add_argument(
        "--fold", action="store_true", help="send one item per record"
    )

    enqueue_group = parser.add_argument_group("filling the queue")
    enqueue_group.add_argument(
        "--model", help="table or view whose changes are captured"
    )
    enqueue_group.add_argument("--model-key", help="its column of record ids")
    enqueue_group.add_argument("--object-type", help="the type of its records")
    enqueue_group.add_argument(
        "--added-mappings", help="JSON file of the mappings to backfill"
    )

    deal_group = parser.add_argument_group("deal properties for the invoice sync")
    deal_group.add_argument(
        "--key-property",
        default=TransitionSettings.key_property,
        help="holds the invoice id",
    )
    deal_group.add_argument(
        "--install-property", default=INVOICE_UPDATES["WO_TO_IN"].property
    )
    deal_group.add_argument("--note-property", default=TransitionSettings.note_property)

    destination_group = parser.add_argument_group("destination")
    destination_type_group = destination_group.add_mutually_exclusive_group()
    destination_type_group.add_argument(
        "--api-url", help=f"base URL of the objects; the token is in ${TOKEN_ENV_VAR}"
    )
    destination_type_group.add_argument(
        "--mirror", action="store_true", help="let the mirror table answer instead"
    )
    destination_group.add_argument(
        "--requests-per-minute", type=int, default=RateLimit.per_minute
    )
    destination_group.add_argument("--workers", type=int, default=RateLimit.workers)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run the requested job and return the exit code: 0 on success, 1 on failure."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ferryline").setLevel(logging.INFO)
    site = Deployment(
        spark or create_session_builder(f"ferryline {options.job}").getOrCreate(),
        options,
    )
    run = site.workspace.run(options.job, options.as_of)
    try:
        report = {"status": "ok", **JOBS[options.job](run, site)}
    except Exception as exc:
        logger.exception("%s failed", run.name)
        report = {"status": "error", "error": str(exc)}
    print(json.dumps({"job": options.job, "as_of": run.as_of.isoformat(), **report}))
    return 0 if report["status"] == "ok" else 1
