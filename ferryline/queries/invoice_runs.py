"""Entry points for running the invoice sync, either end to end or one step at a time."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ferryline.delivery.destination import Destination
from ferryline.functions.times import utc_now
from ferryline.operators.deals import SEND, plan_updates, search_deals
from ferryline.operators.state import deduplicate_invoices
from ferryline.operators.transitions import (
    TRANSITION_COLUMNS,
    find_transitions,
    cast_ids_to_string,
)
from ferryline.plans import transition_sync as jobs
from ferryline.queries import EXPORT_TIME
from ferryline.queries.rehearsal import ExportSandbox, no_wait
from ferryline.settings import DEALS, INVOICE_RULES, TransitionRule, TransitionSettings
from ferryline.sources.inputs import InputTables
from ferryline.sources.schemas import DEAL_REPLIES, FAILED_SEARCHES, STATE
from ferryline.storage.folders import materialize
from ferryline.storage.runs import RunReport
from ferryline.storage.workspace import Workspace

logger = logging.getLogger(__name__)


def detect_transitions(
    spark: SparkSession, folder: str, rules: Sequence[TransitionRule] = INVOICE_RULES
) -> DataFrame:
    """Return the invoices whose status transition matches one of the ``rules``, ordered by id."""
    export = InputTables(spark, folder)
    transitions = find_transitions(export.snapshot(), export.read(STATE), rules)
    return transitions.orderBy("id").select(*TRANSITION_COLUMNS)


def remote_key_lookup(
    spark: SparkSession,
    folder: str,
    destination: Destination | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Look up the destination deal for every invoice in the snapshot.

    Keys whose search failed have a null ``hit_count``. They are counted in the run report and
    appended, with their errors, to the ``failed_searches`` table in ``workspace``.
    """
    export = ExportSandbox(spark, folder)
    destination, workspace = (
        destination or export.destination(),
        workspace or export.workspace,
    )
    run = workspace.run("key_lookup", utc_now())
    ids = cast_ids_to_string(export.snapshot()).selectExpr("id AS key")
    keys = run.stage("keys", ids.filter("key != ''").distinct)
    search_results = run.stage(
        "found",
        lambda: search_deals(keys, destination, TransitionSettings()),
        failed_searches=count("error"),
    )
    if run.report(run.measured("found")).counters["failed_searches"]:
        failures = workspace.table(FAILED_SEARCHES)
        failures.append(
            FAILED_SEARCHES.with_defaults(
                search_results.filter("error IS NOT NULL"), run.as_of
            ),
            run.name,
        )
        logger.warning(
            "some searches failed; their keys and errors are in %s",
            failures.folder.path,
        )
    return keys.join(search_results, "key", "left").selectExpr(
        "key AS job_key",
        "target_id",
        "IF(error IS NULL, zeroifnull(hit_count), NULL) AS hit_count",
    )


def remote_record_fetch(
    spark: SparkSession, folder: str, destination: Destination | None = None
) -> DataFrame:
    """Fetch the stage and install properties of every deal referenced by the state table."""
    export = ExportSandbox(spark, folder)
    ids = export.read(STATE).select("target_id").filter("target_id != ''").distinct()
    properties = ("pipeline", "dealstage", "status_code")
    deal = col("record")
    return (
        (destination or export.destination())
        .read(DEALS, properties, ids)
        .select(
            "target_id",
            deal.isNotNull().alias("found"),
            *(deal[name].alias(name) for name in properties),
            col("read_error").alias("error"),
        )
    )


def classify_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each transition would fail, is already applied or needs a write (dry run)."""
    export = ExportSandbox(spark, folder)
    settings = export.transition_settings()
    transitions = materialize(
        find_transitions(export.snapshot(), export.read(STATE), settings.rules)
    )
    return plan_updates(transitions, export.destination(), settings).select(
        "entity_id", "transition", "target_id", "wanted", "action", "message"
    )


def record_sink(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXPORT_TIME,
    destination: Destination | None = None,
) -> DataFrame:
    """Send the deal updates that the transitions require. Returns each update and its stored result."""
    export = ExportSandbox(spark, folder)
    run = export.workspace.run("send_deal_updates", as_of)
    settings = export.transition_settings()
    transitions = run.stage(
        "transitions",
        lambda: find_transitions(export.snapshot(), export.read(STATE), settings.rules),
    )
    outcomes = jobs.deliver_transitions(
        run, transitions, destination or export.destination(), settings
    )
    return outcomes.filter(col("action") == SEND).selectExpr(
        "entity_id",
        "target_id",
        "property",
        "wanted AS new_value",
        "audit_note",
        "succeeded AS accepted",
    )


def seed_state(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Insert untracked invoices into the state table. Returns the state with a ``seeded`` flag."""
    export = ExportSandbox(spark, folder)
    state = export.table(STATE)
    new_rows = jobs.seed_state(
        export.workspace.run("seed", as_of), state, export.snapshot()
    ).rows
    seeded = new_rows.selectExpr("entity_id AS id", "true AS seeded")
    return (
        deduplicate_invoices(state.read())
        .join(seeded, "id", "left")
        .fillna({"seeded": False})
    )


def resolve_target_ids(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Populate the deal id cache in the state table. Returns each invoice's deal id and its origin."""
    export = ExportSandbox(spark, folder)
    state = export.table(STATE)
    run = export.workspace.run("fill_deal_cache", as_of)
    resolved = jobs.fill_deal_cache(
        run, state, export.destination(), TransitionSettings()
    ).rows
    origin_expr = "coalesce(origin, IF(target_id != '', 'CACHE', 'NONE')) AS origin"
    return (
        deduplicate_invoices(state.read())
        .join(resolved.selectExpr("entity_id AS id", "origin"), "id", "left")
        .selectExpr("id", "target_id", origin_expr)
    )


def transition_sync(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXPORT_TIME,
    settings: TransitionSettings | None = None,
) -> DataFrame:
    """Run the invoice sync once, using the export's won stages by default. Returns the state."""
    export = ExportSandbox(spark, folder)
    _run_transition_sync(export, as_of, settings)
    return deduplicate_invoices(export.table(STATE).read())


def transition_run_stats(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Run the invoice sync, and return its counters and duration as one row."""
    counters = _run_transition_sync(ExportSandbox(spark, folder), as_of).counters
    columns = (lit(value).cast("long").alias(name) for name, value in counters.items())
    return spark.range(1, numPartitions=1).select(*columns)


def retry_transitions_across_polls(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME, polls: int = 12
) -> DataFrame:
    """Retry failed transitions at each poll, for an hour by default. Returns attempt counts and sync times."""
    outcomes = _run_transition_sync(
        ExportSandbox(spark, folder), as_of, polls=polls
    ).rows
    return outcomes.selectExpr(
        "entity_id", "transition", "tries", "IF(succeeded, sent_at, NULL) AS synced_at"
    )


def transition_sync_resume(
    spark: SparkSession, folder: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Recover the state from the recorded replies of interrupted runs. Returns the state."""
    export = ExportSandbox(spark, folder)
    state = export.table(STATE)
    run = export.workspace.run("advance_from_replies", as_of)
    jobs.recover_state_from_replies(
        run, state, export.read(DEAL_REPLIES), TransitionSettings()
    )
    return deduplicate_invoices(state.read())


def _run_transition_sync(
    export: ExportSandbox,
    as_of: datetime,
    settings: TransitionSettings | None = None,
    polls: int = 1,
) -> RunReport:
    return jobs.sync_transitions(
        export.workspace.run("transition_sync", as_of),
        export.table(STATE),
        export.snapshot(),
        export.destination(),
        settings or export.transition_settings(),
        polls,
        no_wait,
    )
