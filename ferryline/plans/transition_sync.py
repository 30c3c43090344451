"""The invoice sync: track new invoices, detect transitions, update deals, and update the state."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, count_if, lit, struct, when

from ferryline.delivery.destination import Destination
from ferryline.functions.addresses import null_if_empty
from ferryline.functions.times import timestamp_literal, wait_until
from ferryline.operators.deals import plan_updates, resolve_deal_ids, send_updates
from ferryline.operators.state import (
    cache_deal_ids,
    is_untracked,
    merge_state,
    derive_outcomes_from_replies,
    insert_untracked_invoices,
)
from ferryline.operators.transitions import (
    TRANSITION_COLUMNS,
    matches_any_rule,
    filter_transitions,
    join_with_state,
    select_invalid_observations,
    select_valid_observations,
)
from ferryline.settings import POLL_INTERVAL, TransitionSettings, require_positive
from ferryline.sources.schemas import APPLIED_REPLIES
from ferryline.storage.folders import materialize
from ferryline.storage.runs import Run, RunReport
from ferryline.storage.tables import StoredTable


def seed_state(run: Run, state: StoredTable, snapshot: DataFrame) -> RunReport:
    """Insert the snapshot's untracked invoices into the state. The report's rows are those invoices."""
    with state.writer(run.name):
        status_pairs = join_with_state(
            select_valid_observations(snapshot), state.read()
        )
        run.stage("quarantine", lambda: select_invalid_observations(snapshot))
        versioned_run = run.based_on(state)
        untracked = versioned_run.stage(
            "untracked", lambda: status_pairs.filter(is_untracked()), seeded=count("*")
        )
        if seeded_count := versioned_run.measured("untracked")["seeded"]:
            state.update(
                lambda df: insert_untracked_invoices(
                    df, untracked, timestamp_literal(run.as_of)
                ),
                run.name,
                partitions=(),
            )
        return run.report(
            {
                "seeded": seeded_count,
                "state_rows": _count_tracked(run, state, seeded_count),
            },
            untracked,
        )


def sync_transitions(
    run: Run,
    state: StoredTable,
    snapshot: DataFrame,
    destination: Destination,
    settings: TransitionSettings,
    polls: int = 1,
    wait: Callable[[datetime], None] = wait_until,
) -> RunReport:
    """Compare ``snapshot`` with the state, update the deals, and commit the new state in a single write.

    If ``polls`` is greater than one, failed transitions are retried at each subsequent poll. The report's
    rows are the final outcome of each transition, with the attempt count in ``tries``. Each poll's outcomes
    are checkpointed, so a restart does not resend updates that are known to have succeeded. Only
    partitions that contain a transition are rewritten, and new invoices are appended.
    """
    require_positive(polls=polls)
    with state.writer(run.name):
        versioned_run = run.based_on(state)
        affected_partitions = collect_set(
            when(matches_any_rule(settings.rules), state.partition("entity_id"))
        )
        is_new = col("entity_id").isNotNull() & is_untracked()
        snapshot_changes = versioned_run.stage(
            "news",
            lambda: _detect_snapshot_changes(snapshot, state, settings),
            seeded=count_if(is_new),
            touched=affected_partitions,
        )
        run.stage(
            "quarantine",
            lambda: snapshot_changes.filter("unusable.problem IS NOT NULL").select(
                "unusable.*"
            ),
        )
        untracked = snapshot_changes.filter(is_new)
        transitions = filter_transitions(snapshot_changes, settings.rules)
        outcomes = _deliver_with_retries(
            versioned_run, transitions, destination, settings, polls, wait
        )

        def upsert_state(df: DataFrame) -> DataFrame:
            return insert_untracked_invoices(
                merge_state(df, outcomes), untracked, timestamp_literal(run.as_of)
            )

        metrics = versioned_run.measured("news")
        if metrics["seeded"] or metrics["touched"]:
            state.update(upsert_state, run.name, metrics["touched"])
        state_counts = {
            "seeded": metrics["seeded"],
            "state_rows": _count_tracked(run, state, metrics["seeded"]),
        }
    return run.report({**state_counts, **_count_outcomes(outcomes, settings)}, outcomes)


def deliver_transitions(
    run: Run,
    transitions: DataFrame,
    destination: Destination,
    settings: TransitionSettings,
) -> DataFrame:
    """Send the deal updates for ``transitions``, once per run, and return the checkpointed outcomes.

    The update plan is not checkpointed: on restart, re-reading the deals shows which writes were applied.
    """

    def plan_and_send() -> DataFrame:
        update_plan = plan_updates(
            transitions.select(*TRANSITION_COLUMNS), destination, settings
        )
        return send_updates(
            update_plan.withColumn("sent_at", timestamp_literal(run.as_of)),
            destination,
            settings,
        )

    return run.stage("outcomes", plan_and_send)


def fill_deal_cache(
    run: Run, state: StoredTable, destination: Destination, settings: TransitionSettings
) -> RunReport:
    """Look up the deal for each tracked invoice with no cached deal id, and cache the ids found.

    The report's rows are checkpointed with the run. They are the invoices that matched a deal and those
    whose lookup failed with a ``search_error``.
    """

    def look_up_deals() -> DataFrame:
        uncached = state.read().filter(null_if_empty("target_id").isNull())
        invoices = materialize(
            uncached.selectExpr("id AS entity_id", "target_id").distinct()
        )
        return resolve_deal_ids(invoices, destination, settings).filter(
            "origin = 'LOOKUP' OR search_error IS NOT NULL"
        )

    with state.writer(run.name):
        versioned_run = run.based_on(state)
        lookup_results = versioned_run.stage(
            "searched",
            look_up_deals,
            found=count("target_id"),
            failed_searches=count("search_error"),
        )
        matched = lookup_results.filter("origin = 'LOOKUP'")
        if affected_partitions := state.partitions_of(matched, "entity_id"):
            state.update(
                lambda df: cache_deal_ids(df, matched), run.name, affected_partitions
            )
    return run.report(versioned_run.measured("searched"), lookup_results)


def recover_state_from_replies(
    run: Run, state: StoredTable, replies: DataFrame, settings: TransitionSettings
) -> RunReport:
    """Update the state from logged deal update replies that have not been applied yet, without sending anything.

    This recovers runs that were interrupted before their merge. Applying a reply twice could advance an
    invoice by two transitions, so applied calls are recorded in a table alongside the state. Merging and
    recording are separate writes within a numbered batch, which the next run completes after an interruption.
    """
    applied_replies = StoredTable(state.folder / APPLIED_REPLIES.name, APPLIED_REPLIES)

    def get_next_batch_run() -> Run:
        return Run(
            applied_replies.folder,
            f"instalment-{applied_replies.version() + 1}",
            run.as_of,
        )

    def select_unapplied_replies() -> DataFrame:
        return replies.join(
            applied_replies.read(applied_replies.partitions_of(replies)),
            "call_id",
            "left_anti",
        )

    def apply_batch(batch_run: Run) -> int:
        new_replies = batch_run.stage("replies", select_unapplied_replies)
        outcomes = batch_run.based_on(state).stage(
            "outcomes",
            lambda: derive_outcomes_from_replies(
                state.read(), new_replies, run.as_of, settings
            ),
        )
        if partition_counts := state.partitions_of(outcomes, "entity_id"):
            state.update(
                lambda df: merge_state(df, outcomes), batch_run.name, partition_counts
            )
        applied_replies.append(new_replies)
        return sum(partition_counts.values())

    with state.writer(run.name), applied_replies.writer(run.name):
        updated_count = (
            apply_batch(get_next_batch_run())
            if get_next_batch_run().has("replies")
            else 0
        )
        if not select_unapplied_replies().isEmpty():
            updated_count += apply_batch(get_next_batch_run())
    return run.report({"updated": updated_count})


def _detect_snapshot_changes(
    snapshot: DataFrame, state: StoredTable, settings: TransitionSettings
) -> DataFrame:
    """Return invoices that are untracked or match a rule, plus the rows to quarantine in the ``unusable`` struct.

    Computing both in one query lets them reuse the snapshot aggregation and any underlying view's shuffles.
    """
    status_pairs = join_with_state(select_valid_observations(snapshot), state.read())
    invalid_rows = select_invalid_observations(snapshot).select(
        struct("*").alias("unusable")
    )
    return status_pairs.filter(
        is_untracked() | matches_any_rule(settings.rules)
    ).unionByName(invalid_rows, allowMissingColumns=True)


def _deliver_with_retries(
    run: Run,
    transitions: DataFrame,
    destination: Destination,
    settings: TransitionSettings,
    polls: int,
    wait: Callable[[datetime], None],
) -> DataFrame:
    outcome_dfs, pending = [], transitions
    for poll_index in range(polls):
        if poll_index and pending.isEmpty():
            break
        poll_run = run.child(
            f"poll-{poll_index}", run.as_of + poll_index * POLL_INTERVAL
        )
        wait(poll_run.as_of)
        outcomes = deliver_transitions(
            poll_run, pending, destination, settings
        ).withColumn("tries", lit(poll_index + 1))
        outcome_dfs.append(outcomes)
        pending = outcomes.filter("NOT succeeded")
    *earlier_dfs, last_df = outcome_dfs
    return reduce(
        DataFrame.unionByName,
        (outcomes.filter("succeeded") for outcomes in earlier_dfs),
        last_df,
    )


def _count_outcomes(
    outcomes: DataFrame, settings: TransitionSettings
) -> dict[str, int]:
    """Aggregate outcomes into run counters. Per-label counters include only successful transitions."""
    succeeded = col("succeeded")
    label_counts = [
        count_if(succeeded & (col("transition") == label)).alias(label.lower())
        for label in dict.fromkeys(rule.label for rule in settings.rules)
    ]
    counters = outcomes.agg(
        count("*").alias("transitions_detected"),
        *label_counts,
        count_if(succeeded).alias("successes"),
        count_if(~succeeded).alias("failures"),
    )
    return counters.first().asDict()


def _count_tracked(run: Run, state: StoredTable, seeded_count: int) -> int:
    """Count the invoices in the state after the run. Counts are cached per version, so most runs avoid a full scan."""
    counts_folder = state.folder / "tracked"
    previous_version = state.version_before(run.name)
    previous_count = counts_folder.read_json(f"{previous_version}.json")
    if previous_count is None:
        version = state.version()
        total = state.read().select("id").distinct().count()
    else:
        version = previous_version + state.has(run.name)
        total = previous_count + seeded_count
    counts_folder.create_json(f"{version}.json", total)
    return total
