"""Tests for stored tables, run journals and the shared checkpoint folder."""

import re
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ferryline.plans.maintenance import create_table, compact_small_files
from ferryline.settings import POLL_INTERVAL
from ferryline.sources.schemas import DEAD_LETTERS, QUEUE, STATE
from ferryline.storage.folders import Folder, materialize, get_shared_folder
from ferryline.storage.guard import LEASE_DURATION, ConcurrentWriteError, Lease
from tests.support import (
    NOW,
    TICK,
    collect_by_key,
    change,
    make_df,
    minutes_from_now,
    make_state_row,
)


@pytest.fixture
def queue(spark, workspace):
    table = workspace.table(QUEUE)
    rows = [
        change("march", last_changed_at=NOW - TICK),
        change("april", last_changed_at=NOW),
    ]
    create_table(table, make_df(spark, QUEUE, rows), NOW)
    return table


def ids(table):
    return sorted(row.row_id for row in table.read().collect())


def files_by_date(df):
    return {re.search(r"_date=([\d-]+)", path)[1]: path for path in df.inputFiles()}


def test_reads_and_updates_prune_utc_date_partitions(queue):
    files_before = files_by_date(queue.read())
    assert set(files_before) == {"2025-03-31", "2025-04-01"}
    assert set(files_by_date(queue.read_open(since=NOW))) == {"2025-04-01"}

    queue.update(lambda df: df.replace("april", "renamed"), partitions=["2025-04-01"])
    assert ids(queue) == ["march", "renamed"]
    assert files_by_date(queue.read())["2025-03-31"] == files_before["2025-03-31"]


def test_update_does_not_rewrite_successful_changes(spark, queue):
    queue.append(
        make_df(
            spark, QUEUE, [change("done", sync_status="SUCCESS", last_changed_at=NOW)]
        )
    )
    (finalized_file,) = set(queue.read().inputFiles()) - set(
        queue.read_open().inputFiles()
    )

    queue.update(lambda df: df.replace("PENDING", "SUCCESS"), partitions=["2025-04-01"])
    assert finalized_file in queue.read().inputFiles()
    assert ids(queue) == ["april", "done", "march"]
    assert [row.row_id for row in queue.read_open().collect()] == ["march"]


def test_files_are_range_partitioned_and_sorted_by_cluster_columns(
    spark, workspace, many_partitions
):
    state = workspace.table(replace(STATE, partition=None))
    invoice_ids = [f"{i * 37 % 90:02}" for i in range(100)]
    create_table(
        state,
        make_df(spark, STATE, [make_state_row(key, "QO") for key in invoice_ids]),
        NOW,
    )
    files = sorted(Path(state.folder.path).rglob("*.parquet"))
    assert len(files) > 1
    assert [
        key for path in files for key in pq.read_table(path)["id"].to_pylist()
    ] == sorted(invoice_ids)


def test_table_retains_bucket_count_and_sorts_bucket_files(spark, workspace):
    state_df = make_df(
        spark, STATE, [make_state_row(str(i * 37 % 90), "QO") for i in range(100)]
    )
    create_table(replace(workspace, buckets=3).table(STATE), state_df, NOW)
    state = workspace.table(STATE)
    row_counts = state.partitions_of(state_df)
    assert set(row_counts) == {"0", "1", "2"}
    for bucket, row_count in row_counts.items():
        ids_per_file = [
            pq.read_table(path)["id"].to_pylist()
            for path in state.read([bucket]).inputFiles()
        ]
        assert sum(map(len, ids_per_file)) == row_count and all(
            keys == sorted(keys) for keys in ids_per_file
        )


def test_duplicate_rows_are_spread_across_write_tasks(
    spark, workspace, many_partitions
):
    duplicates_df = spark.range(800, numPartitions=8).withColumns(
        {k: lit(v) for k, v in change("a").items()}
    )
    queue = workspace.table(QUEUE)
    create_table(queue, duplicates_df, NOW)
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in Path(queue.folder.path).rglob("*.parquet")
    ]
    assert sum(row_counts) == 800 and max(row_counts) <= 200


def test_missing_columns_are_filled_with_defaults(spark, workspace):
    minimal_df = make_df(spark, QUEUE, [change("a")]).select(
        "row_id", "object_type", "properties", "last_changed_at"
    )
    queue = workspace.table(QUEUE)
    dead_letters = workspace.table(DEAD_LETTERS)
    create_table(queue, minimal_df, NOW)
    create_table(dead_letters, queue.read(), NOW)
    assert queue.read().dtypes == QUEUE.empty(spark).dtypes
    defaults = collect_by_key(
        queue.read(), "row_id", "sync_status", "retry_count", "target_id"
    )
    assert defaults == {"a": ("PENDING", 0, None)}
    assert collect_by_key(dead_letters.read(), "row_id", "dlq_inserted_at") == {
        "a": NOW
    }


def test_create_table_skips_existing_table(spark, queue):
    assert not create_table(queue, make_df(spark, QUEUE, [change("other")]), NOW)
    assert ids(queue) == ["april", "march"]


def test_null_in_required_column_fails_write_atomically(spark, queue):
    with pytest.raises(Exception, match="change_queue.sync_status is required"):
        queue.append(
            make_df(spark, QUEUE, [change("fine"), change("faulty", sync_status=None)])
        )
    assert ids(queue) == ["april", "march"]


def test_labelled_write_is_idempotent_and_readers_keep_their_snapshot(spark, queue):
    snapshot_df = queue.read()
    for _ in range(2):
        queue.append(make_df(spark, QUEUE, [change("new")]), "label")
    assert ids(queue) == ["april", "march", "new"]
    assert snapshot_df.count() == 2


def test_labelled_write_stays_idempotent_after_later_writes(spark, queue):
    for label in ["first", "second", None, "third", "first", "second", "third"]:
        queue.append(make_df(spark, QUEUE, [change(str(label))]), label)
    assert ids(queue) == ["None", "april", "first", "march", "second", "third"]
    assert queue.version_before("first") == 1
    assert "first" not in str((queue.folder / "versions").newest_entry())


def test_appends_preserve_existing_files_and_can_be_compacted(spark, workspace, queue):
    files_before = set(queue.read().inputFiles())
    for row_id in ("second", "third"):
        queue.append(make_df(spark, QUEUE, [change(row_id, last_changed_at=NOW)]))
    assert files_before < set(queue.read().inputFiles())
    assert compact_small_files(workspace.run("merge", NOW), queue, max_folders=2) == 1
    assert ids(queue) == ["april", "march", "second", "third"]
    assert len(queue.parts()) == 2


def test_only_superseded_folders_are_unused(spark, workspace, queue):
    files_before = files_by_date(queue.read())
    queue.update(lambda df: df, partitions=["2025-04-01"])
    (unused_folder,) = queue.unused_folders()
    assert unused_folder in files_before["2025-04-01"]

    state = workspace.table(STATE)
    for num_superseded in range(2):
        state.replace(make_df(spark, STATE, [make_state_row("a", "QO")]))
        assert len(state.unused_folders()) == num_superseded


def test_write_based_on_stale_version_fails(spark, queue):
    def transform_with_concurrent_append(df):
        queue.append(make_df(spark, QUEUE, [change("winner")]))
        return df.limit(0)

    with pytest.raises(ConcurrentWriteError):
        queue.update(transform_with_concurrent_append)
    assert ids(queue) == ["april", "march", "winner"]


def test_exactly_one_concurrent_file_create_succeeds(workspace):
    folder = workspace.folder
    barrier = threading.Barrier(4)

    def try_create(name, content):
        barrier.wait()
        return folder.create_json(name, content)

    with ThreadPoolExecutor(4) as pool:
        for name in map(str, range(60)):
            created = list(pool.map(try_create, [name] * 4, range(4)))
            assert created.count(True) == 1 and folder.read_json(name) == created.index(
                True
            )
    assert len(list(Path(folder.path).iterdir())) == 60


def test_rejects_file_system_without_exclusive_create(spark):
    uri = SimpleNamespace(getScheme=lambda: "s3a", getPath=lambda: "/table/draft")
    folder = Folder(spark, "s3a://made-up/table")
    vars(folder)["_files"] = SimpleNamespace(
        resolvePath=lambda _: SimpleNamespace(toUri=lambda: uri)
    )
    with pytest.raises(OSError, match="two writers"):
        folder._publish(None, "name")


def test_newest_entry_returns_highest_sequence_number(workspace):
    assert workspace.folder.newest_entry() == (0, None)
    for sequence_number in range(1, 20):
        workspace.folder.create_entry(sequence_number, -sequence_number)
        assert workspace.folder.newest_entry() == (sequence_number, -sequence_number)


def test_active_writer_renews_lease_and_blocks_other_writers_and_standalone_writes(
    spark, queue
):
    new_df = make_df(spark, QUEUE, [change("new")])
    with queue.writer("slow", lease=timedelta(seconds=2)), ThreadPoolExecutor(
        1
    ) as pool:
        time.sleep(3)
        with pytest.raises(ConcurrentWriteError, match="slow"), queue.writer("second"):
            pass
        with pytest.raises(ConcurrentWriteError, match="slow"):
            pool.submit(queue.append, new_df).result()
        queue.append(new_df)
    with queue.writer("second"):
        assert ids(queue) == ["april", "march", "new"]


def test_killed_writer_lease_expires_within_one_poll_interval(queue, monkeypatch):
    Lease(queue.folder / "leases", "killed", LEASE_DURATION)
    with pytest.raises(ConcurrentWriteError, match="killed"), queue.writer("next poll"):
        pass
    next_poll_time = time.time() + POLL_INTERVAL.total_seconds()
    monkeypatch.setattr(time, "time", lambda: next_poll_time)
    with queue.writer("next poll"):
        pass


def test_writer_cannot_commit_after_losing_lease(spark, queue):
    with queue.writer("run"):
        # A restart of the same run acquires the lease without waiting for it to expire.
        Lease(queue.folder / "leases", "run", LEASE_DURATION).release()
        with pytest.raises(ConcurrentWriteError, match="lost"):
            queue.append(make_df(spark, QUEUE, [change("stale")]))
    assert ids(queue) == ["april", "march"]


def test_run_resumes_by_job_name_and_timestamp(spark, workspace):
    workspace.run("job", NOW).stage("step", lambda: spark.range(3))
    assert (
        workspace.run("job", NOW.astimezone()).stage("step", pytest.fail).count() == 3
    )
    assert (
        workspace.run("job", minutes_from_now(5))
        .stage("step", lambda: spark.range(4))
        .count()
        == 4
    )
    with pytest.raises(ValueError, match="no time zone"):
        workspace.run("job", datetime(2025, 4, 1))


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
