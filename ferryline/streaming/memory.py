"""Remembering which changes a stream has seen, for ever and without a state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ferryline.operators.feed import deduplicate_arrivals
from ferryline.operators.joins import exclude_existing_keys
from ferryline.sources.schemas import HashPartition, TableSpec
from ferryline.storage.runs import Run
from ferryline.storage.tables import StoredTable
from ferryline.storage.workspace import Workspace


def get_seen_changes_table(workspace: Workspace, stream: str) -> StoredTable:
    """Ids alone. A change may come again with any other times, so only its id can choose the partition."""
    schema = StructType().add("row_id", "string", nullable=False)
    partition = HashPartition("bucket", "row_id")
    return workspace.table(
        TableSpec(f"{stream}_seen", schema, partition=partition, cluster_by=("row_id",))
    )


def deduplicate_and_mark_seen(
    run: Run, seen: StoredTable, arrivals: DataFrame
) -> DataFrame:
    """The first complete arrival of each change that is not in ``seen``, which from now on it is."""

    def find() -> DataFrame:
        buckets = seen.partitions_of(arrivals.filter("row_id IS NOT NULL"))
        return exclude_existing_keys(
            deduplicate_arrivals(arrivals), seen.read(buckets), "row_id"
        )

    new = run.stage("new", find)
    seen.append(new, run.name)
    return new
