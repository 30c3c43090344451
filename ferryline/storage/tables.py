"""Versioned Parquet tables with atomic commits.

Overwriting a folder is not atomic, so each write goes to new folders and is committed by creating the next
version file, a manifest of the folders that make up the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Iterable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pmod, xxhash64

from ferryline.functions.times import to_utc, utc_date
from ferryline.sources.schemas import DatePartition, TableSpec
from ferryline.storage.folders import Folder, generate_unique_name
from ferryline.storage.guard import (
    LEASE_DURATION,
    ConcurrentWriteError,
    Lease,
    get_active_lease,
    sole_writer,
)

DEFAULT_BUCKETS = 16


class TableSegment(NamedTuple):
    """A data folder whose rows belong to one partition and are either all final or all non-final."""

    folder: str
    partition: str | None = None
    final: bool = False


class _Version(NamedTuple):
    number: int
    parts: list[TableSegment]
    buckets: int
    label: str | None = None


@dataclass(frozen=True)
class StoredTable:
    """A versioned table under ``folder``. Before its first write, reads return ``initial`` or no rows.

    A write may have a label, which is an idempotency key that never expires: a later write with the same
    label is a no-op. For hash-partitioned tables, the first write fixes the number of ``buckets``.
    """

    folder: Folder
    spec: TableSpec
    initial: DataFrame | None = None
    buckets: int = DEFAULT_BUCKETS

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return self._current().number

    def exists(self) -> bool:
        return self.version() > 0

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._published_as(label, self._current()) is not None

    def version_before(self, label: str) -> int:
        """Return the base version of the labelled write, or the current version if it is not yet committed."""
        current = self._current()
        return (self._published_as(label, current) or current.number + 1) - 1

    def parts(self) -> list[TableSegment]:
        return self._current().parts

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot that is unaffected by later writes, optionally pruned to ``partitions``."""
        current = self._current()
        return self._rows(
            current,
            (
                seg
                for seg in current.parts
                if partitions is None or seg.partition in partitions
            ),
        )

    def read_open(self, since: datetime | None = None) -> DataFrame:
        """Like :meth:`read`, but prune final segments and date partitions before ``since``."""
        current = self._current()
        start_date = to_utc(since).date().isoformat() if since else ""
        return self._rows(
            current,
            (
                seg
                for seg in current.parts
                if not seg.final and seg.partition >= start_date
            ),
        )

    def partition(self, column: str | None = None) -> Column:
        """Return the partition value expression, derived from ``column`` or by default the spec's source column."""
        source_col = col(column or self.spec.partition.column)
        if isinstance(self.spec.partition, DatePartition):
            return utc_date(source_col).cast("string")
        return pmod(xxhash64(source_col.cast("string")), self._current().buckets).cast(
            "string"
        )

    def partitions_of(self, df: DataFrame, column: str | None = None) -> dict[str, int]:
        """Return the row count of ``df`` per table partition."""
        return dict(df.groupBy(self.partition(column)).count().collect())

    def writer(
        self, owner: str, lease: timedelta = LEASE_DURATION
    ) -> AbstractContextManager[Lease]:
        """Hold the write lease across multiple steps. A single write acquires it automatically."""
        return sole_writer(self.folder / "leases", owner, lease)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` without rewriting existing data. Columns outside the table schema are ignored."""
        self.update(
            lambda existing_df: existing_df.unionByName(df.select(existing_df.columns)),
            label,
            partitions=(),
        )

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.update(lambda _: df, label)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
        partitions: Collection[str] | None = None,
        final_too: bool = False,
    ) -> None:
        """Replace the table's rows with the result of applying ``transform`` to them.

        If ``partitions`` is given, ``transform`` receives only the rows in those partitions, excluding final
        rows unless ``final_too`` is set. Other rows are neither read nor rewritten. ``transform`` may return
        new rows for any partition.
        """

        def should_rewrite(segment: TableSegment) -> bool:
            return partitions is None or (
                segment.partition in partitions and (final_too or not segment.final)
            )

        active_lease = get_active_lease(self.folder / "leases")
        with (
            nullcontext(active_lease)
            if active_lease
            else self.writer(label or generate_unique_name())
        ) as lease:
            base = self._current()
            if label and self._published_as(label, base):
                return
            new_segments = self._write(
                transform(self._rows(base, filter(should_rewrite, base.parts)))
            )
            retained_segments = [seg for seg in base.parts if not should_rewrite(seg)]
            version = _Version(
                base.number + 1, retained_segments + new_segments, base.buckets, label
            )
            # The latest version's label is read from its manifest, so write a marker for it before superseding it.
            if base.label:
                self.folder.create_json(_label_marker_path(base.label), base.number)
            lease.renew()
            if not (self.folder / "versions").create_entry(
                version.number, version._asdict()
            ):
                raise ConcurrentWriteError(
                    f"{self.spec.name} changed while it was being written"
                )

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the current version, for a retention job to delete.

        The result includes uncommitted writes, so call this while holding :meth:`writer`.
        """
        referenced_folders = {seg.folder for seg in self.parts()}
        data_folders = self.folder.names(
            "/".join(["data/*", *(f"{level}=*" for level in self._levels())])
        )
        return [
            (self.folder / name).path
            for name in data_folders
            if name not in referenced_folders
        ]

    def _current(self) -> _Version:
        _, manifest = (self.folder / "versions").newest_entry()
        if manifest is None:
            return _Version(0, [], self.buckets)
        return _Version(
            **{**manifest, "parts": [TableSegment(*seg) for seg in manifest["parts"]]}
        )

    def _published_as(self, label: str, current: _Version) -> int | None:
        return (
            current.number
            if current.label == label
            else self.folder.read_json(_label_marker_path(label))
        )

    def _rows(self, version: _Version, segments: Iterable[TableSegment]) -> DataFrame:
        if version.number == 0 and self.initial is not None:
            return self.initial
        spark = self.folder.spark
        paths = [(self.folder / seg.folder).path for seg in segments]
        return (
            spark.read.schema(self.spec.schema).parquet(*paths)
            if paths
            else self.spec.empty(spark)
        )

    def _levels(self) -> dict[str, Column]:
        """Map each partition column name to its expression, in folder nesting order."""
        partition = self.spec.partition
        if partition is None:
            return {}
        final_level = (
            {"final": expr(partition.final_when)} if partition.final_when else {}
        )
        return {partition.name: self.partition(), **final_level}

    def _write(self, df: DataFrame) -> list[TableSegment]:
        """Write ``df`` to new folders using the table's partitioning and sort order."""
        relative_path = f"data/{generate_unique_name()}"
        levels = self._levels()
        sort_cols = self.spec.cluster_by
        target = self.folder / relative_path
        df = self.spec.enforce(df)
        if not levels:
            (
                df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
                if sort_cols
                else df
            ).write.parquet(target.path)
            return [TableSegment(relative_path)]

        # Rebalancing splits skewed partitions and, unlike range partitioning, does not recompute the input to sample it.
        rebalanced_df = df.withColumns(levels).hint("rebalance", *levels)
        rebalanced_df.sortWithinPartitions(*levels, *sort_cols).write.partitionBy(
            *levels
        ).parquet(target.path)

        def parse_segment(folder: str) -> TableSegment:
            values = dict(level.split("=") for level in folder.split("/"))
            return TableSegment(
                f"{relative_path}/{folder}",
                values[self.spec.partition.name],
                values.get("final") == "true",
            )

        return [
            parse_segment(folder)
            for folder in target.names("/".join(f"{level}=*" for level in levels))
        ]


def _label_marker_path(label: str) -> str:
    return f"labels/{hashlib.sha256(label.encode()).hexdigest()}.json"
