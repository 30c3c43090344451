"""The root folder and storage layout of a sync deployment."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ferryline.functions.times import to_utc
from ferryline.sources.schemas import TableSpec
from ferryline.storage.folders import Folder, get_shared_folder, generate_unique_name
from ferryline.storage.runs import Run
from ferryline.storage.tables import DEFAULT_BUCKETS, StoredTable


@dataclass(frozen=True)
class Workspace:
    """A storage root with ``tables/``, ``runs/`` (step checkpoints), ``streams/`` (stream checkpoints) and ``logs/``.

    New hash-partitioned tables are created with ``buckets`` partitions.
    """

    folder: Folder
    buckets: int = DEFAULT_BUCKETS

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> Workspace:
        return cls(Folder(spark, path), buckets)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the cluster's shared folder."""
        return cls(get_shared_folder(spark) / generate_unique_name())

    @property
    def logs(self) -> Folder:
        return self.folder / "logs"

    @property
    def published(self) -> Folder:
        """The folder for the data files of catalog tables published by runs."""
        return self.folder / "published"

    def table(self, spec: TableSpec, initial: DataFrame | None = None) -> StoredTable:
        return StoredTable(
            self.folder / "tables" / spec.name, spec, initial, self.buckets
        )

    def run(self, job_name: str, as_of: datetime) -> Run:
        """Return the run of ``job_name`` at ``as_of``. Calling again with the same arguments resumes it."""
        return self.named_run(f"{job_name}/{to_utc(as_of):%Y%m%dT%H%M%S.%fZ}", as_of)

    def named_run(self, name: str, as_of: datetime) -> Run:
        return Run(self.folder / "runs", name, to_utc(as_of))

    def checkpoint(self, stream_name: str) -> Folder:
        return self.folder / "streams" / stream_name
